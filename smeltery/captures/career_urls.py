"""Build the career-site scraper's queue of profile URLs from search pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, transform, zeroifnull

from smeltery.captures.pages import (
    get_fetched_pages,
    get_first_occurrences,
    filter_by_kind,
)
from smeltery.functions import html
from smeltery.operators.ranking import top_n_rows
from smeltery.sources.tables import Table

PROFILE_PATH = "/in/"
MAX_URLS = 2000

# Sentinel values in the name field that indicate a failed scrape.
_MISSING_NAME_MARKERS = ("", "N/A", "ERROR")


def extract_profile_links(captures: DataFrame) -> DataFrame:
    """Return distinct profile URLs from search pages, with their first occurrence in ``met``."""
    hrefs = html.attributes("page", "a", "href")
    urls = F.filter(hrefs, lambda href: href.contains(PROFILE_PATH))
    entries = transform(urls, lambda url: struct(url.alias("profile_url")))
    return get_first_occurrences(
        get_fetched_pages(captures, "career_search"), entries, "profile_url"
    )


def collect_urls(captures: DataFrame, table: Table, size: int = MAX_URLS) -> None:
    """Append new URLs to ``table`` in first-seen order, up to a total of ``size`` rows."""
    links = extract_profile_links(captures)
    existing_count = 0
    if table.exists():
        links = links.join(table.read(), "profile_url", "anti")
        existing_count = table.read().count()
        if existing_count >= size:
            return
    table.append(
        top_n_rows(links, ["met"], size - existing_count, "place").select(
            "profile_url",
            (col("place") + existing_count).alias("list_position"),
            "met.capture_id",
        )
    )


def find_pending_urls(captures: DataFrame) -> DataFrame:
    """Return discovered profile URLs with no scraped name yet, and their failed attempt counts."""
    attempts = (
        filter_by_kind(captures, "career_record")
        .groupBy(col("target").alias("profile_url"))
        .agg(
            count("*").alias("attempts"),
            count_if(~col("profile.name").isin(*_MISSING_NAME_MARKERS)).alias(
                "successes"
            ),
        )
    )
    return (
        extract_profile_links(captures)
        .join(attempts, "profile_url", "left")
        .filter(zeroifnull("successes") == 0)
        .select(
            "profile_url",
            zeroifnull("attempts").alias("failed_attempts"),
            col("met.captured_at").alias("first_seen_at"),
        )
    )
