"""Web capture jobs, each reading raw tables from ``folder``.

Jobs that produce a table write it under ``target`` (or a scratch directory if none is given), then
read it back and return it.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_size

from smeltery.captures import (
    career_pages,
    career_records,
    career_urls,
    social,
    status,
    venues,
)
from smeltery.captures.career_store import ProfileStore
from smeltery.captures.pages import read_captures
from smeltery.sources.csv import write_csv
from smeltery.sources.files import join_path
from smeltery.sources.scratch import materialize, allocate_scratch_path
from smeltery.sources.tables import get_output_table, materialize_table

_log = logging.getLogger(__name__)


def career_url_collect(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    size: int = career_urls.MAX_URLS,
) -> DataFrame:
    """Append profile URLs from search pages to the URL table, up to a total of ``size`` rows."""
    table = get_output_table(spark, target, "career_urls")
    career_urls.collect_urls(read_captures(spark, folder), table, size)
    return table.read()


def career_pending_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profile URLs that still need to be scraped."""
    return career_urls.find_pending_urls(read_captures(spark, folder))


def career_page_extract(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write one record per profile page, including experience, education and certifications."""
    return materialize_table(
        career_pages.profiles(read_captures(spark, folder)), target, "career_pages"
    )


def career_education_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the activities, grade and description for each school on a profile page."""
    return career_pages.extract_education_notes(read_captures(spark, folder))


def career_profile_wide(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the wide profile table and return its dynamic columns as three arrays."""
    records = career_page_extract(spark, folder, target)
    wide_df = materialize_table(
        career_pages.to_wide_table(records), target, "career_profile_sheet"
    )
    return wide_df.select(
        "capture_id",
        "profile_url",
        "name",
        _columns_to_array(wide_df, "Education ").alias("education_cells"),
        _columns_to_array(wide_df, "Exp ").alias("experience_cells"),
        _columns_to_array(wide_df, "Cert ").alias("certification_cells"),
    )


def career_experience_flatten(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write one row per position in each career record, correcting misplaced durations."""
    df = career_records.flatten_experience(read_captures(spark, folder))
    return materialize_table(df, target, "career_experience")


def career_education_flatten(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write one row per education entry in each career record."""
    df = career_records.flatten_education(read_captures(spark, folder))
    return materialize_table(df, target, "career_education")


def career_sections_stack(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the union of experience and education rows, labelled by a ``section`` column."""
    df = career_records.union_sections(read_captures(spark, folder))
    return materialize_table(df, target, "career_sections")


def career_unparsable_lists(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the experience and education values that are truncated or otherwise unparsable."""
    df = career_records.find_unparsable_lists(read_captures(spark, folder))
    return materialize_table(df, target, "career_unparsable_lists")


def career_profile_merge(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all position-school pairs for each record and report unparsable lists."""
    unparsable_count = career_unparsable_lists(spark, folder, target).count()
    if unparsable_count:
        _log.warning(
            "%d lists could not be parsed and count as empty", unparsable_count
        )
    df = career_records.cross_join_sections(read_captures(spark, folder))
    return materialize_table(df, target, "career_merged")


def career_fields_to_retry(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert career records into the profile store and return the fields that need a retry."""
    store = ProfileStore(spark, target or allocate_scratch_path(spark, "profiles"))
    store.upsert(read_captures(spark, folder))
    return store.fields_to_retry()


def social_handle_ranking(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    size: int = social.DEFAULT_RANKING_SIZE,
) -> DataFrame:
    """Write the first ``size`` distinct handles from the ranking pages as CSV."""
    ranking = materialize(
        social.extract_handle_ranking(read_captures(spark, folder), size)
    )
    write_csv(
        ranking,
        join_path(
            target or allocate_scratch_path(spark, "output"), "social_handles.csv"
        ),
    )
    return ranking


def social_profile_extract(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write one row per API response with its status, and log row counts by status."""
    df = materialize_table(
        social.parse_api_profiles(read_captures(spark, folder)),
        target,
        "social_profiles",
    )
    _log.info("responses per status: %s", dict(df.groupBy("status").count().collect()))
    return df


def social_page_sheet(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Incrementally load new profile page captures into the account table."""
    table = get_output_table(spark, target, "social_sheet")
    social.append_new_profile_pages(read_captures(spark, folder), table)
    return table.read()


def scrape_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of scrape results by source and status."""
    return status.summarize_statuses(read_captures(spark, folder))


def venue_directory_extract(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the directory of venues with their services, prices and opening hours."""
    return materialize_table(
        venues.extract_directory(read_captures(spark, folder)),
        target,
        "venue_directory",
    )


def venue_service_prices(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the wide price table and return its dynamic columns as a single array."""
    directory_df = venue_directory_extract(spark, folder, target)
    wide_df = materialize_table(
        venues.price_sheet(directory_df), target, "venue_price_sheet"
    )
    return wide_df.select(
        "capture_id",
        "card_no",
        "name",
        array_size(_columns_to_array(wide_df, "Service_")).alias("service_slots"),
        _columns_to_array(wide_df, "Service_", "Price_").alias("cells"),
    )


def _columns_to_array(df: DataFrame, *prefixes: str) -> Column:
    matching_cols = [name for name in df.columns if name.startswith(prefixes)]
    return array(*matching_cols).cast("array<string>")
