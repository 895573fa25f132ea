"""Build a venue directory from a booking site's listing and detail pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    isnotnull,
    lit,
    max_by,
    struct,
    try_element_at,
    when,
)

from smeltery.captures.pages import get_fetched_pages
from smeltery.functions import html
from smeltery.functions.dates import WEEKDAYS
from smeltery.functions.text import NOT_AVAILABLE
from smeltery.operators.joins import lookup_join
from smeltery.operators.reshape import (
    explode_with_position,
    get_max_array_lengths,
    array_to_columns,
    with_columns_evaluated_once,
)

BASE_URL = "https://venues.example"

# Badges that mark a venue as restricted to one gender.
GENDER_BADGES = ("Men only", "Women only")

# Maps the wide table's column name templates to fields of the service struct.
HEADER_TEMPLATES = {"Service_{}": "service", "Price_{}": "price"}


def extract_directory(captures: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return one row per listing card that has a link, with opening hours from its detail page."""
    hours = [_fill_missing(F.col("hours")[day]) for day in WEEKDAYS]
    cards = _extract_cards(captures, base_url)
    return (
        lookup_join(cards, _extract_opening_hours(captures), "venue_url")
        .withColumn("venue_url", _fill_missing(F.col("venue_url")))
        .select(*cards.columns, array(*hours).alias("opening_hours"))
    )


def price_sheet(venues: DataFrame) -> DataFrame:
    """Expand the ``extract_directory`` output into weekday, service and price columns.

    The longest services array sets the number of service and price columns. ``venues`` is scanned
    twice, so materialize it first.
    """
    max_services = get_max_array_lengths(venues, "services")["services"]
    service_cols = array_to_columns("services", max_services, HEADER_TEMPLATES)
    return venues.select(
        *("capture_id", "card_no", "name", "address", "gender", "rating"),
        *(get("opening_hours", index).alias(day) for index, day in enumerate(WEEKDAYS)),
        *(_fill_missing(col).alias(name) for name, col in service_cols.items()),
    )


def _extract_cards(captures: DataFrame, base_url: str) -> DataFrame:
    href = F.col("href")
    badges = F.filter(
        html.texts("link", ".badge"), lambda badge: badge.isin(*GENDER_BADGES)
    )
    services = html.extract_records(
        html.elements("link", ".service"),
        {"service": ".service-name", "price": ".price"},
        missing=NOT_AVAILABLE,
    )
    pages = get_fetched_pages(captures, "venue_list")
    cards = explode_with_position(
        pages, html.elements("page", ".venue-card"), "card_no", "card"
    )
    first_link_cols = {
        "link": html.extract_element("card", ".venue-link"),
        "href": html.extract_attribute("card", ".venue-link", "href"),
    }
    return (
        with_columns_evaluated_once(cards, first_link_cols)
        .filter(isnotnull("link"))
        .select(
            "capture_id",
            "card_no",
            concat(when(href.startswith("http"), "").otherwise(base_url), href).alias(
                "venue_url"
            ),
            _fill_missing(html.text("link", ".venue-name")).alias("name"),
            _fill_missing(html.text("link", ".address")).alias("address"),
            _fill_missing(get(badges, 0)).alias("gender"),
            _fill_missing(html.text("link", ".rating")).alias("rating"),
            services.alias("services"),
        )
    )


def _extract_opening_hours(captures: DataFrame) -> DataFrame:
    """Return opening hours by weekday from the latest page for each URL.

    Only the extracted hours are shuffled, not the page content.
    """

    def get_hours_for_day(day: str) -> Column:
        matching_rows = F.filter(
            "rows", lambda row: (row.day == day) & row.hours.isNotNull()
        )
        return try_element_at(matching_rows, lit(-1)).hours.alias(day)

    rows = html.extract_records(
        html.elements("page", ".hours-row"), {"day": ".day", "hours": ".hours"}
    )
    weekly_hours = struct(*map(get_hours_for_day, WEEKDAYS))
    return (
        get_fetched_pages(captures, "venue_page")
        .withColumn("rows", rows)
        .groupBy(F.col("target").alias("venue_url"))
        .agg(max_by(weekly_hours, struct("captured_at", "capture_id")).alias("hours"))
    )


def _fill_missing(text: Column) -> Column:
    return coalesce(text, lit(NOT_AVAILABLE))
