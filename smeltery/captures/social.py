"""Extract account data from a social site's ranking pages, API responses and profile pages."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    format_string,
    isnull,
    length,
    lower,
    map_keys,
    regexp_extract,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from smeltery.captures.pages import (
    HTTP_OK,
    get_fetched_pages,
    get_first_occurrences,
    filter_by_kind,
)
from smeltery.functions import html, json
from smeltery.functions.labels import first_match
from smeltery.functions.text import (
    NOT_AVAILABLE,
    abbreviate_count,
    or_filler,
    trim_white,
)
from smeltery.operators.ranking import top_n_rows
from smeltery.operators.reshape import array_to_columns
from smeltery.session import prepare_session
from smeltery.sources.raw import require_columns
from smeltery.sources.tables import Table

DEFAULT_RANKING_SIZE = 120
SHEET_COMMENTS, SHORTEST_COMMENT = 5, 4
MISSING_VALUE = "NA"

_BIO_FORMAT = "Bio: %s | Link: %s | Threads: @%s"

# Sentinel values that indicate a missing username in the input.
_MISSING_NAME_MARKERS = ("", "na", "nan", "none")

# API user fields that hold a count, and each output column's JSON path relative to the user object.
_EDGES = {
    "followers": "edge_followed_by",
    "following": "edge_follow",
    "posts": "edge_owner_to_timeline_media",
}
_USER_PATHS = {
    "full_name": "full_name",
    **{column: f"{edge}.count" for column, edge in _EDGES.items()},
    "biography": "biography",
    "is_verified": "is_verified",
    "is_private": "is_private",
    "external_url": "external_url",
    "profile_pic_url": "profile_pic_url_hd",
}


def extract_handle_ranking(
    captures: DataFrame, size: int = DEFAULT_RANKING_SIZE
) -> DataFrame:
    """Return the first ``size`` distinct handles on ranking pages, ranked in first-seen order."""
    cards = html.extract_records(
        html.elements("page", ".chart-card"),
        {"handle": ".handle", "full_name": ".full-name"},
        missing=NOT_AVAILABLE,
    )
    handles = get_first_occurrences(
        get_fetched_pages(captures, "social_chart"), cards, "handle"
    )
    ranked = top_n_rows(handles, ["met"], size, "list_rank")
    return ranked.select("list_rank", "handle", "full_name")


def parse_api_profiles(captures: DataFrame, username_col: str = "target") -> DataFrame:
    """Parse each API response into string columns and a status; malformed responses never raise."""
    require_columns(captures, username_col)
    prepare_session(captures.sparkSession)
    body = when(F.col("http_status") == HTTP_OK, F.col("body"))
    responses = filter_by_kind(captures, "social_api").select(
        "capture_id",
        trim_white(username_col).alias("asked"),
        json.parse_variant(body).alias("json"),
    )
    status = F.col("status")
    requested_username = F.col("asked")

    def fill_missing(value: Column) -> Column:
        return when((status == "Success") & (trim_white(value) != ""), value).otherwise(
            MISSING_VALUE
        )

    username_unavailable = (
        status.isin("Failed", "Error") | _response_field("data.user.username").isNull()
    )
    username = (
        when(status == "Skipped", MISSING_VALUE)
        .when(username_unavailable, requested_username)
        .otherwise(fill_missing(_response_field("data.user.username", "string")))
    )
    return responses.withColumn("status", _response_status()).select(
        "capture_id",
        username.alias("username"),
        status,
        *(
            fill_missing(_response_field(f"data.user.{path}", "string")).alias(column)
            for column, path in _USER_PATHS.items()
        ),
    )


def parse_profile_pages(captures: DataFrame) -> DataFrame:
    """Extract the abbreviated follower count, one-line bio and first comments per profile page."""
    comments = transform(
        F.slice(html.texts("page", ".comment"), 1, SHEET_COMMENTS),
        lambda comment: when(length(comment) >= SHORTEST_COMMENT, comment),
    )
    threads_name = regexp_extract(
        html.extract_attribute("page", ".threads-link", "href"), "@([^@?]*)", 1
    )
    bio_parts = (
        html.text("page", ".bio"),
        html.text("page", ".site-link"),
        threads_name,
    )
    profiles = get_fetched_pages(captures, "social_page").select(
        "capture_id",
        F.col("target").alias("profile_url"),
        or_filler(html.text("page", ".followers")).alias("followers"),
        format_string(_BIO_FORMAT, *map(or_filler, bio_parts)).alias("bio"),
        comments.alias("comments"),
    )
    comment_cols = array_to_columns("comments", SHEET_COMMENTS, {"comment_{}": None})
    return (
        profiles.withColumn("followers", abbreviate_count(F.col("followers")))
        .withColumns({name: or_filler(col) for name, col in comment_cols.items()})
        .drop("comments")
    )


def append_new_profile_pages(captures: DataFrame, table: Table) -> None:
    """Append new profile pages to ``table`` without reparsing captures it already contains."""
    if table.exists():
        captures = captures.join(table.read(), "capture_id", "anti")
    table.append(parse_profile_pages(captures))


def _response_field(path: str, kind: str = "variant") -> Column:
    """Extract a response field. As a variant, a missing field is SQL NULL but JSON null is not."""
    return try_variant_get("json", f"$.{path}", kind)


def _count_fields(value: Column) -> Column:
    """Return the number of fields in a JSON object, or null for any other value."""
    return array_size(map_keys(value.try_cast("map<string, variant>")))


def _response_status() -> Column:
    expected_objects = map(
        _response_field,
        ("data", "data.user", *(f"data.user.{e}" for e in _EDGES.values())),
    )
    type_mismatches = (
        value.isNotNull() & _count_fields(value).isNull() for value in expected_objects
    )
    return first_match(
        {
            "Skipped": isnull("asked") | lower("asked").isin(*_MISSING_NAME_MARKERS),
            "Failed": zeroifnull(_count_fields(F.col("json"))) == 0,
            "Error": reduce(operator.or_, type_mismatches),
        },
        "Success",
    )
