"""Clean and validate user rating events and tag events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    dayofweek,
    desc,
    expr,
    length,
    month,
    timestamp_seconds,
    to_date,
    trunc,
    year,
)

from smeltery.functions.dates import from_epoch, day_end_epoch, weekday_name
from smeltery.functions.labels import first_match
from smeltery.functions.text import trim_white, word_count
from smeltery.operators.reshape import repeat_rows
from smeltery.operators.sizing import repartition_for_grouping
from smeltery.ratings.catalogue import DECADE_TAG_PATTERN, common_tag_columns

RATING_KEY = ("user_id", "movie_id", "timestamp_unix")
RATING_RANGE = (0.5, 5.0)
VALID = "VALID"

MIN_USER_TAG_LENGTH = 3

# User tags classified as genre tags.
_GENRE_TAGS = ("action", "comedy", "drama", "thriller", "horror", "sci-fi", "romance")


def has_valid_key(as_of: date) -> Column:
    """Check that both IDs are nonzero and the timestamp is between 1970 and the end of ``as_of``."""
    return (col("user_id") != 0) & (col("movie_id") != 0) & _has_valid_timestamp(as_of)


def month_start() -> Column:
    """Return the first day of a raw rating's month. Assumes the rating has a valid key."""
    return trunc(timestamp_seconds("timestamp_unix"), "month")


def highest(raw: DataFrame) -> DataFrame:
    """Return the maximum raw rating per user, movie and timestamp."""
    return raw.groupBy(*RATING_KEY).agg(F.max("rating").alias("rating"))


def clean_ratings(raw: DataFrame, as_of: date) -> DataFrame:
    """Keep the maximum rating per valid (user, movie, timestamp), then drop out-of-range ratings."""
    deduplicated_df = highest(
        repartition_for_grouping(raw.filter(has_valid_key(as_of)), RATING_KEY)
    )
    return with_calendar_columns(
        deduplicated_df.filter(col("rating").between(*RATING_RANGE))
    )


def with_calendar_columns(valid_ratings: DataFrame) -> DataFrame:
    """Cast valid ratings to decimal and add calendar columns."""
    timestamp = timestamp_seconds("timestamp_unix")
    day = to_date(timestamp)
    return valid_ratings.withColumns(
        {
            "rating": col("rating").try_cast("decimal(2,1)"),
            "rating_datetime": timestamp,
            "rating_date": day,
            "rating_year": year(day),
            "rating_month": month(day),
            "rating_day": dayofmonth(day),
            "rating_day_of_week": weekday_name(day),
        }
    )


def audit_ratings(
    raw: DataFrame, as_of: date, within: Sequence[str] = (), carried: Sequence[str] = ()
) -> DataFrame:
    """Annotate each raw rating with its duplicate rank and the first data quality rule it fails.

    Rows marked valid are those that ``clean_ratings`` keeps. Columns in ``within`` extend the
    deduplication key; ``carried`` columns are passed through. Identical rows are collapsed into a
    single row with a count, ranked and then expanded again, so that a skewed key with millions of
    duplicates is not sorted in a single task.
    """
    dedupe_keys = [*within, *RATING_KEY]
    cumulative_count = F.sum("copies").over(
        Window.partitionBy(*dedupe_keys).orderBy(desc("rating"), *carried)
    )
    counts_df = (
        raw.groupBy(*dedupe_keys, "rating", *carried)
        .agg(count("*").alias("copies"))
        .withColumn("higher", cumulative_count - col("copies"))
    )
    duplicate_rank = col("higher") + col("copy_no")
    status = first_match(
        {
            "CRITICAL: Missing Required Field": expr(
                "user_id IS NULL OR movie_id IS NULL OR timestamp_unix IS NULL OR rating IS NULL"
            ),
            "CRITICAL: Empty/Zero ID": expr("user_id = 0 OR movie_id = 0"),
            "ERROR: Rating Out of Range": ~col("rating").between(*RATING_RANGE),
            "ERROR: Invalid Timestamp": ~_has_valid_timestamp(as_of),
            "WARNING: Duplicate Record": duplicate_rank > 1,
        },
        VALID,
    )
    return repeat_rows(counts_df, "copies").select(
        *dedupe_keys,
        "rating",
        *carried,
        duplicate_rank.alias("duplicate_rank"),
        (duplicate_rank > 1).alias("is_duplicate"),
        status.alias("data_quality_status"),
    )


def clean_tags(raw: DataFrame) -> DataFrame:
    """Validate and deduplicate tag events. Rows with invalid timestamps are kept with null dates."""
    return (
        raw.filter("user_id IS NOT NULL AND movie_id IS NOT NULL")
        .filter(length(trim_white("tag")) >= MIN_USER_TAG_LENGTH)
        .distinct()
        .withColumns(common_tag_columns(trim_white("tag")))
        .withColumn("tagged_at", from_epoch(col("timestamp_unix")))
        .withColumns(
            {
                "tag_word_count": word_count("tag_original"),
                "tag_type": tag_type(col("tag")),
                "tagged_date": to_date("tagged_at"),
                "tagged_year": year("tagged_at"),
                "tagged_month": month("tagged_at"),
                "tagged_day_of_week": dayofweek("tagged_at"),
            }
        )
        .drop("timestamp_unix")
    )


def tag_type(tag: Column) -> Column:
    """Classify a lowercase tag as ``decade`` (including years), ``genre`` or ``descriptive``."""
    type_conditions = {
        "decade": tag.rlike(DECADE_TAG_PATTERN),
        "genre": tag.isin(*_GENRE_TAGS),
    }
    return first_match(type_conditions, "descriptive")


def _has_valid_timestamp(as_of: date) -> Column:
    return col("timestamp_unix").between(1, day_end_epoch(as_of))
