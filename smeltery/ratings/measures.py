"""Rating statistics derived from additive aggregates.

Ratings are summed as integer tenths. Per-movie totals can then be rolled up to genres, genre pairs
or tags without rescanning the ratings, and the means and standard deviations derived from them
are exact regardless of summation order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    floor,
    inline,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from smeltery.functions.numbers import to_minor_units, percentage, rounded_ratio
from smeltery.ratings.facts import NEUTRAL_FROM, POSITIVE_FROM

SUM_COLUMNS = (
    "total_ratings",
    "tenths_sum",
    "tenths_square_sum",
    "positive_ratings",
    "negative_ratings",
)


def tenths() -> Column:
    """Convert a fact row's rating to integer tenths."""
    return to_minor_units(col("rating_value"), 1)


def sum_ratings(rating_tenths: Column, frequency: Column) -> list[Column]:
    """Build the ``SUM_COLUMNS`` aggregates from ratings in tenths and their frequencies."""
    terms = (
        frequency,
        frequency * rating_tenths,
        frequency * rating_tenths * rating_tenths,
        when(rating_tenths >= POSITIVE_FROM * 10, frequency).otherwise(0),
        when(rating_tenths < NEUTRAL_FROM * 10, frequency).otherwise(0),
    )
    return [
        F.sum(term).alias(name) for name, term in zip(SUM_COLUMNS, terms, strict=True)
    ]


def roll_up_sums(weight: Column | int = 1) -> list[Column]:
    """Build aggregates that roll up ``SUM_COLUMNS``, multiplying each row by ``weight``."""
    return [F.sum(col(name) * weight).alias(name) for name in SUM_COLUMNS]


def mean_rating(tenths_sum: Column, rating_count: Column) -> Column:
    """Return the mean rating rounded to two decimals, or null if there are no ratings."""
    return rounded_ratio(tenths_sum, rating_count * 10, 2)


def with_statistics(totals: DataFrame) -> DataFrame:
    """Derive the mean, sample standard deviation and positive percentage from ``SUM_COLUMNS``."""
    rating_count, tenths_sum, sum_of_squares = (
        col(name).cast("decimal(19,0)") for name in SUM_COLUMNS[:3]
    )
    variance_numerator = (rating_count * sum_of_squares - tenths_sum * tenths_sum).cast(
        "double"
    )
    stddev_hundredths = sqrt(
        try_divide(
            variance_numerator * 100, (rating_count * (rating_count - 1)).cast("double")
        )
    )
    return totals.withColumns(
        {
            "avg_rating": mean_rating(col("tenths_sum"), col("total_ratings")),
            "rating_stddev": floor(stddev_hundredths + 0.5) / 100,
            "pct_positive": percentage(
                col("positive_ratings"), col("total_ratings"), 1
            ),
        }
    ).drop("tenths_sum", "tenths_square_sum")


def histogram() -> Column:
    """Aggregate ``tenths`` and ``copies`` into an array of at most 46 bins, sorted by rating."""
    return sort_array(collect_list(struct("tenths", "copies")))


def median_rating(bins: Column, rating_count: Column) -> Column:
    """Return the exact lower median of a ``histogram``, which is always an observed rating."""

    def accumulate_bin(acc: Column, entry: Column) -> Column:
        candidate = when(acc.seen * 2 < rating_count, entry.tenths).otherwise(
            acc.tenths
        )
        return struct(
            (acc.seen + entry.copies).alias("seen"), candidate.alias("tenths")
        )

    median_tenths = aggregate(
        bins, expr("struct(0L AS seen, 0L AS tenths)"), accumulate_bin
    ).tenths
    return (median_tenths / 10).cast("decimal(2,1)")


def compute_group_medians(
    movie_totals: DataFrame, group_keys: list[str], weight: Column | int = 1
) -> DataFrame:
    """Compute ``rating_median`` for each group by merging its per-movie histograms."""
    return (
        movie_totals.select("*", inline("histogram"))
        .groupBy(*group_keys, "tenths")
        .agg(F.sum(col("copies") * weight).alias("copies"))
        .groupBy(*group_keys)
        .agg(histogram().alias("histogram"), F.sum("copies").alias("total_ratings"))
        .withColumn(
            "rating_median", median_rating(col("histogram"), col("total_ratings"))
        )
        .drop("histogram")
    )
