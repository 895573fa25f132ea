"""Rating activity over time.

The windows in this module are not partitioned by any data key. This is safe because they run over
one row per day (about 20,000 rows since 1970), regardless of the number of ratings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    posexplode,
    struct,
    trunc,
    when,
    zeroifnull,
)

from smeltery.functions.labels import first_match
from smeltery.functions.numbers import (
    percent_change,
    to_minor_units,
    percentage,
    rounded_ratio,
    two_decimal_mean,
)
from smeltery.operators.sizing import repartition_for_grouping
from smeltery.ratings import calendar, measures

# Grain -> (calendar column, totals prefix, change prefix) in the daily table.
_GRAINS = {
    "month": ("year_month", "monthly", "mom"),
    "quarter": ("year_quarter", "quarterly", "qoq"),
}

# Minimum daily rating count for each activity level, as a percentage of the 30-day average.
_ACTIVITY_LEVELS = {"Very High": 150, "High": 120, "Normal": 80, "Low": 50}


def daily(ratings: DataFrame, few_days: bool = False) -> DataFrame:
    """Aggregate counts and the mean rating for each day that has ratings.

    Ratings are pre-aggregated by (day, user) and (day, movie) in partitions of bounded size. Totals
    are summed from the user groups only. Set ``few_days`` to skip repartitioning when the input is
    a small subset of its table, as the table size is then no guide to the partition count.
    """
    sentiment = col("rating_sentiment")
    is_user_row = col("side") == 0
    group_keys = ("rating_date", "side", "party")
    exploded_df = ratings.select(
        "rating_date",
        measures.tenths().alias("tenths"),
        first_match({1: sentiment == "Positive", -1: sentiment == "Negative"}, 0).alias(
            "leaning"
        ),
        posexplode(array("user_id", "movie_id")).alias("side", "party"),
    )
    entity_totals_df = (
        (exploded_df if few_days else repartition_for_grouping(exploded_df, group_keys))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("ratings"),
            count_if(col("leaning") > 0).alias("positive"),
            count_if(col("leaning") < 0).alias("negative"),
            F.sum("tenths").alias("tenths"),
        )
    )

    def sum_user_rows(column: str) -> Column:
        return zeroifnull(F.sum(when(is_user_row, col(column))))

    total_tenths = F.sum(when(is_user_row, col("tenths")))
    return entity_totals_df.groupBy("rating_date").agg(
        sum_user_rows("ratings").alias("daily_ratings"),
        count(when(is_user_row, col("party"))).alias("daily_active_users"),
        count(when(~is_user_row, col("party"))).alias("daily_unique_movies"),
        sum_user_rows("positive").alias("daily_positive_ratings"),
        sum_user_rows("negative").alias("daily_negative_ratings"),
        measures.mean_rating(total_tenths, sum_user_rows("ratings")).alias(
            "daily_avg_rating"
        ),
    )


def trends(days: DataFrame) -> DataFrame:
    """Add moving averages, changes and trend labels. Lookbacks count rows, not calendar days."""
    date_window = Window.orderBy("rating_date")
    rating_count = col("daily_ratings")

    def moving_average(value: Column, window_size: int, decimals: int) -> Column:
        frame = date_window.rowsBetween(1 - window_size, 0)
        scaled_sum = F.sum(to_minor_units(value, decimals)).over(frame)
        return rounded_ratio(
            scaled_sum, count("*").over(frame) * 10**decimals, decimals
        )

    change_columns = {}
    for prefix, offset in {"dod": 1, "wow": 7}.items():
        previous_count = lag(rating_count, offset).over(date_window)
        change_columns[f"{prefix}_rating_change"] = rating_count - previous_count
        change_columns[f"{prefix}_rating_change_pct"] = percent_change(
            rating_count, previous_count, 1
        )

    ma_7day, ma_30day = (
        col(f"ma_{size}day_ratings").cast("decimal(20,1)") for size in (7, 30)
    )
    trend_conditions = {
        "Strong Upward": ma_7day * 100 > ma_30day * 110,
        "Upward": ma_7day * 100 > ma_30day * 105,
        "Downward": ma_7day * 100 < ma_30day * 95,
    }
    level_conditions = {
        label: rating_count * 100 >= ma_30day * min_pct
        for label, min_pct in _ACTIVITY_LEVELS.items()
    }
    return days.withColumns(
        {
            "ma_7day_ratings": moving_average(rating_count, 7, 1),
            "ma_30day_ratings": moving_average(rating_count, 30, 1),
            "ma_7day_avg_rating": moving_average(_daily_mean(), 7, 2),
            **change_columns,
        }
    ).withColumns(
        {
            "daily_pct_positive": percentage(
                col("daily_positive_ratings"), rating_count, 1
            ),
            "trend_direction": first_match(trend_conditions, "Stable"),
            "activity_level": first_match(level_conditions, "Very Low"),
            **calendar.date_attributes(col("rating_date")),
            "month_start": trunc("rating_date", "month"),
        }
    )


def period_growth(days: DataFrame) -> DataFrame:
    """Roll daily metrics up to months and quarters, with period-over-period change."""
    date_columns = calendar.date_attributes(col("rating_date"))
    period_structs = [
        struct(lit(grain).alias("grain"), date_columns[column].alias("period"))
        for grain, (column, _, _) in _GRAINS.items()
    ]
    total = col("total_ratings")
    previous_total = lag(total).over(Window.partitionBy("grain").orderBy("period"))
    return (
        days.select("*", inline(array(*period_structs)))
        .groupBy("grain", "period")
        .agg(
            F.sum("daily_ratings").alias("total_ratings"),
            F.sum("daily_active_users").alias("active_users_sum"),
            two_decimal_mean(_daily_mean()).alias("avg_rating"),
        )
        .withColumns(
            {
                "rating_change": total - previous_total,
                "rating_change_pct": percent_change(total, previous_total, 1),
            }
        )
    )


def with_periods(daily_trends: DataFrame, periods: DataFrame) -> DataFrame:
    """Join monthly and quarterly totals and growth onto each daily row."""
    for grain, (join_key, totals_prefix, change_prefix) in _GRAINS.items():
        rollup_df = periods.filter(col("grain") == grain).selectExpr(
            f"period AS {join_key}",
            f"total_ratings AS {totals_prefix}_total_ratings",
            f"avg_rating AS {totals_prefix}_avg_rating",
            f"rating_change AS {change_prefix}_rating_change",
            f"rating_change_pct AS {change_prefix}_rating_change_pct",
        )
        daily_trends = daily_trends.join(rollup_df, join_key, "left")
    return daily_trends


def _daily_mean() -> Column:
    return col("daily_avg_rating").cast("decimal(3,2)")
