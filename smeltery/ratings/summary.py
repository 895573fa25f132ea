"""Single-row summary of platform-wide metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from smeltery.functions.dates import within_days
from smeltery.functions.numbers import percentage, rounded_ratio
from smeltery.operators.joins import with_totals
from smeltery.operators.ranking import collect_global_top_n
from smeltery.ratings import measures
from smeltery.ratings.dimensions import USER_TYPES

TOP_GENRES = 10


def platform(
    ratings: DataFrame,
    raters: DataFrame,
    movie_totals: DataFrame,
    rated: DataFrame,
    genres: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute platform totals, recent activity, rated movie counts by tier and top genres."""
    platform_totals = movie_totals.agg(
        count("*").alias("total_movies"),
        zeroifnull(F.sum("total_ratings")).alias("total_ratings"),
        measures.mean_rating(F.sum("tenths_sum"), F.sum("total_ratings")).alias(
            "overall_avg_rating"
        ),
        F.min("first_rating_date").alias("platform_start_date"),
        F.max("last_rating_date").alias("platform_last_date"),
    )
    movie_tier_counts = rated.selectExpr(
        "count_if(avg_rating >= 4.0) AS high_quality_movies",
        "count_if(avg_rating >= 3.5 AND avg_rating < 4.0) AS good_quality_movies",
        "count_if(avg_rating >= 3.0 AND avg_rating < 3.5) AS average_quality_movies",
        "count_if(total_ratings >= 5000) AS blockbuster_movies",
        "count_if(total_ratings >= 1000 AND total_ratings < 5000) AS very_popular_movies",
    )
    rating_count = col("total_ratings")
    user_count = col("total_users")
    lifetime_days = datediff("platform_last_date", "platform_start_date")
    return with_totals(
        platform_totals,
        raters.agg(count("*").alias("total_users")),
        _recent_activity(ratings, platform_totals.select("platform_last_date"), as_of),
        movie_tier_counts,
        _top_genres(genres, "total_ratings", "top_10_genres_by_volume"),
        _top_genres(genres, "avg_rating", "top_10_genres_by_quality"),
    ).withColumns(
        {
            "platform_lifetime_days": lifetime_days,
            "pct_users_active_30d": percentage(col("active_users_30d"), user_count, 2),
            "avg_ratings_per_user": rounded_ratio(rating_count, user_count, 1),
            "avg_ratings_per_movie": rounded_ratio(
                rating_count, col("total_movies"), 1
            ),
            "avg_daily_ratings_lifetime": rounded_ratio(rating_count, lifetime_days, 0),
            "calc_avg_daily_ratings_30d": rounded_ratio(col("ratings_30d"), lit(30), 0),
        }
    )


def with_segments_and_trends(
    summary: DataFrame, users: DataFrame, time_series: DataFrame, as_of: date
) -> DataFrame:
    """Add user counts by type and growth metrics for the last 30 days."""
    segment_counts = users.agg(
        *(
            count_if(col("user_type") == label).alias(
                "_".join(label.lower().split()) + "s"
            )
            for label in USER_TYPES
        )
    )
    growth_metrics = time_series.filter(within_days(col("rating_date"), as_of, 30)).agg(
        avg("ma_30day_ratings").alias("avg_daily_ratings_30d"),
        F.max("mom_rating_change_pct").alias("latest_mom_change_pct"),
        F.max("qoq_rating_change_pct").alias("latest_qoq_change_pct"),
    )
    return with_totals(summary, segment_counts, growth_metrics)


def _recent_activity(
    ratings: DataFrame, last_date_df: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate user and rating activity for the last 30 and 90 days and latest day in one pass."""
    rating_date = col("rating_date")
    period_filters = {
        "30d": within_days(rating_date, as_of, 30),
        "90d": within_days(rating_date, as_of, 90),
    }
    period_filters["latest"] = period_filters["30d"] & (
        rating_date == col("platform_last_date")
    )
    user_activity = (
        with_totals(ratings.filter(period_filters["90d"]), last_date_df)
        .groupBy("user_id")
        .agg(
            *(
                count_if(in_period).alias(f"ratings_{period}")
                for period, in_period in period_filters.items()
            ),
            *(
                F.sum(when(in_period, measures.tenths())).alias(f"tenths_{period}")
                for period, in_period in period_filters.items()
            ),
        )
    )
    avg_rating_30d, avg_rating_latest = (
        measures.mean_rating(F.sum(f"tenths_{period}"), F.sum(f"ratings_{period}"))
        for period in ("30d", "latest")
    )
    return user_activity.agg(
        count_if(col("ratings_30d") > 0).alias("active_users_30d"),
        count_if(col("ratings_90d") > 0).alias("active_users_90d"),
        zeroifnull(F.sum("ratings_30d")).alias("ratings_30d"),
        zeroifnull(F.sum("ratings_90d")).alias("ratings_90d"),
        nullifzero(F.sum("ratings_latest")).alias("latest_daily_ratings"),
        avg_rating_30d.alias("avg_rating_30d"),
        avg_rating_latest.alias("latest_daily_avg_rating"),
    )


def _top_genres(genres: DataFrame, sort_column: str, output_column: str) -> DataFrame:
    genre_struct = struct(
        "genre_name", "total_ratings", "avg_rating", "genre_health_score"
    )
    return collect_global_top_n(
        genres,
        [desc(sort_column), asc("genre_name")],
        TOP_GENRES,
        genre_struct,
        output_column,
    )
