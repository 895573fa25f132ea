"""User-level reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    signum,
    struct,
)

from smeltery.functions.dates import within_days
from smeltery.functions.labels import label_by_lower_bound
from smeltery.functions.numbers import capped_linear_score, capped_log_score
from smeltery.operators.dedupe import collect_top_per_key
from smeltery.operators.joins import lookup_join
from smeltery.ratings import measures
from smeltery.ratings.tags import collect_first_tags

TOP_GENRES = 5

_RECENT_DAYS = {
    "ratings_last_30d": 30,
    "ratings_last_90d": 90,
    "ratings_last_year": 365,
}

# Lower bounds of the user tiers, by mean rating, standard deviation and rating count.
_GENEROSITY_TIERS = {
    "Generous Rater": 4.0,
    "Positive Rater": 3.5,
    "Balanced Rater": 3.0,
    "Critical Rater": 2.5,
}
_DIVERSITY_TIERS = {"Highly Diverse Tastes": 1.5, "Diverse Tastes": 1.0}
_VOLUME_TIERS = {
    "Top 1% (Power Users)": 2000,
    "Top 5%": 1000,
    "Top 10%": 500,
    "Top 25%": 200,
    "Top 50%": 100,
}


def habits(ratings: DataFrame, as_of: date) -> DataFrame:
    """Compute each user's rating volume, recency and generosity in one pass over the ratings."""
    rating_date = col("rating_date")
    user_totals = ratings.groupBy("user_id").agg(
        *measures.sum_ratings(measures.tenths(), lit(1)),
        datediff(F.max(rating_date), F.min(rating_date)).alias("tenure_days"),
        *(
            count_if(within_days(rating_date, as_of, days)).alias(name)
            for name, days in _RECENT_DAYS.items()
        ),
    )
    engagement_score = (
        0.4 * capped_log_score(col("total_ratings"), 3)
        + 0.3 * capped_linear_score(col("tenure_days"), 3650)
        + 0.3 * signum("ratings_last_year")
    )
    return measures.with_statistics(user_totals).withColumns(
        {
            "neutral_ratings": expr(
                "total_ratings - positive_ratings - negative_ratings"
            ),
            "rating_behavior_profile": label_by_lower_bound(
                col("avg_rating"), _GENEROSITY_TIERS, "Harsh Critic"
            ),
            "taste_diversity": label_by_lower_bound(
                col("rating_stddev"), _DIVERSITY_TIERS, "Consistent Tastes"
            ),
            "user_engagement_score": F.round(engagement_score, 3),
        }
    )


def user_360(
    user_habits: DataFrame,
    users: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    user_tags: DataFrame,
) -> DataFrame:
    """Combine rating habits, top genres and tagging activity for each user with ratings."""
    tag_stats = user_tags.groupBy("user_id").agg(
        count("*").alias("total_tags_applied"),
        count_distinct("movie_id").alias("movies_tagged"),
        count_distinct("tag").alias("unique_tags_used"),
    )
    count_renames = {
        f"{sentiment}_ratings": f"{sentiment}_count"
        for sentiment in ("positive", "neutral", "negative")
    }
    return (
        user_habits.withColumnsRenamed(
            {"total_ratings": "rating_count", **count_renames}
        )
        .drop("tenure_days")
        .join(users, "user_id", "left")
        .join(_top_genres(ratings, movies), "user_id", "left")
        .join(tag_stats, "user_id", "left")
        .join(
            collect_first_tags(user_tags, "user_id", "favorite_tags"), "user_id", "left"
        )
        .fillna(0, tag_stats.columns[1:])
    )


def engagement(user_habits: DataFrame) -> DataFrame:
    """Return each user's engagement score, rating generosity and taste diversity."""
    cols_to_suffix = (
        "avg_rating",
        "positive_ratings",
        "neutral_ratings",
        "negative_ratings",
    )
    percentile = label_by_lower_bound(col("total_ratings"), _VOLUME_TIERS, "Bottom 50%")
    return (
        user_habits.drop(*_RECENT_DAYS)
        .withColumnsRenamed({name: f"{name}_given" for name in cols_to_suffix})
        .withColumnRenamed("pct_positive", "pct_positive_ratings")
        .withColumn("engagement_percentile", percentile)
    )


def with_classes(user_engagement: DataFrame, users: DataFrame) -> DataFrame:
    """Add dates and segments from the user dimension to the output of ``engagement``."""
    user_attributes = users.select(
        "user_id",
        "user_type",
        "tenure_category",
        "user_cohort_group",
        "first_rating_date",
        "last_rating_date",
        col("lifetime_movies_count").alias("unique_movies_rated"),
    )
    return user_engagement.join(user_attributes, "user_id", "left")


def _top_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    genres = movies.select("movie_id", col("primary_genre").alias("genre"))
    user_genre_totals = (
        lookup_join(ratings, genres, "movie_id", "inner")
        .groupBy("user_id", "genre")
        .agg(
            count("*").alias("rating_count"),
            F.sum(measures.tenths()).alias("tenths_sum"),
        )
    )
    avg_rating = measures.mean_rating(col("tenths_sum"), col("rating_count"))
    genre_struct = struct("genre", "rating_count", avg_rating.alias("avg_rating"))
    order_by = [desc("rating_count"), asc("genre")]
    return collect_top_per_key(
        user_genre_totals, "user_id", order_by, TOP_GENRES, genre_struct, "top_genres"
    )
