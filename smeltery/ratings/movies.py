"""Reports per movie."""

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
    struct,
    when,
    zeroifnull,
)

from smeltery.functions.labels import label_by_lower_bound, first_match
from smeltery.functions.numbers import capped_log_score, mean_of_shares, percentage
from smeltery.operators.dedupe import collect_top_per_key
from smeltery.ratings import measures
from smeltery.ratings.facts import filter_history_by_grain
from smeltery.ratings.tags import collect_first_tags

RECENT_YEARS = 5
TOP_GENOME_TAGS = 5

# Release years in this range are partitioned by decade; all others share one partition.
PARTITIONED_YEARS = range(1900, 2030)

# Movie tiers by minimum rating count, standard deviation and average rating.
POPULARITY_TIERS = {
    "Blockbuster (10K+)": 10_000,
    "Major Hit (5K+)": 5_000,
    "Very Popular (1K+)": 1_000,
    "Popular (500+)": 500,
    "Moderate (100+)": 100,
    "Niche (50+)": 50,
}
_CONTROVERSY_TIERS = {
    "Highly Controversial": 1.5,
    "Somewhat Controversial": 1.2,
    "Mixed Reviews": 1.0,
}
_RATING_TIERS = {
    "5 Star (4.5+)": 4.5,
    "4+ Star (4.0-4.5)": 4.0,
    "3.5+ Star": 3.5,
    "3+ Star": 3.0,
    "2.5+ Star": 2.5,
}

_COUNT_COLUMNS = (
    "total_ratings positive_ratings negative_ratings unique_raters total_user_tags unique_taggers "
    "unique_tags_count total_genome_tags high_relevance_tags"
).split()


def totals(ratings: DataFrame, as_of: date) -> DataFrame:
    """Aggregate rating sums, histogram, date range and recent totals per rated movie.

    Includes movies that are missing from the movie dimension.
    """
    return (
        ratings.groupBy("movie_id", "rating_value")
        .agg(
            count("*").alias("copies"),
            count_if(col("rating_year") >= as_of.year - RECENT_YEARS).alias("recent"),
            F.min("rating_date").alias("first"),
            F.max("rating_date").alias("last"),
        )
        .withColumn("tenths", measures.tenths())
        .groupBy("movie_id")
        .agg(
            *measures.sum_ratings(col("tenths"), col("copies")),
            measures.histogram().alias("histogram"),
            F.sum("recent").alias("recent_ratings"),
            F.sum(col("recent") * col("tenths")).alias("recent_tenths_sum"),
            F.min("first").alias("first_rating_date"),
            F.max("last").alias("last_rating_date"),
        )
    )


def rated(movies: DataFrame, movie_totals: DataFrame, how: str = "inner") -> DataFrame:
    """Join the movie dimension with each movie's rating statistics."""
    median = measures.median_rating(col("histogram"), col("total_ratings"))
    rating_stats = (
        measures.with_statistics(movie_totals)
        .withColumn("rating_median", median)
        .drop("histogram", "recent_ratings", "recent_tenths_sum")
    )
    return movies.join(rating_stats, "movie_id", how)


def movie_360(
    movies: DataFrame,
    movie_totals: DataFrame,
    rating_history: DataFrame,
    user_tags: DataFrame,
    genome_scores: DataFrame,
) -> DataFrame:
    """Enrich every movie with rating stats, user tags, top genome tags and an overall score."""
    history = filter_history_by_grain(rating_history, "movie_id")
    rater_counts = history.select("movie_id", col("partners").alias("unique_raters"))
    user_tag_stats = user_tags.groupBy("movie_id").agg(
        count("*").alias("total_user_tags"),
        count_distinct("user_id").alias("unique_taggers"),
        count_distinct("tag").alias("unique_tags_count"),
    )
    genome_stats = genome_scores.groupBy("movie_id").agg(
        count("*").alias("total_genome_tags"),
        F.sum("is_highly_relevant").alias("high_relevance_tags"),
        mean_of_shares("relevance_score", 3).alias("avg_genome_relevance"),
    )
    top_genome_tags = collect_top_per_key(
        genome_scores,
        "movie_id",
        [desc("relevance_score"), asc("tag_id")],
        TOP_GENOME_TAGS,
        struct("tag", "relevance_score"),
        "top_genome_tags",
    )
    top_user_tags = collect_first_tags(user_tags, "movie_id", "top_user_tags")
    enriched_movies = rated(movies, movie_totals, "left")
    for df in (
        rater_counts,
        user_tag_stats,
        top_user_tags,
        genome_stats,
        top_genome_tags,
    ):
        enriched_movies = enriched_movies.join(df, "movie_id", "left")

    rating_count = col("total_ratings")
    is_highly_rated = col("avg_rating") >= 4
    tier_conditions = {
        "Highly Rated Popular": is_highly_rated & (rating_count >= 100),
        "Highly Rated": is_highly_rated,
        "Very Popular": rating_count >= 1000,
        "Popular": rating_count >= 100,
    }
    score = (
        0.5 * zeroifnull("avg_rating") / 5
        + 0.3 * capped_log_score(rating_count, 4)
        + 0.2 * zeroifnull("avg_genome_relevance")
    )
    return enriched_movies.fillna(0, _COUNT_COLUMNS).withColumns(
        {
            "movie_performance_tier": first_match(tier_conditions, "Niche"),
            "overall_movie_score": F.round(score, 3),
        }
    )


def performance(movies: DataFrame) -> DataFrame:
    """Classify the rated movies in ``movie_360`` by popularity, controversy and average rating."""
    rating_count = col("total_ratings")
    has_decade_partition = col("release_year").between(
        PARTITIONED_YEARS[0], PARTITIONED_YEARS[-1]
    )
    decade = col("release_decade").cast("string")
    return (
        movies.filter(rating_count > 0)
        .withColumnRenamed("pct_positive", "pct_positive_ratings")
        .withColumns(
            {
                "pct_negative_ratings": percentage(
                    col("negative_ratings"), rating_count, 1
                ),
                "rating_span_days": datediff("last_rating_date", "first_rating_date"),
                "popularity_tier": label_by_lower_bound(
                    rating_count, POPULARITY_TIERS, "Limited (<50)"
                ),
                "controversy_level": label_by_lower_bound(
                    col("rating_stddev"), _CONTROVERSY_TIERS, "Consensus"
                ),
                "rating_tier": label_by_lower_bound(
                    col("avg_rating"), _RATING_TIERS, "Below 2.5 Star"
                ),
                "release_period": when(has_decade_partition, decade).otherwise("other"),
            }
        )
    )
