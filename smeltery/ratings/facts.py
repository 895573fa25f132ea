"""Fact tables for the rating warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, trunc

from smeltery.functions.dates import date_key
from smeltery.functions.keys import fingerprint
from smeltery.functions.labels import label_by_lower_bound, label_by_upper_bound
from smeltery.operators.joins import lookup_join
from smeltery.ratings.events import RATING_KEY

POSITIVE_FROM, NEUTRAL_FROM = 4, 3

# Lower bounds for whole-star categories and relevance tiers.
_STAR_THRESHOLDS = {5: 4.5, 4: 3.5, 3: 2.5, 2: 1.5}
_RELEVANCE_TIERS = {
    "Extremely Relevant": 0.9,
    "Highly Relevant": 0.8,
    "Very Relevant": 0.7,
    "Moderately Relevant": 0.5,
    "Somewhat Relevant": 0.3,
    "Slightly Relevant": 0.2,
}


def ratings(cleaned: DataFrame) -> DataFrame:
    """Build the rating fact: one row per rating, with star category, sentiment and partition month."""
    rating_value = col("rating_value")
    sentiment_thresholds = {"Positive": POSITIVE_FROM, "Neutral": NEUTRAL_FROM}
    return cleaned.withColumnRenamed("rating", "rating_value").select(
        fingerprint(*RATING_KEY).alias("rating_key"),
        "*",
        date_key("rating_date").alias("date_key"),
        label_by_lower_bound(rating_value, _STAR_THRESHOLDS, 1).alias(
            "rating_star_category"
        ),
        label_by_lower_bound(rating_value, sentiment_thresholds, "Negative").alias(
            "rating_sentiment"
        ),
        trunc("rating_date", "month").alias("month_start"),
    )


def rating_events(fact: DataFrame) -> DataFrame:
    """Select the rating fact columns used by reports."""
    return fact.select(
        "user_id",
        "movie_id",
        "rating_value",
        "rating_sentiment",
        "rating_date",
        "rating_year",
    )


def rating_history(events: DataFrame) -> DataFrame:
    """Aggregate rating counts and first and last rating dates per user and per movie.

    ``partners`` counts distinct movies for a user and distinct users for a movie. Both grains derive
    from one (user, movie) aggregation, so they share its scan and shuffle within a query plan.
    """
    user_movie_df = events.groupBy("user_id", "movie_id").agg(
        F.min("rating_date").alias("first"),
        F.max("rating_date").alias("last"),
        count("*").alias("ratings"),
    )

    def aggregate_by(key_column: str) -> DataFrame:
        totals_df = user_movie_df.groupBy(col(key_column).alias("id")).agg(
            F.min("first").alias("first_rating_date"),
            F.max("last").alias("last_rating_date"),
            F.sum("ratings").alias("ratings"),
            count("*").alias("partners"),
        )
        return totals_df.withColumn("key", lit(key_column))

    return aggregate_by("user_id").unionByName(aggregate_by("movie_id"))


def filter_history_by_grain(history: DataFrame, key_column: str) -> DataFrame:
    """Filter ``rating_history`` to a single grain: one row per ``user_id`` or per ``movie_id``."""
    return (
        history.filter(col("key") == key_column)
        .drop("key")
        .withColumnRenamed("id", key_column)
    )


def user_tags(cleaned: DataFrame) -> DataFrame:
    """Build the user tag fact: one row per tag event."""
    complexity = label_by_upper_bound(
        col("tag_word_count"), {"Single Word": 1, "Two Words": 2}, "Multi Word"
    )
    return cleaned.drop(
        "is_tag_too_long", "has_special_chars", "tagged_day_of_week"
    ).select(
        fingerprint("user_id", "movie_id", "tag", "tagged_at").alias("tag_event_key"),
        "*",
        fingerprint("tag").alias("tag_key"),
        date_key("tagged_date").alias("date_key"),
        complexity.alias("tag_complexity"),
    )


def genome_scores(scores: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Build the genome score fact: one row per movie and tag, with tag name and relevance tier."""
    score = col("relevance_score")
    enriched_df = lookup_join(
        scores, genome_tags.select("tag_id", "tag", "tag_original"), "tag_id"
    )
    return enriched_df.withColumnRenamed("relevance", "relevance_score").select(
        fingerprint("movie_id", "tag_id").alias("genome_score_key"),
        "*",
        fingerprint("tag").alias("tag_key"),
        label_by_lower_bound(score, _RELEVANCE_TIERS, "Marginally Relevant").alias(
            "relevance_detail_category"
        ),
        _floor_to_tenth(score).alias("relevance_band"),
        (score >= _RELEVANCE_TIERS["Highly Relevant"])
        .cast("int")
        .alias("is_highly_relevant"),
        (score >= _RELEVANCE_TIERS["Moderately Relevant"])
        .cast("int")
        .alias("is_medium_relevant"),
        (score < _RELEVANCE_TIERS["Slightly Relevant"])
        .cast("int")
        .alias("is_lowly_relevant"),
    )


def _floor_to_tenth(score: Column) -> Column:
    # A double just below a multiple of 0.1 can round up to the next integer when multiplied by 10.
    tenths = floor(score * 10)
    return (tenths - (tenths / 10 > score).cast("int")) / 10
