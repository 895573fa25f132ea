"""Tag-level reports."""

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
    expr,
    isnotnull,
    lit,
    stddev,
    zeroifnull,
)

from smeltery.functions.dates import within_days
from smeltery.functions.labels import label_by_lower_bound, first_match
from smeltery.functions.numbers import (
    capped_linear_score,
    capped_log_score,
    mean_of_shares,
    percentage,
    rounded_ratio,
)
from smeltery.operators.dedupe import collect_top_per_key
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import with_ranks
from smeltery.ratings.events import tag_type
from smeltery.ratings.measures import mean_rating

MAX_LISTED_TAGS = 10
MIN_ESTABLISHED_TAG_USES = 50
RELEVANCE_THRESHOLD = 0.7

# Lower bounds of the tag tiers, by use count and by mean relevance.
_POPULARITY_TIERS = {"Very Popular": 1000, "Popular": 100, "Moderately Used": 20}
_RELEVANCE_TIERS = {
    "Highly Relevant": 0.8,
    "Moderately Relevant": 0.5,
    "Somewhat Relevant": 0.2,
    "Low Relevance": 0.0,
}
_RANK_MEASURES = {
    "rank_by_usage": "user_tag_uses",
    "rank_by_coverage": "unique_movies_tagged",
    "rank_by_relevance": "genome_avg_relevance",
}


def collect_first_tags(user_tags: DataFrame, key: str, output_col: str) -> DataFrame:
    """Collect the first distinct tags for each movie or user, in lexicographic order."""
    distinct_tags = user_tags.select(key, "tag").distinct()
    return collect_top_per_key(
        distinct_tags, key, [asc("tag")], MAX_LISTED_TAGS, col("tag"), output_col
    )


def usage(
    user_tags: DataFrame, genome_scores: DataFrame, genome_tags: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate usage and genome relevance per tag, and derive a quality score from both."""
    tagged_date = col("tagged_date")
    usage_stats = user_tags.groupBy("tag").agg(
        count("*").alias("user_tag_uses"),
        count_distinct("user_id").alias("unique_users"),
        count_distinct("movie_id").alias("unique_movies_tagged"),
        F.min(tagged_date).alias("first_used"),
        F.max(tagged_date).alias("last_used"),
        count_if(within_days(tagged_date, as_of, 365)).alias("uses_last_year"),
        count_if(within_days(tagged_date, as_of, 90)).alias("uses_last_90d"),
    )
    relevance_stats = _aggregate_tag_relevance(genome_scores, genome_tags)
    tag_stats = usage_stats.join(relevance_stats, "tag", "full").withColumnRenamed(
        "tag", "tag_name"
    )
    quality_score = (
        0.3 * capped_log_score(col("user_tag_uses"), 3)
        + 0.4 * zeroifnull("genome_avg_relevance")
        + 0.3 * capped_linear_score(col("unique_movies_tagged"), 100)
    )
    count_cols = [name for name, dtype in tag_stats.dtypes if dtype == "bigint"]
    return tag_stats.fillna(0, count_cols).withColumns(
        {
            "total_movie_coverage": expr("unique_movies_tagged + genome_movie_count"),
            "tag_quality_score": F.round(quality_score, 3),
        }
    )


def ranking(tag_usage: DataFrame) -> DataFrame:
    """Add ranks by use count, movies tagged and relevance to the output of ``usage``."""
    return with_ranks(tag_usage, _RANK_MEASURES, "tag_name")


def rating_link(user_tags: DataFrame, movie_totals: DataFrame) -> DataFrame:
    """Compute the mean rating of each user tag's movies, counting a movie once per tag event.

    Joining tag events to ratings would grow quadratically for popular movies. Instead, each
    movie's rating sums are weighted by its event count, which gives the same mean.
    """
    event_counts = user_tags.groupBy(col("tag").alias("tag_name"), "movie_id").count()
    weight = col("count").cast("decimal(18,0)")
    weighted_mean = mean_rating(
        F.sum(weight * col("tenths_sum")), F.sum(weight * col("total_ratings"))
    )
    tag_ratings = (
        lookup_join(event_counts, movie_totals, "movie_id")
        .groupBy("tag_name")
        .agg(
            weighted_mean.alias("avg_rating_tagged_movies"),
            zeroifnull(F.sum("total_ratings")).alias("ratings_for_tagged_movies"),
        )
    )
    return with_ranks(
        tag_ratings, {"rank_by_quality": "avg_rating_tagged_movies"}, "tag_name"
    )


def intelligence(tag_ranking: DataFrame, link: DataFrame, tags: DataFrame) -> DataFrame:
    """Combine dimension attributes, usage, relevance, ratings and ranks for each tag in use."""
    activity_rules = {
        "Recently Active": col("uses_last_90d") > 0,
        "Active": col("uses_last_year") > 0,
        "Historical": isnotnull("last_used"),
    }
    relevance = col("genome_avg_relevance")
    return (
        tag_ranking.join(tags, "tag_name", "left")
        .join(link, "tag_name", "left")
        .withColumns(
            {
                "ratings_for_tagged_movies": zeroifnull("ratings_for_tagged_movies"),
                "tag_type": tag_type(col("tag_name")),
                "popularity_tier": label_by_lower_bound(
                    col("user_tag_uses"), _POPULARITY_TIERS, "Niche"
                ),
                "relevance_category": label_by_lower_bound(
                    relevance, _RELEVANCE_TIERS, "Not in Genome"
                ),
                "activity_status": first_match(activity_rules, "Genome Only"),
            }
        )
    )


def analytics(tags: DataFrame, as_of: date) -> DataFrame:
    """Add usage ratios, segment and lifecycle stage to the output of ``intelligence``."""
    uses = col("user_tag_uses")
    is_recent = col("uses_last_90d") > 0
    is_popular = uses >= _POPULARITY_TIERS["Popular"]
    # Null for tags without genome scores, so they fall through to the "No Genome Data" segments.
    is_relevant = col("genome_avg_relevance") >= RELEVANCE_THRESHOLD
    segment_rules = {
        "Popular & Relevant": is_popular & is_relevant,
        "Popular but Less Relevant": is_popular & ~is_relevant,
        "Niche but Relevant": is_relevant,
        "Niche & Less Relevant": ~is_relevant,
        "Popular (No Genome Data)": is_popular,
    }
    lifecycle_rules = {
        "Emerging": is_recent & (uses < MIN_ESTABLISHED_TAG_USES),
        "Growing": is_recent,
        "Mature": col("uses_last_year") > 0,
        "Declining": isnotnull("last_used"),
    }
    return tags.withColumns(
        {
            "avg_uses_per_user": rounded_ratio(uses, col("unique_users"), 1),
            "avg_tags_per_movie": rounded_ratio(uses, col("unique_movies_tagged"), 1),
            "pct_uses_last_year": percentage(col("uses_last_year"), uses, 1),
            "pct_uses_last_90d": percentage(col("uses_last_90d"), uses, 1),
            "days_since_last_use": datediff(lit(as_of), "last_used"),
            "tag_performance_segment": first_match(
                segment_rules, "Niche (No Genome Data)"
            ),
            "tag_lifecycle_stage": first_match(lifecycle_rules, "Genome Only"),
        }
    )


def _aggregate_tag_relevance(
    genome_scores: DataFrame, genome_tags: DataFrame
) -> DataFrame:
    # A movie has one score per tag ID, so only names shared by multiple IDs need a distinct count.
    shared_name_flags = genome_tags.groupBy("tag").agg((count("*") > 1).alias("shared"))
    movie_count = count_if(~col("shared")) + count_distinct(
        expr("if(shared, movie_id, NULL)")
    )
    return (
        lookup_join(genome_scores, shared_name_flags, "tag", "inner")
        .groupBy("tag")
        .agg(
            count("*").alias("genome_tag_uses"),
            movie_count.alias("genome_movie_count"),
            F.sum("is_highly_relevant").alias("high_relevance_count"),
            mean_of_shares("relevance_score", 3).alias("genome_avg_relevance"),
            F.round(stddev("relevance_score"), 3).alias("genome_relevance_stddev"),
        )
    )
