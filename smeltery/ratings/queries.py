"""Standalone queries that compute the rating warehouse's tables and reports from raw tables.

Each query returns the main columns of its model; a fully built warehouse has additional ones.
Table queries write to scratch storage, with the same layout and audit columns as a full build,
and read the result back.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from smeltery.operators.profile import preview, profile_columns
from smeltery.plans.outcomes import raise_on_failure
from smeltery.plans.warehouse import DEFAULT_AS_OF
from smeltery.ratings import bronze, events
from smeltery.ratings.warehouse import open_warehouse
from smeltery.sources.raw import read_raw


def warehouse_build(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build every table, register the views and return counts for the stored tables."""
    warehouse = open_warehouse(spark, folder, as_of, target)
    raise_on_failure(warehouse.build())
    return warehouse.inventory("movie_id", "distinct_movies")


def bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column's type, row count, null count and approximate distinct count."""
    return profile_columns(_read_raw_tables(spark, folder)).drop("text_chars")


def bronze_previews(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return a ten-row preview of each raw table to accompany its profile."""
    return {name: preview(df) for name, df in _read_raw_tables(spark, folder).items()}


def quality_status(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return every raw rating with its duplicate rank and data quality status."""
    audited = events.audit_ratings(bronze.from_folder(spark, folder)("ratings"), as_of)
    return audited.withColumn("duplicate_rank", col("duplicate_rank").cast("int"))


def silver_genome_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return one valid relevance score and its band per movie and genome tag."""
    return open_warehouse(spark, folder, DEFAULT_AS_OF).store("silver_genome_scores")


def silver_genome_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genome tags with data quality flags."""
    return open_warehouse(spark, folder, DEFAULT_AS_OF).store("silver_genome_tags")


def silver_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's external catalogue IDs."""
    return open_warehouse(spark, folder, DEFAULT_AS_OF).store("silver_links")


def silver_movies(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per movie, with its release year and genres parsed."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).store("silver_movies"),
        """movie_id title title_clean year_pattern_type release_year has_invalid_year content_type
        genres_array""",
    )


def silver_ratings(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return valid, deduplicated ratings with their calendar fields."""
    return open_warehouse(spark, folder, as_of).store("silver_ratings")


def silver_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated tag events with each tag's type, length and word count."""
    return _select_columns(
        open_warehouse(spark, folder, DEFAULT_AS_OF).store("silver_tags"),
        """user_id movie_id tag tag_original tag_length tag_word_count tag_type tagged_at
        tagged_date is_tag_too_long has_special_chars""",
    )


def fact_genome_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return relevance scores with tag names, keys and bands."""
    return _select_columns(
        open_warehouse(spark, folder, DEFAULT_AS_OF).store("fact_genome_scores"),
        """genome_score_key movie_id tag_id tag_key tag relevance_score relevance_detail_category
        relevance_band is_highly_relevant is_medium_relevant is_lowly_relevant""",
    )


def fact_ratings(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return ratings with star category and sentiment, partitioned by month."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).store("fact_ratings"),
        """rating_key user_id movie_id timestamp_unix date_key rating_date rating_value
        rating_star_category rating_sentiment""",
    )


def fact_user_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return tag events with their keys, stored by day."""
    return _select_columns(
        open_warehouse(spark, folder, DEFAULT_AS_OF).store("fact_user_tags"),
        """tag_event_key user_id movie_id tag_key date_key tag tag_original tag_type tagged_at
        tagged_date tag_complexity""",
    )


def dim_date(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the date dimension joined with daily rating counts."""
    warehouse = open_warehouse(spark, folder, as_of)
    daily_counts = (
        warehouse.compute("silver_ratings")
        .groupBy(col("rating_date").alias("date_day"))
        .agg(count("*").alias("rating_count"))
    )
    return _select_columns(
        warehouse.store("dim_date")
        .join(daily_counts, "date_day", "left")
        .fillna({"rating_count": 0}),
        """date_key date_day year_month year_quarter day_name day_of_week_num week_of_year
        week_start_date month_end_date quarter_end_date days_from_today weeks_from_today
        months_from_today is_weekend season period_label rating_count""",
    )


def dim_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return genres with their super category and mood."""
    return _select_columns(
        open_warehouse(spark, folder, DEFAULT_AS_OF).store("dim_genres"),
        "genre_key genre_name genre_super_category genre_mood",
    )


def dim_movies(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return movies with decade, era, age, primary genre, external IDs and data completeness."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).store("dim_movies"),
        """movie_id title_clean release_year release_decade movie_age_years movie_era genres_array
        genre_count primary_genre has_invalid_genre imdb_id tmdb_id data_completeness""",
    )


def dim_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return user and genome tags with source, category and sentiment."""
    return (
        open_warehouse(spark, folder, DEFAULT_AS_OF)
        .store("dim_tags")
        .drop("tag_length")
    )


def dim_users(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return users with tenure, rating volume tier, activity status and cohort."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).store("dim_users"),
        """user_id first_rating_date last_rating_date user_tenure_days days_since_last_activity
        lifetime_rating_count lifetime_movies_count avg_ratings_per_day user_type activity_status
        user_cohort""",
    )


def genre_analysis(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return rating volume, quality, reach, trend and health score per primary genre."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).compute("genre_reach"),
        """genre_name total_movies movies_last_5yr total_ratings unique_users avg_rating
        rating_stddev pct_positive ratings_last_5yr avg_rating_last_5yr quality_trend
        genre_health_score""",
    )


def movie_360(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return rating statistics, user tags, genome tags and an overall score per movie."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).compute("movie_360"),
        """movie_id title_clean total_ratings positive_ratings negative_ratings unique_raters
        avg_rating rating_stddev total_user_tags unique_taggers top_user_tags total_genome_tags
        high_relevance_tags avg_genome_relevance top_genome_tags overall_movie_score""",
    )


def user_360(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return rating statistics, recent activity, top genres and tag usage per user."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).compute("user_360"),
        """user_id rating_count avg_rating rating_stddev positive_count neutral_count negative_count
        ratings_last_30d ratings_last_90d ratings_last_year top_genres total_tags_applied
        movies_tagged unique_tags_used favorite_tags""",
    )


def tag_intelligence(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return usage, recency, genome relevance, ranks and a quality score per tag."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).compute("tag_ranking"),
        """tag_name user_tag_uses unique_users unique_movies_tagged first_used last_used
        uses_last_year uses_last_90d genome_tag_uses genome_movie_count high_relevance_count
        genome_avg_relevance rank_by_usage rank_by_coverage tag_quality_score""",
    )


def tag_rating_link(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return rating statistics for the movies associated with each user tag."""
    return open_warehouse(spark, folder, as_of).compute("tag_rating_link")


def median_ratings(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the median rating per movie, primary genre and genre pair."""
    return open_warehouse(spark, folder, as_of).compute("median_ratings")


def kpi_executive_summary(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return a single row of totals, recent activity, content quality and top genres."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).store("kpi_executive_summary"),
        """total_users total_movies total_ratings overall_avg_rating platform_start_date
        platform_last_date latest_daily_ratings active_users_30d active_users_90d avg_rating_30d
        pct_users_active_30d high_quality_movies blockbuster_movies very_popular_movies
        top_10_genres_by_volume top_10_genres_by_quality""",
    )


def kpi_genre_combinations(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return rating statistics, reach, market share and synergy per genre pair."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).store("kpi_genre_combinations"),
        """primary_genre secondary_genre total_movies total_ratings unique_users avg_rating
        rating_stddev pct_positive market_share_pct genre_synergy_score""",
    )


def kpi_genre_performance(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return ranks, market share, health category and strategic quadrant per genre."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).store("kpi_genre_performance"),
        """genre_name total_ratings avg_rating genre_health_score market_share_pct rank_quality
        rank_popularity rank_content_volume rank_audience_reach health_category
        strategic_position""",
    )


def kpi_movie_performance(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return popularity and controversy per rated movie, partitioned by release decade."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).store("kpi_movie_performance"),
        """movie_id release_year primary_genre total_ratings avg_rating rating_stddev
        pct_positive_ratings pct_negative_ratings rating_span_days popularity_tier
        controversy_level""",
    )


def kpi_tag_analytics(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the performance segment and lifecycle stage of every tag."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).store("kpi_tag_analytics"),
        """tag_name user_tag_uses avg_uses_per_user pct_uses_last_year days_since_last_use
        tag_performance_segment tag_lifecycle_stage""",
    )


def kpi_time_series(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return daily activity with moving averages, changes and a trend, partitioned by month."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).store("kpi_time_series"),
        """rating_date is_weekend daily_ratings daily_active_users daily_unique_movies
        daily_avg_rating ma_7day_ratings ma_30day_ratings ma_7day_avg_rating dod_rating_change
        wow_rating_change dod_rating_change_pct wow_rating_change_pct trend_direction""",
    )


def kpi_period_growth(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return monthly and quarterly activity with period-over-period growth."""
    return open_warehouse(spark, folder, as_of).store("kpi_period_growth")


def kpi_user_engagement(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the engagement score, rating profile and taste diversity of each user."""
    return _select_columns(
        open_warehouse(spark, folder, as_of).store("kpi_user_engagement"),
        """user_id total_ratings tenure_days avg_rating_given rating_stddev rating_behavior_profile
        taste_diversity user_engagement_score""",
    )


def _select_columns(df: DataFrame, columns: str) -> DataFrame:
    return df.select(*columns.split())


def _read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    table_names = dict.fromkeys(source.table for source in bronze.SOURCES.values())
    return {name: read_raw(spark, folder, name) for name in table_names}
