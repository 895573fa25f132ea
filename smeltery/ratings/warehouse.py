"""Model definitions for the ratings warehouse, with their dependencies and storage layouts."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.warehouse import (
    GOLD,
    KPI,
    SILVER,
    SOURCE_LOADED_AT,
    STAGING,
    STEP,
    VIEW,
    Model,
    Warehouse,
)
from smeltery.ratings import (
    activity,
    bronze,
    calendar,
    catalogue,
    dimensions,
    events,
    facts,
    genres,
    movies,
    summary,
    tags,
    users,
)
from smeltery.sources.deltas import DeltaLog
from smeltery.sources.files import join_path
from smeltery.sources.raw import Reader
from smeltery.sources.scratch import allocate_scratch_path
from smeltery.sources.tables import TableLayout

_silver_model = partial(Model, layer=SILVER, stamps=["loaded_at", "run_id"])
_gold = partial(Model, layer=GOLD, stamps=["created_at"])
_fact_model = partial(Model, layer=GOLD, stamps=[SOURCE_LOADED_AT, "created_at"])
_versioned_model = partial(
    Model,
    layer=GOLD,
    stamps=["effective_date", "expiration_date", "is_current", "created_at"],
)
_kpi_model = partial(Model, layer=KPI, stamps=["created_at"])
_staging_model = partial(Model, layer=STAGING, costly=True)
_step_model = partial(Model, layer=STEP)
_view = partial(Model, layer=VIEW)

MODELS = (
    _silver_model(
        "silver_genome_scores", catalogue.clean_genome_scores, ["genome_scores"]
    ),
    _silver_model("silver_genome_tags", catalogue.clean_genome_tags, ["genome_tags"]),
    _silver_model("silver_links", catalogue.clean_links, ["links"]),
    _silver_model("silver_movies", catalogue.clean_movies, ["movies", "as_of"]),
    _silver_model("silver_ratings", events.clean_ratings, ["ratings", "as_of"]),
    _silver_model("silver_tags", events.clean_tags, ["tags"]),
    _gold("dim_date", calendar.dimension, ["spark", "as_of"]),
    _gold("dim_genres", dimensions.genres, ["silver_movies"]),
    _gold("dim_tags", dimensions.tags, ["silver_tags", "silver_genome_tags"]),
    _versioned_model(
        "dim_movies",
        dimensions.movies,
        ["silver_movies", "silver_links", "as_of"],
        costly=True,
    ),
    _versioned_model("dim_users", dimensions.users, ["rating_history", "as_of"]),
    _fact_model(
        "fact_genome_scores",
        facts.genome_scores,
        ["silver_genome_scores", "silver_genome_tags"],
        layout=TableLayout(cluster_by=("movie_id", "tag_id")),
    ),
    _fact_model(
        "fact_ratings",
        facts.ratings,
        ["silver_ratings"],
        layout=TableLayout("month_start", ("user_id", "movie_id", "timestamp_unix")),
    ),
    _fact_model(
        "fact_user_tags",
        facts.user_tags,
        ["silver_tags"],
        layout=TableLayout("tagged_date", ("user_id", "movie_id", "tag", "tagged_at")),
    ),
    _step_model("rating_events", facts.rating_events, ["fact_ratings"], costly=True),
    _staging_model("rating_history", facts.rating_history, ["rating_events"]),
    # Movies
    _staging_model("movie_totals", movies.totals, ["rating_events", "as_of"]),
    _step_model("rated_movies", movies.rated, ["dim_movies", "movie_totals"]),
    _view(
        "movie_360",
        movies.movie_360,
        [
            "dim_movies",
            "movie_totals",
            "rating_history",
            "silver_tags",
            "fact_genome_scores",
        ],
    ),
    _kpi_model(
        "kpi_movie_performance",
        movies.performance,
        ["movie_360"],
        layout=TableLayout("release_period"),
    ),
    # Users
    _staging_model("user_habits", users.habits, ["rating_events", "as_of"]),
    _step_model("user_engagement", users.engagement, ["user_habits"]),
    _view(
        "user_360",
        users.user_360,
        ["user_habits", "dim_users", "rating_events", "dim_movies", "silver_tags"],
    ),
    _kpi_model(
        "kpi_user_engagement", users.with_classes, ["user_engagement", "dim_users"]
    ),
    # Genres
    _staging_model(
        "genre_health", genres.health, ["dim_movies", "movie_totals", "as_of"]
    ),
    _staging_model(
        "genre_audiences",
        genres.audiences,
        ["dim_movies", "genre_pairs", "rating_events"],
    ),
    _step_model("genre_reach", genres.with_reach, ["genre_health", "genre_audiences"]),
    _staging_model("genre_ranking", genres.ranking, ["genre_reach"]),
    _view(
        "genre_analysis",
        genres.analysis,
        ["genre_ranking", "dim_genres", "dim_movies", "movie_totals"],
    ),
    _view(
        "median_ratings",
        genres.median_ratings,
        ["dim_movies", "movie_totals"],
        rereads=True,
    ),
    _kpi_model("kpi_genre_performance", genres.performance, ["genre_analysis"]),
    _step_model("genre_pairs", genres.movie_pairs, ["silver_movies"], costly=True),
    _staging_model(
        "pair_totals", genres.pair_totals, ["genre_pairs", "movie_totals", "as_of"]
    ),
    _kpi_model(
        "kpi_genre_combinations",
        genres.combinations,
        ["pair_totals", "genre_pairs", "movie_totals", "genre_audiences"],
    ),
    # Tags
    _step_model(
        "tag_usage",
        tags.usage,
        ["silver_tags", "fact_genome_scores", "silver_genome_tags", "as_of"],
    ),
    _staging_model("tag_ranking", tags.ranking, ["tag_usage"]),
    _staging_model(
        "tag_rating_link", tags.rating_link, ["silver_tags", "movie_totals"]
    ),
    _view(
        "tag_intelligence",
        tags.intelligence,
        ["tag_ranking", "tag_rating_link", "dim_tags"],
    ),
    _kpi_model("kpi_tag_analytics", tags.analytics, ["tag_intelligence", "as_of"]),
    # Activity over time
    _staging_model("daily_activity", activity.daily, ["rating_events"]),
    _step_model("daily_trends", activity.trends, ["daily_activity"]),
    _kpi_model("kpi_period_growth", activity.period_growth, ["daily_activity"]),
    _kpi_model(
        "kpi_time_series",
        activity.with_periods,
        ["daily_trends", "kpi_period_growth"],
        layout=TableLayout("month_start", tiny=True),
    ),
    # Platform-wide summaries
    _step_model(
        "platform_summary",
        summary.platform,
        [
            "rating_events",
            "dim_users",
            "movie_totals",
            "rated_movies",
            "genre_health",
            "as_of",
        ],
        rereads=True,
    ),
    _kpi_model(
        "kpi_executive_summary",
        summary.with_segments_and_trends,
        ["platform_summary", "dim_users", "kpi_time_series", "as_of"],
    ),
)


def open_warehouse(
    spark: SparkSession,
    source: str | Reader | None,
    as_of: date,
    target: str | None = None,
    run_time: datetime | None = None,
) -> Warehouse:
    """Open the warehouse on a folder of raw tables or a ``bronze.from_database`` reader.

    Raw ratings include any incremental batches already applied. ``source`` may be None when only
    reading an existing warehouse. Audit columns use ``run_time``, which defaults to the current time.
    """
    base_reader = source if callable(source) else bronze.from_folder(spark, source)
    target = target or allocate_scratch_path(spark, "ratings")
    batch_log = open_batch_log(spark, target)

    def read_source(name: str) -> DataFrame:
        if name == "ratings" and batch_log.exists():
            return base_reader(name).unionByName(batch_log.read())
        return base_reader(name)

    return Warehouse(spark, "ratings", MODELS, read_source, as_of, target, run_time)


def open_batch_log(spark: SparkSession, target: str) -> DeltaLog:
    """Open the warehouse's log of incremental batches, which keeps the highest rating per key."""
    path = join_path(target, "bronze", "ratings_deliveries")
    schema = bronze.SOURCES["ratings"].schema
    return DeltaLog(
        spark, path, schema, events.highest, ("timestamp_unix", "user_id", "movie_id")
    )
