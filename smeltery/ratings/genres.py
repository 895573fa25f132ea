"""Reports per primary genre and per genre pair.

All metrics except distinct user counts are rolled up from per-movie totals. Users are counted in
two stages, first grouped by genre and user, to avoid skew when one genre has most of the ratings.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_size,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    shiftright,
    sort_array,
    when,
)

from smeltery.functions.labels import label_by_lower_bound, first_match
from smeltery.functions.numbers import (
    capped_linear_score,
    capped_log_score,
    percentage,
    rounded_ratio,
)
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import with_ranks
from smeltery.ratings import measures
from smeltery.ratings.dimensions import genre_group

MIN_PAIR_RATINGS = 50
HIGH_QUALITY, HIGH_VOLUME = 3.7, 500_000

_PAIR_COLUMNS = ["primary_genre", "secondary_genre"]
_RANK_MEASURES = {
    "rank_quality": "avg_rating",
    "rank_popularity": "total_ratings",
    "rank_content_volume": "total_movies",
    "rank_audience_reach": "unique_users",
}

# Genre tiers by minimum average rating, rating count and health score.
_QUALITY_TIERS = {"High Quality": 3.8, "Good Quality": 3.5, "Average Quality": 3.0}
_POPULARITY_TIERS = {
    "Mega Popular": 1_000_000,
    "Very Popular": 500_000,
    "Popular": 100_000,
}
_HEALTH_TIERS = {"Thriving": 0.8, "Healthy": 0.6, "Moderate": 0.4, "Struggling": 0.2}

# Genre pair tiers by minimum average rating, positive rating percentage and share of recent movies.
_SYNERGY_TIERS = {"Strong Synergy": 3.8, "Good Synergy": 3.5, "Moderate Synergy": 3.2}
_RECEPTION_TIERS = {"Highly Favorable": 70, "Favorable": 60, "Mixed": 50}
_TREND_TIERS = {"Trending Up": 0.5, "Stable": 0.3}

# Tiers that require both a minimum average rating and a minimum rating count.
_QUADRANTS = {
    "Stars (High Quality, High Volume)": (HIGH_QUALITY, HIGH_VOLUME),
    "Question Marks (High Quality, Low Volume)": (HIGH_QUALITY, 0),
    "Cash Cows (Lower Quality, High Volume)": (0, HIGH_VOLUME),
    "Dogs (Lower Quality, Low Volume)": (0, 0),
}
_PAIR_TIERS = {
    "Premium Combo (High Quality, High Volume)": (4.0, 10_000),
    "High Quality Combo": (4.0, 1_000),
    "Popular & Good Combo": (3.7, 10_000),
    "Good Quality Combo": (3.7, 0),
    "Very Popular Combo": (0, 10_000),
    "Popular Combo": (0, 1_000),
    "Niche Combo": (0, 0),
}
_MARKET_POSITIONS = {
    "Market Leader": (3.8, 5_000),
    "Quality Niche": (3.8, 0),
    "Mass Market": (0, 5_000),
    "Emerging": (0, 0),
}


def health(movies: DataFrame, movie_totals: DataFrame, as_of: date) -> DataFrame:
    """Compute rating volume, quality, trend and a health score for each rated primary genre."""
    genre_totals = (
        _select_primary_genre(movies)
        .join(movie_totals, "movie_id")
        .groupBy("genre_name")
        .agg(
            *_movie_counts(as_of),
            *measures.roll_up_sums(),
            F.sum("recent_ratings").alias("ratings_last_5yr"),
            measures.mean_rating(
                F.sum("recent_tenths_sum"), F.sum("recent_ratings")
            ).alias("avg_rating_last_5yr"),
        )
    )
    rating_count = col("total_ratings")
    avg_rating = col("avg_rating")
    rating_delta = F.round(col("avg_rating_last_5yr") - avg_rating, 2)
    score = (
        0.4 * avg_rating / 5
        + 0.3 * capped_log_score(rating_count, 6)
        + 0.3 * col("ratings_last_5yr") / rating_count
    )
    trend_conditions = {
        "Improving": rating_delta > 0.1,
        "Declining": rating_delta < -0.1,
    }
    return measures.with_statistics(genre_totals).withColumns(
        {
            "avg_ratings_per_movie": rounded_ratio(
                rating_count, col("total_movies"), 1
            ),
            "quality_category": label_by_lower_bound(
                avg_rating, _QUALITY_TIERS, "Below Average"
            ),
            "popularity_category": label_by_lower_bound(
                rating_count, _POPULARITY_TIERS, "Niche"
            ),
            "quality_trend": first_match(trend_conditions, "Stable"),
            "genre_health_score": F.round(score, 3),
        }
    )


def audiences(movies: DataFrame, pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count distinct users per primary genre and per genre pair, with ``scope`` marking the grain.

    Both counts first join ratings on ``movie_id``, so a single plan reuses that scan and shuffle.
    """
    genre_user_counts = _count_unique_users(
        ratings, _select_primary_genre(movies), "movie_id", ["genre_name"]
    )
    return genre_user_counts.withColumn("scope", lit("genre")).unionByName(
        _count_users_per_genre_pair(ratings, pairs).withColumn("scope", lit("pair")),
        allowMissingColumns=True,
    )


def with_reach(genre_health: DataFrame, genre_audiences: DataFrame) -> DataFrame:
    """Add each genre's distinct user count."""
    user_counts = genre_audiences.filter("scope = 'genre'").select(
        "genre_name", "unique_users"
    )
    return genre_health.join(user_counts, "genre_name")


def ranking(genre_reach: DataFrame) -> DataFrame:
    """Add each genre's rank by average rating, rating count, movie count and user count."""
    ranked = with_ranks(genre_reach, _RANK_MEASURES, "genre_name")
    return ranked.withColumns({name: col(name).cast("int") for name in _RANK_MEASURES})


def analysis(
    genre_ranking: DataFrame,
    genres: DataFrame,
    movies: DataFrame,
    movie_totals: DataFrame,
) -> DataFrame:
    """Add each genre's median rating and its attributes from the genre dimension."""
    medians = _genre_medians(movies, movie_totals).drop("total_ratings")
    return genre_ranking.join(medians, "genre_name").join(genres, "genre_name", "left")


def performance(genres: DataFrame) -> DataFrame:
    """Add market share, health category and strategic quadrant to the output of ``analysis``."""
    rating_count = col("total_ratings")
    return genres.withColumns(
        {
            "market_share_pct": percentage(
                rating_count, genres.select(F.sum(rating_count)).scalar(), 2
            ),
            "pct_ratings_recent_5yr": percentage(
                col("ratings_last_5yr"), rating_count, 1
            ),
            "pct_movies_recent_5yr": percentage(
                col("movies_last_5yr"), col("total_movies"), 1
            ),
            "health_category": label_by_lower_bound(
                col("genre_health_score"), _HEALTH_TIERS, "Declining"
            ),
            "strategic_position": _classify_by_mean_and_volume(_QUADRANTS),
        }
    )


def movie_pairs(movies: DataFrame) -> DataFrame:
    """Return one row per movie and genre pair, with the two genre names in ascending order.

    Duplicate genres in a movie's array do not produce duplicate rows. Instead, ``weight`` counts
    the pairs of array positions that each row represents.
    """
    distinct_genres = array_distinct("genres_array")
    primary_count, secondary_count = (
        col("genre_count").cast("bigint")
        - array_size(array_remove("genres_array", col(name)))
        for name in _PAIR_COLUMNS
    )
    is_self_pair = expr("primary_genre = secondary_genre")
    weight = when(
        is_self_pair, shiftright(primary_count * (primary_count - 1), 1)
    ).otherwise(primary_count * secondary_count)
    return (
        movies.withColumn("primary_genre", explode(distinct_genres))
        .withColumn("secondary_genre", explode(distinct_genres))
        .filter("primary_genre <= secondary_genre")
        .withColumn("genre_list", array_join(sort_array("genres_array"), "|"))
        .select(
            "movie_id",
            "release_year",
            "genre_list",
            *_PAIR_COLUMNS,
            weight.alias("weight"),
        )
        .filter("weight > 0")
    )


def pair_totals(
    pairs: DataFrame,
    movie_totals: DataFrame,
    as_of: date,
    min_ratings: int = MIN_PAIR_RATINGS,
) -> DataFrame:
    """Aggregate movie counts and rating sums for pairs with at least ``min_ratings`` ratings."""
    return (
        pairs.join(movie_totals, "movie_id")
        .groupBy(*_PAIR_COLUMNS)
        .agg(*_movie_counts(as_of), *measures.roll_up_sums(col("weight")))
        .filter(col("total_ratings") >= min_ratings)
    )


def combinations(
    sums: DataFrame,
    pairs: DataFrame,
    movie_totals: DataFrame,
    genre_audiences: DataFrame,
) -> DataFrame:
    """Compute rating statistics, reach, market share and synergy per pair in ``pair_totals``."""
    rating_count = col("total_ratings")
    avg_rating = col("avg_rating")
    movie_count = col("total_movies")
    rated_pairs = pairs.join(movie_totals, "movie_id")
    user_counts = genre_audiences.filter("scope = 'pair'").select(
        *_PAIR_COLUMNS, "unique_users"
    )
    score = (
        0.5 * avg_rating / 5
        + 0.3 * capped_log_score(rating_count, 5)
        + 0.2 * capped_linear_score(movie_count, 50)
    )
    primary_category, secondary_category = (
        genre_group(col(name), "genre_super_category") for name in _PAIR_COLUMNS
    )
    return (
        measures.with_statistics(sums)
        .join(user_counts, _PAIR_COLUMNS)
        .join(
            measures.compute_group_medians(
                rated_pairs, _PAIR_COLUMNS, col("weight")
            ).drop("total_ratings"),
            _PAIR_COLUMNS,
        )
        .withColumns(
            {
                "genre_combination": _pair_name(),
                "primary_super_category": primary_category,
                "secondary_super_category": secondary_category,
                "market_share_pct": percentage(
                    rating_count, sums.select(F.sum(rating_count)).scalar(), 2
                ),
                "avg_ratings_per_movie": rounded_ratio(rating_count, movie_count, 1),
                "pct_recent_movies": percentage(col("movies_last_5yr"), movie_count, 1),
                "genre_synergy_score": F.round(score, 3),
                "synergy_level": label_by_lower_bound(
                    avg_rating, _SYNERGY_TIERS, "Weak Synergy"
                ),
                "combination_tier": _classify_by_mean_and_volume(_PAIR_TIERS),
                "market_position": _classify_by_mean_and_volume(_MARKET_POSITIONS),
                "trend_status": label_by_lower_bound(
                    col("movies_last_5yr") / movie_count, _TREND_TIERS, "Declining"
                ),
                "audience_reception": label_by_lower_bound(
                    col("pct_positive"), _RECEPTION_TIERS, "Challenging"
                ),
            }
        )
    )


def median_ratings(
    movies: DataFrame, movie_totals: DataFrame, min_ratings: int = MIN_PAIR_RATINGS
) -> DataFrame:
    """Compute the median rating per movie, primary genre and genre pair meeting ``min_ratings``."""
    median = measures.median_rating(col("histogram"), col("total_ratings"))
    movie_medians = movie_totals.join(movies, "movie_id", "semi").withColumn(
        "rating_median", median
    )
    pair_medians = measures.compute_group_medians(
        movie_pairs(movies).join(movie_totals, "movie_id"), _PAIR_COLUMNS, col("weight")
    ).filter(col("total_ratings") >= min_ratings)

    def select_with_scope(df: DataFrame, scope: str, group_name: Column) -> DataFrame:
        return df.select(
            lit(scope).alias("scope"),
            group_name.alias("group_name"),
            "total_ratings",
            "rating_median",
        )

    return (
        select_with_scope(movie_medians, "movie", col("movie_id").cast("string"))
        .union(
            select_with_scope(
                _genre_medians(movies, movie_totals), "genre", col("genre_name")
            )
        )
        .union(select_with_scope(pair_medians, "pair", _pair_name()))
    )


def _select_primary_genre(movies: DataFrame) -> DataFrame:
    return movies.select(
        "movie_id", "release_year", col("primary_genre").alias("genre_name")
    )


def _genre_medians(movies: DataFrame, movie_totals: DataFrame) -> DataFrame:
    rated_movies = _select_primary_genre(movies).join(movie_totals, "movie_id")
    return measures.compute_group_medians(rated_movies, ["genre_name"])


def _count_users_per_genre_pair(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count users per pair, deduplicating by user and genre list first to limit join fan-out."""
    genre_lists = pairs.select("movie_id", "genre_list").distinct()
    user_genre_lists = (
        lookup_join(ratings, genre_lists, "movie_id", "inner")
        .select("user_id", "genre_list")
        .distinct()
    )
    return _count_unique_users(
        user_genre_lists,
        pairs.select("genre_list", *_PAIR_COLUMNS).distinct(),
        "genre_list",
        _PAIR_COLUMNS,
    )


def _count_unique_users(
    ratings: DataFrame, group_lookup: DataFrame, join_key: str, group_keys: list[str]
) -> DataFrame:
    return (
        lookup_join(ratings, group_lookup, join_key, "inner")
        .groupBy(*group_keys)
        .agg(count_distinct("user_id").alias("unique_users"))
    )


def _movie_counts(as_of: date) -> list[Column]:
    age = as_of.year - col("release_year")
    return [
        count("*").alias("total_movies"),
        *(count_if(age <= years).alias(f"movies_last_{years}yr") for years in (5, 10)),
    ]


def _pair_name() -> Column:
    return concat_ws(" + ", *_PAIR_COLUMNS)


def _classify_by_mean_and_volume(thresholds: dict[str, tuple[float, int]]) -> Column:
    return first_match(
        {
            label: (col("avg_rating") >= min_avg_rating)
            & (col("total_ratings") >= min_ratings)
            for label, (min_avg_rating, min_ratings) in thresholds.items()
        }
    )
