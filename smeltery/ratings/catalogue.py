"""Clean movie metadata: titles, external IDs, genome tags and their relevance scores."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc,
    col,
    concat,
    exists,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from smeltery.functions.labels import label_by_lower_bound, label_by_group
from smeltery.functions.text import (
    has_special_chars,
    null_to_empty,
    trim_white,
    zero_padded,
)
from smeltery.operators.dedupe import first_per_key, ascending_nulls_last

# Accepted genre names, and the placeholder values that mean a movie has no genres.
KNOWN_GENRES = tuple(
    "Action Adventure Animation Children Comedy Crime Documentary Drama Fantasy Film-Noir Horror "
    "Musical Mystery Romance Sci-Fi Thriller War Western IMAX".split()
)
NO_GENRES = ("", "(no genres listed)")

MIN_RELEASE_YEAR = 1800
MAX_RELEASE_YEARS_AHEAD = 5
SHORTEST_CURATED_TAG, LONGEST_TAG = 2, 100
DECADE_TAG_PATTERN = r"\A\d{4}s?\z"

# Title suffix: group 1 is the year, group 2 is any text between it and the final parenthesis.
_YEAR_SUFFIX_PATTERN = r"\((\d{4})(\)|[–—]\s?\d{0,4}|-\d{0,4}|)\)\z"
# The first character of group 2 identifies the suffix format, which determines the content type.
_YEAR_SUFFIX_FORMATS = {
    "double_paren": (")",),
    "endash_range": ("–", "—"),
    "hyphen_range": ("-",),
    "standard_year": ("",),
}
_CONTENT_TYPES = {
    "TV Series": ("endash_range", "hyphen_range"),
    "Unknown": ("no_year",),
}


def clean_movies(raw: DataFrame, as_of: date) -> DataFrame:
    """Keep the most complete row per movie, parse the year from its title and split its genres."""
    text_columns = ("title", "genres")
    deduplicated_df = first_per_key(
        raw.filter(isnotnull("movie_id")).withColumns(
            {name: trim_white(null_to_empty(name)) for name in text_columns}
        ),
        ["movie_id"],
        [
            *(length(name).desc() for name in text_columns),
            *ascending_nulls_last(*text_columns),
        ],
    )
    return _with_genres(
        _with_release_year(deduplicated_df, as_of.year + MAX_RELEASE_YEARS_AHEAD)
    )


def clean_links(raw: DataFrame) -> DataFrame:
    """Keep the most complete row per movie and normalize its IDs to the IMDb and TMDB formats."""
    id_columns = ("imdb_id", "tmdb_id")
    deduplicated_df = first_per_key(
        raw.filter(isnotnull("movie_id")),
        ["movie_id"],
        [*map(isnull, id_columns), *ascending_nulls_last(*id_columns)],
    )
    return deduplicated_df.select(
        "movie_id",
        col("imdb_id").cast("string").alias("imdb_id_raw"),
        concat(lit("tt"), zero_padded(col("imdb_id"), 7)).alias("imdb_id"),
        F.round("tmdb_id").try_cast("bigint").alias("tmdb_id"),
    ).withColumns(
        {"is_imdb_missing": isnull("imdb_id"), "is_tmdb_missing": isnull("tmdb_id")}
    )


def clean_genome_tags(raw: DataFrame) -> DataFrame:
    """Keep the longest name per genome tag ID, dropping names below the minimum length."""
    valid_df = raw.withColumn("tag", trim_white("tag")).filter(
        isnotnull("tag_id") & (length("tag") >= SHORTEST_CURATED_TAG)
    )
    deduplicated_df = first_per_key(
        valid_df, ["tag_id"], [length("tag").desc(), asc("tag")]
    )
    return deduplicated_df.withColumns(common_tag_columns(col("tag")))


def clean_genome_scores(raw: DataFrame) -> DataFrame:
    """Keep the maximum relevance per movie and tag, then drop scores outside [0, 1]."""
    relevance = col("relevance")
    category = label_by_lower_bound(
        relevance, {"high": 0.8, "medium": 0.5, "low": 0.2}, "very_low"
    )
    return (
        raw.filter("movie_id IS NOT NULL AND tag_id IS NOT NULL")
        .groupBy("movie_id", "tag_id")
        .agg(F.max(relevance).alias("relevance"))
        .filter(relevance.between(0, 1))
        .withColumns(
            {"relevance_rounded": F.round(relevance, 2), "relevance_category": category}
        )
    )


def common_tag_columns(trimmed_tag: Column) -> dict[str, Column]:
    """Return the derived columns shared by user tags and genome tags."""
    return {
        "tag": lower(trimmed_tag),
        "tag_original": trimmed_tag,
        "tag_length": length(trimmed_tag),
        "is_tag_too_long": length(trimmed_tag) > LONGEST_TAG,
        "has_special_chars": has_special_chars(trimmed_tag),
    }


def _with_release_year(movies: DataFrame, max_year: int) -> DataFrame:
    year = col("_year")
    pattern_type = col("year_pattern_type")
    suffix_format = label_by_group(
        regexp_extract("title", _YEAR_SUFFIX_PATTERN, 2).substr(1, 1),
        _YEAR_SUFFIX_FORMATS,
        None,
    )
    is_valid_year = year.between(MIN_RELEASE_YEAR, max_year)
    return (
        movies.withColumn("title", nullif("title", lit("")))
        .withColumn(
            "_year", regexp_extract("title", _YEAR_SUFFIX_PATTERN, 1).try_cast("int")
        )
        .withColumn(
            "year_pattern_type", when(year.isNull(), "no_year").otherwise(suffix_format)
        )
        .withColumns(
            {
                "title_clean": trim_white(
                    regexp_replace("title", _YEAR_SUFFIX_PATTERN, "")
                ),
                "release_year": when(is_valid_year, year),
                "content_type": label_by_group(pattern_type, _CONTENT_TYPES, "Movie"),
                "is_title_missing": isnull("title"),
                "has_invalid_year": is_valid_year.eqNullSafe(False),
                "has_malformed_year": pattern_type == "double_paren",
            }
        )
        .drop("_year")
    )


def _with_genres(movies: DataFrame) -> DataFrame:
    is_missing = col("genres").isin(*NO_GENRES)
    genres = when(is_missing, array()).otherwise(split("genres", r"\|"))
    return movies.withColumns(
        {
            "genres": when(~is_missing, col("genres")),
            "genres_array": genres,
            "genre_count": array_size(genres),
            "is_genre_missing": is_missing,
            "has_invalid_genre": exists(
                genres, lambda genre: ~genre.isin(*KNOWN_GENRES)
            ),
        }
    )
