"""The genre, movie, tag and user dimensions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    datediff,
    explode,
    expr,
    get,
    length,
    lit,
    when,
)

from smeltery.functions.keys import fingerprint
from smeltery.functions.labels import (
    label_by_lower_bound,
    label_by_upper_bound,
    first_match,
    label_by_group,
)
from smeltery.functions.numbers import rounded_ratio
from smeltery.functions.text import word_count
from smeltery.ratings.catalogue import DECADE_TAG_PATTERN
from smeltery.ratings.facts import filter_history_by_grain

# Genre groupings: output column -> (genres by label, default label).
_GENRE_GROUPS = {
    "genre_super_category": (
        {
            "Action & Adventure": ("Action", "Adventure", "Thriller", "War", "Crime"),
            "light Entertainment": ("Comedy", "Romance", "Musical"),
            "Dramatic & Mysterious": ("Drama", "Film-Noir", "Mystery"),
            "Speculative Fiction": ("Horror", "Sci-Fi", "Fantasy"),
            "Family & Animation": ("Animation", "Children"),
            "Documentary & Western": ("Documentary", "Western"),
        },
        "Other",
    ),
    "genre_mood": (
        {
            "High Intensity": ("Action", "Thriller", "Horror", "War", "Crime"),
            "Thoughtful": ("Drama", "Mystery", "Film-Noir", "Documentary"),
            "Feel Good": ("Comedy", "Romance", "Musical", "Animation"),
            "Escapist": ("Sci-Fi", "Fantasy", "Adventure"),
        },
        "Mixed",
    ),
    "target_audience": (
        {
            "Family": ("Children", "Animation", "Musical"),
            "Youth & Young Adult": ("Action", "Sci-Fi", "Fantasy", "Adventure"),
            "Mature": ("Drama", "Film-Noir", "Documentary", "Mystery"),
            "Thrill Seekers": ("Horror", "Thriller"),
        },
        "General",
    ),
    "typical_content_rating": (
        {
            "G / PG": ("Children", "Animation"),
            "PG / PG-13": ("Comedy", "Romance", "Musical", "Adventure"),
            "PG-13 / R": ("Action", "Thriller", "Sci-Fi", "Fantasy"),
            "R": ("Horror", "Crime", "Film-Noir"),
        },
        "Varies",
    ),
    "typical_setting": (
        {
            "Speculative": ("Sci-Fi", "Fantasy"),
            "Historical": ("Western", "War"),
            "Real World": ("Documentary",),
        },
        "Contemporary",
    ),
}

# Bucket thresholds: lower bounds for release year and genre count, upper bounds for movie age.
_DECADES = {f"{decade}s": decade for decade in range(2020, 1950, -10)}
_ERAS = {
    "Modern Era": 2020,
    "Digital Era": 2000,
    "Contemporary Era": 1980,
    "Golden Age": 1960,
}
_GENRE_COUNT_BUCKETS = {
    "Multi Genre": 4,
    "Triple Genre": 3,
    "Dual Genre": 2,
    "Single Genre": 1,
}
_MOVIE_AGE_BUCKETS = {
    "Brand New": 2,
    "Recent": 5,
    "Modern": 10,
    "Contemporary": 20,
    "Classic": 40,
}

# Tag categories and sentiments use exact matches; the regex patterns provide fallback categories.
_TAG_CATEGORIES = {
    "Genre": "action comedy drama thriller horror sci-fi romance documentary fantasy mystery "
    "animation adventure crime war western musical film-noir children".split(),
    "Mood/Tone": "dark funny sad scary intense light depressing heartwarming suspenseful "
    "emotional".split(),
}
_TAG_SENTIMENTS = {
    "Positive": "great excellent amazing brilliant masterpiece classic perfect best favorite "
    "love".split(),
    "Negative": "bad terrible boring awful worst hate overrated disappointing".split(),
}
_TAG_PATTERNS = {
    "Decade/Year": DECADE_TAG_PATTERN,
    "Adaptation": "based on",
    "People": "director|actor|actress|star",
    "Story Element": "twist|ending|plot",
    "Technical": "visual|cinematography|effects",
}

# User segments: lower bounds for rating count, tenure days and first rating year; upper bounds for
# days inactive. Reports depend on these exact labels, including the leading space.
USER_TYPES = {
    "Super Power User": 2000,
    "Power User": 1000,
    "Heavy User": 500,
    " Regular User": 100,
    "Casual User": 20,
    "Light User": 0,
}
_TENURE_BUCKETS = {
    "10+ Years": 3650,
    "5-10 Years": 1825,
    "2-5 Years": 730,
    "1-2 Years": 100,
}
_COHORTS = {
    "2020s Cohort": 2020,
    "2015-2019 Cohort": 2015,
    "2010-2014 Cohort": 2010,
    "2005-2009 Cohort": 2005,
}
_RECENCY_BUCKETS = {
    "Active (30d)": 30,
    "Recent (90d)": 90,
    "Occasional (1yr)": 365,
    "Dormant (2yr)": 730,
}


def genre_group(genre: Column, grouping: str) -> Column:
    """Return the genre's label in the given grouping, such as ``genre_mood``."""
    return label_by_group(genre, *_GENRE_GROUPS[grouping])


def genres(movies: DataFrame) -> DataFrame:
    """Build the genre dimension: each distinct genre name, unmodified, with its group labels."""
    genre_names_df = movies.select(
        explode("genres_array").alias("genre_name")
    ).distinct()
    return genre_names_df.select(
        fingerprint("genre_name").alias("genre_key"),
        "genre_name",
        *(
            genre_group(col("genre_name"), grouping).alias(grouping)
            for grouping in _GENRE_GROUPS
        ),
    )


def movies(cleaned: DataFrame, links: DataFrame, as_of: date) -> DataFrame:
    """Build the movie dimension with era, age, primary genre, external IDs and completeness."""
    year = col("release_year")
    age = as_of.year - year
    is_incomplete = expr("is_genre_missing OR has_invalid_year OR is_imdb_missing")
    return (
        cleaned.drop("year_pattern_type", "has_malformed_year", "is_title_missing")
        .join(links.drop("imdb_id_raw"), "movie_id", "left")
        .withColumns(
            {
                "release_decade": year - year % 10,
                "release_decade_label": label_by_lower_bound(
                    year, _DECADES, "Before 1960s"
                ),
                "movie_era": label_by_lower_bound(year, _ERAS, "Classic Era"),
                "movie_age_years": age,
                "movie_age_category": label_by_upper_bound(
                    age, _MOVIE_AGE_BUCKETS, "Vintage"
                ),
                "primary_genre": coalesce(get("genres_array", 0), lit("Unknown")),
                "genre_category": label_by_lower_bound(
                    col("genre_count"), _GENRE_COUNT_BUCKETS, "No Genre"
                ),
                "data_completeness": when(is_incomplete, "Incomplete").otherwise(
                    "Complete"
                ),
            }
        )
    )


def tags(user_tags: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Build the tag dimension from user and genome tags, with source, category and sentiment."""
    tag = col("tag_name")
    all_tags_df = user_tags.selectExpr(
        "tag AS tag_name", "false AS curated"
    ).unionByName(genome_tags.selectExpr("tag AS tag_name", "true AS curated"))
    source = first_match(
        {"Genome System": bool_and("curated"), "Both": bool_or("curated")},
        "User Generated",
    )
    pattern_conditions = {
        label: tag.rlike(pattern) for label, pattern in _TAG_PATTERNS.items()
    }
    category = label_by_group(
        tag, _TAG_CATEGORIES, first_match(pattern_conditions, "Descriptive")
    )
    return (
        all_tags_df.groupBy("tag_name")
        .agg(source.alias("tag_source"))
        .select(
            fingerprint("tag_name").alias("tag_key"),
            "*",
            length(tag).alias("tag_length"),
            word_count(tag).alias("word_count"),
            category.alias("tag_category"),
            label_by_group(tag, _TAG_SENTIMENTS, "Neutral/Descriptive").alias(
                "tag_sentiment"
            ),
        )
    )


def users(rating_history: DataFrame, as_of: date) -> DataFrame:
    """Build the dimension of users with ratings, segmented by volume, tenure, recency and cohort."""
    user_history_df = filter_history_by_grain(
        rating_history, "user_id"
    ).withColumnsRenamed(
        {"ratings": "lifetime_rating_count", "partners": "lifetime_movies_count"}
    )
    rating_count = col("lifetime_rating_count")
    first_year = F.year("first_rating_date")
    tenure_days = datediff("last_rating_date", "first_rating_date")
    days_inactive = datediff(lit(as_of), "last_rating_date")
    return user_history_df.withColumns(
        {
            "first_rating_year": first_year,
            "last_rating_year": F.year("last_rating_date"),
            "user_tenure_days": tenure_days,
            "days_since_last_activity": days_inactive,
            "avg_ratings_per_day": rounded_ratio(rating_count, tenure_days, 2),
            "user_type": label_by_lower_bound(rating_count, USER_TYPES, None),
            "tenure_category": label_by_lower_bound(
                tenure_days, _TENURE_BUCKETS, "Less than 1 Year"
            ),
            "activity_status": label_by_upper_bound(
                days_inactive, _RECENCY_BUCKETS, "Inactive (2+yr)"
            ),
            "user_cohort": concat(lit("Cohort "), first_year),
            "user_cohort_group": label_by_lower_bound(
                first_year, _COHORTS, "Pre-2005 Cohort"
            ),
        }
    )
