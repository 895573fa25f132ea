"""Flatten scraped career records whose experience and education fields are JSON arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    from_json,
    inline,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from smeltery.captures.pages import filter_by_kind
from smeltery.functions import json
from smeltery.functions.text import or_filler, trim_white
from smeltery.operators.reshape import explode_with_position

# Sentinel values the scraper writes when it fails to extract a field.
FAILURE_MARKERS = ("", "N/A", "ERROR", "TIMEOUT_ERROR", "[]")

_SCHOOL_FIELDS = (
    "school_name",
    "degree",
    "duration",
    "description",
    "activities",
    "grade",
)
_SCHOOL_SCHEMA = ", ".join(f"{name} string" for name in _SCHOOL_FIELDS)
_JOB_SCHEMA = "company_name string, total_duration string, positions string"
_POSITION_SCHEMA = "title string, duration string, location string, description string"
_LIST_FIELDS = ("experience", "education")

# Patterns that detect a duration misplaced in the company name or location field.
_COMPANY_DURATION_PATTERN = "(?i)yr|mo|to"
_LOCATION_DURATION_PATTERN = "(?i)yr|mo"

_PROFILE_COLUMNS = ("profile_url", "profile_name")


def flatten_experience(captures: DataFrame) -> DataFrame:
    """Return one row per position, correcting durations scraped into the wrong field."""
    return _explode_positions(_parse_records(captures), "experience").select(
        "capture_id",
        "entry_no",
        "position_no",
        *_PROFILE_COLUMNS,
        *_fill_missing(_position_columns()),
    )


def flatten_education(captures: DataFrame) -> DataFrame:
    """Return one row per education entry."""
    return explode_with_position(
        _parse_records(captures), "education", "entry_no", "school"
    ).select(
        "capture_id", "entry_no", *_PROFILE_COLUMNS, *_fill_missing(_school_columns())
    )


def union_sections(captures: DataFrame) -> DataFrame:
    """Union experience and education rows, filling each section's missing columns with null."""
    jobs = flatten_experience(captures).withColumn("section", lit("Experience"))
    schools = flatten_education(captures).withColumns(
        {"section": lit("Education"), "position_no": lit(0)}
    )
    combined = jobs.unionByName(schools, allowMissingColumns=True)
    return combined.select(
        "capture_id", "section", *combined.drop("capture_id", "section").columns
    )


def cross_join_sections(captures: DataFrame) -> DataFrame:
    """Return all position-school pairs per record, using one placeholder for an empty side.

    Both arrays are in the same row, so exploding them avoids a join and a shuffle.
    """
    # Number the jobs before dropping those without positions to preserve the original numbering.
    numbered_jobs = transform(
        "experience", lambda job, index: job.withField("number", index + 1)
    )
    jobs_with_positions = F.filter(
        numbered_jobs, lambda job: array_size(job.positions) > 0
    )
    positions = _explode_positions(
        _parse_records(captures), jobs_with_positions, keep_empty=True
    )
    position_cols, school_cols = _position_columns(), _school_columns()
    position_cols["experience_description"] = position_cols.pop("description")
    school_cols = {
        f"education_{name}" if name in ("duration", "description") else name: col
        for name, col in school_cols.items()
    }
    return explode_with_position(
        positions, "education", "school_no", "school", keep_empty=True
    ).select(
        "capture_id",
        zeroifnull("job.number").alias("entry_no"),
        "position_no",
        "school_no",
        *_PROFILE_COLUMNS,
        "headline",
        "about",
        *_fill_missing(position_cols | school_cols),
    )


def find_unparsable_lists(captures: DataFrame) -> DataFrame:
    """Return experience and education values that are neither a list nor a known failure marker."""
    sections = [
        struct(
            lit(name).alias("section"),
            F.col(f"profile.{name}").alias("text"),
            _list_entries(name).isNull().alias("unparsable"),
        )
        for name in _LIST_FIELDS
    ]
    return (
        filter_by_kind(captures, "career_record")
        .select(
            "capture_id", F.col("target").alias("profile_url"), inline(array(*sections))
        )
        .filter(F.col("unparsable") & ~F.col("text").isin(*FAILURE_MARKERS))
        .drop("unparsable")
    )


def normalize_python_literals(captures: DataFrame) -> DataFrame:
    """Convert experience and education lists serialized as Python literals to parsable JSON."""
    profile = F.col("profile")
    for name in _LIST_FIELDS:
        profile = profile.withField(
            name, json.from_python_literal(F.col(f"profile.{name}"))
        )
    return captures.withColumn("profile", profile)


def _list_entries(field: str) -> Column:
    return json.parse_list_entries(trim_white(f"profile.{field}"))


def _parse_list(field: str) -> Column:
    """Parse entries individually, so a malformed one keeps its index and affects no others."""
    if field == "education":
        return json.parse_records(_list_entries(field), _SCHOOL_SCHEMA)

    def parse_positions(job: Column) -> Column:
        entries = from_json(job.positions, "array<string>")
        return job.withField("positions", json.parse_records(entries, _POSITION_SCHEMA))

    return transform(
        json.parse_records(_list_entries(field), _JOB_SCHEMA), parse_positions
    )


def _parse_records(captures: DataFrame) -> DataFrame:
    text_cols = {
        "profile_url": "target",
        "profile_name": "profile.name",
        "headline": "profile.headline",
        "about": "profile.about",
    }
    return filter_by_kind(captures, "career_record").select(
        "capture_id",
        *_fill_missing(text_cols),
        *(_parse_list(name).alias(name) for name in _LIST_FIELDS),
    )


def _explode_positions(
    records: DataFrame, jobs: Column | str, keep_empty: bool = False
) -> DataFrame:
    exploded_jobs = explode_with_position(records, jobs, "entry_no", "job", keep_empty)
    return explode_with_position(
        exploded_jobs, "job.positions", "position_no", "position", keep_empty
    )


def _position_columns() -> dict[str, Column]:
    job, position = F.col("job"), F.col("position")
    company_is_duration = job.company_name.rlike(_COMPANY_DURATION_PATTERN)
    location_is_duration = position.location.rlike(_LOCATION_DURATION_PATTERN)
    return {
        "company_name": when(company_is_duration, job.total_duration).otherwise(
            job.company_name
        ),
        "company_total_duration": when(company_is_duration, job.company_name).otherwise(
            job.total_duration
        ),
        "position_title": position.title,
        "position_duration": when(location_is_duration, position.location).otherwise(
            position.duration
        ),
        "location": when(~location_is_duration, position.location),
        "description": position.description,
    }


def _school_columns() -> dict[str, Column]:
    return {name: F.col("school")[name] for name in _SCHOOL_FIELDS}


def _fill_missing(columns: dict[str, Column | str]) -> list[Column]:
    return [or_filler(col).alias(name) for name, col in columns.items()]
