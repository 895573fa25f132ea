"""Parse captured career profile pages into structured records and wide tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_size,
    concat,
    get,
    length,
    lit,
    struct,
    substring_index,
    transform,
    trim,
    try_element_at,
)

from smeltery.captures.pages import get_fetched_pages
from smeltery.functions import html
from smeltery.functions.text import null_to_empty, or_filler
from smeltery.operators.reshape import (
    explode_with_position,
    get_max_array_lengths,
    array_to_columns,
)

# "About" text up to this length is a heading or button label rather than section content.
MAX_CAPTION_LENGTH = 40

EMPTY_CELL = "null"

# For each array column, maps the wide table's column name templates to struct fields.
HEADER_TEMPLATES = {
    "education": {"Education {}": None},
    "experience": {
        "Exp {} - Company": "company",
        "Exp {} - Role": "role",
        "Exp {} - Dates": "dates",
        "Exp {} - Location": "location",
    },
    "certifications": {
        "Cert {} - Title": "title",
        "Cert {} - Organization": "organization",
    },
}

# Labels that identify an education note as activities or a grade.
_ACTIVITIES = "Activities and societies:"
_GRADE = "Grade:"


def profiles(captures: DataFrame) -> DataFrame:
    """Extract name, headline, about, experience, education and certifications per profile page."""
    return (
        get_fetched_pages(captures, "career_page")
        .withColumn(
            "about_spans", html.texts(html.extract_element("page", ".about"), "span")
        )
        .select(
            "capture_id",
            F.col("target").alias("profile_url"),
            null_to_empty(html.text("page", "h1")).alias("name"),
            null_to_empty(html.text("page", ".headline")).alias("headline"),
            _extract_about(F.col("about_spans")).alias("about"),
            _extract_jobs(html.elements("page", ".job")).alias("experience"),
            _extract_schools(html.elements("page", ".school")).alias("education"),
            _extract_certificates(html.elements("page", ".cert")).alias(
                "certifications"
            ),
        )
    )


def extract_education_notes(captures: DataFrame) -> DataFrame:
    """Return one row per page and school, splitting notes into activities, grade and description."""

    def is_activity(note: Column) -> Column:
        return note.contains(_ACTIVITIES)

    def is_grade(note: Column) -> Column:
        return note.contains(_GRADE) & ~is_activity(note)

    def is_description(note: Column) -> Column:
        return (note != "") & ~is_activity(note) & ~is_grade(note)

    last = lit(-1)
    pages = get_fetched_pages(captures, "career_page")
    return (
        explode_with_position(
            pages, html.elements("page", ".school"), "school_no", "school"
        )
        .select(
            "capture_id",
            "school_no",
            null_to_empty(html.text("school", ".school-name")).alias("school_name"),
            html.texts("school", ".note").alias("notes"),
        )
        .withColumns(
            {
                "activities": null_to_empty(
                    try_element_at(F.filter("notes", is_activity), last)
                ),
                "grade": null_to_empty(
                    try_element_at(F.filter("notes", is_grade), last)
                ),
                "description": array_join(F.filter("notes", is_description), " | "),
            }
        )
        .drop("notes")
    )


def to_wide_table(records: DataFrame) -> DataFrame:
    """Expand each array in the ``profiles`` output into numbered columns, up to its max length.

    ``records`` is scanned twice, so materialize it first.
    """
    columns = {
        name: F.col(name) for name in ("name", "headline", "about", "profile_url")
    }
    for array_col, max_length in get_max_array_lengths(
        records, *HEADER_TEMPLATES
    ).items():
        columns.update(
            array_to_columns(array_col, max_length, HEADER_TEMPLATES[array_col])
        )
    return records.select(
        "capture_id",
        *(or_filler(col, EMPTY_CELL).alias(name) for name, col in columns.items())
    )


def _extract_about(spans: Column) -> Column:
    candidates = array_append(spans, array_join(spans, " "))
    return null_to_empty(
        get(F.filter(candidates, lambda text: length(text) > MAX_CAPTION_LENGTH), 0)
    )


def _extract_jobs(jobs: Column) -> Column:
    def parse_job(spans: Column) -> Column:
        return struct(
            spans[0].alias("role"),
            trim(substring_index(spans[1], "·", 1)).alias("company"),
            null_to_empty(get(spans, 2)).alias("dates"),
            null_to_empty(get(spans, 3)).alias("location"),
        )

    job_spans = transform(jobs, lambda job: html.texts(job, "span"))
    return transform(
        F.filter(job_spans, lambda spans: array_size(spans) >= 2), parse_job
    )


def _extract_schools(schools: Column) -> Column:
    entries = html.extract_records(
        schools, {"school": ".school-name", "degree": ".degree"}
    )
    return transform(
        F.filter(entries, lambda entry: entry.school != ""),
        lambda entry: concat(entry.school, lit(" — "), null_to_empty(entry.degree)),
    )


def _extract_certificates(certificates: Column) -> Column:
    entries = html.extract_records(
        certificates, {"title": ".cert-title", "organization": ".cert-issuer"}
    )
    return F.filter(
        entries, lambda entry: entry.title.isNotNull() & entry.organization.isNotNull()
    )
