"""Read and filter the captures table, which has one row per scraped page, response or record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, posexplode, struct

from smeltery.functions import html
from smeltery.sources.raw import read_raw

HTTP_OK = 200


def read_captures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the web captures table from ``raw_dir``."""
    captures = read_raw(spark, raw_dir, "web_captures")
    return captures.withColumn("captured_at", col("captured_at").cast("timestamp"))


def filter_by_kind(captures: DataFrame, kind: str) -> DataFrame:
    """Return captures of the given kind, including failed ones."""
    return captures.filter(col("kind") == kind)


def get_fetched_pages(captures: DataFrame, kind: str) -> DataFrame:
    """Return successfully fetched pages of the given kind, with their content in ``page``."""
    return (
        filter_by_kind(captures, kind)
        .filter((col("http_status") == HTTP_OK) & isnotnull("body"))
        .select(
            "capture_id",
            "captured_at",
            "target",
            html.strip_non_content("body").alias("page"),
        )
    )


def get_first_occurrences(pages: DataFrame, entries: Column, key: str) -> DataFrame:
    """Explode the ``entries`` struct array and deduplicate by ``key``, keeping the first seen.

    The ``met`` struct holds the capture time, capture id and array index, and sorts in that order.
    """
    exploded = pages.select("*", posexplode(entries).alias("place", "entry"))
    sort_key = struct("captured_at", "capture_id", "place").alias("met")
    return (
        exploded.groupBy(f"entry.{key}")
        .agg(F.min(struct(sort_key, "entry")).alias("first"))
        .select("first.entry.*", "first.met")
    )
