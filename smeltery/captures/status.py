"""Success and failure metrics for scrape results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, length, lit, when

from smeltery.captures.pages import filter_by_kind
from smeltery.captures.social import parse_api_profiles
from smeltery.functions.labels import label_by_group
from smeltery.functions.text import null_to_empty

# Sentinel values in the "about" field, grouped by failure status.
_ABOUT_FAILURE_MARKERS = {"Error": ("ERROR",), "Missing": ("", "N/A")}


def summarize_statuses(captures: DataFrame) -> DataFrame:
    """Return status counts and percentages per source, and the mean length of valid about texts."""
    about = col("profile.about")
    status = label_by_group(null_to_empty(about), _ABOUT_FAILURE_MARKERS, "Found")
    about_statuses = filter_by_kind(captures, "career_record").select(
        lit("career_about").alias("source"),
        status.alias("status"),
        when(status == "Found", length(about)).alias("length"),
    )
    api_statuses = parse_api_profiles(captures).select(
        lit("social_api").alias("source"), "status"
    )
    share_pct = (
        col("row_count") * 100 / F.sum("row_count").over(Window.partitionBy("source"))
    )
    return (
        about_statuses.unionByName(api_statuses, allowMissingColumns=True)
        .groupBy("source", "status")
        .agg(count("*").alias("row_count"), avg("length").alias("avg_length"))
        .select(
            "source", "status", "row_count", share_pct.alias("share_pct"), "avg_length"
        )
    )
