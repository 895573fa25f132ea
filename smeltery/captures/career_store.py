"""Store one profile per URL, updated incrementally across scraping runs.

Each field keeps its earliest valid value, falling back to the value from the latest attempt. Values
are stored with their sort key, so merging is a simple ``min`` aggregation: runs may arrive out of
order, overlap or be replayed. Attempts are counted from a ledger of captures. Each run only appends
its own rows to the profile log and the ledger, and both are merged on read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bitwise_not,
    col,
    count,
    isnotnull,
    length,
    struct,
    unix_micros,
    when,
)

from smeltery.captures.career_pages import MAX_CAPTION_LENGTH
from smeltery.captures.career_records import FAILURE_MARKERS
from smeltery.captures.pages import filter_by_kind
from smeltery.sources.deltas import DeltaLog
from smeltery.sources.files import join_path

FIELDS = ("name", "headline", "about", "experience", "education")

_RANKED_VALUE_TYPE = (
    "struct<failed: boolean, time: bigint, capture: bigint, value: string>"
)
_PROFILE_SCHEMA = ", ".join(
    ["profile_url string", *(f"{name} {_RANKED_VALUE_TYPE}" for name in FIELDS)]
)
_LEDGER_SCHEMA = "profile_url string, capture_id bigint"


class ProfileStore:
    """Merge-on-read store backed by a profile log and an attempt ledger under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        profiles_path = join_path(folder, "career_profiles")
        ledger_path = join_path(folder, "career_attempts")
        self._profiles = DeltaLog(
            spark, profiles_path, _PROFILE_SCHEMA, _select_best_values, ("profile_url",)
        )
        self._ledger = DeltaLog(
            spark,
            ledger_path,
            _LEDGER_SCHEMA,
            DataFrame.distinct,
            ("profile_url", "capture_id"),
        )

    def upsert(self, captures: DataFrame) -> None:
        """Upsert the career records from a batch of captures. Rerun the batch if interrupted."""
        attempts = (
            filter_by_kind(captures, "career_record")
            .filter(isnotnull("target"))
            .withColumnRenamed("target", "profile_url")
        )
        ranked = attempts.withColumns({name: _ranked_value(name) for name in FIELDS})
        self._ledger.append(attempts)
        self._profiles.append(_select_best_values(ranked))

    def profiles(self) -> DataFrame:
        """Return the stored field values and attempt count for each URL."""
        values = (col(f"{name}.value").alias(name) for name in FIELDS)
        return self._saved().select("profile_url", *values, "attempts")

    def fields_to_retry(self) -> DataFrame:
        """Return incomplete profiles with the failed fields to retry in the next run."""
        failed_fields = array_compact(
            array(*(when(col(f"{n}.failed"), n) for n in FIELDS))
        )
        return (
            self._saved()
            .select("profile_url", failed_fields.alias("fields"), "attempts")
            .filter(array_size("fields") > 0)
        )

    def _saved(self) -> DataFrame:
        counts = (
            self._ledger.read().groupBy("profile_url").agg(count("*").alias("attempts"))
        )
        return self._profiles.read().join(counts, "profile_url")


def _select_best_values(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy("profile_url").agg(
        *(F.min(name).alias(name) for name in FIELDS)
    )


def _ranked_value(field: str) -> Column:
    """Wrap a field in a sortable struct: valid values earliest first, then failures latest first."""
    value = col(f"profile.{field}")
    failed = value.isNull() | value.isin(*FAILURE_MARKERS)
    if field == "about":
        failed |= length(value) <= MAX_CAPTION_LENGTH
    time_key, capture_key = (
        when(failed, bitwise_not(sort_key)).otherwise(sort_key)
        for sort_key in (unix_micros("captured_at"), col("capture_id"))
    )
    return struct(
        failed.alias("failed"),
        time_key.alias("time"),
        capture_key.alias("capture"),
        value.alias("value"),
    )
