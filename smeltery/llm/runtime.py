"""Helpers that limit the size of tasks, samples and intermediate results."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from smeltery.llm.memory import release_freed_memory
from smeltery.operators.joins import lookup_join
from smeltery.session import settings
from smeltery.sources.scratch import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLING_RANGE = 2**52
# A hash table of this many ids takes about 100 MB.
_BROADCAST_IDS = 2_000_000


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and free upstream shuffle files and memory."""
    with settings(df.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        materialized = materialize(df)
    release_freed_memory(df.sparkSession)
    return materialized


def id_filter(ids: DataFrame) -> DataFrame:
    """Materialize integer ids for a join, broadcasting small sets to avoid shuffling text."""
    materialized = store(ids)
    return (
        broadcast(materialized)
        if materialized.count() <= _BROADCAST_IDS
        else materialized
    )


class SaltedRows(NamedTuple):
    """Rows with their salt in the ``lane`` column, and a table of every (key, salt) pair."""

    rows: DataFrame
    lanes: DataFrame


def salt_by_key(df: DataFrame, key: str, bucket_size: int) -> SaltedRows:
    """Salt each key's rows, including duplicates, into buckets of about ``bucket_size`` rows."""
    # Materialize the hashes so that a retried task assigns the same salts.
    hashed = store(df.withColumn("lane", xxhash64(monotonically_increasing_id())))
    counts = store(
        hashed.groupBy(key).agg(ceil(count("*") / bucket_size).alias("lanes"))
    )
    salted = lookup_join(hashed, counts, key, "inner").withColumn(
        "lane", pmod("lane", "lanes")
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    return SaltedRows(salted.drop("lanes"), counts.select(key, all_salts))


def bounded_sample(df: DataFrame, key: str, size: int, total_rows: int) -> DataFrame:
    """Deterministically sample at most ``size`` of ``total_rows`` rows by hashing the key."""
    key_hash = pmod(xxhash64(key), lit(_SAMPLING_RANGE))
    # Without the filter, every task would send ``size`` rows to the final sort.
    fraction = min(1.0, 2 * size / max(total_rows, 1))
    return (
        df.filter(key_hash < int(fraction * _SAMPLING_RANGE))
        .orderBy(key_hash)
        .limit(size)
    )
