"""Repartitioning that scales the partition count with input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# About half a million narrow Parquet rows, or roughly 50 MB as a hash table.
TASK_BYTES = 4 * 2**20


def repartition_for_grouping(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` ahead of an aggregation with nearly as many groups as rows.

    By default, Spark runs a partial hash aggregation per input split, which gains nothing here,
    then shuffles to a fixed number of tasks whose hash tables grow with the input. Instead, shuffle
    the rows directly to one partition per ``TASK_BYTES`` of source data. A hot key goes through a
    single task but needs only one hash table entry. Small inputs are returned unchanged.
    """
    num_partitions = _get_source_size_bytes(df) // TASK_BYTES
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(num_partitions, *keys)


def _get_source_size_bytes(df: DataFrame) -> int:
    """Return the total size of the Parquet sources in the query plan, from Spark's file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.relation().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
        and scan.relation().toString() == "parquet"
    )
