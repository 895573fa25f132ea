"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from smeltery.session import settings
from smeltery.sources.files import join_path, resolve_hadoop_path

# Allow more concurrent writers than a boolean partition column has values, so tasks skip the sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

# Paths allocated inside the innermost ``short_lived`` block, if any.
_allocated_paths: ContextVar[list[str] | None] = ContextVar("handed_out", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's folder under the scratch root."""
    return join_path(
        get_scratch_root(spark), f"smeltery-{spark.sparkContext.applicationId}"
    )


def allocate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder."""
    path = join_path(get_application_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    if (tracked_paths := _allocated_paths.get()) is not None:
        tracked_paths.append(path)
    return path


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The result is written as Parquet, so later steps get column pruning and accurate size statistics
    for join planning. If given, the boolean column ``split_by`` partitions the output, so filters
    on it benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = allocate_scratch_path(spark, "rows")
    with settings(spark, _CONCURRENT_WRITERS_CONF if split_by else {}):
        rows.write.parquet(path, partitionBy=split_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders allocated inside the block when it exits successfully.

    This keeps a long-running stream from filling shared storage. On failure, the folders are kept
    for debugging.
    """
    tracked_paths: list[str] = []
    token = _allocated_paths.set(tracked_paths)
    try:
        yield
    finally:
        _allocated_paths.reset(token)
    for path in tracked_paths:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
