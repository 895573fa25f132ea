"""Pack document chunks into training sequences using best-fit vector bin packing."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from smeltery.llm.runtime import store
from smeltery.shipping import prepare_python_tasks


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits on tokens, documents and attention cost, and their best-fit weights.

    Attention does not cross chunk boundaries, so a chunk costs its length squared. ``attention`` is
    the budget as a fraction of one full-length chunk's cost; values below 1 even out step times.
    """

    tokens: int = 2048
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self) -> None:
        if (
            min(self.tokens, self.documents, self.attention) <= 0
            or min(self.weights) < 0
        ):
            raise ValueError(
                "capacities must be positive and weights must not be negative"
            )


def pack(
    chunks: DataFrame, capacity: Capacity = Capacity(), pool_pieces: int = 16_384
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    ``chunks`` must have a ``length`` column. Chunks that fill a sequence skip the shuffle. The rest
    are hash-partitioned evenly, regardless of id or content, into pools of about ``pool_pieces``
    chunks, and each pool is packed by ``best_fit`` in a single task.

    Every row is assigned exactly once, including duplicates, and empty input yields empty output.
    A null length is treated as 0. A chunk that exceeds a limit by itself gets its own sequence.
    Other columns are preserved; existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    prepare_python_tasks(chunks.sparkSession)
    # Materialize the generated row ids so that retried tasks produce the same packing.
    indexed_chunks = store(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            coalesce("length", lit(0)).cast("long").alias("length"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    fills_sequence = col("length") >= capacity.tokens
    short_chunks = indexed_chunks.filter(~fills_sequence)
    n_pools = max(1, math.ceil(short_chunks.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("serial", "ascending")])
        first_indices, offsets = best_fit(pool["length"].to_numpy(), capacity)
        sequence_ids = pool["serial"].take(first_indices)
        return pa.table(
            {"piece": pool["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = StructType([indexed_chunks.schema["piece"]])
    packed = (
        short_chunks.withColumn("pool", pmod(xxhash64("serial"), lit(n_pools)))
        .groupBy("pool")
        .applyInArrow(
            pack_pool, schema.add("sequence_id", LongType()).add("offset", LongType())
        )
    )
    full_chunks = indexed_chunks.filter(fills_sequence).select(
        "piece", "serial", lit(0)
    )
    return packed.union(full_chunks).select("piece.*", "sequence_id", "offset")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in order. For each, return the index of its sequence's first chunk and its offset.

    A chunk consumes tokens, one document slot and attention budget. Among the sequences with room
    for all three, it goes to the one left with the smallest weighted norm of remaining capacity.
    Ties go to the earliest sequence.
    """
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2],
        float,
    )
    scales = np.array(capacity.weights) / limits**2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(
        float
    )
    remaining = np.empty((3, len(lengths)))
    first_chunk_by_sequence: list[int] = []
    first_indices, offsets = np.empty((2, len(lengths)), np.int64)
    for chunk, demand in enumerate(demands):
        feasible = np.flatnonzero(
            (remaining[:, : len(first_chunk_by_sequence)] >= demand[:, None]).all(
                axis=0
            )
        )
        if len(feasible):
            sequence = feasible[
                np.argmin(scales @ (remaining[:, feasible] - demand[:, None]) ** 2)
            ]
        else:
            sequence = len(first_chunk_by_sequence)
            first_chunk_by_sequence.append(chunk)
            remaining[:, sequence] = limits
        first_indices[chunk], offsets[chunk] = (
            first_chunk_by_sequence[sequence],
            capacity.tokens - remaining[0, sequence],
        )
        remaining[:, sequence] -= demand
    return first_indices, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and chunk ``lengths``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
        )
    )
