"""Approximate nearest neighbour search using inverted lists (IVF) and an adaptive dimension scan.

A row is excluded as both query and candidate if its id is null or its vector is null, all zeros,
has a null or non-finite component, or differs from the most common length. Rows that share an id
are separate candidates but a single query, which uses their smallest vector. A query never matches
its own id, and ties go to the smaller id. Empty input yields empty output. Other columns are
ignored, regardless of their names.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    row_number,
    size,
    struct,
)

from smeltery.llm.arrays import lists_to_matrix, matrix_to_lists
from smeltery.llm.dimension_scan import DimensionScan, Vectors
from smeltery.llm.quantizer import Quantizer
from smeltery.llm.runtime import SaltedRows, bounded_sample, salt_by_key, store
from smeltery.shipping import prepare_python_tasks


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index storing each valid vector with its inverted list and salt bucket (``lane``)."""

    quantizer: Broadcast[Quantizer]
    members: SaltedRows
    lane_rows: int


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_values: int = 2**22,
    target_recall: float = 0.99,
    lane_values: int = 2**18,
    seed: int = 1,
) -> VectorIndex:
    """Build an IVF index, fitting the quantizer on a sample of at most ``sample_values`` scalars.

    The default equals 65,536 vectors of 64 dimensions. The sample also determines how many lists a
    query must probe for recall@10 to reach ``target_recall``: few for clustered data and many for
    unclustered data. Each list is salted into buckets of about ``lane_values`` scalars.
    """
    spark = vectors.sparkSession
    prepare_python_tasks(spark)
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    length_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
    dimensions, n_vectors = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = valid_vectors.filter(size("vector") == dimensions)

    sample_size = max(1, sample_values // dimensions)
    sample_df = bounded_sample(
        valid_vectors.withColumn("row", struct("*")), "row", sample_size, n_vectors
    )
    sample = _values(sample_df.select("vector").toArrow()["vector"], dimensions)
    sample = sample if len(sample) else np.zeros((1, dimensions))
    quantizer = spark.sparkContext.broadcast(
        Quantizer.fit(sample, n_vectors, target_recall, seed)
    )

    rows_per_bucket = max(1, lane_values // dimensions)
    assigned_vectors = valid_vectors.withColumn(
        "list", explode(_nearest_lists(quantizer, 0, 1))
    )
    return VectorIndex(
        quantizer,
        salt_by_key(assigned_vectors, "list", rows_per_bucket),
        rows_per_bucket,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    probes: int | None = None,
    scan: DimensionScan = DimensionScan(),
) -> DataFrame:
    """Return the ``rank``, id and ``score`` of the approximate top ``k`` for each ``query_id``.

    The score is the exact Euclidean distance between the original vectors, in double precision.
    Each query scans its nearest list first, then uses the k-th distance as an upper bound for its
    remaining ``probes``. This prunes most of their candidates early and keeps the shuffle small.
    """
    quantizer = index.quantizer.value
    valid_queries = store(
        _filter_valid_vectors(queries, id_column, vector_column)
        .filter(size("vector") == quantizer.dimensions)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    unbounded_queries = valid_queries.withColumn("radius", lit(None).cast("double"))
    initial_matches = store(
        _rank_top_k(
            _scan_lists(
                index, unbounded_queries, _nearest_lists(index.quantizer, 0, 1), k, scan
            ),
            k,
        )
    )
    radii = (
        initial_matches.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("id", "radius")
    )
    remaining_lists = _nearest_lists(index.quantizer, 1, probes or quantizer.probes)
    remaining_matches = _scan_lists(
        index, valid_queries.join(radii, "id", "left"), remaining_lists, k, scan
    )
    return _rank_top_k(initial_matches.drop("rank").union(remaining_matches), k).select(
        "query_id", "rank", col("id").alias(id_column), "score"
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("vector", lambda value: value != 0)
    vectors = df.select(col(id_column).cast("long"), vector_column).toDF("id", "vector")
    return vectors.filter(col("id").isNotNull() & is_finite & is_nonzero)


def _values(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return lists_to_matrix(vectors, dimensions).astype(np.float64)


def _nearest_lists(quantizer: Broadcast[Quantizer], start: int, stop: int) -> Column:
    """Return the ``start:stop`` slice of inverted list ids, ordered by distance from ``vector``."""

    @arrow_udf("array<int>")
    def nearest_lists(vectors: pa.Array) -> pa.Array:
        matrix = _values(vectors, quantizer.value.dimensions)
        return matrix_to_lists(quantizer.value.nearest_lists(matrix, stop)[:, start:])

    return nearest_lists("vector")


def _scan_lists(
    index: VectorIndex,
    queries: DataFrame,
    list_ids: Column,
    k: int,
    scan: DimensionScan,
) -> DataFrame:
    """Scan each list, with a separate cogroup for every pair of query and candidate salt buckets."""
    quantizer = index.quantizer

    def scan_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        rotation = quantizer.value.rotation
        query_vectors, candidate_vectors = (
            Vectors(table["id"].to_numpy(), _values(table["vector"], len(rotation)))
            for table in (query_table, candidate_table)
        )
        radii = query_table["radius"].fill_null(np.inf).to_numpy()
        query_indices, ids, distances = scan.nearest(
            query_vectors, radii, candidate_vectors, rotation, k
        )
        return pa.table(
            {
                "query_id": query_vectors.ids[query_indices],
                "id": ids,
                "score": distances,
            }
        )

    probes = salt_by_key(
        queries.withColumn("list", explode(list_ids)), "list", index.lane_rows
    )
    query_df = probes.rows.withColumnRenamed("lane", "query_lane").join(
        index.members.lanes, "list"
    )
    candidate_df = index.members.rows.join(
        probes.lanes.toDF("list", "query_lane"), "list"
    )
    group_keys = ("list", "lane", "query_lane")
    cogrouped = query_df.groupBy(*group_keys).cogroup(candidate_df.groupBy(*group_keys))
    return cogrouped.applyInArrow(scan_group, "query_id long, id long, score double")


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return matches.withColumn("rank", rank).filter(col("rank") <= k)
