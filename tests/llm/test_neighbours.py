"""Test nearest-neighbour search against a brute-force reference implementation."""

import math

import numpy as np

from smeltery.llm import queries
from smeltery.llm.dimension_scan import DimensionScan, Vectors
from smeltery.llm.neighbours import build_index, search
from smeltery.llm.quantizer import Quantizer
from tests.llm.corpus import table, add_clashing_columns
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_dicts,
    collect_sorted_tuples,
)

SCHEMA = "vec_id long, embedding array<double>"


def compute_expected_neighbours(
    rows: list[tuple], query_rows: list[tuple], k: int = 10
) -> list[dict]:
    return [
        {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": distance}
        for query_id, query_vector in query_rows
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (math.dist(query_vector, vector), n)
                for n, vector in rows
                if n != query_id
            )[:k],
            1,
        )
    ]


def test_high_recall_and_exact_scores_on_unclustered_vectors(spark, medium_data):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table(medium_data, "embeddings")
    }
    rows = list(vectors.items())
    expected = compute_expected_neighbours(
        rows, [row for row in rows if row[0] % 100 == 0]
    )
    actual = collect_sorted_tuples(
        queries.nearest_vectors(spark, medium_data), "query_id", "vec_id", "score"
    )
    true_positives = {(row["query_id"], row["vec_id"]) for row in expected} & {
        row[:2] for row in actual
    }
    assert len(actual) == len(expected) and len(true_positives) >= 0.9 * len(expected)
    assert all(
        math.isclose(score, math.dist(vectors[a], vectors[b])) for a, b, score in actual
    )


def test_probing_all_lists_is_exact_with_ties_skew_and_invalid_rows(spark):
    grid = np.random.default_rng(1).integers(1, 4, (200, 5)).astype(float).tolist()
    rows = [*enumerate(grid + [grid[0]] * 100), (7, grid[7]), (500, [1e30] * 5)]
    invalid_vectors = [None, [], [0.0] * 5, [1.0] * 4]
    invalid_vectors += [[1.0] * 4 + [value] for value in (None, math.nan, math.inf)]
    invalid_rows = [*enumerate(invalid_vectors, 1000), (None, grid[1])]
    vectors_df = add_clashing_columns(
        create_dataframe(spark, SCHEMA, rows + invalid_rows)
    )

    index = build_index(vectors_df, sample_values=500, lane_values=150)
    result_df = search(index, vectors_df, probes=1000, scan=DimensionScan(2, math.inf))
    assert_same_rows(
        result_df, compute_expected_neighbours(rows, list(dict(rows).items()))
    )


def test_early_termination_preserves_high_recall():
    rng = np.random.default_rng(2)
    values = rng.standard_normal((3000, 96)) * np.geomspace(1, 0.01, 96)
    candidates = Vectors(np.arange(3000), values)
    query_vectors = Vectors(np.arange(300), values[:300])
    rotation = Quantizer.fit(values, 3000, 0.9, seed=1).rotation
    exact, approximate = (
        set(
            zip(
                *scan.nearest(
                    query_vectors, np.full(300, np.inf), candidates, rotation, 10
                )[:2]
            )
        )
        for scan in (DimensionScan(epsilon=math.inf), DimensionScan())
    )
    assert len(exact) == 3000 and len(exact & approximate) >= 2970


def test_clustered_vectors_need_fewer_probes():
    rng = np.random.default_rng(3)
    noise = rng.standard_normal((4000, 32))
    clustered = noise + 10 * rng.standard_normal((40, 32))[rng.integers(40, size=4000)]
    clustered_probes, noise_probes = (
        Quantizer.fit(sample, 4000, 0.98, 1).probes for sample in (clustered, noise)
    )
    assert 5 * clustered_probes < noise_probes


def test_handles_fewer_than_k_candidates_and_empty_index(spark):
    vectors_df = create_dataframe(spark, SCHEMA, [(0, [3.0, 0.0]), (1, [0.0, 4.0])])
    assert collect_sorted_tuples(search(build_index(vectors_df), vectors_df)) == [
        (0, 1, 1, 5.0),
        (1, 1, 0, 5.0),
    ]
    assert collect_dicts(search(build_index(vectors_df.limit(0)), vectors_df)) == []
