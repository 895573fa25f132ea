"""Test operator results against brute-force references and check their plans for skew handling."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import asc, col, desc, expr, md5, spark_partition_id

from smeltery.operators import metrics
from smeltery.operators.dedupe import (
    first_per_key,
    ascending_nulls_last,
    collect_top_per_key,
)
from smeltery.operators.joins import lookup_join, with_totals
from smeltery.operators.profile import profile_columns
from smeltery.operators.quantiles import exact_quantiles, compute_outlier_fences
from smeltery.operators.ranking import collect_global_top_n, with_row_numbers
from smeltery.operators.reshape import (
    explode_with_position,
    repeat_rows,
    with_columns_evaluated_once,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_dataframe,
    collect_dicts,
    collect_sorted_tuples,
)


def test_first_per_key_sorts_nulls_last_and_keeps_null_keys(spark):
    df = create_dataframe(
        spark,
        "k int, v string",
        [(1, None), (1, "b"), (1, "a"), (1, "a"), (None, None)],
    )
    assert collect_sorted_tuples(
        first_per_key(df, ["k"], ascending_nulls_last("v"))
    ) == [(None, None), (1, "a")]


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 3 AS k", "id")
    pre_shuffle_plan = get_executed_plan(
        first_per_key(df, ["k"], ascending_nulls_last("id"))
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_n_lists_are_sorted_and_limited(spark):
    df = create_dataframe(spark, "k int, v int", [(1, 5), (1, 9), (1, 7), (2, None)])
    order, value = [desc("v")], col("v")
    assert collect_sorted_tuples(
        collect_top_per_key(df, "k", order, 2, value, "top")
    ) == [(1, [9, 7]), (2, [None])]
    assert collect_sorted_tuples(collect_global_top_n(df, order, 2, value, "top")) == [
        ([9, 7],)
    ]
    assert collect_sorted_tuples(
        collect_global_top_n(df.limit(0), order, 2, value, "top")
    ) == [(None,)]


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_splits_skewed_key_unlike_plain_join(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS k", "xxhash64(id) AS v"
    )
    lookup_df = spark.range(10_000).groupBy(expr("id % 4000").alias("k")).count()
    assert "skew=true" not in get_executed_plan(df.join(lookup_df, "k", "left"))
    assert "skew=true" in get_executed_plan(lookup_join(df, lookup_df, "k"))
    assert (
        lookup_join(df, lookup_df, "k")
        .exceptAll(df.join(lookup_df, "k", "left"))
        .isEmpty()
    )


def test_with_totals_avoids_join(spark):
    df = spark.range(3)
    totals_df = with_totals(
        df, df.selectExpr("sum(id) AS s"), df.limit(0).toDF("absent")
    )
    assert collect_sorted_tuples(totals_df) == [
        (0, 3, None),
        (1, 3, None),
        (2, 3, None),
    ]
    assert "Join" not in get_executed_plan(totals_df)


def test_exact_quantiles_match_numpy_across_buckets(spark):
    rng = random.Random(1)
    groups = {
        "single": [7],
        "pair": [-(10**9), 10**9],
        "constant": [3] * 50,
        "bucket edge": [65_535, 65_536, -1, 0],
        "wide": [rng.randrange(-(10**7), 10**7) for _ in range(2001)],
        "hot value": [500_000] * 700 + [rng.randrange(10**6) for _ in range(1400)],
    }
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1.0}
    pairs = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    assert_same_rows(
        exact_quantiles(
            create_dataframe(spark, "g string, v bigint", pairs),
            col("v"),
            probabilities,
            ["g"],
        ),
        [
            {
                "g": name,
                **{q: float(np.quantile(values, p)) for q, p in probabilities.items()},
            }
            for name, values in groups.items()
        ],
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_exact_quantiles_scan_input_once(spark, by):
    df = spark.range(10).selectExpr(
        "if(id < 9, 'a', NULL) AS g", "nullif(id % 9, 0) AS v"
    )
    medians = exact_quantiles(df, col("v"), {"median": 0.5}, by)
    assert get_executed_plan(medians).count("Range (") == 1
    assert collect_sorted_tuples(medians, "median") == [(4.5,)]


@pytest.mark.parametrize("few_values", [True, False])
def test_outlier_fences(spark, few_values):
    assert collect_sorted_tuples(
        compute_outlier_fences(spark.range(1, 5), col("id"), few_values)
    ) == [(-0.5, 5.5)]
    assert collect_sorted_tuples(
        compute_outlier_fences(spark.range(0), col("id"), few_values)
    ) == [(None, None)]


@pytest.mark.parametrize(("left", "right"), [("int", "bigint"), ("double", "int")])
def test_lookup_join_matches_plain_join_with_different_key_types(spark, left, right):
    df = spark.range(5).selectExpr(f"{left}(id) AS key")
    lookup_df = spark.range(1, 9).selectExpr(f"{right}(id) AS key", "id * 10 AS value")
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, "key")
    ) == collect_sorted_tuples(df.join(lookup_df, "key", "left"))


def test_row_numbers_follow_each_sort_order(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    scores = {
        f"n{i}": rng.choice([1, 1, 1, None, rng.randrange(50)]) for i in range(3000)
    }
    sort_orders = {"by_score": [desc("score"), asc("name")], "by_name": [asc("name")]}
    numbered_df = with_row_numbers(
        create_dataframe(spark, "name string, score int", scores.items()), sort_orders
    )
    by_score = sorted(scores, key=lambda n: (scores[n] is None, -(scores[n] or 0), n))
    assert collect_sorted_tuples(numbered_df, "by_score", "name") == list(
        enumerate(by_score, start=1)
    )
    assert collect_sorted_tuples(numbered_df, "by_name", "name") == list(
        enumerate(sorted(scores), start=1)
    )


def test_repeat_rows_distributes_skewed_row_across_partitions(spark):
    counts = {"none": 0, "one": 1, "full chunk": 10, "hot": 205}
    repeated_df = repeat_rows(
        create_dataframe(spark, "name string, n int", counts.items()), "n", per_task=10
    )
    assert collect_sorted_tuples(repeated_df) == sorted(
        (name, i + 1) for name, n in counts.items() for i in range(n)
    )
    assert (
        repeated_df.filter("name = 'hot'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_explode_with_position_can_keep_empty_and_null_arrays(spark):
    df = create_dataframe(
        spark, "k int, xs array<string>", [(1, ["a", "b"]), (2, []), (3, None)]
    )
    expected = [(1, 1, "a"), (1, 2, "b")]
    assert (
        collect_sorted_tuples(explode_with_position(df, "xs", "n", "x").drop("xs"))
        == expected
    )
    outer_df = explode_with_position(df, "xs", "n", "x", keep_empty=True).drop("xs")
    assert collect_sorted_tuples(outer_df) == [*expected, (2, 0, None), (3, 0, None)]


def test_columns_evaluated_once_are_not_inlined_into_filters(spark):
    df = with_columns_evaluated_once(
        spark.range(9), {"digest": md5(col("id").cast("string"))}
    )
    assert (
        get_executed_plan(df.filter("digest > '1' AND digest < 'e'")).count("md5") == 1
    )


def test_profile_counts_empty_string_as_non_null(spark):
    df = create_dataframe(
        spark,
        "t string, x double",
        [("", None), ("é👍", None), ("é👍", None), (None, None)],
    )
    assert collect_sorted_tuples(profile_columns({"sample": df})) == [
        ("sample", "t", 1, "string", 4, 1, 4, 2),
        ("sample", "x", 2, "double", 4, 4, None, 0),
    ]


def test_metrics_include_classes_found_only_in_labels_or_predictions(spark):
    pairs = [(0, 0), (0, 0), (0, 2), (1, 0), (None, 5)]
    counts = metrics.confusion_counts(
        create_dataframe(spark, "label int, predicted_label int", pairs)
    )
    assert collect_sorted_tuples(metrics.confusion_matrix(counts)) == [
        (label, prediction, pairs.count((label, prediction)))
        for label in range(3)
        for prediction in range(3)
    ]
    report = {
        row.pop("row_name"): row
        for row in collect_dicts(metrics.classification_report(counts))
    }
    assert {name: list(row.values()) for name, row in report.items()} == {
        "0": pytest.approx([2 / 3, 2 / 3, 2 / 3, 3]),
        "1": [0, 0, 0, 1],
        "2": [0, 0, 0, 0],
        "macro avg": pytest.approx([2 / 9, 2 / 9, 2 / 9, 4]),
        "weighted avg": pytest.approx([0.5, 0.5, 0.5, 4]),
        "accuracy": pytest.approx([0.5, 0.5, 0.5, 4]),
    }
    assert metrics.classification_report(counts.limit(0)).isEmpty()
