"""Test bitmap-based filtering by row locator against a plain filter."""

import pytest

from smeltery.llm import locators
from smeltery.llm.locators import locator, filter_by_locators
from smeltery.llm.runtime import store
from tests.support import collect_sorted_tuples

# Rows at byte, bitmap and file boundaries, plus a sparse sample of other rows.
ROW_FILTER = (
    "row IN (0, 7, 8, 32767, 32768, 65535, 65536, 69999, 70000) OR row % 997 = 3"
)


@pytest.fixture
def numbers(spark, tmp_path):
    """Create two files spanning three bitmaps each, with names that clash with bitmap columns."""
    df = spark.range(140_000, numPartitions=2).selectExpr(
        "id AS row", "1 AS bits", "2 AS file"
    )
    df.write.parquet(str(tmp_path / "numbers"))
    return spark.read.parquet(str(tmp_path / "numbers"))


@pytest.mark.parametrize(("spans", "is_shuffled"), [(0, True), (100, False)])
def test_returns_matching_rows_and_shuffles_only_above_broadcast_threshold(
    numbers, monkeypatch, capsys, spans, is_shuffled
):
    monkeypatch.setattr(locators, "_BROADCAST_SPANS", spans)
    locators_df = store(
        numbers.filter(ROW_FILTER).select(locator(numbers).alias("place"))
    )
    with_duplicates_and_nulls_df = locators_df.union(locators_df).union(
        locators_df.selectExpr("null")
    )
    result_df = filter_by_locators(
        numbers, locator(numbers), with_duplicates_and_nulls_df
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        numbers.filter(ROW_FILTER)
    )
    result_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == is_shuffled


def test_empty_locators_return_no_rows(numbers):
    empty_df = numbers.select(locator(numbers)).limit(0)
    assert (
        collect_sorted_tuples(filter_by_locators(numbers, locator(numbers), empty_df))
        == []
    )
