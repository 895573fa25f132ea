"""Deduplication and top-N selection per key.

These operators filter on ``row_number``, which Spark runs as a window group limit on both sides of
the shuffle. Each map task emits at most N rows per key, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, collect_list, sort_array, struct


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for deterministic tie-breaking."""
    return [asc_nulls_last(name) for name in columns]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to ``order_by``, which should have no ties."""
    return top_per_key(df, keys, order_by, 1)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key."""
    return _rank_and_limit(df, keys, order_by, n).drop("_place")


def collect_top_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    n: int,
    element: Column,
    output_col: str,
) -> DataFrame:
    """Collect ``element`` from the top ``n`` rows per key into the ordered array ``output_col``."""
    ranked_elements = collect_list(struct("_place", element.alias("entry")))
    return (
        _rank_and_limit(df, [key], order_by, n)
        .groupBy(key)
        .agg(sort_array(ranked_elements)["entry"].alias(output_col))
    )


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n)
