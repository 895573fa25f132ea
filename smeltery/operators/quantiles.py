"""Exact order statistics without collecting all of a group's values in one task.

Values must be integers, such as cents. Rows are counted per distinct value and per bucket of
adjacent values. Cumulative bucket counts locate the bucket containing a requested position, and
only that bucket is searched. With 16 bucket bits, a task sorts at most 65,536 values of a group, or
one count per 65,536 units of the group's range, regardless of the row count.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    count,
    expr,
    floor,
    percentile,
    shiftright,
    when,
)

_QUARTILES = {"q1": 0.25, "q3": 0.75}


def order_statistics(
    df: DataFrame,
    value: Column,
    get_positions: Callable[[Column], Mapping[str, Column]],
    group_cols: Sequence[str] = (),
    bucket_bits: int = 16,
) -> DataFrame:
    """Return the values at the given zero-based positions in each group, sorted ascending.

    ``get_positions`` maps the group size to the named positions to select. The result has the
    grouping columns (never null), ``group_size`` and one column per name. Null values are ignored,
    and groups containing none of the positions are omitted.
    """
    positions = get_positions(col("group_size"))
    contains_position = {
        name: (position >= col("_end") - col("_rows")) & (position < col("_end"))
        for name, position in positions.items()
    }
    counts_df = (
        df.select(*group_cols, value.alias("_value"))
        .groupBy(*group_cols, "_value")
        .agg(count("*").alias("_rows"))
        .withColumn("_bucket", shiftright("_value", bucket_bits))
        # Match the not-null filters inferred from the join so both branches reuse one shuffle.
        .filter(
            " AND ".join(
                f"{name} IS NOT NULL" for name in (*group_cols, "_value", "_bucket")
            )
        )
    )
    group_window = Window.partitionBy(*group_cols)
    buckets_df = (
        counts_df.groupBy(*group_cols, "_bucket")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("group_size", F.sum("_rows").over(group_window))
        .withColumn("_end", F.sum("_rows").over(group_window.orderBy("_bucket")))
        .filter(array_contains(array(*contains_position.values()), True))
        .select(*group_cols, "_bucket", "group_size", expr("_end - _rows AS _start"))
    )
    bucket_window = Window.partitionBy(*group_cols, "_bucket").orderBy("_value")
    return (
        counts_df.join(buckets_df, [*group_cols, "_bucket"])
        .withColumn("_end", col("_start") + F.sum("_rows").over(bucket_window))
        .groupBy(*group_cols)
        .agg(
            F.max("group_size").alias("group_size"),
            *(
                F.max(when(condition, col("_value"))).alias(name)
                for name, condition in contains_position.items()
            ),
        )
    )


def exact_quantiles(
    df: DataFrame,
    value: Column,
    probabilities: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return linearly interpolated quantiles of integers, one double column per probability."""

    def get_bounding_positions(group_size: Column) -> dict[str, Column]:
        return {
            f"{name}_{suffix}": round_fn((group_size - 1) * probability)
            for name, probability in probabilities.items()
            for suffix, round_fn in (("below", floor), ("above", ceil))
        }

    def interpolate(name: str, probability: float) -> Column:
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        return (
            lower + (upper - lower) * ((col("group_size") - 1) * probability % 1)
        ).alias(name)

    return order_statistics(df, value, get_bounding_positions, group_cols).select(
        *group_cols, *(interpolate(*item) for item in probabilities.items())
    )


def compute_outlier_fences(
    df: DataFrame, value: Column, few_values: bool = False
) -> DataFrame:
    """Return one row with ``low_fence`` (Q1 - 1.5 * IQR) and ``high_fence`` (Q3 + 1.5 * IQR).

    Set ``few_values`` for inherently low-cardinality values, such as days. This uses Spark's
    built-in ``percentile``, which keeps one count per distinct value and runs in a single stage.
    """
    if few_values:
        quartiles_df = df.agg(
            *(percentile(value, p).alias(name) for name, p in _QUARTILES.items())
        )
    else:
        quartiles_df = exact_quantiles(df, value, _QUARTILES)
    return quartiles_df.selectExpr(
        "q1 - 1.5 * (q3 - q1) AS low_fence", "q3 + 1.5 * (q3 - q1) AS high_fence"
    )
