"""Global row numbering, ranking and top-N selection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from smeltery.operators.joins import lookup_join
from smeltery.sources.scratch import materialize


def with_row_numbers(
    df: DataFrame, orderings: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Add a one-based bigint row number column per named ordering. Orderings must have no ties.

    Rows are range-partitioned and sorted, and each partition is numbered by its own task.
    """
    df = materialize(df)
    for output_col, order_by in orderings.items():
        df = _add_distributed_row_number(df, output_col, order_by)
    return df


def with_ranks(df: DataFrame, measures: Mapping[str, str], key: str) -> DataFrame:
    """Add a rank per measure: descending, nulls last, ties broken by ascending unique ``key``."""
    orderings = {name: [desc(measure), asc(key)] for name, measure in measures.items()}
    return with_row_numbers(df, orderings)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(rank_col, row_number)


def collect_global_top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, element: Column, output_col: str
) -> DataFrame:
    """Collect ``element`` from the top ``n`` rows into one ordered array; null for empty input."""
    ranked_elements = sort_array(collect_list(struct("_place", element.alias("entry"))))
    top_df = top_n_rows(df, order_by, n, "_place")
    return top_df.agg(when(count("*") > 0, ranked_elements["entry"]).alias(output_col))


def _add_distributed_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give the count and join the same partitions.
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy("_range"))
    offsets_df = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select("_range", (cumulative_count - col("_last")).alias("_shift"))
    )
    return lookup_join(sorted_df, offsets_df, "_range", "inner").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )
