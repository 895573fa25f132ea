"""Column-level data profiling in a single pass per table."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from smeltery.sources.catalog import quoted

PREVIEW_ROWS = 10

# 2 ** 14 buckets give a 16 kB HyperLogLog sketch with a standard error of 0.8%.
_SKETCH_BITS = 14


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``n`` rows for inspection."""
    return df.limit(n)


def count_nulls(columns: Iterable[str]) -> Column:
    """Return an aggregate expression for the total null count across the given columns."""
    return sum(
        (count_if(isnull(quoted(name))) for name in columns), lit(0).cast("bigint")
    )


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row of column names, row count and null count, for reconciling table copies."""
    return df.select(
        lit(df.columns).alias("column_names"),
        count("*").alias("row_count"),
        count_nulls(df.columns).alias("null_cells"),
    )


def profile_columns(
    tables: Mapping[str, DataFrame], distinct: bool = True
) -> DataFrame:
    """Return one row per table and column with position, type, and row, null and character counts.

    If ``distinct`` is set, add ``approx_distinct``, a HyperLogLog estimate of the number of
    distinct non-null values.
    """
    profile_dfs = []
    for table_name, df in tables.items():
        column_profiles = [
            _profile_column(name, position, data_type, distinct)
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        stats_df = df.agg(array(*column_profiles).alias("columns"))
        profile_dfs.append(
            stats_df.select(lit(table_name).alias("table_name"), inline("columns"))
        )
    return reduce(DataFrame.union, profile_dfs)


def _profile_column(name: str, position: int, data_type: str, distinct: bool) -> Column:
    column = col(quoted(name))
    char_count = (
        zeroifnull(F.sum(length(column))) if data_type == "string" else lit(None)
    )
    stats = {
        "column_name": lit(name),
        "column_position": lit(position),
        "data_type": lit(data_type),
        "row_count": count("*"),
        "null_count": count("*") - count(column),
        "text_chars": char_count.cast("bigint"),
    }
    if distinct:
        # Hash first so the sketch accepts any type and does not ignore empty strings.
        sketch = hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), _SKETCH_BITS
        )
        stats["approx_distinct"] = hll_sketch_estimate(sketch)
    return struct(*(expr.alias(stat_name) for stat_name, expr in stats.items()))
