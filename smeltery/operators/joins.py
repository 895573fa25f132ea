"""Joins that enrich a large table without assuming lookup table size or key distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits the skewed partition, but only if both sides read directly from a shuffle, and a table
    just grouped by the join key is not shuffled again. Adding a hash of the key to the join
    condition forces that shuffle, at the cost of shuffling the smaller side once more. Keys of
    different types are cast to their common type before hashing.
    """
    key_expr = col(join_key)
    if df.schema[join_key].dataType != lookup_df.schema[join_key].dataType:
        key_expr = key_expr.cast(
            df.select(join_key).union(lookup_df.select(join_key)).schema[0].dataType
        )
    key_hash = F.hash(key_expr)
    return (
        df.withColumn("_route", key_hash)
        .join(lookup_df.withColumn("_route", key_hash), [join_key, "_route"], how)
        .drop("_route")
    )


def with_totals(df: DataFrame, *totals_dfs: DataFrame) -> DataFrame:
    """Append the columns of ``totals_dfs``, each with at most one row, to every row of ``df``.

    Each is evaluated once as a scalar subquery. An empty DataFrame yields nulls.
    """
    for totals_df in totals_dfs:
        totals_subquery = totals_df.select(struct("*")).scalar()
        df = (
            df.withColumn("_totals", totals_subquery)
            .select("*", "_totals.*")
            .drop("_totals")
        )
    return df
