"""A sort-merge range join that matches keys to their prefixes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    last,
    left,
    length,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from smeltery.llm.runtime import store

# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def with_prefix_stacks(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column with all prefixes matching each point's key, shortest first.

    Both inputs need a non-empty string ``key``, and both may be large. Each prefix defines the
    interval of keys that start with it, and any two intervals are nested or disjoint. A sweep line
    visits interval endpoints and points in sorted order: a start pushes its prefix, an end pops
    it, and a point reads the current stack.

    The events are range-partitioned and swept in parallel, each partition starting from the final
    stack of the preceding ones. Points with the same key are distributed across partitions by
    their other columns.
    """
    other_columns = [name for name in points.columns if name != "key"]
    point_events = points.withColumns(
        {"at": col("key").cast("binary"), "is_point": lit(True)}
    )
    events = point_events.unionByName(
        _interval_endpoints(prefixes), allowMissingColumns=True
    )
    # Partition boundaries are sampled, so materialize the result before reading it twice.
    partitioned_events = store(
        events.repartitionByRange("at", "is_point", *other_columns).withColumn(
            "range", spark_partition_id()
        )
    )
    sweep_window = (
        Window.partitionBy("range")
        .orderBy(asc_nulls_first("at"), "is_point")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_events.unionByName(
            _initial_stacks(partitioned_events), allowMissingColumns=True
        )
        .withColumn("stack", last("stack", ignorenulls=True).over(sweep_window))
        .filter("is_point")
        .select(*points.columns, coalesce("stack", array()).alias("stack"))
    )


def _interval_endpoints(prefixes: DataFrame) -> DataFrame:
    """Return a push event and a pop event per prefix, each with the resulting stack."""
    key = col("key")
    distinct_prefixes = prefixes.select("key").distinct()
    stacks = (
        distinct_prefixes.select(
            "key", explode(sequence(lit(1), length(key))).alias("length")
        )
        .select("key", left(key, col("length")).alias("outer"))
        .join(distinct_prefixes.toDF("outer"), "outer", "left_semi")
        .groupBy("key")
        .agg(sort_array(collect_list("outer")).alias("stack"))
    )
    start = key.cast("binary")
    push = struct(start.alias("at"), "stack")
    pop = struct(
        concat(start, lit(_UPPER_BOUND_SENTINEL)).alias("at"),
        F.slice("stack", 1, size("stack") - 1).alias("stack"),
    )
    return stacks.select(inline(array(push, pop)), lit(False).alias("is_point"))


def _initial_stacks(partitioned_events: DataFrame) -> DataFrame:
    """Return each partition's initial stack, from the last endpoint in preceding partitions."""
    final_stack = max_by("stack", when(~col("is_point"), col("at")))
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned_events.groupBy("range")
        .agg(final_stack.alias("stack"))
        .withColumn("stack", last("stack", ignorenulls=True).over(preceding_window))
    )
