"""Diff table snapshots and merge the changes into a stored table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct

from smeltery.functions.labels import first_match
from smeltery.sources.tables import Table


def diff_snapshots(
    before: DataFrame,
    after: DataFrame,
    key_columns: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Compare two snapshots of a table by their unique key.

    The result has the key columns, ``action`` (insert, delete, update or unchanged) and the full
    rows as ``before`` and ``after`` structs. Comparison is null-safe and skips ``ignore`` columns.
    """
    compared_columns = [name for name in after.columns if name not in ignore]
    old, new = (
        snapshot.select(*key_columns, struct(*after.columns).alias(side))
        for side, snapshot in (("before", before), ("after", after))
    )
    old_values, new_values = (
        struct(*(f"{side}.{name}" for name in compared_columns))
        for side in ("before", "after")
    )
    action = first_match(
        {
            "insert": isnull("before"),
            "delete": isnull("after"),
            "update": old_values != new_values,
        },
        "unchanged",
    )
    return old.join(new, list(key_columns), "full").withColumn("action", action)


def apply_changes(table: Table, changes: DataFrame, key_columns: Sequence[str]) -> list:
    """Apply the output of ``diff_snapshots`` and return the rewritten partitions.

    ``changes`` must be materialized, since it is read several times while the table is modified.
    """
    changed_rows = changes.filter(col("action") != "unchanged")
    old_rows = changed_rows.filter(isnotnull("before")).select("before.*")
    upserts = changed_rows.filter(isnotnull("after")).select("after.*")
    partitions = table.partitions_of(old_rows.unionByName(upserts))
    unchanged_rows = table.read_partitions(partitions).join(
        changed_rows, list(key_columns), "left_anti"
    )
    table.replace_partitions(upserts.unionByName(unchanged_rows), partitions)
    return partitions
