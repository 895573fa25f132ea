"""Tables stored as plain Parquet folders, compatible with any Parquet reader."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from smeltery.sources import files
from smeltery.sources.scratch import allocate_scratch_path
from smeltery.sources.swaps import (
    WHOLE_FOLDER,
    Swap,
    recover_pending_swap,
    write_and_swap,
)

# Written after the data, so it also marks a table as complete.
_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class TableLayout:
    """Partitioning, clustering and compression settings for a table.

    Files are range-partitioned on ``cluster_by``, which should end in a table key so that skewed
    values are split across tasks. ``tiny`` partitions, such as the days of one month, are never
    split and get one file each. ``compression`` defaults to the session's codec.
    """

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    tiny: bool = False
    compression: str | None = None


@dataclass(frozen=True)
class Table:
    """A single-writer Parquet table in which a failed write never loses committed data."""

    spark: SparkSession
    path: str
    layout: TableLayout = TableLayout()

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return bool(self._schema_note(self._current()[0]))

    def read(self) -> DataFrame:
        """Read the table with the types and column order it was written with.

        Once a swap is committed, this returns the new data even if renames are still pending.
        """
        folder, swap = self._current()
        schema_json = self._schema_note(folder)
        if not schema_json:
            raise FileNotFoundError(f"no complete table at {self.path}")
        schema = StructType.fromJson(json.loads(schema_json))
        df = self.spark.read.schema(schema).parquet(folder)
        if swap:
            stale_partitions = [
                _parse_partition_value(name)
                for name in (*swap.leaving, *swap.waiting())
            ]
            staged_df = self.spark.read.schema(schema).parquet(swap.staged)
            df = df.filter(
                ~self._lies_in(stale_partitions).eqNullSafe(True)
            ).unionByName(staged_df)
        return df.to(schema)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""

        def write_staged(staging_path: str) -> None:
            self._writer(df).parquet(staging_path)
            schema_json = df.schema.toNullable().json()
            files.write_text_file(
                self.spark, files.join_path(staging_path, _SCHEMA_FILE), schema_json
            )

        write_and_swap(self.spark, self.path, write_staged)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        recover_pending_swap(self.spark, self.path)
        if self.exists():
            self._writer(df).mode("append").parquet(self.path)
        else:
            self.replace(df)

    def create_if_absent(self, template_df: DataFrame) -> None:
        """Create an empty table with the schema of ``template_df`` if the table does not exist."""
        if not self.exists():
            self.replace(template_df.limit(0))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df`` as sorted strings."""
        values_df = df.select(col(self.layout.partition_by).cast("string")).distinct()
        return sorted(value for (value,) in values_df.collect())

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        return self.read().filter(self._lies_in(partitions))

    def replace_partitions(self, df: DataFrame, partitions: Sequence[str]) -> None:
        """Overwrite the given partitions with ``df``, which may be derived from the table itself."""
        if partitions:
            target_values = set(partitions)
            recover_pending_swap(self.spark, self.path)
            existing_folders = files.list_partition_folders(self.spark, self.path)
            target_folders = [
                name
                for name in existing_folders
                if _parse_partition_value(name) in target_values
            ]
            write_and_swap(
                self.spark, self.path, self._writer(df).parquet, target_folders
            )

    def _current(self) -> tuple[str, Swap | None]:
        """Return the table's current data folder and its pending partition swap, if any."""
        swap = Swap.pending(self.spark, self.path)
        if swap and WHOLE_FOLDER in swap.arriving:
            return swap.staged if swap.waiting() else self.path, None
        return self.path, swap

    def _schema_note(self, folder: str) -> str | None:
        return files.read_text_file(self.spark, files.join_path(folder, _SCHEMA_FILE))

    def _lies_in(self, partitions: Sequence[str]) -> Column:
        return col(self.layout.partition_by).cast("string").isin(*partitions)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = [self.layout.partition_by] if self.layout.partition_by else []
        sort_cols = [*partition_cols, *self.layout.cluster_by]
        options = (
            {"compression": self.layout.compression} if self.layout.compression else {}
        )
        if not sort_cols:
            return df.write.options(**options)
        if self.layout.tiny:
            repartitioned_df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_cols
            )
        elif not self.layout.cluster_by:
            repartitioned_df = df.hint("rebalance", *partition_cols)
        elif partition_cols:
            # Sizing by bytes alone would leave a few tasks writing hundreds of table partitions.
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            repartitioned_df = df.repartitionByRange(num_partitions, *sort_cols)
        else:
            repartitioned_df = df.repartitionByRange(*sort_cols)
        return (
            repartitioned_df.sortWithinPartitions(*sort_cols)
            .write.options(**options)
            .partitionBy(*partition_cols)
        )


def get_output_table(
    spark: SparkSession,
    target: str | None,
    name: str,
    layout: TableLayout = TableLayout(),
) -> Table:
    """Return the table ``name`` under ``target``, or under a new scratch path if that is unset."""
    return Table(
        spark,
        files.join_path(target or allocate_scratch_path(spark, "output"), name),
        layout,
    )


def materialize_table(df: DataFrame, target: str | None, name: str) -> DataFrame:
    """Overwrite the output table ``name`` with ``df`` and read it back."""
    table = get_output_table(df.sparkSession, target, name)
    table.replace(df)
    return table.read()


def _parse_partition_value(partition_folder: str) -> str:
    return unquote(partition_folder.partition("=")[2])
