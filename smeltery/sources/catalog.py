"""Publish Parquet folders to the Spark catalog and export catalog tables to Parquet."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from smeltery.plans.outcomes import SKIPPED, Outcome, require_settings, run_steps
from smeltery.sources import files
from smeltery.sources.swaps import write_and_swap

_LAYER_PREFIX = re.compile(r"^(bronze|silver|gold)_")


@dataclass(frozen=True)
class Folder:
    """A Parquet folder and its schema, which is inferred from the files if omitted."""

    path: str
    schema: StructType | None = None


def quoted(*parts: str) -> str:
    """Build a dot-separated SQL identifier with each part escaped and backtick-quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse directory."""
    location_sql = _location_clause(spark, location) if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_sql}")


def external_table_ddl(
    spark: SparkSession, database: str, name: str, folder: Folder
) -> str:
    """Build the DDL that registers a folder as an external table, including nested types."""
    schema = folder.schema or spark.read.parquet(folder.path).schema
    partition_cols = ", ".join(map(quoted, _partition_columns(spark, folder.path)))
    return (
        f"CREATE TABLE {quoted(database, name)} ({schema.toNullable().toDDL()}) USING parquet "
        + (f"PARTITIONED BY ({partition_cols}) " if partition_cols else "")
        + _location_clause(spark, folder.path)
    )


def register_external_table(
    spark: SparkSession, database: str, name: str, folder: Folder
) -> None:
    """Create or replace an external table over a folder without modifying its files."""
    table = quoted(database, name)
    ddl = external_table_ddl(spark, database, name, folder)
    if spark.catalog.tableExists(table):
        # Dropping a managed table would also delete its data files.
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{database}.{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {table}")
    spark.sql(ddl)
    if _partition_columns(spark, folder.path):
        spark.catalog.recoverPartitions(table)


def published_name(name: str) -> str:
    """Return the table name without its bronze, silver or gold prefix."""
    return _LAYER_PREFIX.sub("", name)


def publish_tables(
    spark: SparkSession,
    folders: Mapping[str, Folder],
    source_database: str,
    target_database: str,
) -> list[Outcome]:
    """Register folders as external tables and copy each to a managed table for end users.

    Each copy overwrites the previous one and drops lineage columns, whose names start with an
    underscore. A failure in one table does not stop the others.
    """
    require_settings(source_database=source_database, target_database=target_database)
    if source_database.lower() == target_database.lower():
        raise ValueError("the source and target databases must differ")
    if len(set(map(published_name, folders))) < len(folders):
        raise ValueError("two folders would be published under one name")
    create_database(spark, source_database)
    create_database(spark, target_database)

    def publish_table(name: str) -> None:
        register_external_table(spark, source_database, name, folders[name])
        df = spark.table(quoted(source_database, name))
        output_df = df.drop(
            *(column for column in df.columns if column.startswith("_"))
        )
        target = quoted(target_database, published_name(name))
        output_df.write.saveAsTable(target, format="parquet", mode="overwrite")

    return run_steps(spark, folders, publish_table)


def export_layer(
    spark: SparkSession,
    database: str,
    target: str,
    single_file_tables: Collection[str] = (),
) -> list[Outcome]:
    """Export every table in a database to ``<target>/<table>`` as Snappy Parquet, skipping views.

    A previous export is replaced only once the new one is complete. Each table in
    ``single_file_tables`` is coalesced into one file, so it is written by a single task.
    """
    require_settings(database=database, target=target)
    entries = [
        entry
        for entry in spark.catalog.listTables(quoted(database))
        if not entry.isTemporary
    ]

    def export_table(name: str) -> None:
        df = spark.table(quoted(database, name))
        output_path = files.qualify_path(spark, files.join_path(target, name))
        if f"{_get_table_location(spark, database, name)}/".startswith(
            f"{output_path}/"
        ):
            raise ValueError(f"{output_path} holds the table itself")
        output_df = df.coalesce(1) if name in single_file_tables else df
        write_and_swap(
            spark, output_path, output_df.write.option("compression", "snappy").parquet
        )

    tables = [entry.name for entry in entries if entry.tableType != "VIEW"]
    if unknown_tables := sorted(set(single_file_tables) - set(tables)):
        raise ValueError(f"{database} has no table {', '.join(unknown_tables)}")
    skipped_views = [
        Outcome(entry.name, SKIPPED, "a view")
        for entry in entries
        if entry.tableType == "VIEW"
    ]
    return run_steps(spark, tables, export_table) + skipped_views


def _get_table_location(spark: SparkSession, database: str, name: str) -> str:
    details = spark.sql(f"DESCRIBE EXTENDED {quoted(database, name)}")
    return files.qualify_path(
        spark, details.filter("col_name = 'Location'").collect()[-1].data_type
    )


def _partition_columns(spark: SparkSession, path: str) -> list[str]:
    for name in files.list_partition_folders(spark, path)[:1]:
        return [
            name.partition("=")[0],
            *_partition_columns(spark, files.join_path(path, name)),
        ]
    return []


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped_path = (
        files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"
