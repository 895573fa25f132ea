"""Infer schemas and detect type conflicts from the footers of Parquet files under a prefix."""

import json
import logging
from dataclasses import dataclass
from functools import reduce
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    desc,
    expr,
    get,
    lit,
    posexplode,
    substr,
    substring_index,
    udf,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from smeltery.operators.dedupe import first_per_key
from smeltery.plans.outcomes import require_settings
from smeltery.shipping import ship_library
from smeltery.sources import catalog, files
from smeltery.sources.scratch import materialize

EXTERNAL_DATABASE = "external"
MANAGED_DATABASE = "managed"

_FOOTER_SCHEMA = "struct<file_rows: bigint, names: array<string>, types: array<string>, error: string>"
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
# A Parquet file ends with its footer, a 4-byte little-endian footer length, and 4 magic bytes.
_FOOTER_BYTES_EXPR = """substring(content, -int(least(length, 8 + bigint(conv(concat('0', hex(concat(
    substring(content, -5, 1), substring(content, -6, 1),
    substring(content, -7, 1), substring(content, -8, 1)))), 16, 10)))))"""

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SchemaReport:
    """Row counts per folder, column and data type, plus the files that could not be read."""

    columns: DataFrame
    unreadable: DataFrame


def inspect_prefix(spark: SparkSession, prefix: str) -> SchemaReport:
    """Inspect every ``.parquet`` file in the folders under a prefix, ignoring empty files.

    Executors read the files in parallel and fetch only their footers. Files that cannot be opened
    directly, e.g. because only Hadoop has the connector or credentials, fall back to Spark's reader.
    """
    ship_library(spark)
    root = files.qualify_path(spark, prefix)
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    relative_path = substr("path", lit(len(root.rstrip("/")) + 2))
    files_df = reader.load(root, pathGlobFilter="*.parquet").where(
        relative_path.contains("/")
    )
    footer_udf = udf(_read_footer, _FOOTER_SCHEMA, useArrow=True)

    def read_footers(df: DataFrame, source: str) -> DataFrame:
        parsed_df = df.select("path", footer_udf(expr(source)).alias("footer"))
        return materialize(parsed_df.select("path", "footer.*"))

    direct_df = read_footers(files_df, "_metadata.file_path")
    failed_paths = [
        files.escape_glob(path)
        for (path,) in direct_df.where("error != ''")[["path"]].collect()
    ]
    fallback_dfs = (
        [read_footers(reader.load(failed_paths), _FOOTER_BYTES_EXPR)]
        if failed_paths
        else []
    )
    footers_df = reduce(DataFrame.union, fallback_dfs, direct_df.where("error IS NULL"))
    footers_df = footers_df.withColumn(
        "folder_name", substring_index(relative_path, "/", 1)
    )
    unreadable_df = footers_df.where("error IS NOT NULL").select(
        "folder_name", "path", "error"
    )
    return SchemaReport(
        materialize(_summarize_column_types(footers_df.where("file_rows > 0"))),
        unreadable_df,
    )


def write_table_ddl(spark: SparkSession, prefix: str, target: str) -> SchemaReport:
    """Inspect a prefix and write ``<folder>.sql`` for each table folder, and a ``summary.json``.

    The DDL creates an external table and a managed copy. A column with conflicting types gets the
    type used by the most rows. Type conflicts and unreadable files are logged.
    """
    require_settings(prefix=prefix, target=target)
    report = inspect_prefix(spark, prefix)
    for file in report.unreadable.toLocalIterator():
        _log.warning("cannot read %s: %s", file.path, file.error)
    frequency_order = [desc("row_count"), asc("data_type")]
    resolved_df = first_per_key(
        report.columns, ["folder_name", "column_name"], frequency_order
    )
    summary: dict[str, dict] = {}
    for column in resolved_df.orderBy(
        "folder_name", "position", "column_name"
    ).collect():
        location = files.qualify_path(
            spark, files.join_path(prefix, column.folder_name)
        )
        table = summary.setdefault(
            column.folder_name, {"location": location, "columns": {}}
        )
        table["columns"][column.column_name] = column.data_type
        if not column.is_consistent:
            _log.warning(
                "%s.%s has several types", column.folder_name, column.column_name
            )
    for name, table in summary.items():
        statements = _build_ddl_statements(spark, name, **table)
        files.write_text_file(spark, files.join_path(target, f"{name}.sql"), statements)
    files.write_text_file(
        spark, files.join_path(target, "summary.json"), json.dumps(summary, indent=2)
    )
    return report


def _read_footer(source: str | bytes) -> dict:
    """Return the row count and schema, or the read error, given a file's URI or trailing bytes."""
    try:
        if isinstance(source, str):
            # Map Hadoop's s3a and s3n schemes to the s3 scheme that Arrow expects.
            uri = urlparse(source)
            scheme = "s3" if uri.scheme in ("s3a", "s3n") else uri.scheme
            footer = pq.read_metadata(uri._replace(scheme=scheme).geturl())
        else:
            footer = pq.read_metadata(pa.BufferReader(source))
        schema_json = (footer.metadata or {}).get(_SPARK_SCHEMA_KEY)
        if schema_json:
            schema = StructType.fromJson(json.loads(schema_json))
        else:
            schema = from_arrow_schema(
                footer.schema.to_arrow_schema(), prefer_timestamp_ntz=True
            )
    except (OSError, TypeError, pa.ArrowException) as error:
        return {"error": f"{type(error).__name__}: {error}"}
    types = [column.dataType.simpleString() for column in schema]
    return {"file_rows": footer.num_rows, "names": schema.names, "types": types}


def _summarize_column_types(footers_df: DataFrame) -> DataFrame:
    columns_df = footers_df.select(
        "*", posexplode("names").alias("position", "column_name")
    )
    type_counts_df = columns_df.groupBy(
        "folder_name", "column_name", get("types", "position").alias("data_type")
    ).agg(F.sum("file_rows").alias("row_count"), F.min("position").alias("position"))
    totals_df = footers_df.groupBy("folder_name").agg(
        F.sum("file_rows").alias("folder_rows")
    )
    is_consistent = expr("count(*) OVER (PARTITION BY folder_name, column_name) = 1")
    return type_counts_df.join(totals_df, "folder_name").withColumn(
        "is_consistent", is_consistent
    )


def _build_ddl_statements(
    spark: SparkSession, name: str, location: str, columns: dict[str, str]
) -> str:
    schema = ", ".join(
        f"{catalog.quoted(column)} {data_type}" for column, data_type in columns.items()
    )
    folder = catalog.Folder(location, StructType.fromDDL(schema))
    return (
        f"{catalog.external_table_ddl(spark, EXTERNAL_DATABASE, name, folder)};\n"
        f"CREATE TABLE {catalog.quoted(MANAGED_DATABASE, name)} USING parquet "
        f"AS SELECT * FROM {catalog.quoted(EXTERNAL_DATABASE, name)};\n"
    )
