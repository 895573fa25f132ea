"""Raw input tables."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from smeltery.session import prepare_session
from smeltery.sources.files import join_path

Reader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Source:
    """A source's schema and the raw Parquet table that stores it.

    Several small sources may share a table, distinguished by its ``source_file`` column.
    """

    schema: str
    table: str
    source_file: str | None = None


def read_raw(
    spark: SparkSession, folder: str, table: str, schema: str | None = None
) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, a file or a folder of shards, with timestamps in UTC."""
    prepare_session(spark)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(join_path(folder, f"{table}.parquet"))


def folder_reader(
    spark: SparkSession, folder: str, sources: Mapping[str, Source]
) -> Reader:
    """Return a function that reads sources by name from a folder of raw Parquet tables."""

    def read_source(name: str) -> DataFrame:
        source = sources[name]
        if source.source_file is None:
            return read_raw(spark, folder, source.table, source.schema)
        combined_df = read_raw(
            spark, folder, source.table, f"source_file string, {source.schema}"
        )
        return combined_df.filter(col("source_file") == source.source_file).drop(
            "source_file"
        )

    return read_source


def days(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a date spine with one row per ``date_day``, including the start and end dates."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date_day")
    )


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"the input lacks {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def require_sources(sources: Mapping[str, Source], names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any name is not a known source."""
    unknown = sorted(set(names) - set(sources))
    if unknown:
        raise ValueError(
            f"no source {', '.join(unknown)}; there are {', '.join(sources)}"
        )
