"""Definitions and CSV ingestion for the rating warehouse's six raw sources."""

from collections.abc import Collection, Iterable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from smeltery.operators.profile import count_nulls
from smeltery.plans.outcomes import Outcome, require_settings, run_steps
from smeltery.sources.catalog import create_database, quoted
from smeltery.sources.csv import find_sources, read_csv
from smeltery.sources.files import qualify_path
from smeltery.sources.raw import Reader, Source, folder_reader, require_sources

SOURCES = {
    "ratings": Source(
        "user_id bigint, movie_id bigint, rating double, timestamp_unix bigint",
        "movie_ratings",
    ),
    "tags": Source(
        "user_id bigint, movie_id bigint, tag string, timestamp_unix bigint",
        "movie_tags",
    ),
    "genome_scores": Source(
        "movie_id bigint, tag_id bigint, relevance double", "movie_genome_scores"
    ),
    "movies": Source(
        "movie_id bigint, title string, genres string", "movie_catalog", "movies.csv"
    ),
    "links": Source(
        "movie_id bigint, imdb_id bigint, tmdb_id double", "movie_catalog", "links.csv"
    ),
    "genome_tags": Source(
        "tag_id bigint, tag string", "movie_catalog", "genome-tags.csv"
    ),
}

# Alternative CSV headers mapped to their canonical column names.
HEADER_ALIASES = {
    "userId": "user_id",
    "movieId": "movie_id",
    "tagId": "tag_id",
    "imdbId": "imdb_id",
    "tmdbId": "tmdb_id",
    "timestamp": "timestamp_unix",
}

LINEAGE_COLUMNS = ("_ingestion_timestamp", "_source_file", "_source_bucket")

_TABLE_PREFIX = "bronze_"


def from_folder(spark: SparkSession, folder: str) -> Reader:
    """Return a reader for sources stored in a folder of raw Parquet tables."""
    return folder_reader(spark, folder, SOURCES)


def from_database(spark: SparkSession, database: str) -> Reader:
    """Return a reader for the bronze tables written by ``ingest``, without lineage columns."""
    return lambda name: spark.table(quoted(database, _TABLE_PREFIX + name)).drop(
        *LINEAGE_COLUMNS
    )


def ingest(
    spark: SparkSession, prefix: str, database: str, single_line: Collection[str] = ()
) -> list[Outcome]:
    """Load each CSV source found recursively under ``prefix``, overwriting ``bronze_<source>``.

    No cleaning is applied. Each row records its ingestion time, source file and storage root.
    Sources listed in ``single_line`` must have no embedded newlines, which lets Spark split a file
    across tasks. A failure in one source does not stop the others.
    """
    require_settings(prefix=prefix, database=database)
    require_sources(SOURCES, single_line)
    source_paths = find_sources(spark, prefix, nested=True)
    if not source_paths:
        raise FileNotFoundError(f"no CSV sources under {prefix}")
    create_database(spark, database)
    loaded_at = datetime.now(UTC)
    storage_root = qualify_path(spark, prefix)

    def load_table(table: str) -> None:
        source_name = table.removeprefix(_TABLE_PREFIX)
        schema = SOURCES[source_name].schema if source_name in SOURCES else None
        df = read_csv(
            spark,
            source_paths[source_name],
            schema,
            HEADER_ALIASES,
            source_name in single_line,
        )
        lineage = (lit(loaded_at), col("_metadata.file_path"), lit(storage_root))
        df.withColumns(dict(zip(LINEAGE_COLUMNS, lineage))).write.saveAsTable(
            quoted(database, table), format="parquet", mode="overwrite"
        )

    return run_steps(spark, [_TABLE_PREFIX + name for name in source_paths], load_table)


def build_ingestion_report(
    spark: SparkSession, database: str, tables: Iterable[str]
) -> DataFrame:
    """Count rows, columns, null data cells and rows with complete lineage per bronze table."""
    has_lineage = expr(" AND ".join(f"{name} IS NOT NULL" for name in LINEAGE_COLUMNS))

    def profile_table(table: str) -> DataFrame:
        df = spark.table(quoted(database, table))
        return df.select(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            count_nulls(df.drop(*LINEAGE_COLUMNS).columns).alias("null_cells"),
            count_if(has_lineage).alias("rows_with_lineage"),
        )

    return reduce(DataFrame.union, map(profile_table, tables))
