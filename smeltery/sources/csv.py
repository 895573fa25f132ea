"""Discover CSV sources, and read and write them without altering any values."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from smeltery.sources import files
from smeltery.sources.swaps import write_and_swap

# RFC 4180: embedded quotes are doubled, and leading and trailing whitespace is preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SUFFIX = ".csv"


def normalize_source_name(stem: str) -> str:
    """Lowercase a file stem and replace hyphens and spaces with underscores."""
    return stem.lower().replace("-", "_").replace(" ", "_")


def find_sources(
    spark: SparkSession, folder: str, nested: bool = False
) -> dict[str, list[str]]:
    """Return the paths of the CSV sources in a folder, grouped by source name.

    A source is a file, or a folder of part files, whose name ends in ``.csv`` (case-insensitive).
    Paths whose names match after ``normalize_source_name`` belong to the same source.
    """
    sources = defaultdict(list)
    pending_folders = [folder]
    while pending_folders:
        for entry in files.list_folder(spark, pending_folders.pop()):
            name = normalize_source_name(entry.name)
            if name.endswith(_SUFFIX):
                sources[name.removesuffix(_SUFFIX)].append(entry.path)
            elif nested and entry.is_folder:
                pending_folders.append(entry.path)
    return dict(sorted(sources.items()))


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str | None = None,
    aliases: Mapping[str, str] | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read a CSV source, failing on a bad header or malformed value instead of returning nulls.

    Columns are matched to the declared ``schema`` by header name, in any order, after applying
    ``aliases``. Without a schema the types are inferred, at the cost of a second pass.

    Strings may contain line breaks, so a file with string columns is read by one task. Setting
    ``single_line`` lets Spark split such files across tasks; those without strings always can be.
    """
    reader = spark.read.options(
        **DIALECT, mode="FAILFAST", enforceSchema=False, multiLine=not single_line
    )
    if schema is None:
        return reader.csv(list(paths), inferSchema=True)
    expected_schema = StructType.fromDDL(schema)
    column_mapping = {
        name: (aliases or {}).get(name, name)
        for name in reader.csv(list(paths)).columns
    }
    if sorted(column_mapping.values()) != sorted(expected_schema.names):
        raise ValueError(
            f"expected the columns {expected_schema.names}, found {list(column_mapping)}"
        )
    file_schema = StructType()
    for header, name in column_mapping.items():
        file_schema.add(header, expected_schema[name].dataType)
    has_string_columns = any(
        field.dataType == StringType() for field in expected_schema
    )
    df = reader.csv(
        list(paths), file_schema, multiLine=has_string_columns and not single_line
    )
    return df.withColumnsRenamed(column_mapping).select(*expected_schema.names)


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write or overwrite a folder of CSV part files, each with a header."""
    writer = df.write.options(**DIALECT, emptyValue="", compression=compression)
    write_and_swap(df.sparkSession, path, writer.csv)
