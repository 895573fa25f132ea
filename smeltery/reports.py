"""Report registry, with functions to run reports and export them for use outside Spark."""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json
from pyspark.sql.types import AtomicType

from smeltery.captures import queries as captures
from smeltery.operators.profile import profile_columns
from smeltery.plans.outcomes import raise_on_failure, run_steps
from smeltery.ratings import queries as ratings
from smeltery.retail import queries as retail
from smeltery.signs import queries as signs
from smeltery.sources.csv import DIALECT
from smeltery.sources.files import join_path
from smeltery.sources.scratch import allocate_scratch_path
from smeltery.sources.swaps import write_and_swap

_PREFIXES = {retail: "retail_", ratings: "ratings_", captures: "", signs: "sign_"}

REPORTS: dict[str, Callable[..., DataFrame | dict[str, DataFrame]]] = {
    prefix + name: function
    for module, prefix in _PREFIXES.items()
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# User-facing reports that no job otherwise persists.
EXPORT_REPORTS = (
    "career_pending_urls",
    "career_profile_merge",
    "ratings_quality_status",
    "sign_top5_scoring",
)

# CSV stores nulls as empty fields and empty strings as ""; timestamps keep microsecond precision.
_CSV_OPTIONS = {
    **DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
FORMATS = {"parquet": {}, "csv": _CSV_OPTIONS}
# Use a sentinel nullValue; with an empty one, Spark would also read "" as null.
_READ_BACK_OPTIONS = {"multiLine": True, "nullValue": "\x00null", "mode": "FAILFAST"}


@dataclass(frozen=True)
class Saved:
    """A saved report's output path and a DataFrame that reads from it."""

    path: str
    rows: DataFrame


def run_report(
    spark: SparkSession,
    name: str,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> dict[str, DataFrame]:
    """Run a report and return its DataFrames by name. Any tables it writes go under ``target``."""
    if name not in REPORTS:
        raise ValueError(f"no report {name!r}; there are {', '.join(REPORTS)}")
    accepted_params = inspect.signature(REPORTS[name]).parameters
    if as_of and "as_of" not in accepted_params:
        raise ValueError(f"{name} takes no as_of")
    optional_args = {"target": target, "as_of": as_of}
    result = REPORTS[name](
        spark,
        source,
        **{k: v for k, v in optional_args.items() if v and k in accepted_params},
    )
    return result if isinstance(result, dict) else {name: result}


def save_report(
    spark: SparkSession,
    name: str,
    source: str,
    file_format: str,
    target: str,
    as_of: date | None = None,
) -> list[Saved]:
    """Overwrite ``<target>/<name>.<format>``, a folder of part files, with the full report.

    CSV does not support nested types, so arrays and structs are serialized as JSON in that format.
    """
    if file_format not in FORMATS:
        raise ValueError(f"no format {file_format!r}; there are {', '.join(FORMATS)}")
    results = run_report(spark, name, source, target, as_of)
    return [
        _save_and_reload(df, join_path(target, result_name), file_format)
        for result_name, df in results.items()
    ]


def export_reports(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    names: Sequence[str] = EXPORT_REPORTS,
) -> DataFrame:
    """Export reports in every format and return column profiles of the written files."""
    target, profiles = target or allocate_scratch_path(spark, "reports"), {}

    def export_and_profile(name: str) -> None:
        (parquet_report,) = save_report(spark, name, folder, "parquet", target)
        csv_report = _save_and_reload(
            parquet_report.rows, join_path(target, name), "csv"
        )
        dfs_by_format = {"parquet": parquet_report.rows, "csv": csv_report.rows}
        profiles[name] = profile_columns(dfs_by_format, distinct=False).withColumn(
            "report", lit(name)
        )

    raise_on_failure(run_steps(spark, names, export_and_profile))
    return reduce(DataFrame.union, profiles.values()).selectExpr(
        "report",
        "table_name AS file_format",
        "column_name",
        "column_position",
        "row_count",
        "row_count - null_count AS filled_count",
        "text_chars",
    )


def _save_and_reload(df: DataFrame, base_path: str, file_format: str) -> Saved:
    spark = df.sparkSession
    path = f"{base_path}.{file_format}"
    options = FORMATS[file_format]
    if file_format == "csv":
        nested_cols = [
            field.name
            for field in df.schema
            if not isinstance(field.dataType, AtomicType)
        ]
        df = df.withColumns({name: to_json(name) for name in nested_cols})
    write_and_swap(spark, path, df.write.format(file_format).options(**options).save)
    return Saved(
        path,
        spark.read.load(path, file_format, df.schema, **options, **_READ_BACK_OPTIONS),
    )
