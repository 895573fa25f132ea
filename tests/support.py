"""Helpers for building small inputs and comparing results."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.sources.raw import Source


def create_dataframe(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing keys become null; timestamps are UTC."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def create_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    """Create an Arrow table from tuples or dicts using a Spark DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def write_raw_tables(
    data_dir: Path, sources: Mapping[str, Source], rows_by_source: Mapping[str, list]
) -> str:
    """Write each source's rows to its raw Parquet table; sources without rows are left empty."""
    parts_by_table = defaultdict(list)
    for source_name, source in sources.items():
        part = create_arrow_table(source.schema, rows_by_source.get(source_name, []))
        if source.source_file:
            source_files = pa.array([source.source_file] * len(part), pa.string())
            part = part.append_column("source_file", source_files)
        parts_by_table[source.table].append(part)
    data_dir.mkdir(exist_ok=True)
    for table_name, parts in parts_by_table.items():
        combined_table = pa.concat_tables(parts, promote_options="default")
        pq.write_table(combined_table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def find_parquet_files(directory: str | Path) -> set[Path]:
    """Find Parquet files recursively. Every write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(file).num_rows for file in files)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps as naive UTC datetimes."""
    return [
        {
            k: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


@contextmanager
def side_by_side(
    names: Iterable[str], query: Callable[[str], DataFrame]
) -> Iterator[dict[str, Future]]:
    """Run named queries concurrently, since one query on small tables leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda query_name: collect_dicts(query(query_name)), name)
            for name in names
        }
        pool.shutdown(cancel_futures=True)


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB with the raw tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs have the same rows, in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_dicts(data) if isinstance(data, DataFrame) else data,
            key=_row_sort_key,
        )
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns differ: {row.keys() ^ expected_row.keys()}"
        differences = {
            k: (row[k], expected_row[k])
            for k in row
            if not _is_close(row[k], expected_row[k])
        }
        assert not differences, f"{differences} in {row}"


def assert_model_matches(df: DataFrame, expected: list[dict]) -> None:
    """Assert that a model's output matches the expected rows, ignoring its extra columns."""
    assert_same_rows(df.select(*expected[0]) if expected else df, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_input_rows(spark: SparkSession, job_group: str) -> int:
    """Count the input rows read or generated across all stages of a completed job group."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_is_close(a[key], b[key]) for key in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b


def _row_sort_key(row: dict) -> tuple:
    exact_fields = {
        name: value
        for name, value in row.items()
        if not isinstance(value, (float, list))
    }
    return _sort_key(exact_fields), _sort_key(row)


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        return 1, tuple((key, _sort_key(value[key])) for key in sorted(value))
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    return (
        (0,)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )
