"""Tests for Parquet tables, key-based merges and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from smeltery.operators.changes import apply_changes, diff_snapshots
from smeltery.sources import files, scratch
from smeltery.sources.deltas import DeltaLog
from smeltery.sources.tables import TableLayout, Table
from tests.support import (
    find_parquet_files,
    get_executed_plan,
    create_dataframe,
    collect_sorted_tuples,
)

SCHEMA = "month date, id int, note string"
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
ROWS = [(JAN, 1, "a"), (FEB, 2, None), (MAR, 3, "c")]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    monthly_table = Table(spark, str(tmp_path / "table"), TableLayout("month", ("id",)))
    monthly_table.replace(create_dataframe(spark, SCHEMA, ROWS))
    return monthly_table


def test_replace_keeps_column_order_and_drops_old_partitions(spark, table, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for rows in ([(None, 9, "undated")], []):
        table.replace(create_dataframe(spark, SCHEMA, rows))
        assert table.read().dtypes == [
            ("month", "date"),
            ("id", "int"),
            ("note", "string"),
        ]
        assert collect_sorted_tuples(table.read()) == rows


def test_failed_write_preserves_existing_data(spark, table, tmp_path):
    failing_df = spark.range(9).filter("assert_true(id < 8, 'broken row') IS NULL")
    for path in (table.path, str(tmp_path / "first")):
        with pytest.raises(Exception, match="broken row"):
            Table(spark, path).replace(failing_df)
    parquet_df = spark.read.parquet(table.path)
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(parquet_df, "month", "id", "note")
        == ROWS
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "first")).read()


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("precious")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        Table(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "thesis.txt").exists()


def test_skewed_partition_is_split_into_files_with_disjoint_key_ranges(spark, table):
    table.replace(
        spark.range(9000).select(lit(JAN).alias("month"), F.hash("id").alias("id"))
    )
    ids_per_file = sorted(
        pq.read_table(file)["id"].to_pylist() for file in find_parquet_files(table.path)
    )
    assert len(ids_per_file) > 1
    all_ids = [value for values in ids_per_file for value in values]
    assert all_ids == sorted(all_ids)


def test_read_partitions_applies_partition_pruning(table):
    df = table.read_partitions(["2024-02-01"])
    assert collect_sorted_tuples(df) == [ROWS[1]]
    assert "PartitionFilters: []" not in get_executed_plan(df)
    assert table.read_partitions([]).isEmpty()


def test_merge_applies_changes_and_rewrites_only_affected_partitions(spark, table):
    unchanged_files = find_parquet_files(Path(table.path) / "month=2024-02-01")
    new_rows = [(FEB, 2, None), (MAR, 1, "a"), (MAR, 4, "d")]
    changes_df = scratch.materialize(
        diff_snapshots(table.read(), create_dataframe(spark, SCHEMA, new_rows), ["id"])
    )
    assert dict(collect_sorted_tuples(changes_df, "id", "action")) == {
        1: "update",
        2: "unchanged",
        3: "delete",
        4: "insert",
    }
    assert apply_changes(table, changes_df, ["id"]) == ["2024-01-01", "2024-03-01"]
    assert collect_sorted_tuples(table.read()) == new_rows
    assert unchanged_files <= find_parquet_files(table.path)


@pytest.mark.parametrize(
    ("whole", "renames"),
    [(True, 0), (True, 1), (False, 0), (False, 1), (False, 2), (False, 3)],
)
def test_interrupted_replace_is_atomic(spark, table, monkeypatch, whole, renames):
    allowed_renames = iter(range(renames))
    original_move = files.move

    def move_or_fail(*args):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_move(*args)

    changed_rows = [(JAN, 5, "e"), (date(2024, 4, 1), 6, "f")]
    expected = sorted([*changed_rows, ROWS[2]])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_fail)
        if whole:
            table.replace(create_dataframe(spark, SCHEMA, expected))
        else:
            months = ["2024-01-01", "2024-02-01", "2024-04-01"]
            table.replace_partitions(
                create_dataframe(spark, SCHEMA, changed_rows), months
            )
    assert collect_sorted_tuples(table.read()) == expected

    table.append(create_dataframe(spark, SCHEMA, []))
    assert (
        collect_sorted_tuples(spark.read.parquet(table.path), "month", "id", "note")
        == expected
    )


def test_delta_log_compacts_and_ignores_replays_and_failed_appends(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    log = DeltaLog(spark, str(tmp_path), "id long, n long", sum_by_id, ("id",))
    batch_df = spark.range(2, numPartitions=1).withColumn("n", lit(1))
    assert collect_sorted_tuples(log.read()) == []
    with pytest.raises(Exception, match="broken row"):
        log.append(batch_df.filter("assert_true(id < 1, 'broken row') IS NULL"), 0)
    for batch_id in (*range(18), 17, 3):
        log.append(batch_df, batch_id)
    assert collect_sorted_tuples(log.read()) == [(0, 18), (1, 18)]
    entries_read = {Path(file).parent.name for file in log.read().inputFiles()}
    assert entries_read == {"entry-16", "entry-17", "entry-18"}


def test_short_lived_removes_only_scratch_files_created_in_scope(spark):
    def materialize_and_get_file(df) -> Path:
        return Path(urlparse(scratch.materialize(df).inputFiles()[0]).path)

    outer_file = materialize_and_get_file(spark.range(1))
    with scratch.short_lived(spark):
        inner_file = materialize_and_get_file(spark.range(1))
    assert outer_file.is_relative_to(urlparse(scratch.get_scratch_root(spark)).path)
    assert outer_file.exists() and not inner_file.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
