"""Test streaming exact deduplication against a reference that groups rows by text."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import length
from pyspark.sql.types import StructType

from smeltery.llm.exact_dedup import DuplicateRegistry, build_duplicate_registry
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, lowercase_ascii
from tests.support import create_arrow_table, collect_sorted_tuples

SCHEMA = "doc_id long, text string"
ROWS = [
    (1, "Same"),
    (3, "sAME"),
    (2, "same "),
    (4, "É"),
    (5, "é"),
    (6, "éA"),
    (7, "éa"),
]
ROWS += [(8, LONG_TEXT), *EDGE_CASE_ROWS]
RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def compute_expected_dedup(rows: list[tuple]) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    return Counter(
        (doc_id, ids[-1], len(ids), position == len(ids))
        for ids in ids_by_text.values()
        for position, doc_id in enumerate(ids, 1)
    )


def test_keeps_one_row_per_distinct_text(spark):
    input_df = documents(spark, ROWS)
    registry = build_duplicate_registry(input_df)
    assert Counter(
        collect_sorted_tuples(registry.verdicts(), *RESULT_COLUMNS)
    ) == compute_expected_dedup(ROWS)
    deduplicated_df = registry.survivors()
    assert deduplicated_df.columns == input_df.columns
    expected_ids = Counter(
        (doc_id,)
        for doc_id, *_, is_kept in compute_expected_dedup(ROWS).elements()
        if is_kept
    )
    assert Counter(collect_sorted_tuples(deduplicated_df, "doc_id")) == expected_ids


def test_persists_state_across_runs_and_resolves_hash_collisions(spark, tmp_path):
    source_dir = tmp_path / "odd [name] {1}"
    source_dir.mkdir()
    for batch_index, batch_rows in enumerate((ROWS[::2], ROWS[1::2], [])):
        if batch_rows:
            pq.write_table(
                create_arrow_table(SCHEMA, batch_rows),
                source_dir / f"{batch_index}.parquet",
            )
        registry = DuplicateRegistry(
            spark,
            str(source_dir),
            StructType.fromDDL(SCHEMA),
            str(tmp_path / "register"),
            digest=lambda text: length(text) % 2,
        ).catch_up()
    assert Counter(
        collect_sorted_tuples(registry.verdicts(), *RESULT_COLUMNS)
    ) == compute_expected_dedup(ROWS)
    assert any((tmp_path / "register").rglob("*.sst"))


def test_plain_file_scan_is_streamed_from_source_path(spark, small_data):
    path = str(Path(small_data) / "documents.parquet")
    assert build_duplicate_registry(spark.read.parquet(path)).source.endswith(path)


def test_handles_empty_input(spark):
    registry = build_duplicate_registry(documents(spark, []))
    assert (
        collect_sorted_tuples(registry.verdicts(), *RESULT_COLUMNS)
        == collect_sorted_tuples(registry.survivors(), "doc_id")
        == []
    )
