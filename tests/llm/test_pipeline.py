"""Tests for the corpus pipeline using synthetic documents with injected defects."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from smeltery.llm.runtime import store
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_arrow_table, collect_sorted_tuples


def write_tables(data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    pq.write_table(
        create_arrow_table("doc_id long, text string", rows),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table("doc_id long, toxic int", labels),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(100, doc_id)) for doc_id in range(100)]
    # A nonsense word stands in for a toxic term.
    toxic_rows = [
        (doc_id, generate_text(100, doc_id) + " blorgwump" * 4)
        for doc_id in range(100, 140)
    ]
    rows = [
        *clean_rows,
        *toxic_rows,
        (200, clean_rows[0][1].replace("a", "A")),
        (201, clean_rows[1][1] + " more"),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(20, 130)]
    data_dir = write_tables(tmp_path, rows, labels)
    expected_dropped_ids = {
        "toxicity": list(range(100, 140)),
        "exact_dedup": [0, 9001, None, None, 9004],
        "near_dedup": [201, 2**63 - 1],
    }

    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    remaining_ids = Counter(row[:1] for row in rows + EDGE_CASE_ROWS)
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(expected_dropped_ids)
    for name, stage in filter_stages:
        filtered_df = store(stage(spark, docs_df, data_dir))
        remaining_ids -= Counter((doc_id,) for doc_id in expected_dropped_ids[name])
        assert (
            filtered_df.columns == docs_df.columns
            and Counter(collect_sorted_tuples(filtered_df, "doc_id")) == remaining_ids
        ), name
        docs_df = filtered_df
    assert (
        Counter(
            collect_sorted_tuples(
                packing_stage(spark, docs_df, data_dir).filter("piece = 0"), "doc_id"
            )
        )
        == remaining_ids
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, write_tables(tmp_path, [], []))
        )
        == []
    )
