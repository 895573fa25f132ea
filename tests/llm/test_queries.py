"""Tests comparing queries with their reference SQL, where a SQL equivalent exists."""

import pytest

from smeltery.llm import queries
from smeltery.llm.__main__ import main
from smeltery.statements import build_sql_statement
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("name", ["url_verdicts", "repeated_lines", "exact_copies"])
def test_query_matches_reference_sql(spark, medium_data, name):
    expected = run_sql(medium_data, build_sql_statement("llm", name))
    assert_same_rows(getattr(queries, name)(spark, medium_data), expected)


def test_cli_writes_query_result(spark, small_data, tmp_path):
    main(["page_texts", "--source", small_data, "--target", str(tmp_path)])
    saved_df = spark.read.parquet(str(tmp_path / "page_texts"))
    assert_same_rows(saved_df, queries.page_texts(spark, small_data))
