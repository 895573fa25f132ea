"""Test that saved reports preserve all values."""

from datetime import datetime

import pytest

from smeltery import reports
from tests.support import create_dataframe, collect_sorted_tuples
from tests.test_loading import EDGE_CASE_TEXTS


@pytest.mark.parametrize("file_format", reports.FORMATS)
def test_round_trip_preserves_values(spark, tmp_path, monkeypatch, file_format):
    timestamp = datetime(2024, 2, 29, 1, 2, 3, 456_789)
    values = [
        (text, 0.1 + 0.2, timestamp, ["a", None])
        for text in (*EDGE_CASE_TEXTS, "", "N/A")
    ]
    df = create_dataframe(
        spark,
        "text string, x double, at timestamp, xs array<string>",
        values + [{}] * 2,
    )
    monkeypatch.setitem(reports.REPORTS, "odd", lambda *_: df)
    (saved_report,) = reports.save_report(
        spark, "odd", "unused", file_format, str(tmp_path)
    )
    assert collect_sorted_tuples(saved_report.rows.drop("xs")) == collect_sorted_tuples(
        df.drop("xs")
    )
    expected_array = '["a",null]' if file_format == "csv" else ["a", None]
    assert collect_sorted_tuples(saved_report.rows, "xs")[-1] == (expected_array,)


@pytest.mark.parametrize(
    ("name", "file_format"), [("gossip", "csv"), ("retail_kpi_sales", "xls")]
)
def test_unknown_report_or_format_is_rejected_before_writing(
    spark, tmp_path, name, file_format
):
    with pytest.raises(ValueError, match="there are"):
        reports.save_report(spark, name, "unused", file_format, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_parquet_and_csv_exports_have_matching_counts(spark, small_data):
    counts_df = reports.export_reports(spark, small_data)
    parquet, csv = (
        [
            row[:1] + row[2:]
            for row in collect_sorted_tuples(counts_df)
            if row[1] == name
        ]
        for name in reports.FORMATS
    )
    assert parquet == csv and {row[0] for row in csv} == set(reports.EXPORT_REPORTS)
