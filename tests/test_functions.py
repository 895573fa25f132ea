"""Edge-case tests for the column functions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from smeltery.functions import dates, keys, labels, numbers, text
from tests.support import create_dataframe, collect_dicts


def evaluate_column_function(spark, function, data_type: str, values) -> list:
    df = create_dataframe(spark, f"value {data_type}", [(value,) for value in values])
    return [
        row["out"]
        for row in collect_dicts(df.select(function(col("value")).alias("out")))
    ]


TEXT_CASES = {
    text.trim_white: {"\t a b\xa0\n": "a b", "　": "", None: None},
    text.fold_accents: {"São JOÃO Açu": "sao joao acu", "São ñ": "são ñ"},
    text.collapse_spaces: {"a \t\n b\xa0c": "a b\xa0c"},
    text.null_if_placeholder: {
        " N/A ": None,
        "NoNe": None,
        "  ": None,
        " nah ": "nah",
        None: None,
    },
    text.or_filler: {"": "N/A", None: "N/A", " ": " "},
    text.word_count: {"one": 1, "é  b": 3},
    text.has_special_chars: {"a_b-c 1\t": False, "é": True, "a!": True},
    text.abbreviate_count: {
        "0,999": "999",
        "1,000": "1.0K",
        "1,250": "1.3K",
        "999,999": "1000.0K",
        "1,234,567": "1.2M",
        "1,249,999,999": "1.2B",
        "12345678901234567890": "12345678901.2B",
        "1" + "9" * 40: "2" + "0" * 31 + ".0B",
        "00": "0",
        "1.5M": "1.5M",
        "-5": "-5",
        ",": ",",
    },
    dates.parse_timestamp: {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-02-29": datetime(2024, 2, 29),
        "2023-02-29": None,
        "0000-01-01": None,
        "2024-2-9": None,
        "2024-02-09T10:00:00": None,
        "2024-02-09 24:00:00": None,
        "2024-02-09\n": None,
    },
    dates.parse_month_first: {
        "9/5/2024 7:05": datetime(2024, 9, 5, 7, 5),
        "09/05/2024 07:05": datetime(2024, 9, 5, 7, 5),
        "25/13/2023 7:05": None,
        "2/30/2023 7:05": None,
        "9/5/24 7:05": None,
        "9/5/2024 7:05:00": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    cases = TEXT_CASES[function]
    assert evaluate_column_function(spark, function, "string", cases) == list(
        cases.values()
    )


def test_zero_padded_pads_or_truncates(spark):
    padded = evaluate_column_function(
        spark, lambda n: text.zero_padded(n, 5), "bigint", [12, 1234567, None]
    )
    assert padded == ["00012", "12345", None]


def test_rounded_ratio_matches_decimal_half_up_rounding(spark):
    pairs = [(n, d) for n in range(-450, 450) for d in (8, 40, 200, 1000, -200, 7)]
    ratio = numbers.rounded_ratio(col("n"), col("d"), 2)
    for row in collect_dicts(
        create_dataframe(spark, "n int, d int", pairs).withColumn("ratio", ratio)
    ):
        expected = (Decimal(row["n"]) / row["d"]).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        assert row["ratio"] == float(expected), row


def test_percentage_handles_zero_null_and_large_divisors(spark):
    percentages = evaluate_column_function(
        spark, lambda n: numbers.percentage(n, n, 2), "bigint", [0, None, 2**62]
    )
    assert percentages == [None, None, 100.0]


def test_hour_boundaries_counts_boundaries_crossed(spark):
    start = lit("2024-01-01 10:59:00").cast("timestamp")
    end_times = [
        datetime(2024, 1, 1, *time) for time in ((10, 59, 59), (11, 1), (9, 59))
    ]
    hours = evaluate_column_function(
        spark, lambda end: dates.hour_boundaries(start, end), "timestamp", end_times
    )
    assert hours == [0, 1, -1]


def test_out_of_range_epoch_seconds_are_null(spark):
    timestamps = evaluate_column_function(
        spark, dates.from_epoch, "bigint", [-1, 253402300800, -(2**63)]
    )
    assert timestamps == [datetime(1969, 12, 31, 23, 59, 59), None, None]
    assert dates.day_end_epoch(date(2024, 9, 30)) == 1727740799


def test_bucket_lower_bounds_are_inclusive_and_null_gets_default_label(spark):
    def bucketize(value):
        return labels.label_by_lower_bound(value, {"high": 4, "middle": 3}, "low")

    buckets = evaluate_column_function(spark, bucketize, "double", [4, 3.99, 3, None])
    assert buckets == ["high", "middle", "middle", "low"]


def test_fingerprint_is_order_sensitive_and_propagates_nulls(spark):
    df = create_dataframe(
        spark, "a bigint, b bigint", [(1, 2), (2, 1), (1, 2), (1, None)]
    )
    original, swapped, duplicate, with_null = df.select(
        keys.fingerprint("a", "b")
    ).collect()
    assert original == duplicate != swapped
    assert with_null == (None,)
