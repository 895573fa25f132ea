"""Tests for the retail data quality checks, with cases on both sides of every threshold."""

from collections import defaultdict
from dataclasses import replace
from datetime import datetime

import pyarrow as pa

from smeltery.operators.quality import run_checks
from smeltery.retail.expectations import AUDIT_CHECKS
from tests.support import collect_sorted_tuples

# Expected status by failure count.
STRICT = {0: "pass", 1: "error"}
LENIENT = {0: "pass", 1: "warn", 500: "warn"}


def make_warn_threshold_cases(threshold: int) -> dict[int, str]:
    return {threshold: "pass", threshold + 1: "warn", 500: "warn"}


def make_error_threshold_cases(threshold: int) -> dict[int, str]:
    return {0: "pass", 1: "warn", threshold: "warn", threshold + 1: "error"}


def texts(*lengths: int) -> list[str]:
    return ["a" * length for length in lengths]


# Maps "model column check" to passing boundary values, failing ones and expected statuses.
VALUE_CHECKS = {
    "customers customer_city not_null": ([""], [None], STRICT),
    "customers customer_city not_empty": (["a", None], ["", " "], STRICT),
    "customers customer_city matches": (["são paulo"], ["Rio", "a  b"], LENIENT),
    "customers customer_city trimmed": (["a b"], [" a", "a\t"], LENIENT),
    "customers customer_state matches": (["SP"], ["sp", "SPA"], STRICT),
    "customers customer_state length": (texts(2), texts(1, 3), LENIENT),
    "customers customer_zip_code_prefix matches": (["1"], ["", "1a"], LENIENT),
    "reviews review_score between": ([1, 5], [0, 6], STRICT),
    "order_items price expression": ([0.0], [-0.01], STRICT),
    "order_items price between": (
        [0.0, 10_000.0],
        [-0.01, 10_000.01],
        make_warn_threshold_cases(100),
    ),
    "order_items freight_value between": ([0.0, 500.0], [-0.01, 500.01], LENIENT),
    "order_items order_id length": (texts(10, 50), texts(9, 51), STRICT),
    "order_items shipping_limit_date between": (
        [datetime(2016, 1, 1), datetime(2030, 12, 31)],
        [datetime(2015, 12, 31, 23), datetime(2031, 1, 1)],
        LENIENT,
    ),
    "payments payment_type accepted": (["credit_card", "unknown"], ["cash"], LENIENT),
    "geolocation geolocation_zip_code_prefix matches": (
        ["00001"],
        ["1234", "123456"],
        STRICT,
    ),
    "geolocation geolocation_lat on_land": (
        [-33.75, 5.27],
        [-33.76, 5.28],
        make_error_threshold_cases(50),
    ),
    "geolocation geolocation_lng on_land": (
        [-73.99, -34.79],
        [-74.0, -34.78],
        make_error_threshold_cases(50),
    ),
    "geolocation geolocation_lat between": ([-34.0, 5.0], [-34.01, 5.01], STRICT),
    "geolocation geolocation_lng between": ([-74.0, -34.0], [-74.01, -33.99], STRICT),
    "geolocation geolocation_city length": (texts(2, 100), texts(1, 101), LENIENT),
    "geolocation geolocation_city not_matches": (
        ["rio"],
        ["riO"],
        make_error_threshold_cases(100),
    ),
    "geolocation geolocation_city_original not_empty": (["a"], [" "], LENIENT),
    "geolocation geolocation_city_original not_null": (["a"], [None], LENIENT),
    "geolocation geolocation_state length": (texts(2), texts(1, 3), STRICT),
    "geolocation geolocation_state accepted": (["SP", "DF"], ["XX"], STRICT),
    "geolocation duplicate_count between": ([1, 10_000], [0, 10_001], LENIENT),
    "geolocation duplicate_count usual": (
        [1, 100],
        [0, 101],
        make_warn_threshold_cases(10),
    ),
    "sellers seller_id length": (texts(32), texts(31, 33), LENIENT),
    "sellers seller_id trimmed": (["a"], [" a"], LENIENT),
    "sellers seller_zip_code_prefix matches": (["00001"], ["1234", "123456"], STRICT),
    "sellers seller_zip_code_prefix between": (
        ["01000", "99999"],
        ["00999", "a"],
        make_warn_threshold_cases(10),
    ),
    "sellers seller_city matches": (["a-b 1"], ["são"], make_warn_threshold_cases(50)),
    "sellers seller_city not_matches": (["a b"], ["a  b"], LENIENT),
    "sellers seller_city trimmed": (["a b"], ["a "], STRICT),
    "sellers seller_city length": (texts(2, 50), texts(1, 51), LENIENT),
    "sellers seller_city usual_length": (
        texts(3, 100),
        texts(2, 101),
        make_warn_threshold_cases(100),
    ),
    "sellers seller_state accepted": (["SP"], ["sp"], STRICT),
}
# Checks not listed above fail on a single null, blank or duplicate value.
DEFAULT_CHECK_VALUES = {"not_null": (["a"], [None]), "not_empty": (["a"], [" "])}
UNIQUE_STATUSES = {
    "geolocation geolocation_lat unique_combination": make_error_threshold_cases(100),
    "sellers seller_zip_code_prefix unique": LENIENT,
}
ROW_COUNT = 1100


def build_failure_cases(check_key: str, rule_name: str) -> dict[tuple[int, str], list]:
    """Map each (failure count, expected status) pair to column values with that many failures."""
    if rule_name.startswith("unique"):
        statuses = UNIQUE_STATUSES.get(check_key, STRICT)
        return {
            (n, status): [*range(n), *range(ROW_COUNT - n)]
            for n, status in statuses.items()
        }
    valid_values, invalid_values, statuses = VALUE_CHECKS.get(check_key) or (
        *DEFAULT_CHECK_VALUES[rule_name],
        STRICT,
    )
    return {
        (n, status): (invalid_values * n)[:n]
        + (valid_values * ROW_COUNT)[: ROW_COUNT - n]
        for n, status in statuses.items()
    }


def test_checks_enforce_expected_bounds_and_severity(spark):
    tables = defaultdict(
        lambda: {"order_id": [0] * ROW_COUNT, "geolocation_lng": [0] * ROW_COUNT}
    )
    checks, expected = [], []
    for check in AUDIT_CHECKS:
        check_key = f"{check.model} {check.column} {check.rule.name}"
        # Expression checks hard-code their column name; every other check gets a dedicated column.
        column = check.column if check.rule.name == "expression" else check_key
        for (failure_count, status), values in build_failure_cases(
            check_key, check.rule.name
        ).items():
            tables[str(failure_count)][column] = values
            checks.append(replace(check, model=str(failure_count), column=column))
            expected.append((column, failure_count, status))
    check_run = run_checks(
        spark, lambda model: spark.createDataFrame(pa.table(tables[model])), checks
    )
    assert collect_sorted_tuples(
        check_run.results, "column_name", "failures", "status"
    ) == sorted(expected)
