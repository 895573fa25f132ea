"""Test declarative data quality checks and expectations."""

from datetime import date, datetime

from smeltery.operators import quality
from smeltery.operators.quality import WARN, Check, Expectation
from tests.support import create_dataframe, collect_sorted_tuples

SCHEMA = "id int, code string, price double, seen timestamp"
ROWS = [
    (1, "AB", 5.0, datetime(2024, 1, 1)),
    (1, "AB", 10.0, datetime(2024, 1, 31, 23)),
    (1, "AB\n", -1.0, None),
    (None, "  ", None, None),
    (None, None, 11.0, None),
]


def run(spark, *checks: Check) -> quality.CheckResults:
    return quality.run_checks(
        spark, lambda _: create_dataframe(spark, SCHEMA, ROWS), checks
    )


def test_nulls_fail_only_not_null_and_bounds_are_inclusive(spark):
    expected_failures = {
        ("id", quality.UNIQUE): 1,
        ("id", quality.unique_together("price")): 0,
        ("id", quality.NOT_NULL): 2,
        ("code", quality.NOT_EMPTY): 1,
        ("code", quality.matches("[A-Z]{2}")): 2,
        ("code", quality.not_matches(r"\s\s")): 1,
        ("code", quality.has_length(2)): 1,
        ("code", quality.accepted_values("AB")): 2,
        ("price", quality.between(5, 10)): 2,
        ("price", quality.satisfies("price >= 0")): 1,
    }
    results = run(
        spark, *(Check("t", *check_args) for check_args in expected_failures)
    ).results
    assert collect_sorted_tuples(results, "check_name", "failures") == sorted(
        (rule.name, count) for (_, rule), count in expected_failures.items()
    )


def test_status_follows_severity_and_thresholds(spark):
    def make_check(name: str, **thresholds) -> Check:
        return Check("t", "price", quality.between(5, 10, name), WARN, **thresholds)

    outcome = run(
        spark,
        make_check("tolerated", allowed=2),
        make_check("warned", allowed=1, error_above=2),
    )
    statuses = dict(collect_sorted_tuples(outcome.results, "check_name", "status"))
    assert statuses == {"tolerated": "pass", "warned": "warn"}
    assert not outcome.failed
    assert run(spark, make_check("escalated", error_above=1)).failed


def test_invalid_check_reports_error_without_blocking_other_checks(spark):
    outcome = run(
        spark,
        Check("t", "gone", quality.NOT_NULL, WARN),
        Check("t", "gone", quality.UNIQUE, WARN),
        Check("t", "id", quality.between(0, 1)),
    )
    assert outcome.failed
    assert collect_sorted_tuples(outcome.results, "failures", "status") == [
        (None, "error"),
        (None, "error"),
        (0, "pass"),
    ]


def test_missing_table_fails_only_its_own_checks(spark):
    tables = {"here": create_dataframe(spark, SCHEMA, ROWS)}
    checks = [Check(model, "id", quality.between(0, 1)) for model in ("gone", "here")]
    results = quality.run_checks(spark, tables.__getitem__, checks).results
    assert collect_sorted_tuples(results, "model", "status") == [
        ("gone", "error"),
        ("here", "pass"),
    ]


def test_only_type_expectations_pass_on_empty_input(spark):
    expectations = [
        Expectation("t", "code", quality.has_type("string")),
        Expectation("t", "price", quality.mean_between(6, 7)),
        Expectation("t", "id", quality.NOT_CONSTANT),
        Expectation("t", "seen", quality.is_fresh(date(2024, 3, 1), days=30)),
    ]

    def evaluate_expectations(rows: list) -> list:
        results = quality.check_expectations(
            lambda _: create_dataframe(spark, SCHEMA, rows), expectations
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                results, "check_name", "observed", "passed"
            )
        ]

    assert evaluate_expectations(ROWS) == [
        (None, True),
        (6.25, True),
        (0, False),
        (30, True),
    ]
    assert evaluate_expectations([]) == [
        (None, True),
        (None, False),
        (None, False),
        (None, False),
    ]
