"""Declarative data quality checks. All row-level rules for a table run in a single pass."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    trim,
)

from smeltery.functions.labels import first_match
from smeltery.plans.outcomes import DONE, run_steps
from smeltery.sources.raw import Reader
from smeltery.sources.scratch import materialize

PASS, WARN, ERROR = "pass", "warn", "error"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowRule:
    """A row-level predicate. A row fails if it evaluates to false; null is not a failure."""

    name: str
    holds: Callable[[Column], Column]


@dataclass(frozen=True)
class UniqueRule:
    """A uniqueness constraint on a column plus ``other_columns``. Keys with a null are ignored."""

    name: str
    other_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class Check:
    """A rule applied to one column of a model.

    The check passes with up to ``allowed`` failures; above that, its status is ``severity``. A
    warning escalates to an error when the failure count exceeds ``error_above``.
    """

    model: str
    column: str
    rule: RowRule | UniqueRule
    severity: str = ERROR
    allowed: int = 0
    error_above: int | None = None


@dataclass(frozen=True)
class CheckResults:
    """One result row per check, and whether any check has error status."""

    results: DataFrame
    failed: bool


@dataclass(frozen=True)
class ColumnRule:
    """A column-level rule: an aggregate, and a predicate on its result and the column's type."""

    name: str
    observe: Callable[[Column], Column]
    passes: Callable[[Column, str], Column]


@dataclass(frozen=True)
class Expectation:
    """A column-level rule applied to one column of a model."""

    model: str
    column: str
    rule: ColumnRule


NOT_NULL = RowRule("not_null", isnotnull)
NOT_EMPTY = RowRule("not_empty", lambda column: trim(column) != "")
UNIQUE = UniqueRule("unique")
NOT_CONSTANT = ColumnRule(
    "not_constant",
    lambda column: F.max(column) - F.min(column),
    lambda spread, _: spread > 0,
)


def unique_together(*other_columns: str) -> UniqueRule:
    """Require the column and ``other_columns`` to form a unique composite key."""
    return UniqueRule("unique_combination", other_columns)


def between(lower: object, upper: object, name: str = "between") -> RowRule:
    """Require values to be within the inclusive bounds."""
    return RowRule(name, lambda column: column.between(lower, upper))


def accepted_values(*values: object) -> RowRule:
    """Require each value to be one of ``values``."""
    return RowRule("accepted", lambda column: column.isin(*values))


def has_length(
    min_len: int, max_len: int | None = None, name: str = "length"
) -> RowRule:
    """Require a string length of exactly ``min_len``, or from ``min_len`` to ``max_len``."""
    return RowRule(
        name, lambda column: length(column).between(min_len, max_len or min_len)
    )


def matches(pattern: str, name: str = "matches") -> RowRule:
    """Require the entire string to match a regular expression."""
    return RowRule(name, lambda column: column.rlike(rf"\A(?:{pattern})\z"))


def not_matches(pattern: str, name: str = "not_matches") -> RowRule:
    """Require that no substring matches a regular expression."""
    return RowRule(name, lambda column: ~column.rlike(pattern))


def satisfies(condition: str, name: str = "expression") -> RowRule:
    """Require each row to satisfy a SQL condition."""
    return RowRule(name, lambda _: expr(condition))


def mean_between(lower: float, upper: float) -> ColumnRule:
    """Require the column mean to be within the inclusive bounds."""
    return ColumnRule("mean_between", avg, lambda mean, _: mean.between(lower, upper))


def is_fresh(as_of: date, days: int) -> ColumnRule:
    """Require the latest value to be at most ``days`` calendar days before ``as_of``."""
    return ColumnRule(
        "recency",
        lambda column: datediff(lit(as_of), F.max(column)),
        lambda age_days, _: age_days <= days,
    )


def has_type(*type_names: str) -> ColumnRule:
    """Require the column to have one of the given Spark SQL types."""
    return ColumnRule(
        "column_type",
        lambda _: lit(None),
        lambda _, data_type: lit(data_type in type_names),
    )


def run_checks(
    spark: SparkSession, read_table: Reader, checks: Sequence[Check]
) -> CheckResults:
    """Count the failures for each check, reading tables by model name.

    A check that cannot be evaluated, e.g. because a column or table is missing, is reported as an
    error with a null failure count and does not stop the other checks.
    """
    checks_by_model = _group_by_model(checks)
    results = {}

    def check_model(model: str) -> None:
        results[model] = materialize(
            _evaluate_checks(read_table(model), checks_by_model[model])
        )

    for step_result in run_steps(spark, checks_by_model, check_model):
        if step_result.status != DONE:
            error_structs = [
                _build_check_result(check, lit(None))
                for check in checks_by_model[step_result.name]
            ]
            results[step_result.name] = spark.range(1).select(
                inline(array(*error_structs))
            )
    results_df = reduce(DataFrame.union, (results[model] for model in checks_by_model))
    error_count = results_df.filter(col("status") == ERROR).count()
    if error_count:
        _log.error(
            "the test run failed: %d of %d checks are errors", error_count, len(checks)
        )
    return CheckResults(results_df, failed=error_count > 0)


def check_expectations(
    read_table: Reader, expectations: Sequence[Expectation]
) -> DataFrame:
    """Return one row per expectation with the ``observed`` value and whether it ``passed``."""
    result_dfs = []
    for model, model_expectations in _group_by_model(expectations).items():
        df, result_structs = read_table(model), []
        dtypes = dict(df.dtypes)
        for expectation in model_expectations:
            observed = expectation.rule.observe(col(expectation.column)).cast("double")
            passed = coalesce(
                expectation.rule.passes(observed, dtypes[expectation.column]),
                lit(False),
            )
            result_structs.append(
                struct(
                    *_check_id_columns(expectation),
                    observed.alias("observed"),
                    passed.alias("passed"),
                )
            )
        result_dfs.append(
            df.agg(array(*result_structs).alias("all")).select(inline("all"))
        )
    return reduce(DataFrame.union, result_dfs)


def _group_by_model(checks: Iterable[Check | Expectation]) -> dict[str, list]:
    checks_by_model = defaultdict(list)
    for check in checks:
        checks_by_model[check.model].append(check)
    return checks_by_model


def _evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    single_pass_aggs, result_dfs = [], []
    for check in checks:
        try:
            if isinstance(check.rule, UniqueRule):
                result_struct = _build_check_result(check, count("*"))
                result_dfs.append(
                    _find_duplicate_keys(df, check).agg(
                        array(result_struct).alias("verdicts")
                    )
                )
            else:
                failure_count = count_if(~check.rule.holds(col(check.column)))
                # Resolve against the schema without running a job; an invalid expression raises.
                df.select(failure_count)
                single_pass_aggs.append(_build_check_result(check, failure_count))
        except AnalysisException as error:
            _log.error(
                "%s.%s %s cannot run: %s",
                check.model,
                check.column,
                check.rule.name,
                error,
            )
            single_pass_aggs.append(_build_check_result(check, lit(None)))
    if single_pass_aggs:
        result_dfs.append(df.agg(array(*single_pass_aggs).alias("verdicts")))
    return reduce(DataFrame.union, result_dfs).select(inline("verdicts"))


def _find_duplicate_keys(df: DataFrame, check: Check) -> DataFrame:
    keys = [check.column, *check.rule.other_columns]
    return (
        df.select(*keys)
        .dropna()
        .groupBy(*keys)
        .agg(count("*").alias("_n"))
        .filter("_n > 1")
    )


def _check_id_columns(check: Check | Expectation) -> list[Column]:
    return [
        lit(check.model).alias("model"),
        lit(check.column).alias("column_name"),
        lit(check.rule.name).alias("check_name"),
    ]


def _build_check_result(check: Check, failure_count: Column) -> Column:
    is_error = failure_count.isNull()
    if check.error_above is not None:
        is_error |= failure_count > check.error_above
    status = first_match(
        {ERROR: is_error, PASS: failure_count <= check.allowed}, check.severity
    )
    return struct(
        *_check_id_columns(check),
        failure_count.cast("bigint").alias("failures"),
        lit(check.severity).alias("severity"),
        status.alias("status"),
    )
