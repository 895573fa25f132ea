"""Map numbers and categories to labels using declarative business rules."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import when

Label = str | int


def first_match(
    rules: Mapping[Label, Column], default: Label | Column | None = None
) -> Column:
    """Return the label of the first matching rule. Null conditions are treated as false."""
    (label, condition), *other_rules = rules.items()
    case_expr = reduce(
        lambda acc, rule: acc.when(rule[1], rule[0]),
        other_rules,
        when(condition, label),
    )
    return case_expr.otherwise(default)


def label_by_lower_bound(
    value: Column, bounds: Mapping[Label, float], default: Label | None
) -> Column:
    """Return the first label where ``value >= bound``. List bounds in descending order."""
    return first_match(
        {label: value >= bound for label, bound in bounds.items()}, default
    )


def label_by_upper_bound(
    value: Column, bounds: Mapping[Label, float], default: Label
) -> Column:
    """Return the first label where ``value <= bound``. List bounds in ascending order."""
    return first_match(
        {label: value <= bound for label, bound in bounds.items()}, default
    )


def label_by_group(
    value: Column,
    groups: Mapping[Label, Iterable[Label]],
    default: Label | Column | None,
) -> Column:
    """Return the label of the first group that contains the value."""
    return first_match(
        {label: value.isin(*group) for label, group in groups.items()}, default
    )
