"""Spark SQL fragments for models defined in SQL. Rounding matches the ``numbers`` module."""

from smeltery.functions.numbers import MONEY_TYPE


def skew_join_condition(left_table: str, right_table: str, join_key: str) -> str:
    """Build the join condition used by ``lookup_join``, which lets Spark split a skewed key."""
    return f"ON {left_table}.{join_key} = {right_table}.{join_key} AND hash({left_table}.{join_key}) = hash({right_table}.{join_key})"


def money_sum(amounts: str) -> str:
    """Aggregate: sum monetary amounts, returning null on overflow."""
    return f"try_cast(sum({amounts}) AS {MONEY_TYPE})"


def cents(amount: str) -> str:
    """Convert a monetary amount to integer cents."""
    return f"bigint(({amount}) * 100)"


def ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Divide two integers and round half away from zero, returning null for a zero divisor."""
    scale = f"{10**decimals}D"
    return f"(round(try_divide(({numerator}) * {scale}, {denominator})) / {scale})"


def percentage(part: str, total: str) -> str:
    """Express one integer as a percentage of another, rounded to two decimal places."""
    return ratio(f"({part}) * 100D", total, 2)


def share(condition: str) -> str:
    """Aggregate: compute the percentage of rows that match the condition."""
    return percentage(f"count_if({condition})", "count(*)")


def mean(values: str, decimals: int) -> str:
    """Aggregate: compute the mean of integers with exact rounding."""
    return ratio(f"sum({values})", f"count({values})", decimals)


def money_mean(amounts: str) -> str:
    """Aggregate: compute the mean of monetary amounts, rounded exactly to cents."""
    return ratio(cents(f"sum({amounts})"), f"count({amounts}) * 100", 2)


def unrounded_mean(amounts: str) -> str:
    """Aggregate: compute the mean of decimals as a double, since ``avg`` keeps only six places."""
    return f"try_divide(double(sum({amounts})), count({amounts}))"


def mean_of_means(values: str, decimals: int) -> str:
    """Aggregate: average doubles, pre-rounding to 10 places so summation order cannot affect ties."""
    return f"round(round(avg({values}), 10), {decimals})"
