"""Ratios, monetary amounts and scores with rounding unaffected by floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, log10, try_divide

MONEY_TYPE = "decimal(18,2)"


def money(amount: Column) -> Column:
    """Round an amount half away from zero to cents, returning null on overflow."""
    return amount.try_cast(MONEY_TYPE)


def to_minor_units(amount: Column, decimals: int) -> Column:
    """Convert a decimal to integer minor units, e.g. tenths when ``decimals`` is 1."""
    return (amount * 10**decimals).cast("bigint")


def cents(amount: Column) -> Column:
    """Convert a monetary amount to integer cents."""
    return to_minor_units(amount, 2)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers and round half away from zero, returning null for a zero divisor.

    Scaling before dividing makes ties end in .5, which a double represents exactly. For example,
    201 / 200 rounds to 1.01, even though the double nearest to 1.005 is slightly below it.
    """
    scale = 10.0**decimals
    return F.round(try_divide(numerator * scale, denominator)) / scale


def percentage(part: Column, total: Column, decimals: int) -> Column:
    """Express one integer as a percentage of another, with exact rounding."""
    return rounded_ratio(part * 100.0, total, decimals)


def percent_change(current: Column, previous: Column, decimals: int) -> Column:
    """Compute the percent change from ``previous`` to ``current``, both integers."""
    return percentage(current - previous, previous, decimals)


def two_decimal_mean(amounts: Column | str) -> Column:
    """Aggregate: compute the mean of scale-2 decimals, rounded exactly to two places."""
    return rounded_ratio(cents(F.sum(amounts)), F.count(amounts) * 100, 2)


def mean_of_shares(share_col: str, decimals: int) -> Column:
    """Aggregate: average doubles in [0, 1] exactly, using their printed values and rounding half up."""
    scale, count = 10**decimals, F.count(share_col)
    half_units = floor(F.sum(col(share_col).cast("decimal(20,19)")) * (2 * scale))
    return floor(try_divide(half_units.cast("bigint") + count, 2 * count)) / scale


def capped_linear_score(value: Column, saturation_point: float) -> Column:
    """Compute a linear score that is capped at 1 once the value reaches ``saturation_point``."""
    return least(value / saturation_point, lit(1.0))


def capped_log_score(count: Column, saturation_exponent: int) -> Column:
    """Compute the score ``log10(count + 1) / saturation_exponent``, capped at 1."""
    return capped_linear_score(log10(count + 1), saturation_exponent)
