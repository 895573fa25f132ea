"""Strict timestamp parsing and date arithmetic in the session time zone (UTC for all jobs)."""

import calendar
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    get,
    lit,
    month,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_SECONDS_PER_DAY = 86_400


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``, returning null for invalid input."""
    matches_format = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z")
    return when(matches_format, text.try_cast("timestamp"))


def parse_month_first(text: Column) -> Column:
    """Parse ``M/d/yyyy H:mm`` with optional zero padding, returning null for invalid input."""
    matches_format = text.rlike(r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d\z")
    return when(matches_format, try_to_timestamp(text, lit("M/d/yyyy H:mm")))


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def day_start_epoch(day: date) -> int:
    """Return the first epoch second of a UTC day."""
    return calendar.timegm(day.timetuple())


def day_end_epoch(day: date) -> int:
    """Return the last epoch second of a UTC day."""
    return day_start_epoch(day) + _SECONDS_PER_DAY - 1


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    in_range = seconds.between(day_start_epoch(date.min), day_end_epoch(date.max))
    return when(in_range, timestamp_seconds(seconds))


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in ``yyyyMMdd`` format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def weekday_name(date_col: Column) -> Column:
    """Return the English weekday name using an array lookup, which is faster than formatting."""
    return get(lit(list(WEEKDAYS)), weekday(date_col))


def is_weekend(date_col: Column | str) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return weekday(date_col) >= 5


def within_days(date_col: Column, as_of: date, lookback_days: int) -> Column:
    """Check whether the date is on or after ``as_of`` minus ``lookback_days``."""
    return date_col >= lit(as_of - timedelta(days=lookback_days))


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed between two timestamps, e.g. 1 from 10:59 to 11:01."""
    return floor(unix_seconds(end) / 3600) - floor(unix_seconds(start) / 3600)


def sunday_boundaries(start: Column, end: Column) -> Column:
    """Count the week boundaries crossed between two dates, with weeks starting on Sunday."""
    days = datediff(end, start) - dayofweek(end) + dayofweek(start)
    return (days / 7).cast("int")


def month_boundaries(start: Column, end: Column) -> Column:
    """Count the month boundaries crossed between two dates."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def sunday_week_of_year(date_col: Column) -> Column:
    """Return the Sunday-based week number, or 0 before the year's first Sunday."""
    return ((dayofyear(date_col) + 7 - dayofweek(date_col)) / 7).cast("int")
