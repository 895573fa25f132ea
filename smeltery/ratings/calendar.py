"""The calendar dimension of the rating warehouse."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    date_format,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    lit,
    month,
    quarter,
    trunc,
    year,
)

from smeltery.functions.dates import (
    date_key,
    is_weekend,
    month_boundaries,
    sunday_boundaries,
    sunday_week_of_year,
)
from smeltery.functions.labels import first_match, label_by_group
from smeltery.sources.raw import days

FIRST_DAY = date(1995, 1, 1)
YEARS_AHEAD = 5

_SEASONS = {"Winter": (12, 1, 2), "Spring": (3, 4, 5), "Summer": (6, 7, 8)}
_TEXT_FORMATS = {
    "year_month": "yyyy-MM",
    "year_quarter": "yyyy-'Q'q",
    "month_name": "MMMM",
    "month_name_short": "MMM",
    "day_name": "EEEE",
    "day_name_short": "EEE",
}


def dimension(spark: SparkSession, as_of: date) -> DataFrame:
    """Build the date dimension through five years after ``as_of``, with attributes relative to it."""
    day = col("date_day")
    return days(spark, FIRST_DAY, _add_years(as_of, YEARS_AHEAD)).withColumns(
        {
            **date_attributes(day),
            **_period_bounds(day),
            **_relative_date_attributes(day, as_of),
        }
    )


def date_attributes(day: Column) -> dict[str, Column]:
    """Return the calendar attributes that depend only on the date. Weeks start on Sunday."""
    return {
        "date_key": date_key(day),
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "week_of_year": sunday_week_of_year(day),
        "day_of_year": dayofyear(day),
        "day_of_month": dayofmonth(day),
        "day_of_week_num": dayofweek(day),
        **{name: date_format(day, pattern) for name, pattern in _TEXT_FORMATS.items()},
        "is_weekend": is_weekend(day),
        "is_weekday": ~is_weekend(day),
        "season": label_by_group(month(day), _SEASONS, "Fall"),
        "fiscal_year": year(day),
        "fiscal_quarter": quarter(day),
    }


def _period_bounds(day: Column) -> dict[str, Column]:
    bounds = {"week_start_date": trunc(day, "week")}
    for period, months in {"month": 1, "quarter": 3, "year": 12}.items():
        start = trunc(day, period)
        for boundary, boundary_date in {
            "start": start,
            "end": add_months(start, months) - 1,
        }.items():
            bounds[f"{period}_{boundary}_date"] = boundary_date
            bounds[f"is_{period}_{boundary}"] = day == boundary_date
    return bounds


def _relative_date_attributes(day: Column, as_of: date) -> dict[str, Column]:
    today = lit(as_of)
    day_offset = datediff(day, today)
    week_start = trunc(today, "week")
    month_start = trunc(today, "month")
    # A date matches the first period starting on or before it, so future dates get "This Week".
    period_starts = {
        "This Week": week_start,
        "Last Week": week_start - 7,
        "This Month": month_start,
        "Last Month": add_months(month_start, -1),
        "This Quarter": trunc(today, "quarter"),
        "This Year": trunc(today, "year"),
    }
    period_conditions = {"Today": day_offset == 0, "Yesterday": day_offset == -1}
    period_conditions.update(
        {label: day >= start for label, start in period_starts.items()}
    )
    return {
        "days_from_today": day_offset,
        "weeks_from_today": sunday_boundaries(today, day),
        "months_from_today": month_boundaries(today, day),
        "is_today": period_conditions["Today"],
        "is_yesterday": period_conditions["Yesterday"],
        "period_label": first_match(period_conditions, "Historical"),
    }


def _add_years(day: date, years: int) -> date:
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return _add_years(day - timedelta(days=1), years)
