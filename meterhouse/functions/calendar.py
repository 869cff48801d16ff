"""Calendar attributes used to group dates in reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_number(day: Column | str) -> Column:
    """Return the week of the year (1 to 54). Week 1 contains 1 January and weeks start on Sunday.

    Unlike ISO weeks, these never cross a year boundary, so they roll up cleanly to years.
    """
    first_week_offset = F.dayofweek(F.trunc(day, "year")) - 1
    return F.ceil((F.dayofyear(day) + first_week_offset) / 7)


def weekday_number(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday_number(day) > 5


def week_name(day: Column | str) -> Column:
    """Return the week label, e.g. 'W09'."""
    return _format_period_label("W", week_number(day), 2)


def month_name(day: Column | str) -> Column:
    """Return the month label, e.g. 'M03'."""
    return _format_period_label("M", F.month(day), 2)


def quarter_name(day: Column | str) -> Column:
    """Return the quarter label, e.g. 'Q1'."""
    return _format_period_label("Q", F.quarter(day), 1)


def year_week(day: Column | str) -> Column:
    """Return the year and week label, e.g. '2024 W09'."""
    return _prefix_with_year(day, week_name(day))


def year_month(day: Column | str) -> Column:
    """Return the year and month label, e.g. '2024 M03'."""
    return _prefix_with_year(day, month_name(day))


def year_quarter(day: Column | str) -> Column:
    """Return the year and quarter label, e.g. '2024 Q1'."""
    return _prefix_with_year(day, quarter_name(day))


CALENDAR_ATTRIBUTES: dict[str, Callable[[Column | str], Column]] = {
    "usage_year": F.year,
    "month_name": month_name,
    "quarter_name": quarter_name,
    "week_name": week_name,
    "year_quarter": year_quarter,
    "year_month": year_month,
    "year_week": year_week,
    "weekday_no": weekday_number,
}


def _format_period_label(prefix: str, number: Column, width: int) -> Column:
    return F.concat(F.lit(prefix), F.lpad(number.cast("string"), width, "0"))


def _prefix_with_year(day: Column | str, label: Column) -> Column:
    return F.concat(F.year(day).cast("string"), F.lit(" "), label)
