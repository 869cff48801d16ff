"""Inclusive date ranges used to fetch, replace and delete charges."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True, order=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"a date range cannot run from {self.first} back to {self.last}"
            )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Read a range written like ``2024-02-10..2024-02-29``."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @classmethod
    def month_of(cls, day: date) -> DateRange:
        """Return the calendar month containing ``day``."""
        days_in_month = calendar.monthrange(day.year, day.month)[1]
        return cls(day.replace(day=1), day.replace(day=days_in_month))

    def months(self) -> list[DateRange]:
        """Split the range at calendar month boundaries, in chronological order."""
        subranges = [self._month_from(self.first)]
        while subranges[-1].last < self.last:
            subranges.append(self._month_from(subranges[-1].last + ONE_DAY))
        return subranges

    def overlaps(self, other: DateRange) -> bool:
        """Return whether the two ranges share at least one day."""
        return self.first <= other.last and other.first <= self.last

    def without(self, others: Iterable[DateRange]) -> list[DateRange]:
        """Return the subranges that remain after subtracting ``others``."""
        subranges = []
        start = self.first
        for excluded in merge_ranges(other for other in others if other.overlaps(self)):
            if start < excluded.first:
                subranges.append(DateRange(start, excluded.first - ONE_DAY))
            if excluded.last >= self.last:
                return subranges
            start = excluded.last + ONE_DAY
        return [*subranges, DateRange(start, self.last)]

    def holds(self, column: str = "usage_date") -> Column:
        """Return a pushdown-friendly predicate that is true when ``column`` is in the range."""
        return in_date_ranges([self], column)

    def _month_from(self, start: date) -> DateRange:
        return DateRange(start, min(self.month_of(start).last, self.last))


ALL_TIME = DateRange(date.min, date.max)


def merge_ranges(ranges: Iterable[DateRange]) -> list[DateRange]:
    """Merge overlapping and adjacent ranges and return them in chronological order."""
    merged: list[DateRange] = []
    for date_range in sorted(ranges):
        if merged and date_range.first - merged[-1].last <= ONE_DAY:
            merged[-1] = DateRange(
                merged[-1].first, max(merged[-1].last, date_range.last)
            )
        else:
            merged.append(date_range)
    return merged


def in_date_ranges(ranges: Iterable[DateRange], column: str = "usage_date") -> Column:
    """Return a predicate that is true when ``column`` is in any of the ranges."""
    # The SQL parser balances long OR chains; chaining Columns would build a deeply nested tree.
    predicates = (
        f"{column} BETWEEN DATE'{r.first}' AND DATE'{r.last}'"
        for r in merge_ranges(ranges)
    )
    return F.expr(" OR ".join(predicates) or "false")


def month_start(day: date, months_back: int = 0) -> date:
    """Return the first day of the month ``months_back`` months before ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return date(year, month + 1, 1)
