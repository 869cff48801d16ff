"""Test date range operations against the equivalent operations on sets of dates."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.dates import ALL_TIME, DateRange, merge_ranges, month_start
from meterhouse.plans.window import compute_load_window

days = st.dates(date(2023, 12, 1), date(2024, 4, 30))
date_ranges = st.tuples(days, days).map(lambda bounds: DateRange(*sorted(bounds)))
hypothesis_settings = settings(database=None, deadline=None)


def expand_date_ranges(*ranges):
    return [
        r.first + timedelta(n)
        for r in ranges
        for n in range((r.last - r.first).days + 1)
    ]


@hypothesis_settings
@given(date_ranges)
def test_months_splits_range_at_month_boundaries(date_range):
    months = date_range.months()
    assert expand_date_ranges(*months) == expand_date_ranges(date_range)
    assert len(months) == len(
        {month_start(day) for day in expand_date_ranges(date_range)}
    )
    assert all(month.first.month == month.last.month for month in months)


@hypothesis_settings
@given(date_ranges, st.lists(date_ranges, max_size=4))
def test_without_matches_set_difference(date_range, exclusions):
    assert expand_date_ranges(*date_range.without(exclusions)) == sorted(
        set(expand_date_ranges(date_range)) - set(expand_date_ranges(*exclusions))
    )


@hypothesis_settings
@given(st.lists(date_ranges, max_size=5))
def test_merge_ranges_preserves_dates_and_leaves_no_adjacent_ranges(ranges):
    merged = merge_ranges(ranges)
    assert expand_date_ranges(*merged) == sorted(set(expand_date_ranges(*ranges)))
    assert all((b.first - a.last).days > 1 for a, b in zip(merged, merged[1:]))


def test_subtracting_all_time_returns_no_ranges():
    assert DateRange.parse("2024-02-10..2024-02-29").without([ALL_TIME]) == []


def test_rejects_range_with_end_before_start():
    with pytest.raises(ValueError, match="back to"):
        DateRange.parse("2024-03-02..2024-03-01")


@pytest.mark.parametrize(
    ("today", "latest", "months_back", "window"),
    [
        (date(2020, 3, 10), date(2020, 3, 9), 9, "2020-03-06..2020-03-09"),
        (date(2020, 3, 10), date(2020, 2, 20), 9, "2020-02-18..2020-03-09"),
        (date(2020, 3, 10), date(2020, 5, 1), 9, "2020-03-06..2020-03-09"),
        (date(2020, 3, 10), None, 9, "2019-06-01..2020-03-09"),
        (date(2020, 3, 2), None, 0, "2020-02-27..2020-03-01"),
    ],
)
def test_load_window(today, latest, months_back, window):
    assert str(compute_load_window(today, latest, months_back)) == window
