"""Compute the date range loaded by the daily job."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.dates import ONE_DAY, DateRange, month_start
from meterhouse.functions.money import coalesce_zero
from meterhouse.runtime.scratch import checkpoint
from meterhouse.runtime.session import create_local_dataframe

# Charges can arrive several days late, and the latest stored days may be incomplete.
MIN_RELOAD_LOOKBACK = timedelta(days=4)
OVERLAP_WITH_STORE = timedelta(days=2)
MONTHS_BACK = 9


def compute_load_window(
    today: date, latest_stored: date | None, months_back: int = MONTHS_BACK
) -> DateRange:
    """Return the date range to load, ending yesterday.

    The window overlaps the latest stored dates, so missed runs are backfilled automatically. If
    the store is empty, the window starts on the first day of the month ``months_back`` months ago.
    """
    if latest_stored is None:
        start = month_start(today, months_back)
    else:
        start = latest_stored - OVERLAP_WITH_STORE
    return DateRange(min(start, today - MIN_RELOAD_LOOKBACK), today - ONE_DAY)


def dry_run(
    records: DataFrame, run_dates: Iterable[date], months_back: int = MONTHS_BACK
) -> DataFrame:
    """Return the monthly ranges each run would fetch, with the record count and cost to replace.

    Each run date is planned twice: incrementally from the stored records, and as an initial load
    into an empty store (``fresh``).
    """
    daily_totals = checkpoint(
        records.groupBy("usage_date").agg(
            F.count("*").alias("records"), F.sum("cost").alias("cost")
        )
    )
    latest = daily_totals.agg(F.max("usage_date")).first()[0]
    plans = create_local_dataframe(
        records.sparkSession,
        (
            (run_date, fresh, month.first, month.last)
            for run_date in set(run_dates)
            for fresh in (False, True)
            for month in compute_load_window(
                run_date, None if fresh else latest, months_back
            ).months()
        ),
        "run_date date, fresh boolean, date_from date, date_to date",
    )
    return (
        plans.withColumn("usage_date", F.explode(F.sequence("date_from", "date_to")))
        .join(daily_totals, "usage_date", "left")
        .groupBy(*plans.columns)
        .agg(
            F.coalesce(F.sum("records"), F.lit(0)).alias("stored_records"),
            coalesce_zero(F.sum("cost")).alias("stored_cost"),
        )
    )
