"""Idempotent reloads: each fetch overwrites whole days and never appends to them.

Charges have no primary key, so late-arriving or corrected charges cannot be upserted. Each fetch,
or *batch*, requests a date range, and the latest batch to request a day owns all of its rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.dates import DateRange, merge_ranges
from meterhouse.operators.lookup import Lookup


def replace_days(df: DataFrame, replacement: DataFrame, days: DateRange) -> DataFrame:
    """Overwrite ``days`` in ``df`` with ``replacement``, clearing days for which it has no rows."""
    return df.where(~days.holds()).unionByName(replacement.where(days.holds()))


class BatchRanges:
    """Checks feed rows against the date range requested by their batch."""

    def __init__(self, batches: DataFrame) -> None:
        self._batches = batches

    @cached_property
    def _ranges(self) -> Lookup:
        return Lookup(
            self._batches.select("batch_id", "date_from", "date_to"), "batch_id"
        )

    def mark(self, feed: DataFrame) -> DataFrame:
        """Add an ``in_range`` flag, true if the row's batch exists and covers its usage date."""
        joined = self._ranges.join(feed, spread_by="row_id", how="left")
        flagged = joined.withColumn(
            "in_range", F.coalesce(_is_in_batch_range(), F.lit(False))
        )
        return flagged.drop("date_from", "date_to")

    def keep(self, feed: DataFrame) -> DataFrame:
        """Filter the feed to rows within their batch's date range."""
        joined = self._ranges.join(feed, spread_by="row_id")
        return joined.where(_is_in_batch_range()).drop("date_from", "date_to")


def explode_batch_days(batches: DataFrame) -> DataFrame:
    """Explode each batch into one row per ``usage_date`` in its requested range."""
    return batches.select(
        "batch_id", "fetched_at", F.explode(_batch_date_sequence()).alias("usage_date")
    )


def day_owners(batches: DataFrame) -> DataFrame:
    """Return the owning ``batch_id`` per ``usage_date``: the latest by fetch time, then by ID."""
    return (
        explode_batch_days(batches)
        .groupBy("usage_date")
        .agg(F.max_by("batch_id", F.struct("fetched_at", "batch_id")).alias("batch_id"))
    )


def filter_to_owning_batch(df: DataFrame, owning_batches: DataFrame) -> DataFrame:
    """Keep only rows from the batch that owns their usage date."""
    # Safe to broadcast: there is one owner per calendar day, regardless of row or batch count.
    return df.join(F.broadcast(owning_batches), ["usage_date", "batch_id"], "left_semi")


def collect_date_ranges(df: DataFrame) -> list[DateRange]:
    """Collect the distinct usage dates and merge them into the fewest contiguous ranges."""
    usage_dates = df.select("usage_date").distinct().collect()
    return merge_ranges(DateRange(day, day) for (day,) in usage_dates)


def _is_in_batch_range() -> Column:
    return F.expr("usage_date BETWEEN date_from AND date_to")


def _batch_date_sequence() -> Column:
    return F.expr("if(date_from <= date_to, sequence(date_from, date_to), NULL)")
