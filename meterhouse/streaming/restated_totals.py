"""Incremental feed aggregates that account for restatements.

Totals are stored by day and source batch. A batch becomes the owner of its days as soon as any of
its in-range rows arrives, and ownership never reverts to an earlier batch. Superseded totals can
therefore be dropped permanently, and late-arriving rows of a superseded batch are ignored. The only
batch state retained is the owner of each day.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterhouse.dates import DateRange, merge_ranges
from meterhouse.functions.calendar import month_of
from meterhouse.functions.tags import is_visible
from meterhouse.functions.text import fold
from meterhouse.operators.cleanse import parse_tags
from meterhouse.operators.restatement import (
    BatchRanges,
    explode_batch_days,
    filter_to_owning_batch,
)
from meterhouse.runtime.scratch import checkpoint
from meterhouse.runtime.session import create_local_dataframe
from meterhouse.streaming.job import FeedJob
from meterhouse.warehouse.dated_tables import DatePartitionedTables
from meterhouse.warehouse.table_set import Notes

_DAILY_TOTALS_TABLE = "daily_totals"
_MONTHLY_TOTALS_TABLE = "monthly_totals"
_DAY_OWNERS_TABLE = "day_owners"
_DAY_OWNERS_SCHEMA = "usage_date date, fetched_at timestamp_ntz, batch_id bigint"
_ADDITIVE_MEASURES = ("records", "cost", "quantity")


class RestatedTotalsJob(FeedJob):
    """Maintains totals by ``usage_date``, ``batch_id`` and any grouping keys a subclass adds."""

    tables: DatePartitionedTables

    def __init__(
        self, batches_df: DataFrame, folder: str, schemas: Mapping[str, str]
    ) -> None:
        schemas = {**schemas, _DAY_OWNERS_TABLE: _DAY_OWNERS_SCHEMA}
        super().__init__(
            DatePartitionedTables(batches_df.sparkSession, folder, schemas)
        )
        self._batches = batches_df
        self._ranges = BatchRanges(batches_df)

    @abstractmethod
    def summarize(self, feed_df: DataFrame) -> DataFrame:
        """Aggregate feed rows into daily totals, returning at least one row per input batch."""

    def tables_of(self, totals_df: DataFrame) -> dict[str, DataFrame]:
        """Map each output table to its rows, derived from the updated daily totals."""
        return {_DAILY_TOTALS_TABLE: totals_df}

    def days_to_redo(self, changed_ranges: list[DateRange]) -> list[DateRange]:
        """Return the date ranges whose totals ``tables_of`` needs when the given ranges change."""
        return changed_ranges

    def apply(self, feed_df: DataFrame, notes: Notes) -> None:
        """Merge rows into the totals of the days their batches own, and drop superseded totals."""
        incoming_df = checkpoint(self.summarize(self._ranges.keep(feed_df)))
        owner_rows = self._owners_after(incoming_df)
        owners_df = create_local_dataframe(
            self.tables.spark, (row[:-1] for row in owner_rows), _DAY_OWNERS_SCHEMA
        )
        changed_ranges = (
            DateRange(row.usage_date, row.usage_date)
            for row in owner_rows
            if row.has_arrived
        )
        recompute_ranges = self.days_to_redo(merge_ranges(changed_ranges))
        active_df = filter_to_owning_batch(
            self.tables.read_days(_DAILY_TOTALS_TABLE, *recompute_ranges).unionByName(
                incoming_df
            ),
            owners_df,
        )
        output_dfs = {
            **self.tables_of(_merge_totals(active_df)),
            _DAY_OWNERS_TABLE: owners_df.coalesce(1),
        }
        self.tables.replace_days(recompute_ranges, output_dfs, notes)

    def _owners_after(self, incoming_df: DataFrame) -> list[Row]:
        """Return each day's owning batch, with ``has_arrived`` true if it is in this micro-batch."""
        candidate_owners_df = explode_batch_days(
            self._batches.join(incoming_df.select("batch_id").distinct(), "batch_id")
        )
        current_owners_df = self.tables.read(_DAY_OWNERS_TABLE).withColumn(
            "has_arrived", F.lit(False)
        )
        return (
            current_owners_df.unionByName(
                candidate_owners_df.withColumn("has_arrived", F.lit(True))
            )
            .groupBy("usage_date")
            .agg(
                F.max(F.struct("fetched_at", "batch_id", "has_arrived")).alias("owner")
            )
            .select("usage_date", "owner.*")
            .collect()
        )


class SubscriptionCost(RestatedTotalsJob):
    """Daily record count, cost and quantity per subscription."""

    def __init__(self, batches_df: DataFrame, folder: str) -> None:
        schema = (
            "usage_date date, subscription_guid string, batch_id bigint, records bigint,"
            " cost decimal(38,22), quantity decimal(38,16)"
        )
        super().__init__(batches_df, folder, {_DAILY_TOTALS_TABLE: schema})

    def summarize(self, feed_df: DataFrame) -> DataFrame:
        """Aggregate by day, subscription and batch."""
        return feed_df.groupBy("usage_date", "subscription_guid", "batch_id").agg(
            F.count("*").alias("records"),
            F.sum("cost").alias("cost"),
            F.sum("consumed_quantity").alias("quantity"),
        )

    def current(self) -> DataFrame:
        """Return the daily totals as of the last micro-batch."""
        return self.tables.read(_DAILY_TOTALS_TABLE)


class TagCost(RestatedTotalsJob):
    """Monthly record count and cost per visible tag. Charges with invalid tags count as untagged."""

    def __init__(self, batches_df: DataFrame, folder: str) -> None:
        monthly_schema = (
            "usage_date date, tag_name string, tag_value string,"
            " records bigint, cost decimal(38,22)"
        )
        daily_schema = f"batch_id bigint, {monthly_schema}"
        super().__init__(
            batches_df,
            folder,
            {_DAILY_TOTALS_TABLE: daily_schema, _MONTHLY_TOTALS_TABLE: monthly_schema},
        )

    def summarize(self, feed_df: DataFrame) -> DataFrame:
        """Aggregate by day, batch and tag. Charges with no visible tags get a null tag name."""
        valid_tags = F.when(F.isnull("tag_problem"), F.col("tag_entries"))
        visible_tags = F.filter(valid_tags, lambda entry: is_visible(entry["name"]))
        return (
            parse_tags(feed_df)
            .select("usage_date", "batch_id", "cost", F.inline_outer(visible_tags))
            .groupBy(
                "usage_date",
                "batch_id",
                fold("name").alias("tag_name"),
                fold("value").alias("tag_value"),
            )
            .agg(F.count("*").alias("records"), F.sum("cost").alias("cost"))
        )

    def days_to_redo(self, changed_ranges: list[DateRange]) -> list[DateRange]:
        """Expand the ranges to full months, since each month is re-aggregated from all its days."""
        return [
            DateRange.month_of(subrange.first)
            for date_range in changed_ranges
            for subrange in date_range.months()
        ]

    def tables_of(self, totals_df: DataFrame) -> dict[str, DataFrame]:
        """Return the daily totals and their monthly rollup, keyed by the first day of the month."""
        totals_df = checkpoint(totals_df)
        tagged_df = totals_df.where("tag_name IS NOT NULL").drop("batch_id")
        monthly_df = _merge_totals(
            tagged_df.withColumn("usage_date", month_of("usage_date"))
        )
        return {_DAILY_TOTALS_TABLE: totals_df, _MONTHLY_TOTALS_TABLE: monthly_df}

    def current(self) -> DataFrame:
        """Return the monthly totals as of the last micro-batch."""
        return self.tables.read(_MONTHLY_TOTALS_TABLE).withColumnRenamed(
            "usage_date", "usage_month"
        )


def _merge_totals(totals_df: DataFrame) -> DataFrame:
    """Sum the additive measures, grouping by all other columns."""
    group_cols = [name for name in totals_df.columns if name not in _ADDITIVE_MEASURES]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in totals_df.columns
        if name in _ADDITIVE_MEASURES
    ]
    return totals_df.groupBy(*group_cols).agg(*sum_exprs)
