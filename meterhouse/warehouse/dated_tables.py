"""Tables partitioned by ``usage_date`` that support overwriting date ranges."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.dates import DateRange, merge_ranges, month_start, in_date_ranges
from meterhouse.functions.calendar import month_of
from meterhouse.runtime.session import run_concurrently
from meterhouse.warehouse.table_set import PART, Notes, TableSet, part_of


class DatePartitionedTables(TableSet):
    """A table set whose partition folders each cover a date range within one calendar month.

    Folders are named after their range, e.g. ``part=2024-02-01..2024-02-24``. An overwrite copies
    only the retained rows of partially overlapping partitions, so the cost of a daily load scales
    with the days fetched, not with the length of the history.
    """

    def read_days(self, table: str, *ranges: DateRange) -> DataFrame:
        """Read the rows in the date ranges, pruning other partitions before file listing."""
        return self.read(table, self._folders_in(table, ranges)).where(
            in_date_ranges(ranges)
        )

    def months(self, table: str) -> dict[date, list[str]]:
        """Group a table's folders by month start date, in chronological order."""
        folders_by_month = defaultdict(list)
        for folder in sorted(self.folders(table), key=days_in):
            folders_by_month[month_start(days_in(folder).first)].append(folder)
        return dict(folders_by_month)

    def replace_days(
        self,
        ranges: Iterable[DateRange],
        dfs_by_table: Mapping[str, DataFrame | None],
        notes: Notes | None = None,
    ) -> None:
        """Overwrite the date ranges in each given table with the in-range rows of its DataFrame.

        Days missing from the new data end up empty, and None means no new rows. There is no shuffle
        or sort: each task writes one file per month in its input. Narrow rows that mix many months
        per task should therefore go through ``repartition_by_month`` first.
        """
        ranges = merge_ranges(ranges)
        folders = run_concurrently(
            self.spark,
            lambda table: self._rewrite(table, ranges, dfs_by_table[table]),
            dfs_by_table,
        )
        self.publish(dict(zip(dfs_by_table, folders, strict=True)), notes)

    def _rewrite(
        self, table: str, ranges: list[DateRange], new_df: DataFrame | None
    ) -> list[str]:
        """Write the replacement partitions and return the table's resulting folder list."""
        remaining_by_folder = {
            f: days_in(f).without(ranges) for f in self._folders_in(table, ranges)
        }
        unchanged_folders = [
            folder
            for folder in self.folders(table)
            if folder not in remaining_by_folder
        ]
        partial_overlap_folders = [
            folder
            for folder, remaining_ranges in remaining_by_folder.items()
            if remaining_ranges
        ]
        if not partial_overlap_folders and (new_df is None or not ranges):
            return unchanged_folders

        df = self.read(table, partial_overlap_folders).where(~in_date_ranges(ranges))
        if new_df is not None:
            df = df.unionByName(
                new_df.where(in_date_ranges(ranges)).selectExpr(*df.columns)
            )
        output_ranges = ranges + [
            date_range
            for remaining_ranges in remaining_by_folder.values()
            for date_range in remaining_ranges
        ]
        output_df = df.withColumn(PART, _partition_label(output_ranges))
        return unchanged_folders + self.write(table, output_df)

    def _folders_in(self, table: str, ranges: Sequence[DateRange]) -> list[str]:
        return [
            folder
            for folder in self.folders(table)
            if any(date_range.overlaps(days_in(folder)) for date_range in ranges)
        ]


def repartition_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month for well-sized files: one task for a small month, many for a large one."""
    with_month_df = df.withColumn("_month", month_of("usage_date"))
    return with_month_df.hint("rebalance", "_month").drop("_month")


def days_in(folder: str) -> DateRange:
    """Parse the date range from a partition folder's name."""
    return DateRange.parse(part_of(folder))


def _partition_label(ranges: list[DateRange]) -> Column:
    """Build each row's partition value: the range containing its date, clipped to its month."""
    when_clauses = " ".join(
        f"WHEN usage_date <= DATE'{date_range.last}' THEN concat_ws('..',"
        f" greatest(trunc(usage_date, 'month'), DATE'{date_range.first}'),"
        f" least(last_day(usage_date), DATE'{date_range.last}'))"
        for date_range in sorted(ranges)
    )
    return F.expr(f"CASE {when_clauses} END")
