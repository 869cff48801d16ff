"""Post-load maintenance: compact the small files that daily loads create in each month."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from itertools import batched, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.dates import DateRange, month_start
from meterhouse.operators.frames import union_all
from meterhouse.runtime.session import (
    MAX_CONCURRENT_JOBS,
    run_concurrently,
    create_local_dataframe,
)
from meterhouse.warehouse.dated_tables import days_in
from meterhouse.warehouse.store import RECORDS, TAGS, UsageStore
from meterhouse.warehouse.table_set import PART, TableSet

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024
MAX_APPENDED_FOLDERS = 8
# Maximum combined row count for reading and sorting consecutive days together.
SORTED_ROWS = 20_000

# Fragmentation, in percent, above which a month is reorganized or rebuilt.
REORGANIZE_THRESHOLD = 5
REBUILD_THRESHOLD = 30


class CompactionAction(StrEnum):
    """Whether to skip a month, merge its files without sorting, or also sort its records by date."""

    SKIP = "skip"
    REORGANIZE = "reorganize"
    REBUILD = "rebuild"


@dataclass(frozen=True)
class FileLayout:
    """A month's actual file count and the count needed at the target file size."""

    files: int
    needed: int

    @property
    def fragmentation(self) -> float:
        """Excess files as a percentage of all files."""
        return 100 * max(self.files - self.needed, 0) / self.files

    @property
    def action(self) -> CompactionAction:
        """The compaction action for this level of fragmentation."""
        if self.fragmentation > REBUILD_THRESHOLD:
            return CompactionAction.REBUILD
        return (
            CompactionAction.REORGANIZE
            if self.fragmentation > REORGANIZE_THRESHOLD
            else CompactionAction.SKIP
        )


class CompactedMonth(NamedTuple):
    """File layouts before and after compaction, and current folders, for one month of a table."""

    table: str
    month: date
    before: FileLayout
    after: FileLayout
    folders: list[str]


class _DayStats(NamedTuple):
    """A day's row count, data files, and minimum and maximum row index within those files.

    File names are not unique across folders, so ``path`` is also set if the day is in a single file.
    """

    usage_date: date
    rows: int
    file_names: list[str]
    path: str | None
    first_row: int
    last_row: int

    def follows(self, other: _DayStats) -> bool:
        """Return whether one file contains both days, with all of ``other`` before this day."""
        return (
            self.path is not None
            and self.path == other.path
            and other.last_row < self.first_row
        )


def compact(
    store: UsageStore, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactedMonth]:
    """Rewrite the fragmented months of the record and tag tables without changing their data.

    New files are published atomically at the end, so an interrupted run leaves the store unchanged.
    """
    folders_by_table_month = {
        (table, month): folders
        for table in store.schemas
        for month, folders in store.months(table).items()
    }
    layouts = run_concurrently(
        store.spark,
        lambda f: _measure_layout(store, f, target_bytes),
        folders_by_table_month.values(),
    )
    months = {
        key: CompactedMonth(*key, layout, layout, folders_by_table_month[key])
        for key, layout in zip(folders_by_table_month, layouts, strict=True)
    }
    fragmented = [
        month
        for month in months.values()
        if month.before.action is not CompactionAction.SKIP
    ]
    # Process months in batches so that the in-memory file lists do not grow with the history.
    for batch in batched(fragmented, MAX_CONCURRENT_JOBS):
        months |= {
            (m.table, m.month): m for m in _compact_months(store, batch, target_bytes)
        }
    results = list(months.values())
    if fragmented:
        store.publish(
            {
                table: [
                    f
                    for month in results
                    if month.table == table
                    for f in month.folders
                ]
                for table in store.schemas
            }
        )
    logger.info(
        "compacted %d of %d months of records and tags", len(fragmented), len(results)
    )
    return results


def compact_appended_folders(
    tables: TableSet, max_folders: int = MAX_APPENDED_FOLDERS
) -> None:
    """Merge the most recently appended folders of each table that has more than ``max_folders``.

    Merging starts at the first folder no larger than all later folders combined. Both the number of
    rewrites per row and the number of folders per table therefore grow roughly logarithmically.
    """
    for table in tables.schemas:
        folders = tables.folders(table)
        if len(folders) <= max_folders:
            continue
        sizes = [tables.files.size(tables.path(folder)).bytes for folder in folders]
        merge_start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), None
        )
        if merge_start is not None:
            merged_folders = tables.write(
                table, tables.read(table, folders[merge_start:]).hint("rebalance")
            )
            tables.publish({table: folders[:merge_start] + merged_folders})


def compaction_report(store: UsageStore, months: list[CompactedMonth]) -> DataFrame:
    """Return each month's compaction result with its current ``row_count`` and ``cost``."""
    actions_df = create_local_dataframe(
        store.spark,
        (
            (
                table,
                month,
                before.files,
                before.fragmentation,
                before.action,
                after.files,
            )
            for table, month, before, after, _ in months
        ),
        "table_name string, usage_month date, files_before int, fragmentation double,"
        " action string, files_after int",
    )
    totals_df = store.monthly_totals().selectExpr(
        "usage_month",
        f"stack(2, '{RECORDS}', records, cost, '{TAGS}', tag_rows, NULL)"
        " AS (table_name, row_count, cost)",
    )
    return actions_df.join(totals_df, ["table_name", "usage_month"], "left")


def _compact_months(
    store: UsageStore, months: Sequence[CompactedMonth], target_bytes: int
) -> list[CompactedMonth]:
    """Compact months concurrently, collecting daily stats in one scan for all that need sorting."""
    folders = [
        f for m in months if _requires_sort(m.table, m.before.action) for f in m.folders
    ]
    day_stats = _days(store.read(RECORDS, folders)) if folders else []
    return run_concurrently(
        store.spark, lambda m: _compact_month(store, m, day_stats, target_bytes), months
    )


def _compact_month(
    store: UsageStore,
    initial_state: CompactedMonth,
    days: list[_DayStats],
    target_bytes: int,
) -> CompactedMonth:
    table, month, before, layout, folders = initial_state
    precomputed_stats = [day for day in days if month_start(day.usage_date) == month]
    # Merged files compress better, so the target file count may drop further after a rewrite.
    while layout.action is not CompactionAction.SKIP:
        folders = _rewrite(
            store, table, folders, before.action, layout.needed, precomputed_stats
        )
        previous_layout = layout
        layout = _measure_layout(store, folders, target_bytes)
        precomputed_stats = []
        if layout.files >= previous_layout.files:
            break
    return CompactedMonth(table, month, before, layout, folders)


def _measure_layout(
    store: UsageStore, folders: list[str], target_bytes: int
) -> FileLayout:
    sizes = [store.files.size(store.path(folder)) for folder in folders]
    return FileLayout(
        files=sum(size.files for size in sizes),
        needed=math.ceil(sum(size.bytes for size in sizes) / target_bytes),
    )


def _requires_sort(table: str, action: CompactionAction) -> bool:
    # Tags get their dates from a join on record ID, which spreads each day across all files.
    # Sorting them would scan each file once per day, and no reader relies on their order.
    return action is CompactionAction.REBUILD and table == RECORDS


def _rewrite(
    store: UsageStore,
    table: str,
    folders: list[str],
    action: CompactionAction,
    files: int,
    precomputed_stats: list[_DayStats],
) -> list[str]:
    source_df = store.read(table, folders)

    def write_partition(df: DataFrame, days: DateRange) -> list[str]:
        return store.write(table, df.withColumn(PART, F.lit(str(days))))

    def write_sorted_partition(assignment: tuple[list[_DayStats], int]) -> list[str]:
        days, num_files = assignment
        sorted_df = union_all(
            _read_scan_group(source_df, scan_group)
            for scan_group in _group_days_into_scans(days)
        )
        return write_partition(sorted_df.coalesce(num_files), _get_date_range(days))

    if not _requires_sort(table, action):
        full_range = DateRange(days_in(folders[0]).first, days_in(folders[-1]).last)
        return write_partition(source_df.coalesce(files), full_range)
    write_results = run_concurrently(
        store.spark,
        write_sorted_partition,
        _assign_days_to_files(precomputed_stats or _days(source_df), files),
    )
    return [folder for written_folders in write_results for folder in written_folders]


def _days(df: DataFrame) -> list[_DayStats]:
    """Collect each day's row count and file locations, sorted by date."""
    file_stats_df = (
        df.select("usage_date", "_metadata.file_path", "_metadata.row_index")
        .groupBy("usage_date", "file_path")
        .agg(
            F.count("*").alias("rows"),
            F.min("row_index").alias("first_row"),
            F.max("row_index").alias("last_row"),
        )
    )
    day_stats_df = file_stats_df.groupBy("usage_date").agg(
        F.sum("rows"),
        F.collect_list(F.substring_index("file_path", "/", -1)),
        F.when(F.count("*") == 1, F.first("file_path")),
        F.min("first_row"),
        F.max("last_row"),
    )
    return sorted(_DayStats(*row) for row in day_stats_df.collect())


def _assign_days_to_files(
    days: list[_DayStats], files: int
) -> Iterator[tuple[list[_DayStats], int]]:
    """Allocate output files by row count: small days share a file and large days get several."""
    total_rows = sum(day.rows for day in days)
    cumulative_rows = 0
    allocated_files = 0
    pending_days: list[_DayStats] = []
    for day in days:
        cumulative_rows += day.rows
        num_files = cumulative_rows * files // total_rows - allocated_files
        allocated_files += num_files
        if num_files > 1 and pending_days:
            yield pending_days, 1
            pending_days, num_files = [], num_files - 1
        pending_days.append(day)
        if num_files:
            yield pending_days, num_files
            pending_days = []


def _group_days_into_scans(days: list[_DayStats]) -> list[list[_DayStats]]:
    """Group consecutive days that are already sorted in one file or small enough to sort together.

    Reading the groups in sequence yields rows in date order without a shuffle.
    """
    sorted_runs = [days[:1]]
    for previous_day, day in pairwise(days):
        if day.follows(previous_day):
            sorted_runs[-1].append(day)
        else:
            sorted_runs.append([day])
    scan_groups: list[list[_DayStats]] = []
    for sorted_run in sorted_runs:
        if (
            scan_groups
            and sum(day.rows for day in scan_groups[-1] + sorted_run) <= SORTED_ROWS
        ):
            scan_groups[-1] += sorted_run
        else:
            scan_groups.append(sorted_run)
    return scan_groups


def _read_scan_group(df: DataFrame, run: list[_DayStats]) -> DataFrame:
    """Read a scan group in date order, pruning files that contain none of its rows."""
    file_names = sorted({name for day in run for name in day.file_names})
    filtered_df = df.where(
        _get_date_range(run).holds() & F.col("_metadata.file_name").isin(file_names)
    )
    if all(day.follows(previous_day) for previous_day, day in pairwise(run)):
        return filtered_df
    return filtered_df.coalesce(1).sortWithinPartitions("usage_date")


def _get_date_range(days: list[_DayStats]) -> DateRange:
    return DateRange(days[0].usage_date, days[-1].usage_date)
