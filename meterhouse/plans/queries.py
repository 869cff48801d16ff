"""Predefined load jobs that run against a data directory.

The data directory is treated as read-only. Each job writes to its own store in the shared folder
and returns results read back from that store.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dates import ONE_DAY, DateRange, month_start
from meterhouse.functions.money import coalesce_zero
from meterhouse.operators.tagging import Tag
from meterhouse.plans.feed_loads import apply_batches
from meterhouse.plans.file_loads import (
    land_exports,
    log_rejected_files,
    reconcile_landing,
    stage_files,
)
from meterhouse.plans.service_loads import (
    LoadOutcome,
    daily_load,
    daily_load_name,
    is_complete,
    load_range,
    resume_load,
)
from meterhouse.plans.window import dry_run
from meterhouse.reports.model import UsageModel
from meterhouse.runtime.scratch import new_folder
from meterhouse.runtime.session import create_local_dataframe
from meterhouse.schema import RECORD_COLUMNS
from meterhouse.sources.billing_service import BillingService
from meterhouse.sources.export_files import write_export_files
from meterhouse.sources.tables import BillingTables
from meterhouse.star.refresh import Star
from meterhouse.warehouse.queries import create_store_with_history
from meterhouse.warehouse.stage import Stage, from_tag_arrays
from meterhouse.warehouse.store import UsageStore

TODAY = date(2024, 3, 10)
PLANNED_RUN_DATES = (date(2024, 2, 28), TODAY, date(2024, 6, 2))
BACKFILL_RANGE = DateRange.parse("2023-10-15..2024-05-10")
STAGING_RANGE = DateRange.parse("2024-01-01..2024-03-31")
STOPPED_LOAD_RANGE = DateRange.parse("2024-02-10..2024-02-29")
REPORT_RANGE = DateRange.parse("2024-02-25..2024-03-09")


def plan_load_window(
    spark: SparkSession, data_dir: str, run_dates: Iterable[date] = PLANNED_RUN_DATES
) -> DataFrame:
    """Return the monthly ranges the daily job would fetch per run date, with current totals."""
    return dry_run(BillingTables(spark, data_dir).records, run_dates)


def daily_usage_load(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run the daily job on the stored history and return totals by day and subscription."""
    tables = BillingTables(spark, data_dir)
    store_folder = create_store_with_history(tables).folder
    daily_load(
        _create_billing_service(tables), store_folder, new_folder(spark, "star"), today
    )
    return UsageStore(spark, store_folder).totals("usage_date", "subscription_guid")


def initial_usage_load(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run the daily job without an existing store and return the loaded records."""
    store_folder = new_folder(spark, "store")
    daily_load(
        _create_billing_service(BillingTables(spark, data_dir)),
        store_folder,
        new_folder(spark, "star"),
        today,
    )
    records = UsageStore(spark, store_folder).records_with_tag_rows()
    return records.select(
        "record_id",
        "usage_date",
        "subscription_guid",
        "instance_id",
        "meter_id",
        "consumed_service",
        "resource_guid",
        "cost",
        "consumed_quantity",
        "tag_rows",
    )


def backfill_date_range(
    spark: SparkSession, data_dir: str, days: DateRange = BACKFILL_RANGE
) -> DataFrame:
    """Backfill a date range and return each month's load outcome and resulting totals."""
    tables = BillingTables(spark, data_dir)
    store = create_store_with_history(tables)
    totals_before = store.monthly_totals(days).selectExpr(
        "usage_month", "records AS records_before"
    )
    month_loads = create_local_dataframe(
        spark,
        (
            (
                month_start(m.days.first),
                m.days.first,
                m.days.last,
                m.outcome,
                m.committed,
            )
            for m in load_range(_create_billing_service(tables), store.folder, days)
        ),
        "usage_month date, date_from date, date_to date, outcome string, rows_inserted bigint",
    )
    totals_after = UsageStore(spark, store.folder).monthly_totals(days)
    rows_deleted = F.when(
        F.col("outcome") == LoadOutcome.COMMITTED, F.col("records_before")
    )
    return (
        month_loads.join(totals_before, "usage_month", "left")
        .join(totals_after, "usage_month", "left")
        .select(
            "date_from",
            "date_to",
            "outcome",
            rows_deleted.alias("rows_deleted"),
            "rows_inserted",
            "records",
            coalesce_zero("cost").alias("cost"),
            "tag_rows",
        )
        .fillna(0, ["rows_deleted", "records", "tag_rows"])
    )


def resume_stopped_load(
    spark: SparkSession, data_dir: str, days: DateRange = STOPPED_LOAD_RANGE
) -> DataFrame:
    """Resume the interrupted load staged in ``data_dir`` and report the origin of each day."""
    tables = BillingTables(spark, data_dir)
    store = create_store_with_history(tables)
    store.stage.add(from_tag_arrays(tables.stage))
    resume_load(_create_billing_service(tables), store.folder, days)
    origin = (
        F.when(F.isnull("load_name"), "stored")
        .when(F.isnull("source_id"), "staged")
        .otherwise("refetched")
    )
    return UsageStore(spark, store.folder).totals(
        "usage_date", "subscription_guid", origin.alias("origin")
    )


def catch_up_after_stop(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Stop the daily job after one month, rerun a day later and report which run wrote each day."""
    tables = BillingTables(spark, data_dir)
    service = _create_billing_service(tables)
    store_folder = create_store_with_history(tables).folder
    star_folder = new_folder(spark, "star")
    month_counter = itertools.count()
    daily_load(
        service,
        store_folder,
        star_folder,
        today,
        should_stop=lambda _: next(month_counter) > 0,
    )
    daily_load(service, store_folder, star_folder, today + ONE_DAY)

    load_name = F.col("load_name")
    loaded_by = (
        F.when(load_name == daily_load_name(today), 1)
        .when(load_name == daily_load_name(today + ONE_DAY), 2)
        .otherwise(0)
    )
    totals = UsageStore(spark, store_folder).totals(
        "usage_date", loaded_by.alias("loaded_by")
    )
    return totals.drop("quantity")


def load_to_cost_report(
    spark: SparkSession, data_dir: str, days: DateRange = REPORT_RANGE
) -> DataFrame:
    """Load a range, rebuild the star schema and report production cost by department and month.

    If the load ends early, its committed months stay in the store, but the star schema is built
    from the pre-load snapshot.
    """
    tables = BillingTables(spark, data_dir)
    store = create_store_with_history(tables)
    if is_complete(load_range(_create_billing_service(tables), store.folder, days)):
        store.reload()
    star = Star(spark, new_folder(spark, "star"))
    star.refresh_from(store)
    production_usage = UsageModel.of_star(star).tagged(Tag("env", "prod"))
    return production_usage.summarize("department_name", "year_month")


def stage_usage_files(
    spark: SparkSession, data_dir: str, days: DateRange = STAGING_RANGE
) -> DataFrame:
    """Restore archived exports to gzipped CSV files, stage them and return the staged charges."""
    export_folder = new_folder(spark, "exports")
    write_export_files(
        BillingTables(spark, data_dir).export_lines, export_folder, compression="gzip"
    )
    stage = Stage(spark, new_folder(spark, "stage"))
    log_rejected_files(stage_files(stage, export_folder, days))
    return stage.charges().selectExpr(
        "source_id AS file_id", *RECORD_COLUMNS, "size(tag_entries) AS tag_count"
    )


def land_exports_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exports, quarantine malformed lines and return the line count reconciliation."""
    tables = BillingTables(spark, data_dir)
    exports = tables.exports
    lines = tables.export_lines
    landing = land_exports(exports, lines, new_folder(spark, "landing"))
    return reconcile_landing(exports, lines, landing)


def apply_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all feed batches to the stored history and report the source batch for each day."""
    tables = BillingTables(spark, data_dir)
    store = create_store_with_history(tables)
    apply_batches(store, tables.feed, tables.batches, new_folder(spark, "quarantine"))
    return store.totals(
        "usage_date", "subscription_guid", F.col("source_id").alias("batch_id")
    )


def _create_billing_service(tables: BillingTables) -> BillingService:
    return BillingService(tables.exports, tables.export_lines)
