"""Predefined store operations on a data folder.

The data folder is read-only. Each query creates its own store in the shared scratch folder and
reads its results back from that store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dates import ALL_TIME, DateRange
from meterhouse.functions.money import coalesce_zero
from meterhouse.operators.frames import join_on_record_id
from meterhouse.runtime.scratch import checkpoint, new_folder
from meterhouse.sources.tables import BillingTables
from meterhouse.star.refresh import Star
from meterhouse.warehouse.retention import storage_report, reclaim_storage
from meterhouse.warehouse.stage import from_tag_arrays
from meterhouse.warehouse.store import UsageStore

COMMITTED_DAYS = DateRange.parse("2024-02-12..2024-02-29")
PURGED_DAYS = DateRange.parse("2023-04-01..2023-06-15")


def create_empty_store(spark: SparkSession) -> UsageStore:
    """Create an empty store in the shared scratch folder."""
    return UsageStore(spark, new_folder(spark, "store"))


def create_store_with_history(tables: BillingTables) -> UsageStore:
    """Create a store in the shared scratch folder, seeded with the source records and tags."""
    store = create_empty_store(tables.spark)
    store.import_history(tables.records, tables.tags)
    return store


def commit_staged_range(
    spark: SparkSession, data_dir: str, date_range: DateRange = COMMITTED_DAYS
) -> DataFrame:
    """Overwrite a date range with the staged charges and return all records in the store."""
    tables = BillingTables(spark, data_dir)
    store = create_store_with_history(tables)
    store.stage.add(from_tag_arrays(tables.stage))
    store.commit([date_range], f"commit {date_range}")
    return store.records_with_tag_rows().select(
        "record_id",
        F.isnotnull("load_name").alias("is_new"),
        "usage_date",
        "subscription_guid",
        "instance_id",
        "meter_id",
        "cost",
        "consumed_quantity",
        "tag_rows",
    )


def split_records_and_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each staged charge into a record with a unique ID and one row per tag."""
    store = create_empty_store(spark)
    store.stage.add(from_tag_arrays(BillingTables(spark, data_dir).stage))
    store.commit([ALL_TIME], "commit of the whole stage")
    records_df = store.records().select(
        "record_id",
        "usage_date",
        "subscription_guid",
        "instance_id",
        "meter_id",
        "cost",
    )
    return join_on_record_id(records_df, store.tags().drop("usage_date"), "left")


def purge_date_range(
    spark: SparkSession, data_dir: str, date_range: DateRange = PURGED_DAYS
) -> DataFrame:
    """Delete a date range from the store and report deleted and remaining totals per month."""
    store = create_store_with_history(BillingTables(spark, data_dir))
    before_df = store.monthly_totals().alias("before")
    store.purge(date_range)
    after_df = store.monthly_totals().alias("after")
    return before_df.join(after_df, "usage_month", "left").select(
        "usage_month",
        F.expr("before.records - coalesce(after.records, 0)").alias("records_deleted"),
        F.expr("before.tag_rows - coalesce(after.tag_rows, 0)").alias("tags_deleted"),
        F.expr("coalesce(after.records, 0)").alias("records_left"),
        F.expr("coalesce(after.tag_rows, 0)").alias("tags_left"),
        coalesce_zero("after.cost").alias("cost_left"),
    )


def reclaim_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit, purge and refresh, then vacuum the retired folders and report physical row counts."""
    tables = BillingTables(spark, data_dir)
    store = create_store_with_history(tables)
    star = Star(spark, new_folder(spark, "star"))
    star.refresh_from(store)
    store.stage.add(from_tag_arrays(tables.stage))
    store.commit([COMMITTED_DAYS], f"commit {COMMITTED_DAYS}")
    store.stage.reset()
    store.purge(PURGED_DAYS)
    star.refresh_from(store)

    before_df = checkpoint(
        storage_report(store, star).selectExpr("table_name", "held AS held_before")
    )
    reclaim_storage(spark, store.folder, star.folder, age=timedelta())
    after_df = storage_report(store, star).join(before_df, "table_name")
    return after_df.selectExpr(
        "table_name", "live_rows", "cost", "held_before", "held AS held_after"
    )
