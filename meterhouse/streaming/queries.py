"""Replay a data directory through the streaming jobs, restarting them after every file delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.runtime.scratch import new_folder
from meterhouse.sources.tables import BillingTables
from meterhouse.streaming.directory import LatestNamesJob, NewResourcesJob
from meterhouse.streaming.export_watcher import ExportWatcher
from meterhouse.streaming.replay import replay_exports, replay_feed
from meterhouse.streaming.restated_totals import SubscriptionCost, TagCost
from meterhouse.streaming.validation import FeedValidator
from meterhouse.warehouse.queries import create_store_with_history


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate history from incoming CSV exports and total it by day, subscription and export."""
    tables = BillingTables(spark, data_dir)
    folder = create_store_with_history(tables).folder
    watcher = replay_exports(
        tables.export_lines,
        lambda: ExportWatcher(spark, lambda: tables.exports, folder),
    )
    export_id = F.col("source_id").alias("export_id")
    return watcher.tables.totals("usage_date", "subscription_guid", export_id)


def stream_restated_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cost per subscription from the feed. Each fetch overwrites its date range."""
    tables = BillingTables(spark, data_dir)
    folder = new_folder(spark, "subscription-cost")
    return replay_feed(
        tables.feed, lambda: SubscriptionCost(tables.batches, folder)
    ).current()


def stream_tag_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cost per visible tag from the feed, with restatements applied."""
    tables = BillingTables(spark, data_dir)
    folder = new_folder(spark, "tag-cost")
    return replay_feed(tables.feed, lambda: TagCost(tables.batches, folder)).current()


def stream_validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route feed rows to staging or quarantine, and return the row count per route."""
    tables = BillingTables(spark, data_dir)
    folder = new_folder(spark, "validation")
    return replay_feed(
        tables.feed, lambda: FeedValidator(tables.batches, folder)
    ).routes()


def stream_latest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current organisation names, seeded from the store and updated from the feed."""
    tables = BillingTables(spark, data_dir)
    folder = new_folder(spark, "names")
    LatestNamesJob(spark, folder).start_from(tables.records)
    return replay_feed(tables.feed, lambda: LatestNamesJob(spark, folder)).current()


def stream_new_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct resources that appear in the feed but not in the stored records."""
    tables = BillingTables(spark, data_dir)
    folder = new_folder(spark, "new-resources")
    NewResourcesJob(spark, folder).start_from(tables.records)
    return replay_feed(tables.feed, lambda: NewResourcesJob(spark, folder)).announced()
