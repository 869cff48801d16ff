"""Entry points for the standard data quality checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.quality import exports, feed, integrity, records
from meterhouse.runtime.scratch import new_folder
from meterhouse.sources.tables import BillingTables


def report_bad_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV line that would fail a load, with its location, raw text and reason."""
    lines = BillingTables(spark, data_dir).export_lines
    return exports.quarantine_bad_lines(lines, new_folder(spark, "quarantine"))


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each CSV file's header with the 40 expected fields."""
    return exports.detect_header_drift(
        BillingTables(spark, data_dir).read("export_lines")
    )


def profile_field_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum raw value length of each field, for sizing columns."""
    return exports.compute_field_length_stats(
        BillingTables(spark, data_dir).export_lines
    )


def cleanse_usage_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows within their batch's date range, with known defects repaired."""
    tables = BillingTables(spark, data_dir)
    return feed.get_repaired_fields(tables.feed, tables.batches)


def parse_feed_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's JSON tags into name/value rows, flagging tags that cannot be stored."""
    return feed.tag_rows(BillingTables(spark, data_dir).feed)


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that violate their target column's length limit."""
    return feed.find_values_over_limit(BillingTables(spark, data_dir).feed)


def feed_defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's known defects per batch."""
    tables = BillingTables(spark, data_dir)
    return feed.count_defects(tables.feed, tables.batches)


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each day's record count and cost between successive batches."""
    tables = BillingTables(spark, data_dir)
    return feed.build_daily_version_history(tables.feed, tables.batches)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness in the store and the star schema."""
    tables = BillingTables(spark, data_dir)
    return integrity.build_unique_key_report(
        tables.records, tables.tags, new_folder(spark, "findings")
    )


def check_star_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed references to missing dimension members, and tags without a parent record."""
    tables = BillingTables(spark, data_dir)
    return integrity.find_orphaned_references(tables.records, tables.tags, tables.feed)


def reconcile_stage_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes per day that committing the staged data would make."""
    tables = BillingTables(spark, data_dir)
    return records.diff_stage_against_store(tables.records, tables.stage)


def meter_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor meter IDs that map to more than one meter."""
    return records.find_reused_meter_ids(BillingTables(spark, data_dir).records)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations, resource groups and resource IDs with multiple spellings."""
    return records.spellings(BillingTables(spark, data_dir).records)


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges with identical fields and tags, which may indicate double billing."""
    tables = BillingTables(spark, data_dir)
    return records.find_duplicate_charges(tables.records, tables.tags)
