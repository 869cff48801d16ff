"""Read the Parquet tables in a billing data folder with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterhouse.schema import CHARGE_FIELDS, FEED_PRECISION, RECORD_FIELDS, to_ddl

TABLE_SCHEMAS = {
    "usage_records": f"record_id string, {to_ddl(RECORD_FIELDS)}",
    "usage_tags": "record_id string, tag_name string, tag_value string",
    "usage_stage": to_ddl(CHARGE_FIELDS),
    "feed_batches": "batch_id bigint, date_from date, date_to date, fetched_at timestamp_ntz",
    "usage_feed": f"row_id bigint, batch_id bigint, {to_ddl(CHARGE_FIELDS, FEED_PRECISION)}",
    "billing_exports": "export_id bigint, billing_month date, attempt int, http_status int",
    "export_lines": "file_id bigint, line_no int, export_id bigint, line_text string",
}


@dataclass(frozen=True)
class BillingTables:
    """Reader for a folder that stores each table as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    @property
    def records(self) -> DataFrame:
        """Historical cleansed charges, each with a unique ``record_id``."""
        return self.read("usage_records")

    @property
    def tags(self) -> DataFrame:
        """Record tags, including hidden tags."""
        return self.read("usage_tags")

    @property
    def stage(self) -> DataFrame:
        """Cleansed charges staged for commit, with their tags as a JSON array."""
        return self.read("usage_stage")

    @property
    def batches(self) -> DataFrame:
        """One row per fetch of the typed feed, with its requested date range."""
        return self.read("feed_batches")

    @property
    def feed(self) -> DataFrame:
        """Charges from the feed batches, typed but not yet cleansed."""
        return self.read("usage_feed")

    @property
    def exports(self) -> DataFrame:
        """Billing service responses, one per month and attempt."""
        return self.read("billing_exports")

    @property
    def export_lines(self) -> DataFrame:
        """Raw lines of the CSV export files."""
        return self.read("export_lines")

    def read(self, name: str) -> DataFrame:
        """Read the named table using its schema from ``TABLE_SCHEMAS``."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
