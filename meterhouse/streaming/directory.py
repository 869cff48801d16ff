"""Streaming jobs that track current organisation names and detect new resources in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.selection import latest
from meterhouse.functions.text import fold, resource_name
from meterhouse.operators.lookup import Lookup
from meterhouse.operators.resources import select_resource_records
from meterhouse.star.organisation import get_name_observations
from meterhouse.streaming.job import FeedJob
from meterhouse.warehouse.compaction import compact_appended_folders
from meterhouse.warehouse.table_set import Notes, TableSet

_CURRENT_NAMES_TABLE = "current_names"
_KNOWN_RESOURCES_TABLE = "known_resources"
_ANNOUNCED_RESOURCES_TABLE = "announced_resources"
_RESOURCE_KEY_COLUMNS = ["subscription_guid", "instance_id"]


class LatestNamesJob(FeedJob):
    """Maintains the latest case-folded name of each department, account and subscription.

    Empty names are ignored, and a late row with an older date never overwrites a newer name.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "org_level string, org_id string, current_name string, last_seen date"
        super().__init__(TableSet(spark, folder, {_CURRENT_NAMES_TABLE: schema}))

    def start_from(self, records: DataFrame) -> None:
        """Seed the names table from historical records."""
        self.apply(records, {})

    def apply(self, batch_df: DataFrame, metadata: Notes) -> None:
        """Upsert the micro-batch's names into the table."""
        existing_df = self.current().toDF("org_level", "org_id", "name", "usage_date")
        incoming_df = (
            get_name_observations(batch_df)
            .withColumn("name", fold("name"))
            .where("name != ''")
        )
        merged_df = (
            existing_df.unionByName(incoming_df)
            .groupBy("org_level", "org_id")
            .agg(
                latest("name", "usage_date").alias("current_name"),
                F.max("usage_date").alias("last_seen"),
            )
        )
        self.tables.overwrite({_CURRENT_NAMES_TABLE: merged_df}, metadata)

    def current(self) -> DataFrame:
        """Return the names as of the last micro-batch."""
        return self.tables.read(_CURRENT_NAMES_TABLE)


class NewResourcesJob(FeedJob):
    """Emits each resource that is absent from its subscription's billing history exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        key_schema = "subscription_guid string, instance_id string"
        schemas = {
            _KNOWN_RESOURCES_TABLE: key_schema,
            _ANNOUNCED_RESOURCES_TABLE: f"{key_schema}, resource_name string",
        }
        super().__init__(TableSet(spark, folder, schemas))

    def start_from(self, records: DataFrame) -> None:
        """Seed the known resources from historical records so micro-batches need not scan them."""
        self.tables.overwrite(
            {_KNOWN_RESOURCES_TABLE: _get_distinct_resources(records)}
        )

    def apply(self, batch_df: DataFrame, metadata: Notes) -> None:
        """Append the micro-batch's resources that are neither known nor already emitted."""
        existing_df = self.tables.read(_KNOWN_RESOURCES_TABLE).union(
            self.announced().select(*_RESOURCE_KEY_COLUMNS)
        )
        batch_lookup = Lookup(_get_distinct_resources(batch_df), *_RESOURCE_KEY_COLUMNS)
        if batch_lookup.is_small:
            # Semi-join first so that only existing resources in this micro-batch are shuffled.
            existing_df = batch_lookup.join(
                existing_df, spread_by="instance_id", how="left_semi"
            )
        new_resources_df = batch_lookup.table.join(
            existing_df, _RESOURCE_KEY_COLUMNS, "left_anti"
        )
        output_df = new_resources_df.withColumn(
            "resource_name", resource_name("instance_id")
        )
        self.tables.append({_ANNOUNCED_RESOURCES_TABLE: output_df}, metadata)
        compact_appended_folders(self.tables)

    def announced(self) -> DataFrame:
        """Return all new resources emitted so far."""
        return self.tables.read(_ANNOUNCED_RESOURCES_TABLE)


def _get_distinct_resources(charges: DataFrame) -> DataFrame:
    return select_resource_records(charges, "subscription_guid").distinct()
