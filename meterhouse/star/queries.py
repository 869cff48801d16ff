"""Predefined star schema queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.dates import DateRange
from meterhouse.functions.text import case_fold_columns
from meterhouse.operators.restatement import replace_days
from meterhouse.runtime.scratch import new_folder
from meterhouse.runtime.session import run_concurrently
from meterhouse.sources.tables import BillingTables
from meterhouse.star import organisation, tables
from meterhouse.star.audit import StarAudit
from meterhouse.star.org_changes import merge_org_dimension
from meterhouse.star.organisation import ORG_IDS, ORG_NAMES
from meterhouse.star.refresh import STAR_SCHEMAS, Star
from meterhouse.star.sql_views import RESOURCE_COST_BY_TEAM_SQL, create_sql_objects
from meterhouse.warehouse.queries import COMMITTED_DAYS


def fact_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every usage record with its organisation and meter keys."""
    return tables.build_usage_fact(BillingTables(spark, data_dir).records)


def bridge_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the many-to-many bridge table between records and their visible tags."""
    return tables.build_tag_bridge(BillingTables(spark, data_dir).tags)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct usage dates with month, quarter and week labels."""
    return tables.date_dimension(BillingTables(spark, data_dir).records)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical name of each location."""
    return tables.location_dimension(BillingTables(spark, data_dir).records)


def dim_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct meters by category, subcategory and name."""
    return tables.meter_dimension(BillingTables(spark, data_dir).records)


def dim_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visible tag name and value pair with its key."""
    return tables.tag_dimension(BillingTables(spark, data_dir).tags)


def dim_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments, accounts, subscriptions and resource groups with their current names."""
    return organisation.org_dimension(BillingTables(spark, data_dir).records)


def canonical_resource_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical name and key of each resource group per hierarchy path."""
    return organisation.resource_groups(BillingTables(spark, data_dir).records)


def latest_org_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current name of each department, account and subscription."""
    return organisation.get_latest_names(BillingTables(spark, data_dir).records)


def org_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all names of each department, account and subscription, with last-seen dates."""
    return organisation.build_name_history(BillingTables(spark, data_dir).records)


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and ownership history of each subscription."""
    return organisation.build_ownership_history(BillingTables(spark, data_dir).records)


def refresh_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, register its SQL views, audit it, and return per-table coverage."""
    source = BillingTables(spark, data_dir)
    star = Star(spark, new_folder(spark, "star"))
    star.refresh(source.records, source.tags)
    star.create_views(STAR_SCHEMAS)
    audit = StarAudit(star)
    audit.report(f"{star.folder}/audit")
    return audit.reach()


def upsert_org_dimension(
    spark: SparkSession, data_dir: str, date_range: DateRange = COMMITTED_DAYS
) -> DataFrame:
    """Merge staged changes into ``dim_org`` and return every member with its change type."""
    source = BillingTables(spark, data_dir)
    stored_df = source.records.drop("record_id")
    committed_df = replace_days(stored_df, source.stage.drop("tags"), date_range)
    old_df, new_df = run_concurrently(
        spark, organisation.org_dimension, [stored_df, committed_df]
    )
    star = Star(spark, new_folder(spark, "star"))
    star.overwrite({"dim_org": old_df})
    diff_df = merge_org_dimension(star, new_df)
    return diff_df.select(
        *ORG_IDS, *case_fold_columns("resource_group", *ORG_NAMES), "change_type"
    )


def publish_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL views and functions, then use them to query resource cost per team."""
    source = BillingTables(spark, data_dir)
    create_sql_objects(source.records, source.tags)
    return spark.sql(RESOURCE_COST_BY_TEAM_SQL)
