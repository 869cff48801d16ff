"""Standard insight queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.insights import links
from meterhouse.insights.anomalies import find_anomaly_causes
from meterhouse.insights.environment import suggest_environments
from meterhouse.insights.forecast import forecast_latest_days
from meterhouse.insights.segments import cluster_by_spend
from meterhouse.insights.synonyms import cost_by_merged_tag
from meterhouse.insights.tag_sets import find_frequent_tag_sets
from meterhouse.reports.queries import load_usage_model
from meterhouse.sources.tables import BillingTables


def meter_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return families of meter ids and names connected by reuse or renaming, with their spend."""
    return links.meter_family_members(BillingTables(spark, data_dir).records)


def linked_resource_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group resources connected by link tags into systems and compute each system's cost."""
    tables = BillingTables(spark, data_dir)
    return links.group_linked_resources(tables.records, tables.tags)


def inherit_team_along_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in each missing team from the nearest linked resource that has one."""
    tables = BillingTables(spark, data_dir)
    return links.propagate_teams(tables.records, tables.tags)


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag combinations found on at least 0.1% of records, with their spend."""
    tables = BillingTables(spark, data_dir)
    return find_frequent_tag_sets(tables.records, tables.tags)


def forecast_subscription_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a two-week forecast of each subscription's daily spend on the latest stored days."""
    return forecast_latest_days(BillingTables(spark, data_dir).records)


def predict_env_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every resource's environment, training on resources that have an env tag."""
    tables = BillingTables(spark, data_dir)
    return suggest_environments(tables.records, tables.tags)


def segment_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscriptions into five segments by spend profile."""
    return cluster_by_spend(BillingTables(spark, data_dir).records)


def explain_cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous days with the organisation, meter and location slices that caused them."""
    return find_anomaly_causes(load_usage_model(spark, data_dir))


def merge_tag_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge tags that are synonyms or spelling variants and compute their combined cost."""
    tables = BillingTables(spark, data_dir)
    return cost_by_merged_tag(tables.records, tables.tags)
