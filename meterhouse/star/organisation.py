"""Derive the organisation hierarchy and its current names from usage records.

Each record carries its department, account and subscription names as of its usage date. Names can
change, revert and overlap, so each id is labelled with its most recently observed name.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.keys import resource_group_key
from meterhouse.functions.selection import latest
from meterhouse.functions.text import fold, case_fold_columns
from meterhouse.operators.frames import distinct_values
from meterhouse.operators.lookup import Lookup
from meterhouse.runtime.scratch import checkpoint
from meterhouse.runtime.session import run_concurrently


class OrgLevel(NamedTuple):
    """A level of the organisation hierarchy, with its id and name columns."""

    name: str
    id_column: str
    name_column: str


DEPARTMENT = OrgLevel("department", "department_id", "department_name")
ACCOUNT = OrgLevel("account", "account_id", "account_name")
SUBSCRIPTION = OrgLevel("subscription", "subscription_guid", "subscription_name")
ORG_LEVELS = (DEPARTMENT, ACCOUNT, SUBSCRIPTION)
ORG_IDS = tuple(level.id_column for level in ORG_LEVELS)
ORG_NAMES = tuple(level.name_column for level in ORG_LEVELS)


def subscription_label(name: Column | str, guid: Column | str) -> Column:
    """Build a ``name (guid)`` label to disambiguate subscriptions with the same name."""
    return F.concat(name, F.lit(" ("), guid, F.lit(")"))


def get_name_observations(charges: DataFrame) -> DataFrame:
    """Unpivot names into ``org_level``, ``org_id``, ``name`` and ``usage_date`` rows.

    The date is the latest per combination of ids and names, so a name can appear more than once.
    """
    stack_args = ", ".join(
        f"'{level.name}', cast({level.id_column} AS string), {level.name_column}"
        for level in ORG_LEVELS
    )
    return last_seen(charges, *ORG_IDS, *ORG_NAMES).selectExpr(
        f"stack({len(ORG_LEVELS)}, {stack_args}) AS (org_level, org_id, name)",
        "usage_date",
    )


def build_name_history(records: DataFrame) -> DataFrame:
    """Return all names of each department, account and subscription, with last-seen dates."""
    names_df = _aggregate_names(
        get_name_observations(records), "name", "org_level", "org_id"
    )
    return names_df.select(
        "org_level", "org_id", F.col("spelling").alias("name"), "last_seen"
    )


def get_latest_names(records: DataFrame) -> DataFrame:
    """Return ``current_name``, ``last_seen`` and ``name_count`` for each id at every level."""
    return _select_current_names(
        get_name_observations(records), "name", "org_level", "org_id"
    )


def current_names(records: DataFrame, level: OrgLevel) -> DataFrame:
    """Return one row per id at ``level``, with its current name in the level's name column."""
    current_df = _select_current_names(records, level.name_column, level.id_column)
    return current_df.select(
        level.id_column, F.col("current_name").alias(level.name_column)
    )


def resource_groups(records: DataFrame) -> DataFrame:
    """Deduplicate resource groups per hierarchy path, keeping the case variant that sorts first."""
    return (
        distinct_values(records, *ORG_IDS, "resource_group")
        .groupBy(*ORG_IDS, fold("resource_group"))
        .agg(F.min("resource_group").alias("resource_group"))
        .select(
            *ORG_IDS,
            "resource_group",
            resource_group_key(*ORG_IDS, "resource_group").alias("resource_group_key"),
        )
    )


def org_dimension(records: DataFrame) -> DataFrame:
    """Build the organisation dimension: resource groups with their ancestors' current names.

    A subscription that moved appears under each of its accounts. The records are scanned once.
    """
    observations_df = checkpoint(
        last_seen(records, *ORG_IDS, *ORG_NAMES, "resource_group")
    )
    name_lookups = run_concurrently(
        records.sparkSession,
        lambda level: Lookup(current_names(observations_df, level), level.id_column),
        ORG_LEVELS,
    )
    members_df = resource_groups(observations_df)
    for lookup in name_lookups:
        members_df = lookup.join(members_df, spread_by="resource_group_key")
    return members_df.select(
        *(
            column
            for level in ORG_LEVELS
            for column in (level.id_column, level.name_column)
        ),
        subscription_label("subscription_name", "subscription_guid").alias(
            "subscription_label"
        ),
        "resource_group",
        "resource_group_key",
    )


def build_ownership_history(records: DataFrame) -> DataFrame:
    """Return each subscription's name and owner combinations, with their dates and cost."""
    owner_columns = ("department_id", "account_id")
    window = Window.partitionBy("subscription_guid")
    return (
        records.groupBy(
            "subscription_guid", *owner_columns, *case_fold_columns("subscription_name")
        )
        .agg(
            F.min("usage_date").alias("first_seen"),
            F.max("usage_date").alias("last_seen"),
            F.count_distinct("usage_date").alias("active_days"),
            F.count("*").alias("records"),
            F.sum("cost").alias("cost"),
        )
        .withColumn("is_current", F.col("last_seen") == F.max("last_seen").over(window))
    )


def last_seen(df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest ``usage_date`` for each distinct combination of ``columns``."""
    return df.groupBy(*columns).agg(F.max("usage_date").alias("usage_date"))


def _aggregate_names(df: DataFrame, name_column: str, *key_columns: str) -> DataFrame:
    """Return one row per key and case-folded name, pre-aggregating before case folding."""
    return (
        last_seen(df, *key_columns, name_column)
        .groupBy(*key_columns, fold(name_column).alias("name_folded"))
        .agg(
            F.min(name_column).alias("spelling"), F.max("usage_date").alias("last_seen")
        )
    )


def _select_current_names(
    df: DataFrame, name_column: str, *key_columns: str
) -> DataFrame:
    latest_name = latest(F.struct("name_folded", "spelling"), "last_seen")
    return (
        _aggregate_names(df, name_column, *key_columns)
        .groupBy(*key_columns)
        .agg(
            latest_name["spelling"].alias("current_name"),
            F.max("last_seen").alias("last_seen"),
            F.count("*").alias("name_count"),
        )
    )
