"""Key uniqueness and referential integrity checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.keys import key_text
from meterhouse.functions.text import fold, case_fold_columns
from meterhouse.operators.frames import union_all
from meterhouse.operators.lookup import Lookup, with_group_totals
from meterhouse.operators.tagging import visible_tags
from meterhouse.runtime.scratch import checkpoint
from meterhouse.runtime.session import create_local_dataframe
from meterhouse.star.organisation import ORG_IDS
from meterhouse.star.tables import METER_NAMES
from meterhouse.warehouse.table_set import TableSet

DUPLICATE_KEYS_TABLE = "repeated_keys"
FINDINGS_SCHEMAS = {DUPLICATE_KEYS_TABLE: "key_name string, key string, member string"}


def build_unique_key_report(
    records: DataFrame, tags: DataFrame, findings_folder: str
) -> DataFrame:
    """Count members and keys in the store and star schema, and write out the duplicate keys.

    The findings table has one row per member with a duplicate key, with the member as JSON. A
    unique hash implies a unique key, so only hashes and the few possible duplicates are shuffled.
    """
    members_by_type = _get_members_by_key_type(records, tags)
    members = union_all(members_by_type.values()).withColumn("hash", F.xxhash64("key"))
    # Group all unique hashes under null to keep the table small.
    counts = checkpoint(
        members.groupBy("key_name", "hash")
        .count()
        .groupBy("key_name", F.expr("if(count > 1, hash, NULL)").alias("hash"))
        .agg(F.sum("count").alias("members"))
    )
    findings = TableSet(records.sparkSession, findings_folder, FINDINGS_SCHEMAS)
    findings.overwrite(
        {
            DUPLICATE_KEYS_TABLE: _find_duplicate_key_members(
                members, counts.where("hash IS NOT NULL")
            )
        }
    )

    duplicate_counts = (
        findings.read(DUPLICATE_KEYS_TABLE)
        .groupBy("key_name")
        .agg(
            F.count("*").alias("sharing"),
            F.count_distinct("key").alias("repeated_keys"),
        )
    )
    return (
        create_local_dataframe(
            records.sparkSession, zip(members_by_type), "key_name string"
        )
        .join(
            counts.groupBy("key_name").agg(F.sum("members").alias("members")),
            "key_name",
            "left",
        )
        .join(duplicate_counts, "key_name", "left")
        .fillna(0)
        .withColumn("distinct_keys", F.expr("members - sharing + repeated_keys"))
        .select("key_name", "members", "distinct_keys", "repeated_keys")
    )


def find_orphaned_references(
    records: DataFrame, tags: DataFrame, feed: DataFrame
) -> DataFrame:
    """Count orphaned feed and tag rows for each referenced member missing from ``records``."""
    filled_feed = feed.fillna("", ["usage_location", "resource_group", *METER_NAMES])
    record_exprs = ("'record' AS relationship", "record_id AS member")
    referenced = _explode_dimension_members(filled_feed).union(
        tags.selectExpr(*record_exprs)
    )
    existing = _explode_dimension_members(records).union(
        records.selectExpr(*record_exprs)
    )
    # Unlike a join, a union and groupBy partially aggregates both sides before the shuffle.
    return (
        union_all([referenced.withColumn("wanted", F.lit(True)), existing])
        .groupBy("relationship", "member")
        .agg(F.count("wanted").alias("orphan_rows"), F.count("*").alias("all_rows"))
        .where("orphan_rows = all_rows")
        .drop("all_rows")
    )


def _find_duplicate_key_members(
    members: DataFrame, duplicate_hashes: DataFrame
) -> DataFrame:
    """Return members with duplicate keys. Key types without duplicate hashes are not rescanned."""
    lookup = Lookup(duplicate_hashes.select("key_name", "hash"), "key_name", "hash")
    key_names = [
        name for (name,) in lookup.table.select("key_name").distinct().collect()
    ]
    candidates = lookup.join(
        members.where(F.col("key_name").isin(key_names)), spread_by="member"
    )
    counted = with_group_totals(
        candidates, ["key_name", "key"], spread_by="member", n=F.count("*")
    )
    return counted.where("n > 1")


def _get_members_by_key_type(
    records: DataFrame, tags: DataFrame
) -> dict[str, DataFrame]:
    """Map each key type to a DataFrame with ``key_name``, ``key`` and ``member`` columns."""
    meters = records.select(*case_fold_columns(*METER_NAMES)).distinct()
    resource_groups = records.select(
        *ORG_IDS, *case_fold_columns("resource_group")
    ).distinct()
    tag_pairs = visible_tags(tags).drop("record_id").distinct()
    key_specs: dict[str, tuple[DataFrame, Column]] = {
        "record": (
            records.select("record_id", "usage_date", "instance_id"),
            F.col("record_id"),
        ),
        "record_tag": (tags, key_text("record_id", fold("tag_name"))),
        "meter": (meters, key_text(*meters.columns)),
        "org": (resource_groups, key_text(*resource_groups.columns)),
        "tag": (tag_pairs, key_text(*tag_pairs.columns)),
    }
    return {
        name: df.select(
            F.lit(name).alias("key_name"),
            key.alias("key"),
            F.expr("to_json(struct(*)) AS member"),
        )
        for name, (df, key) in key_specs.items()
    }


def _explode_dimension_members(charges: DataFrame) -> DataFrame:
    members = F.create_map(
        F.lit("date"),
        F.col("usage_date").cast("string"),
        F.lit("location"),
        fold("usage_location"),
        F.lit("meter"),
        key_text(*map(fold, METER_NAMES)),
        F.lit("org"),
        key_text(*ORG_IDS, fold("resource_group")),
    )
    return charges.select(F.explode(members).alias("relationship", "member"))
