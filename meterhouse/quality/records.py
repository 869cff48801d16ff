"""Audits of stored records: reconciliation with staged data, and consistency checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.keys import row_digest
from meterhouse.functions.money import subtract_costs
from meterhouse.functions.text import fold, case_fold_columns
from meterhouse.operators.frames import join_on_record_id
from meterhouse.operators.lookup import with_group_totals
from meterhouse.schema import RECORD_COLUMNS
from meterhouse.star.tables import METER_NAMES

SPELLING_VARIANT_COLUMNS = ("usage_location", "resource_group", "instance_id")


def diff_stage_against_store(records: DataFrame, stage: DataFrame) -> DataFrame:
    """Count the charges a commit would keep, add and remove on each day of the staged period.

    Charges match when every field is equal. Duplicates are matched one-to-one.
    """
    min_date, max_date = stage.agg(F.min("usage_date"), F.max("usage_date")).first()
    stored = records.where(F.col("usage_date").between(min_date, max_date))

    def prepare_for_diff(charges: DataFrame, is_staged: bool) -> DataFrame:
        digest = row_digest(RECORD_COLUMNS).alias("charge")
        return charges.select(
            "usage_date", digest, "cost", F.lit(is_staged).alias("is_staged")
        )

    is_staged = F.col("is_staged")
    cost = F.col("cost")
    stored_rows = F.sum("stored")
    staged_rows = F.sum("staged")
    unchanged = F.sum(F.least("stored", "staged"))
    return (
        prepare_for_diff(stored, False)
        .union(prepare_for_diff(stage, True))
        .groupBy("usage_date", "charge")
        .agg(
            F.count_if(~is_staged).alias("stored"),
            F.count_if(is_staged).alias("staged"),
            F.sum(F.when(is_staged, cost).otherwise(-cost)).alias("cost_change"),
        )
        .groupBy("usage_date")
        .agg(
            stored_rows.alias("stored_rows"),
            staged_rows.alias("staged_rows"),
            unchanged.alias("unchanged"),
            (staged_rows - unchanged).alias("added"),
            (stored_rows - unchanged).alias("removed"),
            F.sum("cost_change").alias("cost_change"),
            (stored_rows == staged_rows).alias("counts_match"),
        )
    )


def find_reused_meter_ids(records: DataFrame) -> DataFrame:
    """Find meter IDs with multiple descriptions, and return the cost per description."""
    meter_cols = (*METER_NAMES, "meter_region")
    totals = records.groupBy("meter_id", *case_fold_columns(*meter_cols)).agg(
        F.min("usage_date").alias("first_seen"),
        F.max("usage_date").alias("last_seen"),
        F.count("*").alias("records"),
        F.sum("cost").alias("cost"),
    )
    return (
        with_group_totals(
            totals, ["meter_id"], spread_by="meter_name", descriptions=F.count("*")
        )
        .where("descriptions > 1")
        .select(
            "meter_id",
            *meter_cols,
            "descriptions",
            "first_seen",
            "last_seen",
            "records",
            "cost",
        )
    )


def spellings(
    records: DataFrame, columns: Sequence[str] = SPELLING_VARIANT_COLUMNS
) -> DataFrame:
    """Find values stored with multiple spellings, and return the canonical spelling of each."""
    total_records = F.sum("count")
    return (
        records.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .count()
        .groupBy("column_name", fold("spelling").alias("folded_value"))
        .agg(
            F.min("spelling").alias("canonical"),
            F.count("*").alias("spellings"),
            total_records.alias("records"),
            (total_records - F.min_by("count", "spelling")).alias("other_records"),
        )
        .where("spellings > 1")
    )


def find_duplicate_charges(records: DataFrame, tags: DataFrame) -> DataFrame:
    """Return groups of records with identical fields and tags, and the cost of the extra copies."""
    output_cols = ("usage_date", "subscription_guid", "instance_id", "meter_id")
    # collect_list is safe: a record's tags came from a single source field, so they fit in one row.
    tag_digests = (
        tags.groupBy("record_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("tag_name", "tag_value"))).alias(
                "tags"
            )
        )
        .select("record_id", row_digest(["tags"]).alias("tag_set"))
    )
    hashed = records.select(
        row_digest(RECORD_COLUMNS).alias("fields"), "record_id", *output_cols, "cost"
    )
    return (
        join_on_record_id(hashed, tag_digests, "left")
        .groupBy("fields", "tag_set", *output_cols)
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.count("*").alias("copies"),
            subtract_costs(F.sum("cost"), F.min("cost")).alias("extra_cost"),
        )
        .where("copies > 1")
        .select("first_record_id", *output_cols, "copies", "extra_cost")
    )
