"""Merge inserts, updates and deletes into the persisted organisation dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.text import fold
from meterhouse.runtime.scratch import checkpoint
from meterhouse.star.organisation import ORG_NAMES
from meterhouse.star.refresh import Star

_TABLE = "dim_org"
_KEY = "resource_group_key"


def merge_org_dimension(star: Star, source_df: DataFrame) -> DataFrame:
    """Insert, update and delete rows so that the persisted dimension matches ``source_df``.

    Returns every member from either side with its ``change_type``. Case-only name changes are
    written but reported as 'unchanged'. The write is skipped if there are no differences.
    """
    existing_df = star.read(_TABLE)
    diff_df = checkpoint(
        _diff_members(existing_df, source_df.select(*existing_df.columns))
    )
    changed_df = diff_df.where("differs")
    if not changed_df.isEmpty():
        unchanged_df = existing_df.join(changed_df, _KEY, "left_anti")
        upserts_df = changed_df.where("change_type != 'delete'").select(
            *existing_df.columns
        )
        star.overwrite({_TABLE: unchanged_df.unionByName(upserts_df)})
    return diff_df.drop("differs")


def _diff_members(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    def case_fold_names(side: str) -> Column:
        return F.array(*(fold(f"{side}.{column}") for column in ORG_NAMES))

    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .when(case_fold_names("old") != case_fold_names("new"), "update")
        .otherwise("unchanged")
    )
    return (
        old_df.select(_KEY, F.struct("*").alias("old"))
        .join(new_df.select(_KEY, F.struct("*").alias("new")), _KEY, "full")
        .withColumn("member", F.coalesce("new", "old"))
        .select(
            "member.*",
            change_type.alias("change_type"),
            F.expr("old IS DISTINCT FROM new").alias("differs"),
        )
    )
