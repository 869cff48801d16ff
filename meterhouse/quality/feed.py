"""Data quality checks for the typed feed: missing values, length violations and restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.keys import row_digest
from meterhouse.functions.money import negate_cost, coalesce_zero
from meterhouse.functions.text import is_full_path
from meterhouse.operators.cleanse import cleanse, get_length_violations, parse_tags
from meterhouse.operators.restatement import BatchRanges, explode_batch_days
from meterhouse.schema import CHARGE_COLUMNS


def get_repaired_fields(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the repairable fields of in-range rows after cleansing, flagging imputed services."""
    in_range = (
        BatchRanges(batches)
        .keep(feed)
        .withColumn("had_no_service", _is_service_missing())
    )
    return cleanse(in_range).selectExpr(
        "row_id",
        "batch_id",
        "usage_date",
        "instance_id",
        "resource_group",
        "resource_guid",
        "consumed_service",
        "had_no_service AND consumed_service != '' AS service_filled",
    )


def tag_rows(feed: DataFrame) -> DataFrame:
    """Explode tags in source order. Invalid tags yield one row at position 0 with a ``problem``."""
    valid_tags = F.when(F.isnull("tag_problem"), F.col("tag_entries"))
    return (
        parse_tags(feed)
        .select(
            "row_id",
            "tag_problem",
            F.posexplode_outer(valid_tags).alias("index", "entry"),
        )
        .where("entry IS NOT NULL OR tag_problem IS NOT NULL")
        .selectExpr(
            "row_id",
            "coalesce(index + 1, 0) AS tag_position",
            "entry.name AS tag_name",
            "entry.value AS tag_value",
            "tag_problem AS problem",
        )
    )


def find_values_over_limit(feed: DataFrame) -> DataFrame:
    """Find values that violate their target column's length limit after cleansing."""
    return (
        cleanse(feed)
        .select("row_id", "batch_id", F.inline(get_length_violations()))
        .select("row_id", "column_name", "batch_id", "rule", "actual_length")
    )


def count_defects(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Count the feed rows with each known defect, for every batch in ``batches``."""
    missing_instance = F.expr("coalesce(rtrim(instance_id), '') = ''")
    defects = {
        "out_of_range": ~F.col("in_range"),
        "missing_instance": missing_instance,
        "incomplete_instance": ~missing_instance & ~is_full_path("instance_id"),
        "blank_service": _is_service_missing(),
        "missing_guid": F.isnull("resource_guid"),
    }
    counts = (
        BatchRanges(batches)
        .mark(feed)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("feed_rows"),
            *(F.count_if(condition).alias(name) for name, condition in defects.items()),
            (F.count("*") - F.count_distinct(row_digest(CHARGE_COLUMNS))).alias(
                "repeats"
            ),
        )
    )
    return batches.select("batch_id").join(counts, "batch_id", "left").fillna(0)


def build_daily_version_history(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each usage date's versions, numbered in fetch order, with deltas between versions.

    Comparing ``cost_to_come`` with ``age_days`` shows how late charges arrive, and so whether the
    reload window is long enough. Batches with no in-range rows are excluded.
    """
    daily_totals = feed.groupBy("batch_id", "usage_date").agg(
        F.count("*").alias("records"), F.sum("cost").alias("cost")
    )
    versions = (
        explode_batch_days(batches)
        .join(daily_totals, ["batch_id", "usage_date"], "left")
        .withColumn("batch_rows", F.sum("records").over(Window.partitionBy("batch_id")))
        .where("batch_rows > 0")
        .withColumns(
            {"records": F.coalesce("records", F.lit(0)), "cost": coalesce_zero("cost")}
        )
    )
    version_window = Window.partitionBy("usage_date").orderBy("fetched_at", "batch_id")
    delta_window = version_window.rowsBetween(-1, 0)
    following_window = version_window.rowsBetween(1, Window.unboundedFollowing)
    # Feed costs may use all 38 digits. Subtraction would lose one, so sum signed values instead.
    delta = _alternate_sign_by_version(
        F.sum(_alternate_sign_by_version(F.col("cost"))).over(delta_window)
    )
    return (
        versions.select(
            "batch_id",
            "usage_date",
            "fetched_at",
            F.row_number().over(version_window).alias("version_no"),
            F.date_diff(F.to_date("fetched_at"), "usage_date").alias("age_days"),
            "records",
            "cost",
            (F.col("records") - F.lag("records").over(version_window)).alias(
                "record_change"
            ),
        )
        .withColumn("cost_change", F.when(F.col("version_no") > 1, delta))
        .withColumn(
            "cost_to_come", coalesce_zero(F.sum("cost_change").over(following_window))
        )
        .drop("fetched_at")
    )


def _alternate_sign_by_version(cost: Column) -> Column:
    return F.when(F.col("version_no") % 2 == 0, cost).otherwise(negate_cost(cost))


def _is_service_missing() -> Column:
    return F.expr("coalesce(consumed_service, '') = ''")
