"""Resource-level reports and active resource counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.calendar import month_of
from meterhouse.functions.money import safe_divide
from meterhouse.functions.text import case_fold_columns, provider, resource_name
from meterhouse.operators.frames import join_on_record_id
from meterhouse.operators.ranking import with_running_cost
from meterhouse.operators.resources import (
    aggregate_resource_costs,
    aggregate_daily_resource_costs,
    select_resource_records,
)
from meterhouse.operators.tagging import visible_tags


def build_inventory(records: DataFrame) -> DataFrame:
    """Return one row per resource with its name, provider, lifetime and total cost."""
    return (
        aggregate_daily_resource_costs(records)
        .groupBy("instance_id")
        .agg(
            resource_name("instance_id").alias("resource_name"),
            provider("instance_id").alias("provider"),
            F.min("usage_date").alias("first_seen"),
            F.max("usage_date").alias("last_seen"),
            F.count("*").alias("active_days"),
            F.sum("records").alias("records"),
            F.sum("cost").alias("cost"),
        )
    )


def get_top_resources(records: DataFrame, count: int = 5) -> DataFrame:
    """Return the top resources by cost per subscription and month, with their share of the total.

    Spark also applies the rank limit before the shuffle, avoiding skew from large subscriptions.
    """
    group_cols = ["subscription_guid", "usage_month"]
    with_month_df = records.withColumn("usage_month", month_of("usage_date"))
    totals_df = with_month_df.groupBy(*group_cols).agg(
        F.sum("cost").alias("bill_total")
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("cost"), "instance_id")
    return (
        select_resource_records(with_month_df, *group_cols, "cost")
        .groupBy(*group_cols, "instance_id")
        .agg(F.sum("cost").alias("cost"))
        .withColumn("cost_rank", F.row_number().over(rank_window))
        .where(F.col("cost_rank") <= count)
        .join(totals_df, group_cols)
        .select(
            *group_cols,
            "cost_rank",
            "instance_id",
            "cost",
            safe_divide("cost", "bill_total").alias("cost_share"),
        )
    )


def compute_cost_concentration(records: DataFrame) -> DataFrame:
    """Rank all resources by cost, with the cumulative share of total cost at each rank."""
    return with_running_cost(
        aggregate_resource_costs(records), [F.desc("cost"), F.asc("instance_id")]
    )


def count_active_resources(records: DataFrame, window_days: int = 30) -> DataFrame:
    """Count daily, trailing-window and new distinct resources per department and billed day.

    A resource emits +1 when first billed or billed after more than ``window_days``, and -1 once
    ``window_days`` have passed without another charge. A running sum of these events gives the
    exact distinct count without exploding each row across the days of the window.
    """
    resource_window = Window.partitionBy("department_id", "instance_id").orderBy(
        "usage_date"
    )
    day = F.col("usage_date")
    billed_days_df = (
        records.select("department_id", *case_fold_columns("instance_id"), day)
        .distinct()
        .withColumn("days_since", F.date_diff(day, F.lag(day).over(resource_window)))
        .withColumn("days_until", F.date_diff(F.lead(day).over(resource_window), day))
    )
    events_df = billed_days_df.selectExpr(
        "department_id",
        f"""stack(2,
            usage_date, 1, int(days_since IS NULL), if(days_since <= {window_days}, 0, 1),
            usage_date + {window_days}, 0, 0, if(days_until <= {window_days}, 0, -1)
        ) AS (usage_date, billed, is_new, change)""",
    )
    running_window = Window.partitionBy("department_id").orderBy("usage_date")
    return (
        events_df.groupBy("department_id", "usage_date")
        .agg(
            F.sum("billed").alias("instances_day"),
            F.sum(F.sum("change"))
            .over(running_window)
            .alias(f"instances_{window_days}_days"),
            F.sum("is_new").alias("instances_new"),
        )
        .where("instances_day > 0")
    )


def find_activity_spans(records: DataFrame) -> DataFrame:
    """Find each resource's spans of consecutive billed days and the gap before each span."""
    window = Window.partitionBy("instance_id").orderBy("usage_date")
    gap = F.date_diff("usage_date", F.lag("usage_date").over(window)) - 1
    return (
        aggregate_daily_resource_costs(records)
        .withColumns(
            {"gap": gap, "run": F.date_sub("usage_date", F.row_number().over(window))}
        )
        .groupBy("instance_id", "run")
        .agg(
            F.min("usage_date").alias("span_start"),
            F.max("usage_date").alias("span_end"),
            F.sum("cost").alias("cost"),
            F.min_by("gap", "usage_date").alias("gap_before"),
        )
        .drop("run")
    )


def build_tag_validity_periods(records: DataFrame, tags: DataFrame) -> DataFrame:
    """Build the validity periods of each resource's visible tag values.

    A billed day with a different or missing value ends a period; unbilled days do not. If a tag
    has multiple values on one day, the minimum is used.
    """
    record_dates_df = select_resource_records(records, "record_id", "usage_date")
    tag_key_cols = ["instance_id", "tag_name", "tag_value"]
    billed_day_index = F.dense_rank().over(
        Window.partitionBy("instance_id").orderBy("usage_date")
    )
    value_day_index = F.row_number().over(
        Window.partitionBy(*tag_key_cols).orderBy("usage_date")
    )
    # Keep untagged records until the billed days are ranked. At that point each resource has one
    # row per day and tag name, regardless of its record count.
    return (
        join_on_record_id(record_dates_df, visible_tags(tags), "left")
        .groupBy("usage_date", "tag_name", "instance_id")
        .agg(F.min("tag_value").alias("tag_value"))
        .withColumn("billed_day", billed_day_index)
        .where("tag_name IS NOT NULL")
        .withColumn("period", F.col("billed_day") - value_day_index)
        .groupBy(*tag_key_cols, "period")
        .agg(
            F.min("usage_date").alias("valid_from"),
            F.max("usage_date").alias("valid_to"),
            F.count("*").alias("billed_days"),
        )
        .select(
            "instance_id",
            "tag_name",
            "valid_from",
            "valid_to",
            "tag_value",
            "billed_days",
        )
    )
