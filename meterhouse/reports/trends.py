"""Cost trend reports.

Records are first aggregated to one row per series and day or month, so window partitions are
bounded by the number of calendar days, regardless of subscription size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.calendar import month_of
from meterhouse.functions.money import (
    subtract_costs,
    multiply_cost,
    coalesce_zero,
    safe_divide,
)
from meterhouse.functions.selection import pushdown_barrier
from meterhouse.functions.text import case_fold_columns


def aggregate_daily_costs(records: DataFrame) -> DataFrame:
    """Sum ``cost`` per subscription and day. Days without records are omitted."""
    return records.groupBy("subscription_guid", "usage_date").agg(
        F.sum("cost").alias("cost")
    )


def fill_unbilled_days(
    daily_costs: DataFrame, end_date: date | None = None
) -> DataFrame:
    """Fill date gaps in the output of ``aggregate_daily_costs`` with zero-cost rows.

    If ``end_date`` is given, each subscription's series is also extended through that date.
    """
    date_window = Window.partitionBy("subscription_guid").orderBy("usage_date")
    billed_day = F.col("usage_date")
    gap_end = F.coalesce(
        F.lead(billed_day).over(date_window) - 1, F.lit(end_date), billed_day
    )
    return (
        daily_costs.withColumn("gap_end", gap_end)
        .withColumn("day", F.explode(F.sequence(billed_day, "gap_end")))
        .select(
            "subscription_guid",
            F.col("day").alias("usage_date"),
            coalesce_zero(F.when(F.col("day") == billed_day, F.col("cost"))).alias(
                "cost"
            ),
        )
    )


def compute_month_over_month(records: DataFrame) -> DataFrame:
    """Compute the month-over-month cost change per subscription and meter category.

    When spend stops, the next month is reported with a cost of 0, unless it falls after the last
    month in the data.
    """
    series_keys = ["subscription_guid", "meter_category"]
    monthly_costs = records.groupBy(
        "subscription_guid",
        *case_fold_columns("meter_category"),
        month_of("usage_date").alias("month"),
    ).agg(F.sum("cost").alias("total"))
    last_month = records.agg(month_of(F.max("usage_date"))).scalar()
    return (
        monthly_costs.selectExpr(
            *series_keys,
            "stack(2, month, total, NULL, add_months(month, 1), NULL, total)"
            " AS (usage_month, cost, previous_cost)",
        )
        .where(F.col("usage_month") <= last_month)
        .groupBy(*series_keys, "usage_month")
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("cost", "previous_cost")
            )
        )
        .withColumn("cost_change", subtract_costs("cost", "previous_cost"))
        .withColumn("change_ratio", safe_divide("cost_change", F.abs("previous_cost")))
    )


def compute_running_costs(records: DataFrame) -> DataFrame:
    """Compute gap-filled daily costs per subscription, with running and trailing totals."""
    date_window = Window.partitionBy("subscription_guid").orderBy("usage_date")

    def sum_period_to_date(period: str) -> Column:
        window = Window.partitionBy("subscription_guid", F.trunc("usage_date", period))
        return F.sum("cost").over(window.orderBy("usage_date"))

    return fill_unbilled_days(aggregate_daily_costs(records)).withColumns(
        {
            "month_to_date": sum_period_to_date("month"),
            "year_to_date": sum_period_to_date("year"),
            "trailing_7_days": F.sum("cost").over(date_window.rowsBetween(-6, 0)),
        }
    )


def detect_cost_spikes(
    records: DataFrame,
    factor: int = 3,
    lookback_days: int = 28,
    min_history_days: int = 7,
) -> DataFrame:
    """Return the days on which a subscription's cost exceeds ``factor`` times its ``baseline``.

    The baseline is the lower median cost of the billed days in the lookback window, so a single
    earlier spike cannot skew it.
    """
    lookback_window = (
        Window.partitionBy("subscription_guid")
        .orderBy(F.unix_date("usage_date"))
        .rangeBetween(-lookback_days, -1)
    )
    lower_median = F.expr("get(sort_array(history), int((size(history) - 1) / 2))")
    return (
        aggregate_daily_costs(records)
        .withColumn("history", F.collect_list("cost").over(lookback_window))
        .withColumn("baseline", pushdown_barrier(lower_median))
        .withColumn("history_days", F.size("history"))
        .where(F.col("history_days") >= min_history_days)
        .where(
            (F.col("baseline") > 0)
            & (F.col("cost") > multiply_cost("baseline", factor))
        )
        .drop("history")
    )
