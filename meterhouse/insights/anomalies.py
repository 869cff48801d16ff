"""Daily cost anomaly detection and root cause analysis.

Each slice of the organisation, meter and location hierarchies has its own baseline: the rolling
median over recent days of the same type (weekday or weekend). A slice is anomalous when its
deviation from the baseline is large relative to its own dispersion. A day is anomalous when that
deviation is also significant for the total bill. Its causes are the anomalous slices that account
for a substantial share of the change. When causes are nested, e.g. from a department down to a
resource group, only the deepest is reported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.calendar import is_weekend
from meterhouse.functions.selection import pushdown_barrier
from meterhouse.reports.attributes import HIERARCHIES
from meterhouse.reports.model import UsageModel
from meterhouse.runtime.scratch import checkpoint

MONITORED_HIERARCHIES = {
    "organisation": (
        "department_name",
        "account_name",
        "subscription_label",
        "resource_group",
    ),
    "meter": HIERARCHIES["meter"],
    "location": ("usage_location",),
}

HISTORY_DAYS = 7
MIN_HISTORY_DAYS = 4
# Deviation thresholds, as multiples of the slice's dispersion and the total bill's, respectively.
MIN_SCORE = 4.0
MIN_TOTAL_SCORE = 3.0
# A slice is a cause if it accounts for this share of the day's largest change,
MIN_CAUSE_SHARE = 0.25
# unless its anomalous descendants explain this share of its own change.
MIN_EXPLAINED_SHARE = 0.5

# Scales a median absolute deviation to the standard deviation of normally distributed data.
_MAD_SCALE = 1.4826
# Relative floor on dispersion, so that small changes to a constant cost are tolerated.
_MIN_DISPERSION = 0.01
_SLICE_KEYS = ["hierarchy", "path"]


def find_anomaly_causes(
    model: UsageModel, hierarchies: Mapping[str, Sequence[str]] = MONITORED_HIERARCHIES
) -> DataFrame:
    """Return one row per anomalous day, hierarchy and root cause slice.

    ``level`` is the slice's level, or 'total' if the change is too widespread to attribute within
    that hierarchy. ``excess_cost`` is negative for a decrease, and ``score`` is the excess divided
    by the slice's dispersion. ``day_cost`` and ``day_expected_cost`` describe the total bill.
    """
    levels = dict.fromkeys(level for path in hierarchies.values() for level in path)
    daily_costs_df = model.summarize("usage_date", *levels, measures=["cost"])
    slices_df = checkpoint(_aggregate_slice_costs(daily_costs_df, hierarchies))
    totals_df = slices_df.where(
        (F.size("path") == 0) & (F.col("hierarchy") == min(hierarchies))
    )
    total_baseline_df = checkpoint(_add_baseline(totals_df))
    usage_dates, dispersion = total_baseline_df.agg(
        F.collect_list("usage_date"), F.median("scatter")
    ).first()
    min_excess = MIN_TOTAL_SCORE * (dispersion or 0.0)
    anomalies_df = checkpoint(
        _find_anomalous_slices(slices_df, usage_dates, MIN_CAUSE_SHARE * min_excess)
    )

    excess = F.col("excess_cost")
    largest_excess = F.col("largest_excess")
    anomalous_days_df = (
        anomalies_df.groupBy("usage_date")
        .agg(F.max_by(excess, F.struct(F.abs(excess), excess)).alias("largest_excess"))
        .where(F.abs(largest_excess) > min_excess)
        .join(
            total_baseline_df.selectExpr(
                "usage_date", "cost AS day_cost", "expected_cost AS day_expected_cost"
            ),
            "usage_date",
        )
    )
    # Safe to broadcast: there is at most one row per calendar day.
    causes_df = anomalies_df.join(F.broadcast(anomalous_days_df), "usage_date").where(
        (excess / largest_excess >= MIN_CAUSE_SHARE) | (F.abs(excess) > min_excess)
    )
    return _keep_deepest_causes(causes_df).select(
        "usage_date",
        "day_cost",
        "day_expected_cost",
        "hierarchy",
        _level_name(hierarchies).alias("level"),
        F.expr("if(size(path) = 0, '(all)', array_join(path, ' > '))").alias("slice"),
        "cost",
        "expected_cost",
        "excess_cost",
        "score",
    )


def _aggregate_slice_costs(
    daily_costs_df: DataFrame, hierarchies: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Aggregate daily cost per slice, identified by a ``path`` from the root of a ``hierarchy``."""
    slice_structs = [
        F.struct(
            F.lit(name).alias("hierarchy"),
            F.slice(F.array(*levels), 1, depth).alias("path"),
        )
        for name, levels in hierarchies.items()
        for depth in range(len(levels) + 1)
    ]
    return (
        daily_costs_df.select("usage_date", "cost", F.inline(F.array(*slice_structs)))
        .groupBy(*_SLICE_KEYS, "usage_date")
        .agg(F.sum("cost").cast("double").alias("cost"))
    )


def _find_anomalous_slices(
    slices_df: DataFrame, usage_dates: list[date], min_excess: float
) -> DataFrame:
    """Return the slices and dates that meet both the absolute excess and ``score`` thresholds."""
    excess = F.col("excess_cost")
    dispersion = F.greatest("scatter", F.lit(_MIN_DISPERSION * min_excess))
    return (
        _add_baseline(_fill_missing_days(slices_df, usage_dates, min_excess))
        .where(F.abs(excess) > min_excess)
        .withColumn("score", pushdown_barrier(F.try_divide(excess, dispersion)))
        .where(F.abs("score") >= MIN_SCORE)
    )


def _fill_missing_days(
    slices_df: DataFrame, usage_dates: list[date], min_excess: float
) -> DataFrame:
    """Expand each slice to all billed dates, filling missing costs with 0.

    Slices whose cost range does not exceed ``min_excess`` cannot be anomalous and are pruned first.
    """
    cost_range = F.greatest(F.max("cost"), F.lit(0.0)) - F.least(
        F.min("cost"), F.lit(0.0)
    )
    date_spine = F.split(F.lit(",".join(map(str, usage_dates))), ",").try_cast(
        "array<date>"
    )
    return (
        slices_df.groupBy(*_SLICE_KEYS)
        .agg(
            cost_range.alias("span"),
            F.map_from_entries(F.collect_list(F.struct("usage_date", "cost"))).alias(
                "costs"
            ),
        )
        .where(F.col("span") > min_excess)
        .withColumn("usage_date", F.explode(date_spine))
        .selectExpr(
            *_SLICE_KEYS, "usage_date", "coalesce(costs[usage_date], 0D) AS cost"
        )
    )


def _add_baseline(slices_df: DataFrame) -> DataFrame:
    """Add ``expected_cost``, ``excess_cost`` and ``scatter`` (null if history is insufficient)."""
    history_window = (
        Window.partitionBy(*_SLICE_KEYS, is_weekend("usage_date"))
        .orderBy("usage_date")
        .rowsBetween(-HISTORY_DAYS, -1)
    )
    history = F.col("history")
    expected = F.col("expected_cost")
    baseline = F.when(F.size(history) >= MIN_HISTORY_DAYS, _median(history))
    mad = _median(F.transform(history, lambda cost: F.abs(cost - expected)))
    return (
        slices_df.withColumn("history", F.collect_list("cost").over(history_window))
        .withColumn("expected_cost", pushdown_barrier(baseline))
        .withColumn("excess_cost", F.col("cost") - expected)
        .withColumn(
            "scatter", F.greatest(_MAD_SCALE * mad, _MIN_DISPERSION * F.abs(expected))
        )
        .drop("history")
    )


def _keep_deepest_causes(causes_df: DataFrame) -> DataFrame:
    """Drop causes that are explained by their descendants at any single level."""
    join_keys = ["usage_date", *_SLICE_KEYS]
    ancestors = F.expr("explode(transform(path, (_, depth) -> slice(path, 1, depth)))")
    descendant_excess_df = (
        causes_df.withColumn("depth", F.size("path"))
        .withColumn("path", ancestors)
        .groupBy(*join_keys, "depth")
        .agg(F.sum("excess_cost").alias("excess"))
        .groupBy(*join_keys)
        .agg(F.max("excess").alias("rise"), F.min("excess").alias("fall"))
    )
    explained_share = F.expr(
        "coalesce(if(excess_cost > 0, rise, fall) / excess_cost, 0)"
    )
    return causes_df.join(descendant_excess_df, join_keys, "left").where(
        explained_share < MIN_EXPLAINED_SHARE
    )


def _level_name(hierarchies: Mapping[str, Sequence[str]]) -> Column:
    level_names = [F.lit(["total", *levels]) for levels in hierarchies.values()]
    levels = F.map_from_arrays(F.lit(list(hierarchies)), F.array(*level_names))[
        F.col("hierarchy")
    ]
    return F.get(levels, F.size("path"))


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    count = F.size(values)
    lower_index = ((count - 1) / 2).cast("int")
    upper_index = (count / 2).cast("int")
    return (F.get(sorted_values, lower_index) + F.get(sorted_values, upper_index)) / 2
