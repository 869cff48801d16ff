"""Forecast daily spend per subscription.

Spend is stable for weeks, shifts when resources are added or removed, dips at weekends and has
occasional spikes. The forecast is therefore a recency-weighted median, which is robust to spikes,
of the subscription's previous weekdays or weekend days. The half-life of the weights is selected by
backtesting on the end of the training period. Days with no billing for any subscription are treated
as gaps in the feed and excluded from training.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.dates import in_date_ranges
from meterhouse.functions.calendar import is_weekend
from meterhouse.functions.money import subtract_costs
from meterhouse.operators.restatement import collect_date_ranges
from meterhouse.reports.trends import aggregate_daily_costs, fill_unbilled_days
from meterhouse.runtime.scratch import checkpoint

HORIZON_DAYS = 14
HALF_LIVES_IN_DAYS = (3, 5, 8)
DEFAULT_HALF_LIFE = 5


def forecast_latest_days(
    records: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the latest stored days from all earlier ones; return forecast and actual costs."""
    daily_costs = checkpoint(aggregate_daily_costs(records))
    billed_ranges = collect_date_ranges(daily_costs)
    last_day = billed_ranges[-1].last if billed_ranges else date.max
    history = fill_unbilled_days(daily_costs, last_day).withColumn(
        "delivered", in_date_ranges(billed_ranges)
    )
    horizon = timedelta(days=horizon_days)
    training_end = last_day - horizon

    half_life = _select_best_half_life(history, training_end - horizon, horizon)
    return _forecast(history, training_end, horizon, [half_life]).select(
        "subscription_guid",
        "usage_date",
        F.col("cost").alias("actual_cost"),
        F.col("forecast").cast("double").alias("forecast_cost"),
    )


def _select_best_half_life(
    history: DataFrame, training_end: date, horizon: timedelta
) -> int:
    errors = (
        _forecast(history, training_end, horizon, HALF_LIVES_IN_DAYS)
        .groupBy("half_life")
        .agg(F.sum(F.abs(subtract_costs("cost", "forecast"))).alias("error"))
    )
    best = errors.orderBy("error", "half_life").first()
    return DEFAULT_HALF_LIFE if best is None else best.half_life


def _forecast(
    history: DataFrame,
    training_end: date,
    horizon: timedelta,
    half_lives: Sequence[int],
) -> DataFrame:
    """Return a ``forecast`` per subscription and ``half_life`` for each day in the horizon."""
    day = F.col("usage_date")
    weekend = is_weekend("usage_date")
    age_days = F.date_diff(F.lit(training_end), day)
    cumulative_window = Window.partitionBy(
        "subscription_guid", "half_life", weekend
    ).orderBy("cost", day)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def min_cost_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("cost")))

    medians = (
        history.where((age_days >= 0) & F.col("delivered"))
        .withColumn("half_life", F.explode(F.lit(list(half_lives))))
        .withColumn("weight", F.pow(F.lit(0.5), age_days / F.col("half_life")))
        .withColumn(
            "share_so_far",
            F.sum("weight").over(cumulative_window) / F.sum("weight").over(full_window),
        )
        .where("share_so_far >= 0.5")
        .groupBy("subscription_guid", "half_life")
        .agg(
            min_cost_where(~weekend).alias("weekday"),
            min_cost_where(weekend).alias("weekend"),
        )
    )
    # A new subscription may have only weekday or only weekend history, so fall back to either.
    median_cost = F.coalesce(F.when(weekend, F.col("weekend")), "weekday", "weekend")
    return (
        history.where(age_days.between(-horizon.days, -1))
        .join(medians, "subscription_guid")
        .withColumn("forecast", F.greatest(median_cost, F.lit(0)))
    )
