"""Price-volume variance analysis and reserved capacity savings estimates."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.calendar import month_of
from meterhouse.functions.money import (
    subtract_costs,
    negate_cost,
    coalesce_zero,
    safe_divide,
)
from meterhouse.functions.text import fold, case_fold_columns
from meterhouse.star.tables import METER_NAMES

_ITEM_KEY_COLUMNS = (*METER_NAMES, "meter_region", "unit_of_measure")
_HOURLY_UNIT = "1 hour"


def compute_price_volume_effects(records: DataFrame) -> DataFrame:
    """Decompose each subscription's month-over-month cost change into five effects.

    An item (meter, region and unit) billed in only one of the months counts as started or stopped.
    Otherwise, ``cost_at_old_prices`` splits its change into volume and price effects. Items with
    no unit price in one of the months, such as refunds, go to ``other_effect``.
    """
    monthly_df = records.groupBy(
        "subscription_guid",
        *case_fold_columns(*_ITEM_KEY_COLUMNS),
        month_of("usage_date").alias("month"),
    ).agg(F.sum("cost").alias("cost"), F.sum("consumed_quantity").alias("quantity"))
    amount_cols = ("cost", "quantity", "old_cost", "old_quantity")
    items_df = (
        monthly_df.selectExpr(
            "subscription_guid",
            *_ITEM_KEY_COLUMNS,
            "stack(2, month, cost, quantity, NULL, NULL,"
            " add_months(month, 1), NULL, NULL, cost, quantity)"
            f" AS (usage_month, {', '.join(amount_cols)})",
        )
        .where(F.col("usage_month") <= _get_latest_usage_date(records))
        .groupBy("subscription_guid", "usage_month", *_ITEM_KEY_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
    )

    cost, quantity, old_cost, old_quantity = map(F.col, amount_cols)
    has_prices = (quantity > 0) & (old_quantity > 0)
    cost_at_old_prices = quantity.cast("double") * safe_divide(old_cost, old_quantity)

    def sum_if(amount: Column, condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, amount)))

    def sum_if_priced(amount: Column) -> Column:
        return F.sum(F.when(has_prices, amount).otherwise(0.0))

    return items_df.groupBy("subscription_guid", "usage_month").agg(
        coalesce_zero(F.sum(cost)).alias("cost"),
        coalesce_zero(F.sum(old_cost)).alias("previous_cost"),
        sum_if(cost, old_cost.isNull()).alias("started_effect"),
        negate_cost(sum_if(old_cost, cost.isNull())).alias("stopped_effect"),
        sum_if(subtract_costs(cost, old_cost), ~has_prices).alias("other_effect"),
        sum_if_priced(cost_at_old_prices).alias("cost_at_old_prices"),
        sum_if_priced(cost_at_old_prices - old_cost).alias("volume_effect"),
        sum_if_priced(cost - cost_at_old_prices).alias("price_effect"),
    )


def find_optimal_commitments(
    records: DataFrame, period_days: int = 90, discount: Decimal = Decimal("0.3")
) -> DataFrame:
    """Find the optimal daily reserved hours per hourly meter and location.

    Uses the latest ``period_days`` of usage. Reserved hours are billed daily at a discount, and
    overage at full price. An extra reserved hour saves money if it is used on more days than the
    break-even count, so the optimum is the highest daily usage after skipping that many peak days.
    """
    if not 0 <= discount <= 1 or period_days < 1:
        raise ValueError(
            "the discount lies from 0 to 1, and the period has at least one day"
        )
    break_even_days = (1 - Decimal(str(discount))) * period_days
    group_cols = (*METER_NAMES, "usage_location")
    zero_hours = F.lit(0).cast("decimal(38,16)")
    in_period = F.col("usage_date") > F.date_sub(
        F.lit(_get_latest_usage_date(records)), period_days
    )
    daily_df = (
        records.where(in_period & (fold("unit_of_measure") == _HOURLY_UNIT))
        .groupBy(*case_fold_columns(*group_cols), "usage_date")
        .agg(
            F.greatest(F.sum("consumed_quantity"), zero_hours).alias("used"),
            F.sum("cost").alias("cost"),
        )
    )
    usage_window = Window.partitionBy(*group_cols).orderBy(F.desc("used"))
    full_window = usage_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reserved = F.coalesce(
        F.nth_value("used", int(break_even_days) + 1).over(full_window), zero_hours
    )
    saved_hours = F.col("covered_hours") - F.col("reserved_hours") * F.lit(
        break_even_days
    )
    return (
        daily_df.withColumn("reserved", reserved)
        .groupBy(*group_cols)
        .agg(
            F.sum("used").alias("hours"),
            F.sum("cost").alias("cost"),
            F.max("reserved").alias("reserved_hours"),
            F.sum(F.least("used", "reserved")).alias("covered_hours"),
        )
        .withColumn(
            "utilisation", safe_divide("covered_hours", "reserved_hours") / period_days
        )
        .withColumn(
            "saving", F.coalesce(saved_hours * safe_divide("cost", "hours"), F.lit(0.0))
        )
    )


def _get_latest_usage_date(records: DataFrame) -> date:
    return records.agg(F.max("usage_date")).first()[0] or date.max
