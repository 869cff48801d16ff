"""Decimal arithmetic on costs that preserves all 22 decimal places.

Spark reduces the scale when a decimal result would exceed 38 digits of precision. These functions
reduce the number of integer digits instead, since cost totals have plenty of headroom.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COST_SUM_TYPE = "decimal(38,22)"


def coalesce_zero(cost: Column | str) -> Column:
    """Replace a null cost total with 0."""
    return F.coalesce(cost, F.lit(0).cast(COST_SUM_TYPE))


def total(left: Column | str, right: Column | str) -> Column:
    """Add two cost totals."""
    return _column(left).cast("decimal(37,22)") + _column(right).cast("decimal(37,22)")


def subtract_costs(left: Column | str, right: Column | str) -> Column:
    """Subtract the cost total ``right`` from ``left``."""
    return _column(left).cast("decimal(37,22)") - _column(right).cast("decimal(37,22)")


def negate_cost(cost: Column) -> Column:
    """Negate a cost total at full precision. Spark's unary minus keeps only 34 digits."""
    cost_str = cost.cast("string")
    negated_str = F.when(cost < 0, F.substr(cost_str, F.lit(2))).otherwise(
        F.concat(F.lit("-"), cost_str)
    )
    return negated_str.cast(COST_SUM_TYPE)


def multiply_cost(cost: Column | str, factor: int) -> Column:
    """Multiply a cost total by an integer below 100."""
    return _column(cost).cast("decimal(35,22)") * F.lit(factor).cast("decimal(2,0)")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two amounts as doubles, returning null if the divisor is 0."""
    return F.try_divide(
        _column(dividend).cast("double"), _column(divisor).cast("double")
    )


def format_amount(amount: Column | str, scale: int) -> Column:
    """Format an amount in plain notation with ``scale`` decimals, rounding half away from zero."""
    return _column(amount).cast(f"decimal(38,{scale})").cast("string")


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
