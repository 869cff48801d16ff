"""Expressions for selecting the latest value and avoiding repeated evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest(value: Column | str, day: Column | str) -> Column:
    """Aggregate to the value on the latest date, breaking ties by the smallest value.

    The result is independent of row order, and partial aggregation runs before the shuffle.
    """
    return F.min_by(value, F.struct(F.negative(F.unix_date(day)), value))


def pushdown_barrier(expression: Column) -> Column:
    """Wrap an expression to block Catalyst's predicate pushdown without changing its value.

    Catalyst inlines an ordinary aliased expression into downstream filters, which would re-parse
    a line or JSON string for every reference to the result.
    """
    return F.explode(F.array(expression))
