"""Global rank and cumulative cost, computed without moving the table to a single partition."""

from __future__ import annotations

import decimal
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.money import COST_SUM_TYPE, safe_divide, total
from meterhouse.runtime.scratch import checkpoint
from meterhouse.runtime.session import create_local_dataframe

_EXACT_DECIMAL_CONTEXT = decimal.Context(prec=38, traps=[decimal.Inexact])


def with_running_cost(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a 1-based ``cost_rank`` and the running ``cumulative_cost`` and ``cumulative_share``.

    ``order`` must have no ties. The rows are range-partitioned by ``order``. Each partition is
    ranked independently and then offset by the totals of the preceding partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    totals_df = partitioned.groupBy("_range").agg(
        F.count("*").alias("rows"), F.sum("cost").alias("cost")
    )
    partition_totals = sorted(totals_df.collect())
    row_offsets = itertools.accumulate((t.rows for t in partition_totals), initial=0)
    *cost_offsets, total_cost = itertools.accumulate(
        (t.cost for t in partition_totals),
        _EXACT_DECIMAL_CONTEXT.add,
        initial=decimal.Decimal(0),
    )
    offsets = create_local_dataframe(
        df.sparkSession,
        zip((t["_range"] for t in partition_totals), row_offsets, cost_offsets),
        f"_range int, _rows_before bigint, _cost_before {COST_SUM_TYPE}",
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(window)).alias("cost_rank"),
        total("_cost_before", F.sum("cost").over(window)).alias("cumulative_cost"),
    )
    return ranked.withColumn(
        "cumulative_share", safe_divide("cumulative_cost", F.lit(total_cost))
    )
