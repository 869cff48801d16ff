"""Union, join and aggregation helpers that enforce the physical plans the jobs rely on."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def join_on_record_id(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on the evenly distributed ``record_id`` using a sort-merge join, which can spill.

    Both sides grow with the data. Without the hint, the planner underestimates the size of a
    narrow projection of a well-compressed table and broadcasts millions of rows.
    """
    return left.join(right.hint("merge"), "record_id", how)


def repartition_by_record_id(df: DataFrame, count: int) -> DataFrame:
    """Repartition by ``record_id``, using the approximate row ``count`` to keep partitions small.

    Adaptive query execution sizes partitions by compressed bytes. Tags compress so well that it
    would give a single task millions of them to hash and sort.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, math.ceil(count / ROWS_PER_TASK)), "record_id"
    )


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns`` using a hash aggregation the optimiser must keep.

    The optimiser removes a plain ``distinct`` before a ``min`` as redundant. But ``min`` on strings
    uses a sort aggregation, which would then sort every row instead of only the distinct values.
    """
    return df.groupBy(*columns).count().where("count > 0").drop("count")
