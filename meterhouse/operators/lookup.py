"""Many-to-one joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.runtime.scratch import checkpoint
from meterhouse.runtime.session import broadcast_limit

_BYTES_PER_FIELD = 8
_SHARDS_PER_TASK = 4


class Lookup:
    """A lookup table with one row per key, checkpointed and sized once for many-to-one joins.

    The planner's size estimates are unreliable after an aggregation, and a bad estimate sends every
    row of the largest department to one task. A lookup is broadcast if its measured size is within
    the session's broadcast threshold. Otherwise it uses a shuffle join with hot keys salted.
    """

    def __init__(self, table: DataFrame, *key: str) -> None:
        self.key = list(key)
        self.table = checkpoint(table)
        size_in_bytes = _estimate_size_in_bytes(self.table)
        self.is_empty = size_in_bytes == 0
        self.is_small = size_in_bytes <= broadcast_limit(table.sparkSession)

    def where(self, condition: Column) -> Lookup:
        """Return a filtered copy of this lookup, reusing the existing size estimate."""
        filtered = copy.copy(self)
        filtered.table = self.table.where(condition)
        return filtered

    def join(self, df: DataFrame, *, spread_by: str, how: str = "inner") -> DataFrame:
        """Join the lookup table onto ``df`` with an inner, left, left_semi or left_anti join.

        ``spread_by`` is the column of ``df`` used for salting and should vary within each key.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.key, how)
        return salted_join(df, self.table, self.key, spread_by=spread_by, how=how)


def with_group_totals(
    df: DataFrame, key: Sequence[str], *, spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one task."""
    df = checkpoint(df)
    group_totals = df.groupBy(*key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return Lookup(group_totals, *key).join(df, spread_by=spread_by)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join ``lookup_df`` onto ``df``, salting each hot key into evenly sized shards.

    Only lookup rows for hot keys are replicated. The salt is a hash of ``spread_by`` rather than a
    random number, so a retried task sends each row to the same partition.
    """
    key = list(key)
    hot_keys = F.broadcast(find_hot_keys(df, key))
    num_shards = F.coalesce("_shards", F.lit(1))
    left = df.join(hot_keys, key, "left").withColumn(
        "_shard", F.pmod(F.xxhash64(spread_by), num_shards)
    )
    right = lookup_df.join(hot_keys, key, "left").withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return (
        left.drop("_shards")
        .join(right.drop("_shards"), [*key, "_shard"], how)
        .drop("_shard")
    )


def find_hot_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Return the keys whose rows exceed one shard, with the number of ``_shards`` each needs.

    The number of hot keys is bounded by the shard count, so the result is always safe to broadcast.
    """
    num_shards = _SHARDS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = checkpoint(df.groupBy(*key).agg(F.count("*").alias("_rows")))
    total_rows = key_counts.agg(F.sum("_rows")).first()[0] or 0
    shard_size = total_rows // num_shards + 1
    return key_counts.where(F.col("_rows") > shard_size).select(
        *key, F.ceil(F.col("_rows") / shard_size).alias("_shards")
    )


def _estimate_size_in_bytes(df: DataFrame) -> int:
    row_overhead = _BYTES_PER_FIELD * (len(df.columns) + 1)
    size_df = df.selectExpr(
        f"sum(octet_length(cast(struct(*) AS string)) + {row_overhead})"
    )
    return size_df.first()[0] or 0
