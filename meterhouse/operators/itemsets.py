"""Frequent itemset mining with exact record counts and costs.

Spark's FP-growth counts baskets but cannot sum a measure over them, so itemsets are grown here
with joins and aggregations. A *branch* consists of an item ``prefix``, the basket suffix (``rest``)
that may extend it, and the total ``records`` and ``cost`` of all baskets that share both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.frames import union_all
from meterhouse.operators.lookup import Lookup
from meterhouse.runtime.scratch import checkpoint

# Switch to subset enumeration once no branch has more than this many items left.
SUBSET_ENUMERATION_LIMIT = 8


def find_frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return every set of ``items`` found in at least ``min_support`` records, with its totals.

    ``baskets`` has sorted, distinct ``items`` with ``records`` and ``cost``. Each iteration finds
    the frequent single-item extensions of every prefix and prunes all other items from its
    branches, so a long basket is only expanded into frequent itemsets.
    """
    frequent_itemsets = []
    branches = baskets.selectExpr(
        "cast(array() AS array<string>) AS prefix", "items AS rest", "records", "cost"
    )
    while True:
        branches = checkpoint(
            branches.groupBy("prefix", "rest").agg(*_total_aggregates())
        )
        max_suffix_length = branches.agg(F.max(F.size("rest"))).first()[0] or 0
        if max_suffix_length <= SUBSET_ENUMERATION_LIMIT:
            break
        candidates = branches.withColumn("item", F.explode("rest"))
        extensions = Lookup(
            _filter_by_min_support(candidates, min_support, "prefix", "item"),
            "prefix",
            "item",
        )
        frequent_itemsets.append(
            extensions.table.selectExpr(
                "array_append(prefix, item) AS items", "records", "cost"
            )
        )
        branches = _extend_prefixes(
            extensions.join(candidates, spread_by="rest", how="left_semi")
        )
    frequent_itemsets.append(
        _filter_by_min_support(_enumerate_extensions(branches), min_support, "items")
    )
    return union_all(frequent_itemsets)


def _total_aggregates() -> list[Column]:
    return [F.sum("records").alias("records"), F.sum("cost").alias("cost")]


def _filter_by_min_support(
    df: DataFrame, min_support: int, *group_columns: str
) -> DataFrame:
    return (
        df.groupBy(*group_columns)
        .agg(*_total_aggregates())
        .where(F.col("records") >= min_support)
    )


def _extend_prefixes(frequent_candidates: DataFrame) -> DataFrame:
    """Create a branch per frequent item, with the parent's later frequent items as its suffix."""
    return (
        frequent_candidates.groupBy("prefix", "rest", "records", "cost")
        .agg(F.sort_array(F.collect_list("item")).alias("kept"))
        .select(
            "prefix",
            "kept",
            "records",
            "cost",
            F.posexplode("kept").alias("at", "item"),
        )
        .where("at + 1 < size(kept)")
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(kept, at + 2, size(kept)) AS rest",
            "records",
            "cost",
        )
    )


def _enumerate_extensions(branches: DataFrame) -> DataFrame:
    """Concatenate each prefix with every non-empty subset of its suffix."""
    return (
        branches.where("size(rest) > 0")
        .selectExpr("*", "explode(sequence(1, shiftleft(1, size(rest)) - 1)) AS chosen")
        .selectExpr(
            "concat(prefix, filter(rest, (item, at) -> getbit(chosen, at) = 1)) AS items",
            "records",
            "cost",
        )
    )
