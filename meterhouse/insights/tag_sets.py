"""Frequent itemset mining over tags."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.frames import join_on_record_id
from meterhouse.operators.itemsets import find_frequent_itemsets
from meterhouse.operators.lookup import Lookup
from meterhouse.operators.tagging import visible_tags

MIN_SUPPORT = Fraction(1, 1000)


def find_frequent_tag_sets(
    records: DataFrame, tags: DataFrame, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Return every set of visible tags on at least ``min_support`` of all records, with its cost.

    Infrequent tags are dropped before tags are collected per record. Most records then share their
    tag set with many others, and only the distinct combinations are mined.
    """
    min_records = math.ceil(records.count() * min_support)
    items = visible_tags(tags).selectExpr(
        "record_id", "concat(tag_name, '=', tag_value) AS item"
    )
    frequent_items = (
        items.groupBy("item")
        .count()
        .where(F.col("count") >= min_records)
        .select("item")
    )
    baskets = (
        Lookup(frequent_items, "item")
        .join(items, spread_by="record_id", how="left_semi")
        .groupBy("record_id")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    weighted_baskets = join_on_record_id(
        baskets, records.selectExpr("record_id", "1L AS records", "cost")
    )
    return find_frequent_itemsets(weighted_baskets, min_records).selectExpr(
        "array_join(items, '; ') AS tag_set",
        "size(items) AS set_size",
        "records",
        "cost",
    )
