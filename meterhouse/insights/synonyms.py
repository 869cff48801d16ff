"""Detect synonymous tag names and values from usage patterns.

No dictionary is used. Spelling similarity matches 'cost-center' to 'costcenter', shared values
match 'squad' to 'team', and co-occurrence in the same resource groups matches 'live' to 'prod'.
Blocking avoids all-pairs comparison: each candidate is compared only with the most frequent member
of its block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.spelling import (
    extract_digits,
    is_spelling_variant,
    plain,
    typo_blocking_keys,
)
from meterhouse.functions.text import fold
from meterhouse.operators.frames import join_on_record_id, repartition_by_record_id
from meterhouse.operators.graph import with_connected_components
from meterhouse.operators.lookup import Lookup, with_group_totals
from meterhouse.operators.tagging import visible_tags
from meterhouse.runtime.scratch import checkpoint, scratch_table
from meterhouse.runtime.session import run_concurrently

# Two names are merged if they share this many values and this fraction of the smaller vocabulary.
MIN_SHARED_VALUES = 2
MIN_VOCABULARY_OVERLAP = 0.5
# Names that co-occur on records above this rate, such as 'owner' and 'reviewer', are excluded.
MAX_COOCCURRENCE_RATE = 0.05

# A value merges into the one that is most frequent in this share of its resource groups. Dissimilar
# spellings need several groups; a value of the canonical name must be a far rarer spelling variant.
MIN_GROUP_SHARE = 0.6
MIN_GROUPS = 3
MAX_TYPO_FREQUENCY = 0.25

# Values too generic to indicate what a tag name means.
_GENERIC_VALUE = r"^(?:true|false|yes|no|none|null|na|[-+.0-9]*)$"
_TAG_COLUMNS = ["tag_name", "tag_value"]
_MERGED_TAG_COLUMNS = ["merged_name", "merged_value"]


def cost_by_merged_tag(records: DataFrame, tags: DataFrame) -> DataFrame:
    """Map each visible tag to its merged tag and return the spend for both.

    ``merged_records`` and ``merged_cost`` count a record once, even if it has several variants.
    """
    group_key = F.xxhash64("subscription_guid", fold("resource_group")).alias(
        "resource_group"
    )
    tagged = scratch_table(
        join_on_record_id(
            visible_tags(tags), records.select("record_id", group_key, "cost")
        )
    )
    usage = checkpoint(
        tagged.groupBy(*_TAG_COLUMNS, "resource_group")
        .agg(F.count("*").alias("records"), F.sum("cost").alias("cost"))
        .withColumn("word", plain("tag_value"))
    )
    name_lookup = Lookup(_merge_tag_names(usage, tagged), "tag_name")
    tag_lookup = Lookup(
        _merge_tag_values(name_lookup.join(usage, spread_by="resource_group")),
        *_TAG_COLUMNS,
    )
    record_tags = tag_lookup.join(
        tagged.withColumnRenamed("cost", "record_cost"), spread_by="record_id"
    )
    totals = (
        repartition_by_record_id(
            record_tags.select(*_MERGED_TAG_COLUMNS, "record_id", "record_cost"),
            tagged.count(),
        )
        .distinct()
        .groupBy(*_MERGED_TAG_COLUMNS)
        .agg(
            F.count("*").alias("merged_records"),
            F.sum("record_cost").alias("merged_cost"),
        )
    )
    return tag_lookup.table.join(totals, _MERGED_TAG_COLUMNS).select(
        *_TAG_COLUMNS,
        *_MERGED_TAG_COLUMNS,
        "records",
        "cost",
        "merged_records",
        "merged_cost",
    )


def _merge_tag_names(usage: DataFrame, tagged: DataFrame) -> DataFrame:
    """Map each ``tag_name`` to ``merged_name``, the most frequent in its connected component."""
    value_counts = checkpoint(
        usage.groupBy("tag_name", "word").agg(F.sum("records").alias("records"))
    )
    name_counts = value_counts.groupBy("tag_name").agg(
        F.sum("records").alias("records")
    )
    spelling_edges, usage_edges = run_concurrently(
        usage.sparkSession,
        lambda find_edges: find_edges(),
        [
            lambda: _match_names_by_spelling(name_counts, value_counts),
            lambda: _match_names_by_usage(value_counts, tagged),
        ],
    )
    components = with_connected_components(
        name_counts, "tag_name", spelling_edges.union(usage_edges)
    )
    return with_group_totals(
        components,
        ["component"],
        spread_by="tag_name",
        merged_name=_most_frequent("tag_name"),
    ).select("tag_name", "merged_name")


def _match_names_by_spelling(
    name_counts: DataFrame, value_counts: DataFrame
) -> DataFrame:
    """Match names that are equal after normalisation, or differ by a typo and share a value."""
    normalised_name = plain("tag_name")
    exact_blocks = name_counts.select(
        "tag_name", "records", F.array(normalised_name).alias("block")
    )
    typo_blocks = value_counts.withColumn(
        "key", F.explode(typo_blocking_keys(normalised_name))
    ).select(
        "tag_name",
        "records",
        F.array(F.md5("key"), extract_digits(normalised_name), "word").alias("block"),
    )
    return with_group_totals(
        exact_blocks.union(typo_blocks),
        ["block"],
        spread_by="tag_name",
        target=_most_frequent("tag_name"),
    ).selectExpr("tag_name AS source", "target")


def _match_names_by_usage(value_counts: DataFrame, tagged: DataFrame) -> DataFrame:
    """Match names that share values but rarely occur on the same record."""
    informative_values = with_group_totals(
        value_counts.where(~F.col("word").rlike(_GENERIC_VALUE)),
        ["tag_name"],
        spread_by="word",
        vocabulary=F.count("*"),
    )
    overlap = F.col("count") / F.least("vocabulary", "other.vocabulary")
    candidates = (
        with_group_totals(
            informative_values,
            ["word"],
            spread_by="tag_name",
            other=_most_frequent(F.struct("tag_name", "vocabulary")),
        )
        .where("tag_name != other.tag_name")
        .groupBy("tag_name", "vocabulary", "other")
        .count()
        .where(
            (F.col("count") >= MIN_SHARED_VALUES) & (overlap >= MIN_VOCABULARY_OVERLAP)
        )
        .selectExpr("tag_name", "other.tag_name AS target")
    )
    return _filter_low_cooccurrence(Lookup(candidates, "tag_name"), tagged)


def _filter_low_cooccurrence(pairs: Lookup, tagged: DataFrame) -> DataFrame:
    """Keep the pairs whose ``tag_name`` rarely occurs on the same record as the ``target`` name."""
    targets = Lookup(pairs.table.select("target").distinct(), "target")
    record_tags = tagged.selectExpr(
        "record_id", "tag_name AS target", "true AS has_both"
    )
    return (
        pairs.join(tagged, spread_by="record_id")
        .join(
            targets.join(record_tags, spread_by="record_id").hint("merge"),
            ["record_id", "target"],
            "left",
        )
        .groupBy(F.col("tag_name").alias("source"), "target")
        .agg((F.count("has_both") / F.count("*")).alias("share_with_both"))
        .where(F.col("share_with_both") <= MAX_COOCCURRENCE_RATE)
        .select("source", "target")
    )


def _merge_tag_values(usage: DataFrame) -> DataFrame:
    """Return each tag with its totals, ``merged_name`` and ``merged_value`` under that name."""
    tags = (
        usage.groupBy(*_TAG_COLUMNS, "merged_name", "word")
        .agg(F.sum("records").alias("records"), F.sum("cost").alias("cost"))
        .withColumn("node", _node("word"))
    )
    # Prefer values used with the canonical name, even if another variant is more frequent.
    sort_key = F.struct(
        F.expr("tag_name != merged_name"), -F.col("records"), "tag_value"
    )
    return with_group_totals(
        with_connected_components(tags, "node", _match_values_by_usage(usage)),
        ["component"],
        spread_by="tag_value",
        merged_value=F.min_by("tag_value", sort_key),
    ).select(*_TAG_COLUMNS, *_MERGED_TAG_COLUMNS, "records", "cost")


def _match_values_by_usage(usage: DataFrame) -> DataFrame:
    """Match a value to the canonical name's top value in most of the same resource groups."""
    is_canonical = F.expr("tag_name = merged_name")
    value_usage = with_group_totals(
        usage,
        ["merged_name", "word"],
        spread_by="resource_group",
        frequency=F.sum("records"),
        established=F.bool_or(is_canonical),
    )
    sort_key = F.when(is_canonical, F.struct(-F.col("records"), "word", "frequency"))
    votes = (
        with_group_totals(
            value_usage,
            ["merged_name", "resource_group"],
            spread_by="word",
            leader=F.min(sort_key),
        )
        .where("word != leader.word AND word != '' AND leader.word != ''")
        .groupBy(
            "merged_name", "word", "established", F.col("leader.word").alias("other")
        )
        .agg(
            F.count_distinct("resource_group").alias("groups"),
            F.max(F.col("frequency") / F.col("leader.frequency")).alias("rarity"),
        )
    )
    is_variant = is_spelling_variant(F.col("word"), F.col("best.other"))
    is_match = F.when(
        F.col("established"), is_variant & (F.col("best.rarity") <= MAX_TYPO_FREQUENCY)
    ).otherwise(is_variant | (F.col("best.groups") >= MIN_GROUPS))
    return (
        votes.groupBy("merged_name", "word", "established")
        .agg(
            F.max(F.struct("groups", "other", "rarity")).alias("best"),
            F.sum("groups").alias("all_groups"),
        )
        .where(
            is_match & (F.col("best.groups") >= MIN_GROUP_SHARE * F.col("all_groups"))
        )
        .select(_node("word").alias("source"), _node("best.other").alias("target"))
    )


def _node(value_column: str) -> Column:
    return F.to_json(F.array("merged_name", value_column))


def _most_frequent(value: Column | str) -> Column:
    return F.min_by(value, F.struct(-F.col("records"), value))
