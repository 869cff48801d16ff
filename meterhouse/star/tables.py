"""Builders for the fact table, the tag bridge table and the simple dimensions.

Dimensions are derived from the records. Values that match after case folding form one member,
represented by the variant that sorts first. Each builder deduplicates its input first, so case
folding, sorting and hashing run per distinct value rather than per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.calendar import CALENDAR_ATTRIBUTES
from meterhouse.functions.keys import meter_key, resource_group_key, tag_key
from meterhouse.functions.tags import is_visible
from meterhouse.functions.text import fold
from meterhouse.operators.frames import distinct_values
from meterhouse.star.organisation import ORG_IDS

METER_NAMES = ("meter_category", "meter_subcategory", "meter_name")


def build_usage_fact(records: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return every record with its organisation and meter keys, plus any ``extra_columns``."""
    return records.select(
        "record_id",
        resource_group_key(*ORG_IDS, "resource_group").alias("resource_group_key"),
        meter_key(*METER_NAMES).alias("meter_key"),
        "usage_date",
        "usage_location",
        "instance_id",
        "product",
        "cost",
        "consumed_quantity",
        "unit_of_measure",
        *extra_columns,
    )


def build_tag_bridge(tags: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return each record's visible tags with their ``tag_key``, plus any ``extra_columns``."""
    key_column = tag_key("tag_name", "tag_value").alias("tag_key")
    visible_tags_df = tags.where(is_visible("tag_name"))
    return visible_tags_df.select(
        "record_id", key_column, "tag_name", "tag_value", *extra_columns
    )


def date_dimension(records: DataFrame) -> DataFrame:
    """Return the distinct usage dates with their calendar attributes. Gaps are not filled."""
    attributes = {
        name: derive("usage_date") for name, derive in CALENDAR_ATTRIBUTES.items()
    }
    return records.select("usage_date").distinct().withColumns(attributes)


def location_dimension(records: DataFrame) -> DataFrame:
    """Return one row per location. The join key to the fact table is the case-folded location."""
    members_df = _get_distinct_members(records, usage_location="location_folded")
    return members_df.select("location_folded", "spelling.*")


def meter_dimension(records: DataFrame) -> DataFrame:
    """Return one row per meter, keyed on its names because the vendor reuses meter ids."""
    key_columns = ("category_folded", "subcategory_folded", "name_folded")
    members_df = _get_distinct_members(
        records, **dict(zip(METER_NAMES, key_columns, strict=True))
    )
    return members_df.select(
        *key_columns, meter_key(*key_columns).alias("meter_key"), "spelling.*"
    )


def tag_dimension(tags: DataFrame) -> DataFrame:
    """Return one row per visible tag name and value."""
    key_columns = ("name_folded", "value_folded")
    members_df = _get_distinct_members(
        tags.where(is_visible("tag_name")),
        tag_name=key_columns[0],
        tag_value=key_columns[1],
    )
    return members_df.select(
        *key_columns, tag_key(*key_columns).alias("tag_key"), "spelling.*"
    )


def _get_distinct_members(df: DataFrame, **folded_aliases: str) -> DataFrame:
    """Deduplicate on the case-folded columns, keeping the minimum variant as ``spelling``."""
    return (
        distinct_values(df, *folded_aliases)
        .groupBy(
            *(fold(column).alias(alias) for column, alias in folded_aliases.items())
        )
        .agg(F.min(F.struct(*folded_aliases)).alias("spelling"))
    )
