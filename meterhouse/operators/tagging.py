"""Join records to their tags without double-counting records."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.selection import latest
from meterhouse.functions.tags import is_visible
from meterhouse.functions.text import fold, case_fold_columns
from meterhouse.operators.frames import join_on_record_id
from meterhouse.operators.resources import select_resource_records


class Tag(NamedTuple):
    """A tag filter on name and value. Matches any value if ``value`` is omitted."""

    name: str
    value: str | None = None


def visible_tags(tags: DataFrame) -> DataFrame:
    """Return the tags shown in reports, with case-folded names and values."""
    return tags.where(is_visible("tag_name")).select(
        "record_id", *case_fold_columns("tag_name", "tag_value")
    )


def matches_any_tag(tag_filters: Iterable[Tag]) -> Column:
    """Build a predicate that is true for ``visible_tags`` rows matching any of the filters."""
    predicate = F.lit(False)
    for tag in tag_filters:
        matches = F.col("tag_name") == fold(F.lit(tag.name))
        if tag.value is not None:
            matches &= F.col("tag_value") == fold(F.lit(tag.value))
        predicate |= matches
    return predicate


def with_tag_value(
    records: DataFrame, tags: DataFrame, tag_name: str, alias: str
) -> DataFrame:
    """Add each record's case-folded value for ``tag_name``, or '' if the tag is missing."""
    tag_values = (
        _get_tag_values(tags, tag_name)
        .groupBy("record_id")
        .agg(F.min("tag_value").alias(alias))
    )
    return join_on_record_id(records, tag_values, "left").fillna({alias: ""})


def get_latest_tag_values(
    records: DataFrame, tags: DataFrame, tag_name: str, alias: str
) -> DataFrame:
    """Return the latest value of ``tag_name`` for each resource that has ever had one."""
    return (
        join_on_record_id(
            select_resource_records(records, "record_id", "usage_date"),
            _get_tag_values(tags, tag_name),
        )
        .groupBy("instance_id", "tag_value")
        .agg(F.max("usage_date").alias("last_seen"))
        .groupBy("instance_id")
        .agg(latest("tag_value", "last_seen").alias(alias))
    )


def _get_tag_values(tags: DataFrame, tag_name: str) -> DataFrame:
    matching_tags = tags.where(fold("tag_name") == fold(F.lit(tag_name)))
    return matching_tags.select("record_id", *case_fold_columns("tag_value")).where(
        "tag_value != ''"
    )
