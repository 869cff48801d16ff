"""Fill in known missing values in the feed and flag charges that cannot be stored.

The same rules apply whether the charges come from CSV text or from a typed feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.selection import pushdown_barrier
from meterhouse.functions.tags import object_entries, tag_problem
from meterhouse.functions.text import provider
from meterhouse.schema import CHARGE_FIELDS, Field, FieldType

ZERO_GUID = "00000000-0000-0000-0000-000000000000"

_SIZE_LIMITED_FIELDS = tuple(
    field
    for field in CHARGE_FIELDS
    if field.width is not None or field.kind is FieldType.DECIMAL
)
_DEFAULTS = {
    field.name: "" for field in CHARGE_FIELDS if field.kind is FieldType.TEXT
} | {"resource_guid": ZERO_GUID}


def cleanse(charges: DataFrame) -> DataFrame:
    """Fill in missing values. This is idempotent and does not trim any value.

    Null text becomes '', a null resource GUID becomes all zeros, and an empty consumed
    service is derived from the resource path.
    """
    service = F.col("consumed_service")
    return charges.fillna(_DEFAULTS).withColumn(
        "consumed_service",
        F.when(service == "", provider("instance_id")).otherwise(service),
    )


def parse_tags(charges: DataFrame) -> DataFrame:
    """Parse the raw ``tags`` text into ``tag_entries``, recording any error in ``tag_problem``."""
    raw_tags = F.col("tags")
    return charges.withColumn("tag_entries", object_entries(raw_tags)).withColumn(
        "tag_problem", tag_problem(raw_tags, F.col("tag_entries"))
    )


def validate_charges(charges: DataFrame) -> DataFrame:
    """Cleanse the charges, then add their ``tag_entries`` and a rejection ``reason``.

    ``reason`` is 'limit' if a value does not fit its target column, otherwise 'tags' if the tags
    cannot be stored, and null for valid charges.
    """
    exceeds_limit = F.expr(
        " OR ".join(_exceeds_width_sql(field) for field in _SIZE_LIMITED_FIELDS)
    )
    reason = F.when(exceeds_limit, "limit").when(F.isnotnull("tag_problem"), "tags")
    validated = parse_tags(cleanse(charges)).withColumn(
        "reason", pushdown_barrier(reason)
    )
    return validated.drop("tag_problem")


def get_length_violations() -> Column:
    """Return a cleansed charge's width and range violations as (column_name, rule, actual_length)."""
    checks = ", ".join(
        f"if({_exceeds_width_sql(field)}, {_violation_struct_sql(field)}, NULL)"
        for field in _SIZE_LIMITED_FIELDS
    )
    return F.expr(f"array_compact(array({checks}))")


def _exceeds_width_sql(field: Field) -> str:
    if field.kind is FieldType.DECIMAL:
        # An amount that overflows even the feed's wide type arrives as null.
        return f"({field.name} > -{field.bound} AND {field.name} < {field.bound}) IS NOT TRUE"
    # Byte length needs no scan, so check it first and only count characters if it exceeds the limit.
    return f"(octet_length({field.name}) > {field.width} AND length({field.name}) > {field.width})"


def _violation_struct_sql(field: Field) -> str:
    rule, length = (
        ("range", "cast(NULL AS int)")
        if field.kind is FieldType.DECIMAL
        else ("width", f"length({field.name})")
    )
    return f"struct('{field.name}' AS column_name, '{rule}' AS rule, {length} AS actual_length)"
