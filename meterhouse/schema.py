"""Single source of truth for the 40-field charge schema.

The grain of a charge is one meter, resource and day. It has no natural key, so identical rows are
separate charges. The CSV parser, the cleansing rules, the limit checks and the table schemas
are all derived from ``CHARGE_FIELDS``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto

STORED_PRECISION = 28
FEED_PRECISION = 38
TAG_NAME_WIDTH = 442
TAG_VALUE_WIDTH = 256
TAG_ENTRIES_TYPE = "array<struct<name:string,value:string>>"

# CSV headers that differ from the field name in PascalCase.
_HEADER_OVERRIDES = {
    "usage_date": "Date",
    "usage_location": "Location",
    "meter_subcategory": "MeterSubCategory",
}


class FieldType(Enum):
    """Logical type of a field, which determines how it is parsed."""

    TEXT = auto()
    GUID = auto()
    INT32 = auto()
    INT64 = auto()
    DECIMAL = auto()
    BOOLEAN = auto()
    DATE = auto()


_SQL_TYPES = {
    FieldType.TEXT: "string",
    FieldType.GUID: "string",
    FieldType.INT32: "bigint",
    FieldType.INT64: "bigint",
    FieldType.BOOLEAN: "boolean",
    FieldType.DATE: "date",
}


@dataclass(frozen=True)
class Field:
    """A charge field. ``width`` is the maximum text length; ``scale`` applies to decimals."""

    name: str
    kind: FieldType
    width: int | None = None
    scale: int = 0

    @property
    def header(self) -> str:
        """The field's column name in a CSV export header."""
        return _HEADER_OVERRIDES.get(self.name, self.name.title().replace("_", ""))

    @property
    def bound(self) -> int:
        """The exclusive upper bound on the absolute value of a stored decimal."""
        return 10 ** (STORED_PRECISION - self.scale)

    def sql_type(self, precision: int = STORED_PRECISION) -> str:
        """Return the field's Spark SQL type, using the given precision for decimals."""
        if self.kind is FieldType.DECIMAL:
            return f"decimal({precision},{self.scale})"
        return _SQL_TYPES[self.kind]


# The fields of the billing export, with their stored widths and scales.
CHARGE_FIELDS = (
    Field("account_id", FieldType.INT32),
    Field("account_name", FieldType.TEXT, 50),
    Field("account_owner_email", FieldType.TEXT, 50),
    Field("additional_info", FieldType.TEXT),
    Field("charges_billed_separately", FieldType.BOOLEAN),
    Field("consumed_quantity", FieldType.DECIMAL, scale=16),
    Field("consumed_service", FieldType.TEXT, 50),
    Field("consumed_service_id", FieldType.INT32),
    Field("cost", FieldType.DECIMAL, scale=22),
    Field("cost_center", FieldType.TEXT, 50),
    Field("usage_date", FieldType.DATE),
    Field("department_id", FieldType.INT32),
    Field("department_name", FieldType.TEXT, 50),
    Field("instance_id", FieldType.TEXT, 512),
    Field("usage_location", FieldType.TEXT, 50),
    Field("meter_category", FieldType.TEXT, 100),
    Field("meter_id", FieldType.GUID),
    Field("meter_name", FieldType.TEXT, 100),
    Field("meter_region", FieldType.TEXT, 50),
    Field("meter_subcategory", FieldType.TEXT, 100),
    Field("offer_id", FieldType.TEXT, 50),
    Field("part_number", FieldType.TEXT, 50),
    Field("product", FieldType.TEXT, 150),
    Field("product_id", FieldType.INT32),
    Field("resource_group", FieldType.TEXT, 100),
    Field("resource_guid", FieldType.GUID),
    Field("resource_location", FieldType.TEXT, 50),
    Field("resource_location_id", FieldType.INT32),
    Field("resource_rate", FieldType.DECIMAL, scale=16),
    Field("service_administrator_id", FieldType.TEXT, 50),
    Field("service_info1", FieldType.TEXT, 50),
    Field("service_info2", FieldType.TEXT, 50),
    Field("service_name", FieldType.TEXT, 50),
    Field("service_tier", FieldType.TEXT, 100),
    Field("store_service_identifier", FieldType.TEXT, 50),
    Field("subscription_guid", FieldType.GUID),
    Field("subscription_id", FieldType.INT64),
    Field("subscription_name", FieldType.TEXT, 100),
    Field("tags", FieldType.TEXT),
    Field("unit_of_measure", FieldType.TEXT, 50),
)

# Stored records include every field except tags, which are kept in a separate table.
RECORD_FIELDS = tuple(field for field in CHARGE_FIELDS if field.name != "tags")

CHARGE_COLUMNS = tuple(field.name for field in CHARGE_FIELDS)
RECORD_COLUMNS = tuple(field.name for field in RECORD_FIELDS)


def to_ddl(fields: Iterable[Field], precision: int = STORED_PRECISION) -> str:
    """Format the fields as a DDL schema string."""
    return ", ".join(f"{field.name} {field.sql_type(precision)}" for field in fields)
