"""Builders for small synthetic tables, with defaults for any field a test does not specify."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from meterhouse.runtime.session import create_local_dataframe
from meterhouse.schema import CHARGE_COLUMNS, CHARGE_FIELDS, RECORD_COLUMNS, FieldType
from meterhouse.sources.billing_service import BillingService
from meterhouse.sources.tables import TABLE_SCHEMAS

HEADER = tuple(field.header for field in CHARGE_FIELDS)


def guid(number: int) -> str:
    return f"AAAAAAAA-0000-0000-0000-{number:012d}"


def march(day: int) -> date:
    """Return a date relative to March 2024, where 1 is March 1 and 0 is February 29."""
    return date(2024, 2, 29) + timedelta(days=day)


_DEFAULTS = {
    FieldType.TEXT: "",
    FieldType.GUID: guid(1),
    FieldType.INT32: 1,
    FieldType.INT64: 1,
    FieldType.DECIMAL: 1,
    FieldType.BOOLEAN: False,
    FieldType.DATE: march(1),
}


def charge(**overrides: object) -> dict:
    return {field.name: _DEFAULTS[field.kind] for field in CHARGE_FIELDS} | overrides


def csv_line(values: Iterable[object]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def record_line(header: Sequence[str] = HEADER, **overrides: object) -> str:
    values = charge(**overrides)
    by_header = {field.header: values[field.name] for field in CHARGE_FIELDS}
    return csv_line(by_header.get(name, "extra") for name in header)


def csv_file(*lines: str, header: Sequence[str] = HEADER) -> list[str]:
    return ["Billing period,2024-03", csv_line(header), *lines]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(map(tuple, selected_df.collect()))


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


class DataFrameBuilder:
    """Builds test DataFrames with the source table schemas."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def table(self, schema: str, values: Iterable[Sequence]) -> DataFrame:
        return create_local_dataframe(
            self.spark, values, TABLE_SCHEMAS.get(schema, schema)
        )

    def history(self, *charges: Mapping) -> tuple[DataFrame, DataFrame]:
        """Build usage records with IDs r0, r1, ... and tag rows from each charge's tags dict."""
        records = [
            (f"r{n}", *_to_typed_row(c, RECORD_COLUMNS)) for n, c in enumerate(charges)
        ]
        tags = [
            (f"r{n}", *tag)
            for n, c in enumerate(charges)
            for tag in dict(c["tags"]).items()
        ]
        return self.table("usage_records", records), self.table("usage_tags", tags)

    def records(self, *charges: Mapping) -> DataFrame:
        return self.history(*charges)[0]

    def stage(self, *charges: Mapping) -> DataFrame:
        return self.table(
            "usage_stage", [_to_typed_row(c, CHARGE_COLUMNS) for c in charges]
        )

    def feed(self, *charges: Mapping) -> DataFrame:
        numbered = enumerate(charges)
        values = [
            (n, c.get("batch_id", 1), *_to_typed_row(c, CHARGE_COLUMNS))
            for n, c in numbered
        ]
        return self.table("usage_feed", values)

    def batches(self, *batches: tuple[int, int, int, int]) -> DataFrame:
        """Build feed batches from (batch ID, start day in March, end day in March, fetch hour)."""
        values = [
            (batch_id, march(first_day), march(last_day), datetime(2024, 4, 1, hour))
            for batch_id, first_day, last_day, hour in batches
        ]
        return self.table("feed_batches", values)

    def lines(self, *files: Sequence[str]) -> DataFrame:
        """Build export lines with one export per file and IDs starting at 1."""
        values = [
            (file_id, line_no, file_id, text)
            for file_id, lines in enumerate(files, start=1)
            for line_no, text in enumerate(lines, start=1)
        ]
        return self.table("export_lines", values)

    def service(
        self, *responses: tuple[int, int, int | None, Sequence[str]]
    ) -> BillingService:
        """Build a service from (month of 2024, attempt, status, file). Export IDs start at 1."""
        exports = [
            (export_id, date(2024, month, 1), attempt, status)
            for export_id, (month, attempt, status, _) in enumerate(responses, start=1)
        ]
        lines = self.lines(*(file for *_, file in responses))
        return BillingService(self.table("billing_exports", exports), lines)


def _to_typed_row(values: Mapping, columns: Sequence[str]) -> list:
    decimal_cols = {
        field.name for field in CHARGE_FIELDS if field.kind is FieldType.DECIMAL
    }
    return [
        Decimal(str(values[col])) if col in decimal_cols else values[col]
        for col in columns
    ]
