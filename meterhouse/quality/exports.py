"""Data quality checks for raw CSV exports: malformed lines, header drift and field lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.csv import cell_text
from meterhouse.runtime.session import create_local_dataframe
from meterhouse.schema import CHARGE_FIELDS
from meterhouse.sources.export_lines import (
    expected_headers,
    extract_file_headers,
    is_record_line,
    parse_lines,
    split_lines,
)
from meterhouse.warehouse.table_set import TableSet

BAD_EXPORT_LINES_TABLE = "bad_export_lines"
QUARANTINE_SCHEMAS = {
    BAD_EXPORT_LINES_TABLE: (
        "file_id bigint, line_no int, export_id bigint, reason string, line_text string"
    )
}


def quarantine_bad_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write every line that would fail a load to a quarantine table, and return that table."""
    quarantine = TableSet(lines.sparkSession, folder, QUARANTINE_SCHEMAS)
    quarantine.overwrite(
        {BAD_EXPORT_LINES_TABLE: parse_lines(lines).where(F.isnotnull("reason"))}
    )
    return quarantine.read(BAD_EXPORT_LINES_TABLE)


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Return the missing and unexpected header fields for each file."""
    files = lines.groupBy("file_id").agg(
        F.min("export_id").alias("export_id"),
        F.count_if(is_record_line()).alias("record_lines"),
    )
    header = F.coalesce("header", F.array().cast("array<string>"))
    missing = F.array_except(expected_headers(), header)
    return files.join(extract_file_headers(lines), "file_id", "left").select(
        "file_id",
        "export_id",
        F.size(header).alias("column_count"),
        _to_sorted_csv(missing).alias("missing_fields"),
        _to_sorted_csv(F.array_except(header, expected_headers())).alias(
            "extra_fields"
        ),
        (F.size(missing) == 0).alias("loadable"),
        "record_lines",
    )


def compute_field_length_stats(lines: DataFrame) -> DataFrame:
    """Return the maximum raw length, value count and empty value count for each field."""
    length_stats = (
        split_lines(lines)
        .where("has_shape")
        .select("cells", F.posexplode("positions").alias("field_no", "position"))
        .select(
            "field_no", F.length(cell_text(F.get("cells", "position"))).alias("length")
        )
        .groupBy("field_no")
        .agg(
            F.max("length").alias("max_length"),
            F.count("length").alias("value_count"),
            F.count_if(F.col("length") == 0).alias("empty_count"),
        )
    )
    fields = create_local_dataframe(
        lines.sparkSession,
        enumerate(field.header for field in CHARGE_FIELDS),
        "field_no int, field_name string",
    )
    return fields.join(length_stats, "field_no", "left").drop("field_no").fillna(0)


def _to_sorted_csv(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")
