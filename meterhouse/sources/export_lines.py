"""Parse CSV export lines into typed, cleansed charges.

The input has one row per line, with ``file_id``, ``line_no`` and ``line_text``; other columns are
passed through. Line 1 of a file is a preamble and line 2 is its header. Fields are mapped by header
name, so files may reorder columns or include extra ones. Lines are parsed independently, so
parallelism does not depend on file size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.csv import (
    cell_texts,
    has_width,
    split_cells,
    strip_carriage_return,
)
from meterhouse.functions.selection import pushdown_barrier
from meterhouse.operators.cleanse import validate_charges
from meterhouse.operators.lookup import Lookup
from meterhouse.schema import (
    CHARGE_COLUMNS,
    CHARGE_FIELDS,
    FEED_PRECISION,
    Field,
    FieldType,
)

HEADER_LINE = 2

# Accepted value formats. Casts alone would trim whitespace and coerce malformed values.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
)
_TIME_PATTERN = r"[0-9]{1,2}:[0-9]{2}[0-9:.]*(?: ?[AP]M)?(?: ?(?:Z|[+-][0-9:]+))?"
_PATTERNS_BY_TYPE = {
    FieldType.INT32: _INTEGER_PATTERN,
    FieldType.INT64: _INTEGER_PATTERN,
    FieldType.DECIMAL: r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    FieldType.BOOLEAN: r"(?i:true|false)",
    FieldType.GUID: r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    FieldType.DATE: rf"(?:{_DATE_PATTERN})(?:[T ](?i:{_TIME_PATTERN}))?",
}
# Scientific notation with a zero mantissa, or an exponent so negative that the cast fails.
_ZERO_OR_UNDERFLOW_PATTERN = r"\A[+-]?[0.]+[eE]|[eE]-0*[1-9][0-9]{4}"
_OPTIONAL_FIELD = "resource_guid"


def expected_headers() -> Column:
    """Return an array of the 40 expected header names, in ``CHARGE_FIELDS`` order."""
    return F.expr(f"array({', '.join(repr(field.header) for field in CHARGE_FIELDS)})")


def is_record_line() -> Column:
    """Return a predicate that matches data lines: non-empty lines after the header."""
    return (F.col("line_no") > HEADER_LINE) & ~F.col("line_text").isin("", "\r")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Extract each file's ``header`` as an array of names, omitting files without one."""
    header = cell_texts(strip_carriage_return(F.col("line_text")))
    return lines.where(F.col("line_no") == HEADER_LINE).select(
        "file_id", header.alias("header")
    )


def split_lines(lines: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """Split data lines into ``cells`` and add each field's cell index as ``positions``.

    ``positions`` follows ``CHARGE_FIELDS`` order, with -1 for fields missing from the header.
    ``has_shape`` is true if the line is well-formed CSV with the same cell count as its header.
    Headers are read from ``header_lines`` if provided, otherwise from ``lines``.
    """
    layouts = extract_file_headers(
        lines if header_lines is None else header_lines
    ).select(
        "file_id",
        F.size("header").alias("width"),
        F.transform(
            expected_headers(),
            lambda name: F.array_position("header", name).cast("int") - 1,
        ).alias("positions"),
    )
    return (
        Lookup(layouts, "file_id")
        .join(lines.where(is_record_line()), spread_by="line_no", how="left")
        .withColumn(
            "cells",
            pushdown_barrier(split_cells(strip_carriage_return(F.col("line_text")))),
        )
        .withColumn("has_shape", has_width(F.col("cells"), F.col("width")))
    )


def parse_lines(lines: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """Parse data lines, adding cleansed charge columns, ``tag_entries`` and a rejection ``reason``.

    ``reason`` is null for valid lines. Otherwise it names the first failed check: 'header' (a field
    is missing from the file), 'shape' (malformed CSV or wrong cell count), 'type' (invalid value
    format), 'limit' (a value too large to store) or 'tags'.
    """
    cells = {
        field: f"get(cells, positions[{index}])"
        for index, field in enumerate(CHARGE_FIELDS)
    }
    type_check_sql = " AND ".join(
        _is_valid_sql(field, cell)
        for field, cell in cells.items()
        if field.kind is not FieldType.TEXT
    )
    # The SQL lambda also disables whole-stage codegen for this projection. The generated method
    # would be too large to JIT-compile and would take twice as long to run.
    typed_lines = split_lines(lines, header_lines).selectExpr(
        *lines.columns,
        *(f"{_cast_sql(field, cell)} AS {field.name}" for field, cell in cells.items()),
        f"""CASE
            WHEN exists(positions, position -> position < 0) IS NOT FALSE THEN 'header'
            WHEN NOT has_shape THEN 'shape'
            WHEN NOT ({type_check_sql}) THEN 'type'
        END AS defect""",
    )
    return validate_charges(typed_lines).selectExpr(
        *lines.columns,
        *CHARGE_COLUMNS,
        "tag_entries",
        "coalesce(defect, reason) AS reason",
    )


def _cast_sql(field: Field, cell: str) -> str:
    """Build a SQL expression that converts a valid cell to the field's type."""
    match field.kind:
        case FieldType.TEXT:
            return f"""replace({cell}, '""', '"')"""
        case FieldType.GUID:
            return f"if({cell} = '', NULL, upper({cell}))"
        case FieldType.INT32:
            return f"cast(try_cast({cell} AS int) AS bigint)"
        case FieldType.DECIMAL:
            normalized = (
                f"if({cell} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}', '0', {cell})"
            )
            return f"try_cast({normalized} AS {field.sql_type(FEED_PRECISION)})"
        case FieldType.DATE:
            iso_date = (
                rf"regexp_replace({cell}, r'\A([0-9]+)/([0-9]+)/([0-9]+)', '$3-$1-$2')"
            )
            return f"try_cast({iso_date} AS date)"
        case _:
            return f"try_cast({cell} AS {field.sql_type()})"


def _is_valid_sql(field: Field, cell: str) -> str:
    """Build a SQL predicate that checks the cell's format and, for dates and integers, its cast."""
    matches_format = rf"{cell} RLIKE r'\A(?:{_PATTERNS_BY_TYPE[field.kind]})\z'"
    if field.name == _OPTIONAL_FIELD:
        return f"({cell} = '' OR {matches_format})"
    if field.kind in (FieldType.INT32, FieldType.INT64, FieldType.DATE):
        return f"({matches_format} AND {_cast_sql(field, cell)} IS NOT NULL)"
    return matches_format
