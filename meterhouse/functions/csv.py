"""Strict parsing of a single CSV line.

Spark's CSV parser repairs stray quotes and pads short lines, which would hide truncated
downloads. These functions validate lines against the RFC 4180 grammar instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lone quote is a safe sentinel because quotes inside a cell are always doubled.
_END_MARKER = '"'

# Each match starts where the last one ended, so matching stops at the first malformed cell.
_OPENING_QUOTE = r'(?:"(?!\z))?+'
_BARE_TEXT = r'(?<!")[^",\r\n]*(?=,)'
_QUOTED_TEXT = r'(?<=")[^"]*(?:""[^"]*)*+(?=",)'
_NEXT_CELL = rf'\G{_OPENING_QUOTE}({_BARE_TEXT}|{_QUOTED_TEXT}|{_END_MARKER}\z)"?,?'


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_cells(line: Column) -> Column:
    """Split a line into cells, stopping at the first malformed one.

    A well-formed line yields all its cells followed by an end marker. Enclosing quotes are
    stripped, but embedded quotes remain escaped (doubled).
    """
    return F.regexp_extract_all(
        F.concat(line, F.lit(f",{_END_MARKER}")), F.lit(_NEXT_CELL), 1
    )


def has_width(cells: Column, width: Column) -> Column:
    """Return whether ``split_cells`` output is from a well-formed line with ``width`` cells."""
    return F.get(cells, width).eqNullSafe(_END_MARKER)


def cell_count(line: Column) -> Column:
    """Return the number of cells in a line, or null if the line is malformed."""
    return F.nullif(F.array_position(split_cells(line), _END_MARKER), F.lit(0)) - 1


def cell_text(cell: Column) -> Column:
    """Unescape the doubled quotes in a cell returned by ``split_cells``."""
    return F.replace(cell, F.lit('""'), F.lit('"'))


def cell_texts(line: Column) -> Column:
    """Return a line's unescaped cell values, up to the first malformed cell."""
    return F.transform(F.array_remove(split_cells(line), _END_MARKER), cell_text)
