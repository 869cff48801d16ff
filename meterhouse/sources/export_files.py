"""Read and write CSV export files as lines of text.

Quoted fields may contain line feeds, so Spark's CSV reader would need one task per file, however
large. Instead, files are read as splittable text, and multiline records are detected by counting
quotes. Each multiline span is validated line by line before it is merged, so a valid record may
have any length while an unmatched quote never merges the rest of its file into one row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.csv import cell_count, cell_texts, strip_carriage_return
from meterhouse.functions.text import count_occurrences
from meterhouse.operators.lookup import Lookup
from meterhouse.runtime.scratch import checkpoint, scratch_table
from meterhouse.sources.export_lines import HEADER_LINE

LINES_PER_VOLUME = 200_000

_FILE_COLUMNS = ("export_id", "file_id", "path")
_LINE_COLUMNS = (*_FILE_COLUMNS, "line_no", "line_text")
_SPAN_COLUMNS = ("record_start", "ends_inside")


class FileLines(NamedTuple):
    """Export file lines, split into ``body`` and ``heads`` (the preamble and header record).

    Both have ``export_id``, ``file_id``, ``path``, ``line_no`` and ``line_text``, where ``line_no``
    is the physical line on which a record starts.
    """

    body: DataFrame
    heads: DataFrame


def write_export_files(
    lines_df: DataFrame,
    output_dir: str,
    lines_per_volume: int = LINES_PER_VOLUME,
    compression: str = "none",
) -> None:
    """Restore archived export lines to files under ``export_id=N/file_id=M`` in a new directory.

    Large files are partitioned into consecutive volumes so they can be written and read in
    parallel, even if the ``compression`` codec is not splittable.
    """
    partition_cols = ["export_id", "file_id", "volume"]
    (
        lines_df.withColumn(
            "volume", F.expr(f"lpad(line_no div {lines_per_volume}, 10, '0')")
        )
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .text(output_dir, compression=compression)
    )


def read_export_files(spark: SparkSession, *folders: str) -> FileLines:
    """Read the lines of all files under ``folders``, merging each multiline record into one row.

    IDs are parsed from partition directories in the ``write_export_files`` layout. Any other file
    gets a hash of its path as ``file_id`` and a null ``export_id``. The lines of an invalid span
    remain separate rows, the first of which is malformed.
    """
    # Materialize once: split boundaries are not guaranteed to match between scans.
    raw_df = scratch_table(
        _with_quote_toggle_counts(_read_physical_lines(spark, list(folders)))
    )
    numbered_df = _with_multiline_spans(
        Lookup(_compute_split_offsets(raw_df), "file_id", "split_id")
        .join(raw_df, spread_by="position")
        .withColumn("line_no", F.col("position") + F.col("shift"))
    )
    body_df = heads_df = single_line_df = numbered_df.where(
        "record_start IS NULL"
    ).select(*_LINE_COLUMNS)
    span_lines_df = scratch_table(
        numbered_df.where("record_start IS NOT NULL").select(
            *_LINE_COLUMNS, *_SPAN_COLUMNS
        )
    )
    if not span_lines_df.isEmpty():
        records = Lookup(
            _find_valid_spans(span_lines_df, single_line_df), "file_id", "record_start"
        )
        in_head = F.col("record_start") <= HEADER_LINE
        body_df = single_line_df.union(_merge_multiline_records(span_lines_df, records))
        heads_df = single_line_df.union(
            _merge_multiline_records(
                span_lines_df.where(in_head), records.where(in_head)
            )
        )
    in_body = F.col("line_no") > HEADER_LINE
    return FileLines(body_df.where(in_body), heads_df.where(~in_body))


def id_in_path(path: Column, name: str) -> Column:
    """Extract the ID from the path's ``<name>=<number>`` partition directory, or null if absent."""
    return F.regexp_extract(path, f"/{name}=(-?[0-9]+)/", 1).try_cast("bigint")


def _read_physical_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read each line with its input split, its position, and whether it toggles the quote state."""
    path = F.col("_metadata.file_path")
    toggles_quote = count_occurrences("value", '"') % 2 == 1
    return spark.read.text(folders, lineSep="\n", recursiveFileLookup=True).select(
        id_in_path(path, "export_id").alias("export_id"),
        F.coalesce(id_in_path(path, "file_id"), F.xxhash64(path)).alias("file_id"),
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.xxhash64(path, "_metadata.file_block_start").alias("split_id"),
        F.monotonically_increasing_id().alias("position"),
        toggles_quote.alias("flips"),
        (toggles_quote & F.isnull(cell_count(F.concat("value", F.lit('"'))))).alias(
            "cannot_open"
        ),
        F.col("value").alias("line_text"),
    )


def _with_quote_toggle_counts(lines_df: DataFrame) -> DataFrame:
    """Add the count (``earlier_flips``) and last position (``previous_flip``) of prior toggles.

    Both are computed per task during the scan. A window or a join would have to shuffle the text.
    """

    def count_toggles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, last_positions = [0], [-1]
        for batch in batches:
            toggles = batch["flips"].to_numpy(zero_copy_only=False)
            toggle_positions = np.where(toggles, batch["position"].to_numpy(), -1)
            counts = np.cumsum(np.append(counts[-1], toggles))
            last_positions = np.maximum.accumulate(
                np.append(last_positions[-1], toggle_positions)
            )
            batch_with_counts = batch.append_column(
                "earlier_flips", pa.array(counts[:-1])
            )
            yield batch_with_counts.append_column(
                "previous_flip", pa.array(last_positions[:-1])
            )

    schema = f"{lines_df.schema.toDDL()}, earlier_flips long, previous_flip long"
    return lines_df.mapInArrow(count_toggles, schema)


def _compute_split_offsets(raw_df: DataFrame) -> DataFrame:
    """Compute each split's line and quote toggle offsets from the preceding splits of its file.

    ``shift`` converts a position to a line number, and ``flip_shift`` converts ``earlier_flips``
    to a per-file count of lines that opened or closed a quote. ``last_flip`` is the last such
    line before the split. Quotes in the preamble are not counted, nor is a quote in the header
    that cannot open a cell.
    """
    preceding_splits = (
        Window.partitionBy("file_id")
        .orderBy("path", "split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    toggle_position = F.when(F.col("flips"), F.col("position"))
    lines_before = F.coalesce(F.sum("lines").over(preceding_splits), F.lit(0))
    ignored_toggles_sql = (
        "int(first_flip + shift <=> 1)"
        f" + int(even_stray + shift <=> {HEADER_LINE} OR odd_stray + shift <=> {HEADER_LINE})"
    )
    toggles_before = F.coalesce(F.sum("flips").over(preceding_splits), F.lit(0))
    return (
        raw_df.groupBy("file_id", "path", "split", "split_id")
        .agg(
            F.count("*").alias("lines"),
            F.min("position").alias("first_position"),
            F.min("earlier_flips").alias("foreign_flips"),
            F.count(toggle_position).alias("flips"),
            F.min(toggle_position).alias("first_flip"),
            F.max(toggle_position).alias("last_position"),
            # Only the preamble can come before the header, and their positions differ by one.
            F.expr(
                "min(position) FILTER (WHERE cannot_open AND position % 2 = 0) AS even_stray"
            ),
            F.expr(
                "min(position) FILTER (WHERE cannot_open AND position % 2 = 1) AS odd_stray"
            ),
        )
        .withColumn("shift", lines_before + 1 - F.col("first_position"))
        .withColumn("flips", F.expr(f"flips - ({ignored_toggles_sql})"))
        .select(
            "file_id",
            "split_id",
            "first_position",
            "shift",
            (
                toggles_before - F.col("foreign_flips") - F.expr(ignored_toggles_sql)
            ).alias("flip_shift"),
            F.max(F.col("last_position") + F.col("shift"))
            .over(preceding_splits)
            .alias("last_flip"),
        )
    )


def _with_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Add ``ends_inside``, and ``record_start`` for lines that start or end in a quoted field."""
    toggles_quote = F.expr(f"flips AND line_no >= {HEADER_LINE} + int(cannot_open)")
    starts_in_quotes = F.expr(
        f"line_no > {HEADER_LINE} AND (earlier_flips + flip_shift) % 2 = 1"
    )
    opening_line_no = F.expr(
        "if(previous_flip >= first_position, previous_flip + shift, last_flip)"
    )
    record_start = F.when(starts_in_quotes, opening_line_no).when(
        toggles_quote, F.col("line_no")
    )
    return lines_df.withColumns(
        {"record_start": record_start, "ends_inside": starts_in_quotes != toggles_quote}
    )


def _merge_multiline_records(span_lines_df: DataFrame, records: Lookup) -> DataFrame:
    """Merge each valid span into one row, leaving the lines of invalid spans unchanged."""
    first_line = F.when(F.col("is_record"), F.col("record_start")).otherwise(
        F.col("line_no")
    )
    return (
        records.join(span_lines_df, spread_by="line_no", how="left")
        .groupBy(*_FILE_COLUMNS, first_line.alias("first_line"))
        .agg(
            F.sort_array(F.collect_list(F.struct("line_no", "line_text"))).alias(
                "parts"
            )
        )
        .select(*_FILE_COLUMNS, "first_line", F.array_join("parts.line_text", "\n"))
    )


def _find_valid_spans(span_lines_df: DataFrame, single_line_df: DataFrame) -> DataFrame:
    """Return the spans that are terminated, well-formed and match their header's cell count.

    Once its quotes are balanced, each line of a span parses as standalone CSV and shares one cell
    with the next. A span can therefore be validated by aggregating its lines across partitions.
    """
    text, quote = F.col("line_text"), F.lit('"')
    closed_text = F.when(F.col("ends_inside"), F.concat(text, quote)).otherwise(
        strip_carriage_return(text)
    )
    opening_quote = F.when(F.col("line_no") > F.col("record_start"), quote).otherwise(
        ""
    )
    spans_df = checkpoint(
        span_lines_df.withColumn(
            "cells", cell_count(F.concat(opening_quote, closed_text))
        )
        .groupBy("file_id", "record_start")
        .agg(
            F.expr("every(cells IS NOT NULL) AND NOT every(ends_inside) AS is_record"),
            F.expr("sum(cells - 1) + 1 AS width"),
        )
        .where("is_record")
    )
    header_widths_df = (
        single_line_df.where(F.col("line_no") == HEADER_LINE)
        .select(
            "file_id",
            F.size(cell_texts(strip_carriage_return(text))).cast("long").alias("width"),
        )
        .union(
            spans_df.where(F.col("record_start") == HEADER_LINE).select(
                "file_id", "width"
            )
        )
    )
    return Lookup(header_widths_df, "file_id", "width").join(
        spans_df, spread_by="record_start"
    )
