"""Ingest previously downloaded CSV exports without modifying the store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.dates import DateRange
from meterhouse.functions.calendar import month_of
from meterhouse.functions.money import coalesce_zero
from meterhouse.operators.frames import union_all
from meterhouse.operators.lookup import Lookup
from meterhouse.schema import RECORD_FIELDS, TAG_ENTRIES_TYPE, to_ddl
from meterhouse.sources.export_files import read_export_files
from meterhouse.sources.export_lines import is_record_line, parse_lines
from meterhouse.warehouse.stage import Stage
from meterhouse.warehouse.table_set import PART, TABLE, TableSet

logger = logging.getLogger(__name__)

LANDED_TABLE = "landed_charges"
QUARANTINED_TABLE = "quarantined_lines"
SKIPPED_TABLE = "skipped_lines"
_LINE_KEY_SCHEMA = "export_id bigint, file_id bigint, line_no bigint"
LANDING_SCHEMAS = {
    LANDED_TABLE: f"{_LINE_KEY_SCHEMA}, {to_ddl(RECORD_FIELDS)}, tag_entries {TAG_ENTRIES_TYPE}",
    QUARANTINED_TABLE: f"{_LINE_KEY_SCHEMA}, reason string, line_text string",
    SKIPPED_TABLE: f"{_LINE_KEY_SCHEMA}, usage_date date",
}


def stage_files(stage: Stage, folder: str, days: DateRange) -> DataFrame:
    """Reset the stage and load the charges within ``days`` from the CSV files in ``folder``.

    A file with any malformed line is rejected entirely, since it may be truncated. Returns one row
    per rejected file with its ``path``, its ``bad_lines`` count and its first malformed line.
    """
    stage.reset()
    body_lines, header_lines = read_export_files(stage.spark, folder)
    parsed = parse_lines(body_lines, header_lines).where(
        F.isnotnull("reason") | days.holds()
    )
    stage.add_sound(parsed.withColumn("source_id", F.col("file_id")))

    paths = header_lines.where("line_no = 1").select("file_id", "path")
    return (
        stage.bad_lines()
        .groupBy("file_id")
        .agg(
            F.count("*").alias("bad_lines"),
            F.min(F.struct("line_no", "reason", "line_text")).alias("first"),
        )
        .join(paths, "file_id")
        .select("file_id", "path", "bad_lines", "first.*")
    )


def log_rejected_files(rejected_files: DataFrame, shown: int = 20) -> int:
    """Log warnings for up to ``shown`` files rejected by ``stage_files``; return the total count."""
    first_files = rejected_files.orderBy("path").head(shown + 1)
    for file in first_files[:shown]:
        logger.warning(
            "refused %s for %d bad lines; line %d (%s): %r",
            *(file.path, file.bad_lines, file.line_no, file.reason, file.line_text),
        )
    if len(first_files) <= shown:
        return len(first_files)
    rejected_count = rejected_files.count()
    logger.warning(
        "refused %d more files; the stage has all their bad lines",
        rejected_count - shown,
    )
    return rejected_count


def land_exports(exports: DataFrame, lines: DataFrame, folder: str) -> TableSet:
    """Land the valid lines of every export with HTTP status 200 and quarantine malformed lines.

    Each record line is routed to exactly one table: quarantined if malformed, skipped if outside
    its export's billing month, and landed otherwise. A rerun overwrites all three tables.
    """
    billing_months = Lookup(_filter_successful_exports(exports), "export_id")
    successful_export_lines = billing_months.join(lines, spread_by="line_no")
    target_table = (
        F.when(F.isnotnull("reason"), QUARANTINED_TABLE)
        .when(month_of("usage_date") == F.col("billing_month"), LANDED_TABLE)
        .otherwise(SKIPPED_TABLE)
    )
    routed = parse_lines(successful_export_lines).withColumns(
        {TABLE: target_table, PART: F.col("export_id")}
    )
    landing = TableSet(lines.sparkSession, folder, LANDING_SCHEMAS)
    landing.publish(landing.write_routed(routed))
    return landing


def reconcile_landing(
    exports: DataFrame, lines: DataFrame, landing: TableSet
) -> DataFrame:
    """Reconcile lines read with rows written by ``land_exports`` for each HTTP 200 export."""
    count_columns = ("lines_read", "quarantined", "skipped", "landed")
    metric_dfs = [
        lines.where(is_record_line()).selectExpr("export_id", "1 AS lines_read"),
        landing.read(QUARANTINED_TABLE).selectExpr("export_id", "1 AS quarantined"),
        landing.read(SKIPPED_TABLE).selectExpr("export_id", "1 AS skipped"),
        landing.read(LANDED_TABLE).selectExpr(
            "export_id", "1 AS landed", "cost", "size(tag_entries) AS tag_rows"
        ),
    ]
    aggregates = (
        F.sum(name).alias(name) for name in (*count_columns, "cost", "tag_rows")
    )
    totals = union_all(metric_dfs).groupBy("export_id").agg(*aggregates)
    reconciled = _filter_successful_exports(exports).join(totals, "export_id", "left")
    return reconciled.fillna(0, [*count_columns, "tag_rows"]).withColumn(
        "cost", coalesce_zero("cost")
    )


def _filter_successful_exports(exports: DataFrame) -> DataFrame:
    return exports.where("http_status = 200").select("export_id", "billing_month")
