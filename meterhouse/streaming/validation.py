"""Validate the streaming feed and route each row to staging or quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.money import COST_SUM_TYPE
from meterhouse.operators.cleanse import validate_charges
from meterhouse.operators.frames import union_all
from meterhouse.operators.restatement import BatchRanges
from meterhouse.schema import CHARGE_COLUMNS, CHARGE_FIELDS, FEED_PRECISION, to_ddl
from meterhouse.streaming.job import FeedJob
from meterhouse.warehouse.compaction import compact_appended_folders
from meterhouse.warehouse.stage import STAGED_CHARGES, STAGED_SCHEMA, with_record_ids
from meterhouse.warehouse.table_set import TABLE, Notes, TableSet

QUARANTINED_CHARGES = "quarantined_charges"
SKIPPED_ROWS = "skipped_rows"

_LINEAGE_DDL = "row_id bigint, source_id bigint"
_SCHEMAS = {
    STAGED_CHARGES: STAGED_SCHEMA,
    QUARANTINED_CHARGES: f"{_LINEAGE_DDL}, route string, charge struct<{to_ddl(CHARGE_FIELDS, FEED_PRECISION)}>",
    SKIPPED_ROWS: f"{_LINEAGE_DDL}, usage_date date, skipped_cost {COST_SUM_TYPE}",
}


class FeedValidator(FeedJob):
    """Routes each feed row: 'skipped' if out of range, 'over_limit', 'bad_tags', else 'staged'.

    The output folder can be opened as a ``Stage``. It retains every batch's version of a day, with
    the batch ID as each charge's ``source_id``.
    """

    def __init__(self, batches_df: DataFrame, folder: str) -> None:
        super().__init__(TableSet(batches_df.sparkSession, folder, _SCHEMAS))
        self._ranges = BatchRanges(batches_df)

    def apply(self, feed_df: DataFrame, notes: Notes) -> None:
        """Validate the rows in a single pass and append them to the three tables in one write."""
        routed_df = validate_charges(self._ranges.mark(feed_df)).selectExpr(
            "*",
            "batch_id AS source_id",
            "cost AS skipped_cost",
            f"struct({', '.join(CHARGE_COLUMNS)}) AS charge",
            "if(reason = 'limit', 'over_limit', 'bad_tags') AS route",
            f"CASE WHEN NOT in_range THEN '{SKIPPED_ROWS}' WHEN reason IS NULL THEN '{STAGED_CHARGES}'"
            f" ELSE '{QUARANTINED_CHARGES}' END AS {TABLE}",
        )
        self.tables.extend(self.tables.write_routed(with_record_ids(routed_df)), notes)
        compact_appended_folders(self.tables)

    def routes(self) -> DataFrame:
        """Return ``row_count`` and ``cost`` per batch and route, read from the output tables."""
        columns_by_table = {
            STAGED_CHARGES: ("'staged' AS route", "cost"),
            QUARANTINED_CHARGES: ("route", "charge.cost"),
            SKIPPED_ROWS: ("'skipped' AS route", "skipped_cost AS cost"),
        }
        return (
            union_all(
                self.tables.read(table).selectExpr("source_id AS batch_id", *columns)
                for table, columns in columns_by_table.items()
            )
            .groupBy("batch_id", "route")
            .agg(F.count("*").alias("row_count"), F.sum("cost").alias("cost"))
        )
