"""Historical store of usage records and their tags, always updated in the same transaction."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dates import ALL_TIME, DateRange
from meterhouse.functions.calendar import month_of
from meterhouse.operators.frames import (
    join_on_record_id,
    repartition_by_record_id,
    union_all,
)
from meterhouse.schema import RECORD_FIELDS, to_ddl
from meterhouse.warehouse.dated_tables import (
    DatePartitionedTables,
    repartition_by_month,
    days_in,
)
from meterhouse.warehouse.stage import Stage
from meterhouse.warehouse.table_set import Notes

logger = logging.getLogger(__name__)

RECORDS = "usage_records"
TAGS = "usage_tags"

# ``load_name`` identifies the run that wrote a record and ``source_id`` its source export, file or
# batch; both are null for imported history. The record's date is denormalized onto its tags, so
# date range overwrites can replace the tags without a join.
STORE_SCHEMAS = {
    RECORDS: f"record_id string, {to_ddl(RECORD_FIELDS)}, load_name string, source_id bigint",
    TAGS: "record_id string, tag_name string, tag_value string, usage_date date",
}


class UsageStore(DatePartitionedTables):
    """The record and tag tables in a folder, along with their staging area."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, STORE_SCHEMAS)
        self.stage = Stage(spark, f"{self.folder}/stage")

    def reload(self) -> None:
        """Load the latest versions of the store and its staging area."""
        super().reload()
        self.stage.reload()

    def records(self, date_range: DateRange | None = None) -> DataFrame:
        """Return the records, optionally filtered to a date range."""
        return (
            self.read(RECORDS)
            if date_range is None
            else self.read_days(RECORDS, date_range)
        )

    def tags(self, date_range: DateRange | None = None) -> DataFrame:
        """Return the tags, optionally filtered to records in a date range."""
        return (
            self.read(TAGS) if date_range is None else self.read_days(TAGS, date_range)
        )

    def latest_date(self) -> date | None:
        """Return the latest record date, or None if empty. Scans only the last partition."""
        last_folder = sorted(self.folders(RECORDS), key=days_in)[-1:]
        return self.read(RECORDS, last_folder).agg(F.max("usage_date")).first()[0]

    def import_history(self, records_df: DataFrame, tags_df: DataFrame) -> None:
        """Backfill an empty store with records that already have IDs, along with their tags.

        Records are wide, so they are written to their monthly partitions without a shuffle. Tags
        are shuffled by the join that adds their dates, so they are repartitioned by month.
        """
        if self.folders(RECORDS):
            raise ValueError(f"the store in {self.folder} holds records already")
        history_dfs = to_store_tables(records_df, tags_df)
        history_dfs[TAGS] = repartition_by_month(
            history_dfs[TAGS]
        ).sortWithinPartitions("usage_date")
        self.replace_days([ALL_TIME], history_dfs)

    def commit(
        self,
        ranges: Sequence[DateRange],
        load_name: str,
        *,
        expected: int | None = None,
        notes: Notes | None = None,
    ) -> int:
        """Overwrite the records and tags in the date ranges with the in-range staged charges.

        Days with no staged data end up empty, duplicate charges are preserved, and the operation is
        idempotent. Returns the record count read back after the write, and logs a warning if
        ``expected`` is given and does not match.
        """
        charges_df = self.stage.charges()
        tags_df = charges_df.selectExpr(
            "record_id", "usage_date", "inline(tag_entries) AS (tag_name, tag_value)"
        )
        records_df = charges_df.withColumn("load_name", F.lit(load_name))
        self.replace_days(ranges, {RECORDS: records_df, TAGS: tags_df}, notes)

        committed_count = self.read_days(RECORDS, *ranges).count()
        formatted_ranges = ", ".join(map(str, ranges))
        logger.info("committed %d records for %s", committed_count, formatted_ranges)
        if expected not in (None, committed_count):
            logger.warning(
                "read %d charges but committed %d for %s",
                expected,
                committed_count,
                formatted_ranges,
            )
        return committed_count

    def purge(self, date_range: DateRange) -> None:
        """Delete the records and tags in a date range, dropping any month left empty."""
        self.replace_days([date_range], {RECORDS: None, TAGS: None})

    def records_with_tag_rows(self) -> DataFrame:
        """Return the records with their tag count in ``tag_rows``, including hidden tags."""
        return join_on_record_id(self.records(), self._tag_counts(), "left").fillna(
            {"tag_rows": 0}
        )

    def totals(self, *group_cols: Column | str) -> DataFrame:
        """Return control totals per group: ``records``, ``cost``, ``quantity`` and ``tag_rows``.

        Measures are aggregated map-side. Only record IDs and grouping keys enter the tag join.
        """
        records_df = self.records()
        measure_exprs = map(
            F.expr, ("1 AS _record", "cost AS _cost", "consumed_quantity AS _quantity")
        )
        measures_df = records_df.select(*group_cols, *measure_exprs)
        group_col_names = records_df.select(*group_cols).columns
        keys_df = records_df.select("record_id", F.struct(*group_cols).alias("_group"))
        tag_counts_df = join_on_record_id(keys_df, self._tag_counts()).select(
            "_group.*", "tag_rows"
        )
        return (
            union_all([measures_df, tag_counts_df.toDF(*group_col_names, "tag_rows")])
            .groupBy(*(f"`{name}`" for name in group_col_names))
            .agg(
                F.count("_record").alias("records"),
                F.sum("_cost").alias("cost"),
                F.sum("_quantity").alias("quantity"),
                F.coalesce(F.sum("tag_rows"), F.lit(0)).alias("tag_rows"),
            )
        )

    def monthly_totals(self, date_range: DateRange | None = None) -> DataFrame:
        """Return ``records``, ``cost`` and ``tag_rows`` per ``usage_month``.

        Each table is aggregated independently.
        """
        month_col = month_of("usage_date").alias("usage_month")
        record_totals_df = (
            self.records(date_range)
            .groupBy(month_col)
            .agg(F.count("*").alias("records"), F.sum("cost").alias("cost"))
        )
        tag_counts_df = (
            self.tags(date_range).groupBy(month_col).agg(F.count("*").alias("tag_rows"))
        )
        return record_totals_df.join(tag_counts_df, "usage_month", "full").fillna(
            {"records": 0, "tag_rows": 0}
        )

    def _tag_counts(self) -> DataFrame:
        record_ids_df = self.tags().select("record_id")
        grouped_by_record = repartition_by_record_id(
            record_ids_df, record_ids_df.count()
        ).groupBy("record_id")
        return grouped_by_record.agg(F.count("*").alias("tag_rows"))


def to_store_tables(records_df: DataFrame, tags_df: DataFrame) -> dict[str, DataFrame]:
    """Conform external records and tags to the schemas of the store's two tables."""
    return {
        RECORDS: records_df.withColumns(
            {"load_name": F.lit(None), "source_id": F.lit(None)}
        ),
        TAGS: join_on_record_id(tags_df, records_df.select("record_id", "usage_date")),
    }
