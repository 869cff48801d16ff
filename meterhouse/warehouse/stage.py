"""Staging area that stores cleansed charges and their record IDs until they are committed."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dates import DateRange
from meterhouse.functions.tags import array_entries
from meterhouse.operators.lookup import Lookup
from meterhouse.schema import RECORD_FIELDS, TAG_ENTRIES_TYPE, to_ddl
from meterhouse.sources.billing_service import ParseCounts, count_lines_by_source
from meterhouse.warehouse.table_set import PART, TABLE, Folders, TableSet, part_of

logger = logging.getLogger(__name__)

STAGED_CHARGES = "staged_charges"
STAGED_SCHEMA = f"record_id string, source_id bigint, {to_ddl(RECORD_FIELDS)}, tag_entries {TAG_ENTRIES_TYPE}"
BAD_LINES = "bad_lines"
_SCHEMAS = {
    STAGED_CHARGES: STAGED_SCHEMA,
    BAD_LINES: "source_id bigint, file_id bigint, line_no bigint, reason string, line_text string",
}


class Stage(TableSet):
    """Staged charges with their ``tag_entries`` and the ``source_id`` of their export, file or batch.

    Record IDs are generated when the stage is written. Downstream steps read the persisted IDs, so
    a record and its tags share the same ID even when tasks are retried.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, _SCHEMAS)

    def charges(self) -> DataFrame:
        """Return the staged charges."""
        return self.read(STAGED_CHARGES)

    def bad_lines(self) -> DataFrame:
        """Return the raw lines that caused sources to be rejected since the last reset."""
        return self.read(BAD_LINES)

    def reset(self) -> None:
        """Truncate the staging tables, discarding any data from earlier runs."""
        if any(self.version.folders.values()):
            self.publish({table: [] for table in self.schemas})

    def add(self, charges_df: DataFrame) -> None:
        """Append charges that are known to be valid."""
        self.append({STAGED_CHARGES: with_record_ids(charges_df)})

    def add_sound(self, parsed_df: DataFrame) -> None:
        """Append the charges of every ``source_id`` with no bad lines, and quarantine the bad lines.

        Supports any number of sources. If all are valid, the charges are written only once.
        """
        folders = dict(self.write_routed(_route_parsed_rows(parsed_df)))
        if folders[BAD_LINES]:
            rejected_sources_df = (
                self.read(BAD_LINES, folders[BAD_LINES]).select("source_id").distinct()
            )
            charges_df = self.read(STAGED_CHARGES, folders[STAGED_CHARGES])
            valid_df = Lookup(rejected_sources_df, "source_id").join(
                charges_df, spread_by="record_id", how="left_anti"
            )
            folders[STAGED_CHARGES] = self.write(STAGED_CHARGES, valid_df)
        self.extend(folders)

    def resume_date(self, date_range: DateRange) -> date:
        """Return the latest staged date in an interrupted load's range, or its start if none.

        Downloads arrive in date order, so only the last staged day can be incomplete.
        """
        return (
            self.charges().where(date_range.holds()).agg(F.max("usage_date")).first()[0]
            or date_range.first
        )

    def rewind(
        self, date_range: DateRange, refetched_folders: Folders | None = None
    ) -> date:
        """Atomically replace the charges from ``resume_date`` onward with the refetched charges.

        Charges outside ``date_range`` are also dropped. Returns the resume date.
        """
        resume_date = self.resume_date(date_range)
        retained_df = self.charges().where(
            date_range.holds() & (F.col("usage_date") < resume_date)
        )
        written_folders = self.write(STAGED_CHARGES, retained_df)
        retained_folders = {
            STAGED_CHARGES: written_folders,
            BAD_LINES: self.folders(BAD_LINES),
        }
        self.publish(
            {
                table: retained_folders[table]
                + (refetched_folders or {}).get(table, [])
                for table in retained_folders
            }
        )
        logger.info("rewound the stage of %s: resumed from %s", date_range, resume_date)
        return resume_date


class LandingZone:
    """Parsed exports written under a stage's folder, one partition each, but not yet published."""

    def __init__(self, stage: Stage) -> None:
        self._stage = stage
        self._folders: dict[str, list[str]] = {STAGED_CHARGES: [], BAD_LINES: []}

    def add(self, parsed_df: DataFrame) -> dict[int, ParseCounts]:
        """Materialize a small batch of exports to avoid reparsing, and return their line counts."""
        folders = self._stage.write_routed(
            _route_parsed_rows(parsed_df).withColumn(PART, F.col("source_id"))
        )
        for table, written_folders in folders.items():
            self._folders[table] += written_folders
        valid_df = self._stage.read(STAGED_CHARGES, folders[STAGED_CHARGES]).select(
            "source_id"
        )
        invalid_df = self._stage.read(BAD_LINES, folders[BAD_LINES]).select(
            "source_id", "reason"
        )
        return count_lines_by_source(
            invalid_df.unionByName(valid_df, allowMissingColumns=True)
        )

    def accepting(self, export_ids: Iterable[int]) -> Folders:
        """Return the given exports' folders for zero-copy staging, plus all bad-line folders."""
        partition_values = set(map(str, export_ids))
        if invalid_exports := partition_values & set(
            map(part_of, self._folders[BAD_LINES])
        ):
            raise ValueError(
                f"exports with bad lines cannot be staged: {sorted(invalid_exports)}"
            )
        accepted_folders = [
            f for f in self._folders[STAGED_CHARGES] if part_of(f) in partition_values
        ]
        return {**self._folders, STAGED_CHARGES: accepted_folders}


def with_record_ids(charges_df: DataFrame) -> DataFrame:
    """Assign a unique ``record_id`` to every charge, including duplicates.

    The IDs are nondeterministic, so write the result immediately.
    """
    return charges_df.withColumn("record_id", F.expr("upper(uuid())"))


def from_tag_arrays(charges_df: DataFrame) -> DataFrame:
    """Prepare cleansed charges whose ``tags`` are a JSON array for ``Stage.add``.

    Malformed tags fail the job, because staging the charge without them would lose data.
    """
    tags_json = F.col("tags")
    parse_error = F.raise_error(
        F.concat(F.lit("staged tags are not a JSON array: "), tags_json)
    )
    return charges_df.withColumns(
        {
            "tag_entries": F.coalesce(array_entries(tags_json), parse_error),
            "source_id": F.lit(None),
        }
    )


def _route_parsed_rows(parsed_df: DataFrame) -> DataFrame:
    target_table = F.when(F.isnull("reason"), STAGED_CHARGES).otherwise(BAD_LINES)
    return with_record_ids(parsed_df).withColumn(TABLE, target_table)
