"""Restate the usage store as monthly CSV exports arrive in an input directory."""

from __future__ import annotations

import logging
from collections.abc import Callable
from http import HTTPStatus

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterhouse.dates import DateRange
from meterhouse.runtime.session import create_local_dataframe
from meterhouse.sources.billing_service import ParseCounts, parse_exports
from meterhouse.sources.export_files import id_in_path, read_export_files
from meterhouse.streaming.job import StreamJob
from meterhouse.warehouse.stage import LandingZone
from meterhouse.warehouse.store import UsageStore
from meterhouse.warehouse.table_set import Notes, TableSet

logger = logging.getLogger(__name__)

_EXPORT_ATTEMPTS_TABLE = "export_attempts"
_UNLISTED = "unlisted_exports"
_UNLISTED_SCHEMA = "export_id bigint, folder string"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class ExportWatcher(StreamJob):
    """Overwrites each month in the store with the charges from its highest-attempt valid export.

    An export arrives as a complete ``export_id=N`` folder, moved atomically into the input
    directory. It is valid if it is listed with status 200, has no malformed lines and has a charge
    in its month. The stream only detects arrivals; each export is then read and validated in full.

    ``read_listing`` is called for every micro-batch. Exports that arrive before they are listed
    stay in a pending table, which survives restarts, until they appear in the listing.
    """

    tables: UsageStore

    def __init__(
        self,
        spark: SparkSession,
        read_listing: Callable[[], DataFrame],
        store_folder: str,
    ) -> None:
        super().__init__(UsageStore(spark, store_folder))
        self._read_listing = read_listing
        self._waiting = TableSet(
            spark, self.tables.path("waiting"), {_UNLISTED: _UNLISTED_SCHEMA}
        )

    def watch(self, input_dir: str) -> DataFrame:
        """Stream the ``path`` of each new file without reading its content.

        Every trigger also emits a null path, since the listing may change when no file arrives.
        """
        spark = self.tables.spark
        reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        heartbeat_df = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        paths_df = reader.load(input_dir, recursiveFileLookup=True).select("path")
        return paths_df.union(heartbeat_df.selectExpr("string(NULL)"))

    def apply(self, batch_df: DataFrame, metadata: Notes) -> None:
        """Process the received exports that are listed, and keep unlisted ones pending."""
        self._waiting.reload()
        exports = self._landed_exports(batch_df)
        unlisted = [export for export in exports if export.attempt is None]
        # Add pending exports before the commit and remove resolved ones after it, so that a crash
        # cannot lose an export.
        pending = [
            export for export in exports if export.was_waiting or export.attempt is None
        ]
        if not all(export.was_waiting for export in unlisted):
            self._keep_waiting(pending)
        self._restate(
            [export for export in exports if export.http_status == HTTPStatus.OK],
            metadata,
        )
        if pending != unlisted:
            self._keep_waiting(unlisted)

    def _landed_exports(self, files_df: DataFrame) -> list[Row]:
        """Collect one row per new or pending export, left-joined to the listing."""
        incoming_df = files_df.select(
            id_in_path(F.col("path"), "export_id").alias("export_id"),
            F.regexp_extract("path", "^(.*/export_id=[^/]+)/", 1).alias("folder"),
            F.lit(False).alias("was_waiting"),
        )
        return (
            incoming_df.union(
                self._waiting.read(_UNLISTED).withColumn("was_waiting", F.lit(True))
            )
            .where("export_id IS NOT NULL")
            .groupBy("export_id", "folder")
            .agg(F.bool_or("was_waiting").alias("was_waiting"))
            .join(self._read_listing(), "export_id", "left")
            .collect()
        )

    def _keep_waiting(self, exports: list[Row]) -> None:
        rows = [(export.export_id, export.folder) for export in exports]
        self._waiting.overwrite(
            {
                _UNLISTED: create_local_dataframe(
                    self.tables.spark, rows, _UNLISTED_SCHEMA
                )
            }
        )

    def _restate(self, exports: list[Row], metadata: Notes) -> None:
        stored_attempts = self.tables.version.notes.get(_EXPORT_ATTEMPTS_TABLE, {})
        candidates = [
            e
            for e in exports
            if e.attempt > stored_attempts.get(str(e.billing_month), 0)
        ]
        staged_exports = self._stage_best(candidates) if candidates else []
        if staged_exports:
            new_attempts = {
                str(export.billing_month): export.attempt for export in staged_exports
            }
            self.tables.commit(
                [DateRange.month_of(export.billing_month) for export in staged_exports],
                "export watcher",
                notes={
                    **metadata,
                    _EXPORT_ATTEMPTS_TABLE: {**stored_attempts, **new_attempts},
                },
            )

    def _stage_best(self, candidates: list[Row]) -> list[Row]:
        stage = self.tables.stage
        stage.reset()
        body, headers = read_export_files(
            stage.spark, *(export.folder for export in candidates)
        )
        month_by_export = {
            e.export_id: DateRange.month_of(e.billing_month) for e in candidates
        }
        landing_zone = LandingZone(stage)
        counts_by_export = landing_zone.add(
            parse_exports(month_by_export, body, headers)
        )

        latest_by_month = {}
        for export in sorted(candidates, key=lambda export: export.attempt):
            counts = counts_by_export.get(export.export_id, ParseCounts())
            if counts.bad_lines:
                logger.warning(
                    "refused %s for %d bad lines", export.folder, counts.bad_lines
                )
            elif counts.charges:
                latest_by_month[export.billing_month] = export
        stage.extend(
            landing_zone.accepting(
                export.export_id for export in latest_by_month.values()
            )
        )
        return list(latest_by_month.values())
