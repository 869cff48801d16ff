"""Base classes for streaming jobs that apply each micro-batch to their tables exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterhouse.sources.tables import TABLE_SCHEMAS
from meterhouse.warehouse.table_set import Notes, TableSet

_LAST_APPLIED_BATCH_KEY = "micro_batch"


class StreamJob(ABC):
    """Watches an input directory and keeps a set of tables up to date.

    The batch id is committed atomically with the batch's table changes, so the job can tell whether
    a micro-batch that Spark replays after a failure was already applied. The checkpoint is stored
    in the tables' folder so that the two always stay together.
    """

    def __init__(self, tables: TableSet) -> None:
        self.tables = tables

    @abstractmethod
    def watch(self, input_dir: str) -> DataFrame:
        """Return a streaming DataFrame over the input directory."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, metadata: Notes) -> None:
        """Apply one micro-batch to the tables in an atomic commit that includes ``metadata``."""

    def start(self, input_dir: str, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint.

        ``every`` is the trigger interval. If it is None, process all available input and stop.
        """
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            self.watch(input_dir)
            .writeStream.foreachBatch(self.apply_once)
            .option("checkpointLocation", self.tables.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, skipping it if it was already committed."""
        self.tables.reload()
        if batch_id > self.tables.version.notes.get(_LAST_APPLIED_BATCH_KEY, -1):
            self.apply(batch_df, {_LAST_APPLIED_BATCH_KEY: batch_id})


class FeedJob(StreamJob):
    """Base class for jobs that consume the typed usage feed from Parquet files."""

    def watch(self, input_dir: str) -> DataFrame:
        """Stream feed rows from the input directory and its subdirectories."""
        reader = self.tables.spark.readStream.schema(TABLE_SCHEMAS["usage_feed"])
        return reader.parquet(input_dir, recursiveFileLookup=True)
