"""Replay recorded data through a streaming job for backfills or testing.

The input is split into several deliveries. After each one, the job is recreated, resumes from its
checkpoint, processes all available files and stops, as it would in a scheduled run.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.runtime.files import HadoopFileSystem
from meterhouse.runtime.scratch import new_folder
from meterhouse.sources.export_files import write_export_files
from meterhouse.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)

DEFAULT_DELIVERY_COUNT = 3


def replay_feed(
    feed_df: DataFrame,
    job_factory: Callable[[], Job],
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> Job:
    """Replay the full feed, hash-partitioning each batch's rows across the deliveries."""
    folder = new_folder(feed_df.sparkSession, "replay")
    bucketed_df = feed_df.withColumn(
        "delivery", F.pmod(F.xxhash64("row_id"), F.lit(num_deliveries))
    )
    bucketed_df.write.partitionBy("delivery").parquet(f"{folder}/waiting")
    return _replay_deliveries(feed_df.sparkSession, folder, job_factory, num_deliveries)


def replay_exports(
    lines_df: DataFrame,
    job_factory: Callable[[], Job],
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> Job:
    """Replay all exports as gzipped CSV files, keeping each export's files in one delivery."""
    folder = new_folder(lines_df.sparkSession, "replay")
    write_export_files(lines_df, f"{folder}/waiting", compression="gzip")
    return _replay_deliveries(
        lines_df.sparkSession, folder, job_factory, num_deliveries
    )


def _replay_deliveries(
    spark: SparkSession,
    folder: str,
    job_factory: Callable[[], Job],
    num_deliveries: int,
) -> Job:
    fs = HadoopFileSystem(spark, folder)
    pending_names = fs.names(f"{folder}/waiting")
    for delivery in range(min(num_deliveries, len(pending_names))):
        for name in pending_names[delivery::num_deliveries]:
            fs.move(f"{folder}/waiting/{name}", f"{folder}/inbox/{name}")
        job_factory().start(f"{folder}/inbox").awaitTermination()
    return job_factory()
