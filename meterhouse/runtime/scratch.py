"""Materialize intermediate results so that they survive executor loss.

All data is written to the shared folder configured in ``spark.checkpoint.dir``. Only a local
session may leave it unset, falling back to a temporary folder that is deleted on process exit.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_MAX_PLAN_SIZE_ESTIMATE = 10**300


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder().name


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and truncate its lineage.

    A checkpoint inherits the planner's size estimate, which every join multiplies. In iterative
    jobs its digit count grows exponentially, until computing it takes longer than the job itself.
    If the estimate exceeds ``_MAX_PLAN_SIZE_ESTIMATE``, the DataFrame is written to a scratch
    table instead, which resets the estimate to the actual size.
    """
    if _estimate_plan_bytes(frame) > _MAX_PLAN_SIZE_ESTIMATE:
        return scratch_table(frame)
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


def scratch_table(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, enabling column pruning and predicate pushdown."""
    spark = frame.sparkSession
    folder = new_folder(spark, "table")
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def _estimate_plan_bytes(frame: DataFrame) -> int:
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="meterhouse-", ignore_cleanup_errors=True)
