"""SparkSession setup and session-level helpers."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MAX_OPEN_FILES = 32

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Per session: the number of active unsorted writes and the original value of the setting.
_unsorted_writes: dict[SparkSession, tuple[int, str]] = {}
_unsorted_writes_lock = threading.Lock()

# These do not affect results and are never applied to a caller-provided session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("meterhouse")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes; negative means it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that partitioned writes skip the sort.

    A task that writes to more than ``MAX_OPEN_FILES`` partitions falls back to sorting its
    remaining rows. Writes may overlap; the last to finish restores the original setting.
    """
    with _unsorted_writes_lock:
        ref_count, original = _unsorted_writes.get(
            spark, (0, spark.conf.get(_OPEN_FILES_SETTING))
        )
        spark.conf.set(_OPEN_FILES_SETTING, max(int(original), MAX_OPEN_FILES))
        _unsorted_writes[spark] = ref_count + 1, original
    try:
        yield
    finally:
        with _unsorted_writes_lock:
            ref_count, original = _unsorted_writes.pop(spark)
            if ref_count > 1:
                _unsorted_writes[spark] = ref_count - 1, original
            else:
                spark.conf.set(_OPEN_FILES_SETTING, original)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of control data as a local relation, so its size is known."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently to improve cluster utilization.

    Jobs inherit the caller's job group. Results are returned in input order.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap the action per item: each thread needs its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
