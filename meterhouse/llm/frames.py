"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.runtime.scratch import scratch_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss.

    Upstream shuffle files are not needed once the table is written. Cleaning them up immediately
    limits a job's peak disk usage to that of its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def aggregate_by_key(df: DataFrame, key: str, **aggregations: Column) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back onto skewed data.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Returning the key as an aggregate hides the existing partitioning and forces that shuffle.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    grouped = df.groupBy(F.col(key).alias("_group")).agg(
        F.first(key).alias(key), *agg_exprs
    )
    return grouped.drop("_group")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans into a sorted array per ``doc_id``."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("doc_id", "run")
        .agg(F.expr("struct(min(start) AS start, max(end) AS end) AS span"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def covered_length(spans_col: str) -> Column:
    """Return the total length of an array of spans."""
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )
