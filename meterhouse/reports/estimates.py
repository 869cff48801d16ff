"""Approximate dashboard aggregates. Unlike exact distinct counts, sketches can be merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dates import ALL_TIME, DateRange
from meterhouse.functions.calendar import month_of
from meterhouse.functions.text import fold, case_fold_columns
from meterhouse.warehouse.dated_tables import (
    DatePartitionedTables,
    repartition_by_month,
)

# 2 ** 14 HyperLogLog buckets: 0.8% standard error in at most 16 KB (much less for small sets).
SKETCH_BITS = 14
# Percentiles have a relative rank error of at most 1 / 2000.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = (50, 90, 99)

_SUMMARIES_TABLE = "daily_summaries"


def build_instance_cube(records: DataFrame) -> DataFrame:
    """Build a cube of record counts, cost and approximate distinct resource counts.

    The dimensions are department, month, meter category and location. ``total_mask`` has a bit set
    for each one that is rolled up. Records are pre-aggregated at the finest grain, so only those
    aggregates and their sketches are expanded into the 16 grouping sets.
    """
    preaggregated = records.groupBy(
        "department_id",
        month_of("usage_date").alias("usage_month"),
        *case_fold_columns("meter_category", "usage_location"),
    ).agg(
        F.count("*").alias("records"), F.sum("cost").alias("cost"), _instance_sketch()
    )
    attributes = preaggregated.columns[:4]
    return (
        preaggregated.cube(*attributes)
        .agg(
            F.grouping_id().cast("int").alias("total_mask"),
            F.sum("records").alias("records"),
            F.sum("cost").alias("cost"),
            _estimated_instances(),
        )
        .select("total_mask", *attributes, "records", "cost", "instances")
    )


def estimate_cost_percentiles(records: DataFrame) -> DataFrame:
    """Return exact min/max and approximate percentiles of cost per meter category and month."""
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = F.percentile_approx(
        F.col("cost").cast("double"), fractions, PERCENTILE_ACCURACY
    )
    return records.groupBy(
        *case_fold_columns("meter_category"),
        month_of("usage_date").alias("usage_month"),
    ).agg(
        F.count("*").alias("records"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        *(
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(PERCENTILES)
        ),
    )


class DailySummaries(DatePartitionedTables):
    """Persisted record counts and resource ID sketches per subscription and day.

    Counts for any period need only this table, and a restatement recomputes only the affected days.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            "subscription_guid string, usage_date date, records bigint, sketch binary"
        )
        super().__init__(spark, folder, {_SUMMARIES_TABLE: schema})

    def restate(self, charges: DataFrame, date_range: DateRange = ALL_TIME) -> None:
        """Overwrite the summaries in ``date_range`` with those computed from ``charges``."""
        summaries = charges.groupBy("subscription_guid", "usage_date").agg(
            F.count("*").alias("records"), _instance_sketch()
        )
        self.replace_days(
            [date_range], {_SUMMARIES_TABLE: repartition_by_month(summaries)}
        )

    def counts(self, *keys: Column | str) -> DataFrame:
        """Return exact ``records`` and approximate ``instances`` counts, grouped by ``keys``."""
        summaries = self.read(_SUMMARIES_TABLE)
        return summaries.groupBy(*keys).agg(
            F.sum("records").alias("records"), _estimated_instances()
        )


def _instance_sketch() -> Column:
    # Hash the ID first: the sketch skips empty strings, but '' is a valid resource ID.
    return F.hll_sketch_agg(F.xxhash64(fold("instance_id")), SKETCH_BITS).alias(
        "sketch"
    )


def _estimated_instances() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("instances")
