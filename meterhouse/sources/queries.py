"""Predefined queries over the billing service responses recorded in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dates import DateRange, month_start
from meterhouse.functions.money import coalesce_zero
from meterhouse.runtime.session import create_local_dataframe
from meterhouse.sources.billing_service import BillingService
from meterhouse.sources.tables import BillingTables

FETCH_RANGE = DateRange.parse("2023-05-01..2024-05-31")


def fetch_monthly_exports(
    spark: SparkSession, data_dir: str, date_range: DateRange = FETCH_RANGE
) -> DataFrame:
    """Fetch each month in a range and report its outcome, attempts, record count and cost.

    The outcome distinguishes missing months from refused requests and exhausted retries.
    """
    tables = BillingTables(spark, data_dir)
    months, charges = BillingService(tables.exports, tables.export_lines).fetch(
        date_range
    )
    outcomes = create_local_dataframe(
        spark,
        (
            (
                month_start(m.days.first),
                m.outcome.value,
                m.attempts,
                m.export_id,
                m.charges,
            )
            for m in months
        ),
        "billing_month date, outcome string, attempts int, export_id bigint, records bigint",
    )
    costs = charges.groupBy(F.col("source_id").alias("export_id")).agg(
        F.sum("cost").alias("cost")
    )
    return outcomes.join(costs, "export_id", "left").select(
        *outcomes.columns, coalesce_zero("cost").alias("cost")
    )
