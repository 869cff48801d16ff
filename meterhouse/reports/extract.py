"""Denormalize the star schema into one wide table for tools that do not support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.reports.model import UsageModel

EXTRACT_COLUMNS = (
    "record_id",
    "usage_date",
    "year_month",
    "department_name",
    "account_name",
    "subscription_name",
    "subscription_guid",
    "resource_group",
    "meter_category",
    "meter_subcategory",
    "meter_name",
    "usage_location",
    "instance_id",
    "cost",
    "consumed_quantity",
)


def write_extract(model: UsageModel, folder: str) -> DataFrame:
    """Write one row per record to a new Parquet folder, partitioned by month, and read it back."""
    df = model.details(*EXTRACT_COLUMNS)
    df.hint("rebalance", "year_month").write.partitionBy("year_month").parquet(folder)
    return (
        df.sparkSession.read.schema(df.schema).parquet(folder).select(*EXTRACT_COLUMNS)
    )
