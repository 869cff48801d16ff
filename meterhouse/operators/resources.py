"""Select and aggregate records by billed resource, keyed by case-folded ``instance_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.text import case_fold_columns


def select_resource_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the case-folded ``instance_id`` and ``columns`` from records with a resource ID."""
    return records.select(*case_fold_columns("instance_id"), *columns).where(
        "instance_id != ''"
    )


def aggregate_resource_costs(records: DataFrame) -> DataFrame:
    """Return the total ``cost`` per resource."""
    return (
        select_resource_records(records, "cost")
        .groupBy("instance_id")
        .agg(F.sum("cost").alias("cost"))
    )


def aggregate_daily_resource_costs(records: DataFrame) -> DataFrame:
    """Return the number of ``records`` and total ``cost`` per resource and usage date."""
    return (
        select_resource_records(records, "usage_date", "cost")
        .groupBy("instance_id", "usage_date")
        .agg(F.count("*").alias("records"), F.sum("cost").alias("cost"))
    )
