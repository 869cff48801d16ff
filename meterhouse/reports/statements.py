"""Human-readable reports: a quarterly crosstab, a formatted statement and effective rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.functions.calendar import month_of
from meterhouse.functions.money import format_amount, safe_divide
from meterhouse.functions.text import fold, case_fold_columns
from meterhouse.reports.model import UsageModel
from meterhouse.star.tables import METER_NAMES

# Number of decimal places displayed for each measure.
DISPLAY_PLACES = {"cost": 2, "quantity": 2, "records": 0, "instances": 0}

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_quarterly_crosstab(records: DataFrame) -> DataFrame:
    """Return cost per subscription, meter category and year, pivoted by quarter.

    A quarter with no records is null, to distinguish it from one whose costs sum to zero.
    """
    quarter = F.quarter("usage_date")
    return records.groupBy(
        "subscription_guid",
        *case_fold_columns("meter_category"),
        F.year("usage_date").alias("usage_year"),
    ).agg(
        *(
            F.sum(F.when(quarter == n, F.col("cost"))).alias(f"cost_q{n}")
            for n in (1, 2, 3, 4)
        ),
        F.sum("cost").alias("cost_total"),
        F.count_distinct(fold("instance_id")).alias("instances"),
    )


def build_product_statement(model: UsageModel) -> DataFrame:
    """Return the measures per subscription, month and product, formatted as display strings."""
    return model.summarize("subscription_guid", "year_month", "product_folded").select(
        "subscription_guid",
        "year_month",
        F.col("product_folded").alias("product"),
        *(
            format_amount(name, decimals).alias(f"{name}_text")
            for name, decimals in DISPLAY_PLACES.items()
        ),
    )


def write_statement(statement: DataFrame, folder: str) -> None:
    """Write a statement to a new folder as CSV files with a header."""
    statement.write.options(**_CSV_OPTIONS).csv(folder)


def read_statement(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the CSV output of ``write_statement``, preserving empty strings."""
    return (
        spark.read.options(**_CSV_OPTIONS)
        .csv(folder, schema, multiLine=True)
        .fillna("")
    )


def compute_effective_rates(records: DataFrame) -> DataFrame:
    """Compute the effective unit price and the range of list rates per meter and month."""
    month = month_of("usage_date").alias("usage_month")
    return records.groupBy(
        *case_fold_columns(*METER_NAMES, "unit_of_measure"), month
    ).agg(
        F.sum("cost").alias("cost"),
        F.sum("consumed_quantity").alias("quantity"),
        safe_divide(F.sum("cost"), F.sum("consumed_quantity")).alias("effective_rate"),
        F.min("resource_rate").alias("min_rate"),
        F.max("resource_rate").alias("max_rate"),
        F.count_distinct("resource_rate").alias("rate_count"),
    )
