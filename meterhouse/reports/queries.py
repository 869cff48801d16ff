"""Standard report queries over a data directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dates import DateRange
from meterhouse.functions.calendar import year_quarter
from meterhouse.operators.frames import union_all
from meterhouse.operators.tagging import Tag
from meterhouse.reports import (
    chargeback,
    estimates,
    pricing,
    resources,
    statements,
    trends,
)
from meterhouse.reports.access import SubscriptionAccess
from meterhouse.reports.attributes import HIERARCHIES
from meterhouse.reports.extract import write_extract
from meterhouse.reports.model import UsageModel
from meterhouse.reports.star_reports import Selection, export_drill_through, report
from meterhouse.runtime.scratch import checkpoint, new_folder
from meterhouse.runtime.session import run_concurrently
from meterhouse.sources.tables import BillingTables
from meterhouse.star.refresh import Star
from meterhouse.warehouse.queries import COMMITTED_DAYS

logger = logging.getLogger(__name__)

REQUIRED_TAGS = ("env", "team", "owner", "costcenter")
METER_REPORTS = {
    "places": Selection(
        DateRange.parse("2023-10-01..2023-12-31"),
        {"location_folded": ["northvale", "eastmarsh"]},
    ),
    "week": Selection(
        DateRange.parse("2024-01-07..2024-01-13"),
        tags=[Tag("env", "prod"), Tag("team", "heron")],
    ),
    "department": Selection(keep={"department_name": ["logistics"]}),
}
DRILLTHROUGH_SELECTION = Selection(
    DateRange.parse("2023-01-01..2023-12-31"),
    {"meter_subcategory": ["bus:plus", "hot objects", "general line, licensed"]},
)


def load_usage_model(spark: SparkSession, data_dir: str) -> UsageModel:
    """Build the reporting model from the records and tags in a data directory."""
    tables = BillingTables(spark, data_dir)
    return UsageModel.of_store(tables.records, tables.tags)


def rollup_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the measures by meter category, subcategory and meter."""
    return load_usage_model(spark, data_dir).rollup(depth=HIERARCHIES["meter"])


def rollup_year_month_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the measures by year, month and date."""
    return load_usage_model(spark, data_dir).rollup(
        depth=HIERARCHIES["year_month_date"]
    )


def rollup_year_quarter_month_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the measures by year, quarter, month and date."""
    return load_usage_model(spark, data_dir).rollup(
        depth=HIERARCHIES["year_quarter_month_date"]
    )


def rollup_year_week_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the measures by year, week and date."""
    return load_usage_model(spark, data_dir).rollup(depth=HIERARCHIES["year_week_date"])


def rollup_org_resource_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the measures from resource group to department, using current names."""
    return load_usage_model(spark, data_dir).rollup(
        depth=HIERARCHIES["org_resource_group"]
    )


def rollup_org_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the measures by department, account and subscription, using current names."""
    return load_usage_model(spark, data_dir).rollup(
        depth=HIERARCHIES["org_subscription"]
    )


def rollup_subscription_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up by subscription and resource group, without merging those that share a name."""
    return load_usage_model(spark, data_dir).rollup(
        depth=HIERARCHIES["subscription_group"]
    )


def rollup_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the measures by tag name and value. The grand total counts each record once."""
    return load_usage_model(spark, data_dir).rollup(depth=HIERARCHIES["tag"])


def org_by_calendar_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by department and account against year, quarter and month, with all subtotals."""
    return load_usage_model(spark, data_dir).rollup(
        org_depth=("department_name", "account_name"),
        date_depth=("usage_year", "quarter_name", "month_name"),
    )


def department_month_tagged_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly department spend tagged env=prod or team=heron, counting each charge once."""
    model = load_usage_model(spark, data_dir).tagged(
        Tag("env", "prod"), Tag("team", "heron")
    )
    return model.summarize("department_name", "year_month")


def slice_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekday infrastructure spend for assigned departments by quarter and location."""
    return (
        load_usage_model(spark, data_dir)
        .keep(
            meter_category=["compute", "storage", "network"],
            location_folded=["northvale", "eastmarsh", "îlebrume"],
            weekday_no=range(1, 6),
        )
        .drop(department_name=["unassigned"])
        .summarize("year_quarter", "meter_category", "usage_location")
    )


def measures_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly measures by env, team and app tag. A record counts under each of its tags."""
    model = load_usage_model(spark, data_dir).tagged(
        Tag("env"), Tag("team"), Tag("app")
    )
    return model.summarize("year_month", "tag_name", "tag_value")


def filter_records_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with any of the selected tags. Hidden tags never match."""
    model = load_usage_model(spark, data_dir).tagged(
        Tag("env", "dev"),
        Tag("team", "otter"),
        Tag("région", "île brume"),
        Tag("owner"),
        Tag("hidden-title"),
    )
    return model.details(
        "record_id",
        "usage_date",
        "subscription_guid",
        "instance_id",
        "cost",
        "consumed_quantity",
    )


def tags_of_selected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every visible tag with its compute and storage charge count and cost since 2024."""
    model = load_usage_model(spark, data_dir).during(
        DateRange(date(2024, 1, 1), date.max)
    )
    return model.keep(meter_category=["compute", "storage"]).tag_slicer()


def drillthrough_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charges behind one cell: production spend of Core Platform in 2023."""
    model = (
        load_usage_model(spark, data_dir)
        .during(DateRange.parse("2023-01-01..2023-12-31"))
        .keep(department_name=["core platform"])
        .tagged(Tag("env", "prod"))
    )
    return model.drill_through("cost")


def drillthrough_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill through to the resource IDs billed in Northvale in Q4 2023."""
    model = load_usage_model(spark, data_dir).during(
        DateRange.parse("2023-10-01..2023-12-31")
    )
    return model.keep(location_folded=["northvale"]).drill_through("instances")


def flat_usage_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all records and their attributes as a denormalised table partitioned by month."""
    return write_extract(
        load_usage_model(spark, data_dir),
        _resolve_output_folder(spark, output, "extract"),
    )


def category_quarter_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost by subscription and meter category, pivoted by quarter."""
    return statements.build_quarterly_crosstab(BillingTables(spark, data_dir).records)


def formatted_product_statement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the monthly statement per subscription and product as CSV, and return it."""
    statement = checkpoint(
        statements.build_product_statement(load_usage_model(spark, data_dir))
    )
    statements.write_statement(
        statement, _resolve_output_folder(spark, output, "statement")
    )
    return statement


def effective_rate_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective unit price per meter and month alongside the list rates."""
    return statements.compute_effective_rates(BillingTables(spark, data_dir).records)


def tag_coverage(
    spark: SparkSession, data_dir: str, required_tags: Sequence[str] = REQUIRED_TAGS
) -> DataFrame:
    """Return the monthly spend per subscription that is missing each required tag."""
    tables = BillingTables(spark, data_dir)
    return chargeback.compute_required_tag_coverage(
        tables.records, tables.tags, required_tags
    )


def chargeback_by_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cost per department and cost centre, with the chargeback basis."""
    tables = BillingTables(spark, data_dir)
    return chargeback.compute_chargeback(tables.records, tables.tags)


def allocate_untagged_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's direct cost and share of untagged cost per subscription and month."""
    tables = BillingTables(spark, data_dir)
    return chargeback.allocate_shared_cost(tables.records, tables.tags)


def month_over_month_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month cost change per subscription and meter category."""
    return trends.compute_month_over_month(BillingTables(spark, data_dir).records)


def running_subscription_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend per subscription with month-to-date, year-to-date and 7-day totals."""
    return trends.compute_running_costs(BillingTables(spark, data_dir).records)


def daily_cost_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a subscription's cost exceeded three times its recent baseline."""
    return trends.detect_cost_spikes(BillingTables(spark, data_dir).records)


def resource_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per resource with its name, provider, lifetime and cost."""
    return resources.build_inventory(BillingTables(spark, data_dir).records)


def top_resources_per_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five resources by cost per subscription and month."""
    return resources.get_top_resources(BillingTables(spark, data_dir).records)


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all resources by cost, with their cumulative share of total cost."""
    return resources.compute_cost_concentration(BillingTables(spark, data_dir).records)


def rolling_active_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling 30-day and newly billed distinct resources per department."""
    return resources.count_active_resources(BillingTables(spark, data_dir).records)


def resource_activity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's spans of consecutive billed days."""
    return resources.find_activity_spans(BillingTables(spark, data_dir).records)


def tag_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each resource's tags."""
    tables = BillingTables(spark, data_dir)
    return resources.build_tag_validity_periods(tables.records, tables.tags)


def approx_instance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct resources over a cube of department, month, category and location."""
    return estimates.build_instance_cube(BillingTables(spark, data_dir).records)


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate charge cost percentiles per meter category and month."""
    return estimates.estimate_cost_percentiles(BillingTables(spark, data_dir).records)


def mergeable_instance_counts(
    spark: SparkSession, data_dir: str, days: DateRange = COMMITTED_DAYS
) -> DataFrame:
    """Count resources per quarter from daily summaries, with ``days`` restated from staging."""
    tables = BillingTables(spark, data_dir)
    summaries = estimates.DailySummaries(spark, new_folder(spark, "summaries"))
    summaries.restate(tables.records)
    summaries.restate(tables.stage, days)
    return summaries.counts(
        "subscription_guid", year_quarter("usage_date").alias("year_quarter")
    )


def report_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and query it for a meter rollup of each ``METER_REPORTS`` selection."""
    folder = _write_star(spark, data_dir)

    def build_meter_report(name: str) -> DataFrame:
        report_df = report(spark, folder, METER_REPORTS[name], hierarchy="meter")
        return report_df.select(F.lit(name).alias("report"), "*")

    return union_all(run_concurrently(spark, build_meter_report, METER_REPORTS))


def export_star_drillthrough(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the star schema and export the 2023 charges for three meter subcategories as CSV."""
    folder = _write_star(spark, data_dir)
    output = _resolve_output_folder(spark, output, "drill-through")
    return export_drill_through(spark, folder, DRILLTHROUGH_SELECTION, "cost", output)


def subscription_scoped_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly report for each owner and administrator, scoped to their subscriptions."""
    access = SubscriptionAccess(spark, new_folder(spark, "access"))
    access.grant_from(BillingTables(spark, data_dir).records)
    return access.monthly_reports(load_usage_model(spark, data_dir))


def price_volume_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly subscription cost changes to price, volume and new or stopped meters."""
    return pricing.compute_price_volume_effects(BillingTables(spark, data_dir).records)


def size_usage_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal daily reserved hours and savings per hourly meter and location."""
    return pricing.find_optimal_commitments(BillingTables(spark, data_dir).records)


def _write_star(spark: SparkSession, data_dir: str) -> str:
    tables = BillingTables(spark, data_dir)
    star = Star(spark, new_folder(spark, "star"))
    star.refresh(tables.records, tables.tags)
    return star.folder


def _resolve_output_folder(
    spark: SparkSession, output: str | None, purpose: str
) -> str:
    """Return ``output`` if given, otherwise a new folder in the shared scratch space."""
    folder = output or new_folder(spark, purpose)
    logger.info("writing the %s to %s", purpose, folder)
    return folder
