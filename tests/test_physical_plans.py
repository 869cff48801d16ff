"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

from meterhouse.dates import DateRange
from meterhouse.reports import queries as reports
from meterhouse.sources.export_lines import parse_lines
from meterhouse.star import queries as star
from meterhouse.warehouse.queries import create_store_with_history

JIT_METHOD_LIMIT = 8000


def get_physical_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_operators(df, operator_name):
    return len(
        re.findall(rf"^\(\d+\) {operator_name}\b", get_physical_plan(df), re.MULTILINE)
    )


def test_fact_and_bridge_need_no_shuffle(spark, sample):
    for query in (star.fact_usage, star.bridge_tag):
        assert count_operators(query(spark, sample("sf0.001").folder), "Exchange") == 0


def test_dimensions_hash_aggregate_records_before_sorting(spark, sample):
    for query in (
        star.dim_location,
        star.dim_meter,
        star.dim_tag,
        star.canonical_resource_groups,
    ):
        plan = get_physical_plan(query(spark, sample("sf0.001").folder))
        assert (
            re.search(r"^\(\d+\) (\w+Aggregate)", plan, re.MULTILINE)[1]
            == "HashAggregate"
        )


def test_report_prunes_unused_columns_and_joins(spark, sample):
    report = reports.rollup_year_month_date(spark, sample("sf0.001").folder)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(report))
    scanned_columns = set(re.findall(r"(\w+):", read_schema))
    assert scanned_columns == {"usage_date", "instance_id", "cost", "consumed_quantity"}
    assert "Join" not in get_physical_plan(report)


def test_date_filter_is_pushed_down_to_scan(spark, sample):
    plan = get_physical_plan(
        reports.drillthrough_instances(spark, sample("sf0.001").folder)
    )
    assert "GreaterThanOrEqual(usage_date,2023-10-01)" in plan


def test_top_resources_apply_window_group_limit_before_shuffle(spark, sample):
    report = reports.top_resources_per_subscription(spark, sample("sf0.001").folder)
    assert count_operators(report, "WindowGroupLimit") == 2


def test_global_ranking_avoids_single_partition_shuffle(spark, sample):
    report = reports.cost_concentration(spark, sample("sf0.001").folder)
    assert "SinglePartition" not in get_physical_plan(report)


def test_date_range_read_prunes_month_partitions(sample):
    store = create_store_with_history(sample("sf0.001"))
    date_range = DateRange(date(2023, 7, 3), date(2023, 7, 9))
    files = store.records(date_range).inputFiles() + store.tags(date_range).inputFiles()
    assert files and all("part=2023-07-01..2023-07-31" in path for path in files)


def test_lines_are_parsed_once_regardless_of_filters(spark, sample, setting):
    setting("spark.sql.debug.maxToStringFields", 1000)
    parsed_df = parse_lines(sample("sf0.001").read("export_lines"))
    filtered_df = parsed_df.where("reason IS NULL AND usage_date > '2024-01-01'")
    assert get_physical_plan(filtered_df).count("regexp_extract_all") == 1
    assert get_physical_plan(filtered_df).count("map_entries") == 1
    assert count_operators(filtered_df, "Exchange") == 0


def test_parser_codegen_stays_within_jit_method_limit(spark, sample, setting):
    setting("spark.sql.adaptive.enabled", "false")
    parsed_df = parse_lines(sample("sf0.001").read("export_lines"))
    codegen = spark._jvm.PythonSQLUtils.explainString(
        parsed_df._jdf.queryExecution(), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen)))
        <= JIT_METHOD_LIMIT
    )
