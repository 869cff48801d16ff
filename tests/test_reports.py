"""Tests for the reporting model and approximate reports."""

import bisect
import csv
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterhouse.dates import DateRange
from meterhouse.operators.tagging import Tag
from meterhouse.reports import estimates, queries, statements
from meterhouse.reports.access import NO_VIEWER_SUBSCRIPTIONS_TABLE, SubscriptionAccess
from meterhouse.reports.attributes import HIERARCHIES
from meterhouse.reports.model import UsageModel
from meterhouse.reports.star_reports import Selection, export_drill_through
from meterhouse.star.refresh import Star
from tests.builders import charge, guid, march, rows
from tests.comparison import connect_duckdb

NORMALIZED_ID_SQL = "lower(rtrim(instance_id, ' '))"


@pytest.fixture(scope="module")
def model(make):
    return UsageModel.of_store(
        *make.history(
            charge(
                cost=10,
                instance_id="A",
                tags={"env": "prod", "ENV": "Prod", "team": "a"},
            ),
            charge(cost=20, instance_id="a ", tags={"Env": "PROD", "env ": "dev"}),
            charge(cost=40, instance_id="b", tags={"team": "a", "hidden-env": "prod"}),
            charge(cost=80, department_name="Renamed", usage_date=march(2)),
        )
    )


@pytest.mark.parametrize(
    ("selection", "cost", "records", "instances"),
    [
        ([Tag("ENV ", "prod")], 30, 2, 1),
        ([Tag("env", "prod"), Tag("team", "a")], 70, 3, 2),
        ([Tag("team"), Tag("env", "a")], 50, 2, 2),
    ],
)
def test_record_matching_multiple_tags_is_counted_once(
    model, selection, cost, records, instances
):
    summary_df = model.tagged(*selection).summarize(
        measures=["cost", "records", "instances"]
    )
    assert rows(summary_df) == [(cost, records, instances)]


def test_hidden_tags_cannot_be_selected(model):
    assert model.tagged(Tag("hidden-env")).details("record_id").isEmpty()


def test_tag_subtotals_do_not_double_count_records(model):
    assert rows(
        model.rollup(depth=HIERARCHIES["tag"], measures=["cost", "instances"])
    ) == [
        (0, None, None, 150, 3),
        (1, "env", None, 30, 1),
        (1, "team", None, 50, 2),
        (2, "env", "dev", 20, 1),
        (2, "env", "prod", 30, 1),
        (2, "team", "a", 50, 2),
    ]


def test_rollup_combines_tag_and_org_hierarchies_with_tag_filter(model):
    rollup_df = model.tagged(Tag("team")).rollup(
        org=["department_name"], tag=["tag_name"], measures=["cost"]
    )
    assert rows(rollup_df) == [
        (0, 0, None, None, 50),
        (0, 1, None, "team", 50),
        (1, 0, "renamed", None, 50),
        (1, 1, "renamed", "team", 50),
    ]


def test_hierarchy_rolls_up_within_grouping_attributes(model):
    assert rows(model.rollup("usage_date", depth=["tag_name"], measures=["cost"])) == [
        (0, march(1), None, 70),
        (0, march(2), None, 80),
        (1, march(1), "env", 30),
        (1, march(1), "team", 50),
    ]
    with pytest.raises(ValueError, match="of their own"):
        model.rollup(depth=["usage_date", "tag_name"])


def test_filters_use_current_name_and_apply_to_drill_through(model):
    filtered = model.during(DateRange(march(1), march(1))).keep(
        department_name="RENAMED"
    )
    assert rows(filtered.drill_through("records"), "extended_cost") == [
        (10,),
        (20,),
        (40,),
    ]
    assert rows(filtered.drill_through("instances")) == [("A",), ("a ",), ("b",)]
    assert model.drop(department_name=["renamed"]).details("record_id").isEmpty()


def test_unknown_attributes_and_measures_are_rejected(model):
    with pytest.raises(ValueError, match="colour"):
        model.summarize("colour")
    with pytest.raises(ValueError, match="profit"):
        model.summarize("usage_year", measures=["profit"])


def test_star_schema_reports_match_store_reports(spark, awkward, folder):
    records = awkward.records
    star = Star(spark, folder)
    star.refresh(records, awkward.tags)
    store_model, star_model = (
        model.keep(usage_location=["northvale", ""]).drop(account_id=[2])
        for model in (
            UsageModel.of_store(records, awkward.tags),
            UsageModel.of_star(star),
        )
    )
    for name in (
        "meter",
        "org_resource_group",
        "subscription_group",
        "year_week_date",
        "tag",
    ):
        levels = HIERARCHIES[name]
        assert rows(star_model.rollup(depth=levels)) == rows(
            store_model.rollup(depth=levels)
        ), name


def test_meter_key_collisions_do_not_misattribute_records(spark, sample, folder):
    tables = sample("sf0.01")
    star = Star(spark, folder)
    star.refresh(tables.records, tables.tags)
    meters = star.read("dim_meter")
    assert meters.select("meter_key").distinct().count() < meters.count()
    star_model = UsageModel.of_star(star)
    store_model = UsageModel.of_store(tables.records, tables.tags)
    levels = HIERARCHIES["meter"]
    assert rows(star_model.rollup(depth=levels)) == rows(
        store_model.rollup(depth=levels)
    )

    week = star_model.tagged(Tag("env", "prod")).during(
        DateRange.parse("2024-01-07..2024-01-13")
    )
    scanned = {
        tuple(path.split("/")[-3:-1])
        for path in week.summarize("usage_date").inputFiles()
    }
    assert scanned == {
        (f"table={name}", "part=2024-01-01") for name in ("fact_usage", "bridge_tag")
    }


@pytest.mark.parametrize("hierarchy", ["subscription_group", "tag"])
def test_rollup_of_empty_input_returns_grand_total(make, hierarchy):
    report = UsageModel.of_store(*make.history()).rollup(depth=HIERARCHIES[hierarchy])
    assert rows(report) == [(0, None, None, 0, 0, 0, 0)]


def test_drill_through_export_round_trips(spark, make, folder):
    products = ["", " a ", "a\r\nb", "a\rb", "a\n", '"', '""', '\\"x",', "#", "null"]
    charges = (
        charge(product=p, cost="-0.004", consumed_quantity="1234.0005")
        for p in products
    )
    Star(spark, f"{folder}/star").refresh(*make.history(*charges))
    export_df = export_drill_through(
        spark, f"{folder}/star", Selection(), "cost", f"{folder}/csv"
    )
    assert rows(export_df, "product", "cost_text", "quantity_text") == [
        (product, "0.00", "1234.001") for product in sorted(products)
    ]


def test_viewer_sees_full_history_of_current_subscriptions_only(spark, make, folder):
    def make_owner_charge(number, day, owner, cost, **fields):
        fields |= {"subscription_guid": guid(number), "tags": {"of": str(number)}}
        return charge(
            usage_date=march(day), account_owner_email=owner, cost=cost, **fields
        )

    # All user names are fictional.
    records, tags = make.history(
        make_owner_charge(1, 1, "former", 1),
        make_owner_charge(1, 2, "Kim ", 2, service_administrator_id="KIM"),
        make_owner_charge(2, 2, "lee", 4, service_administrator_id="kim"),
        make_owner_charge(3, 2, " ", 8),
    )
    access = SubscriptionAccess(spark, f"{folder}/access")
    star = Star(spark, f"{folder}/star")
    access.grant_from(records)
    star.refresh(records, tags)
    assert rows(access.read(NO_VIEWER_SUBSCRIPTIONS_TABLE)) == [(guid(3),)]
    for model in (UsageModel.of_store(records, tags), UsageModel.of_star(star)):
        assert rows(access.monthly_reports(model)) == [
            ("kim", "2024 M03", 2, 7, 3, 3, 1, 2),
            ("lee", "2024 M03", 1, 4, 1, 1, 1, 1),
        ]
        user_view = access.view(model, "Lee")
        assert rows(user_view.tag_slicer()) == [("of", "2", 1, 4)]
        assert rows(user_view.summarize("subscription_guid", measures=["cost"])) == [
            (guid(2), 4)
        ]
        assert access.view(model, "former").drill_through("cost").isEmpty()


def test_statement_is_written_as_standard_csv(make, folder):
    product = ' odd, "name"\nwith \\ in it'
    history = make.history(
        charge(product=product, cost="-0.125"), charge(cost="1234.5")
    )
    statement = statements.build_product_statement(UsageModel.of_store(*history))
    statements.write_statement(statement, f"{folder}/statement")

    cost_by_product = {}
    for path in Path(folder, "statement").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            cost_by_product |= {
                row["product"]: row["cost_text"] for row in csv.DictReader(file)
            }
    assert cost_by_product == {product: "-0.13", "": "1234.50"}


def assert_estimates(df, exact_rows):
    """Assert that the distinct count (last column) is within tolerance and the rest are exact."""
    exact = {row[:-1]: row[-1] for row in exact_rows}
    estimated = {row[:-1]: row[-1] for row in rows(df)}
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_approx_instance_cube_is_within_tolerance(spark, sample):
    data_dir = sample("sf0.01").folder
    attributes = "department_id, month, category, place"
    exact = connect_duckdb(data_dir).execute(f"""
        SELECT grouping({attributes}), {attributes},
               count(*), sum(cost), count(DISTINCT {NORMALIZED_ID_SQL})
        FROM (
            SELECT *, date_trunc('month', usage_date)::DATE AS month,
                   lower(rtrim(meter_category, ' ')) AS category,
                   lower(rtrim(usage_location, ' ')) AS place
            FROM usage_records
        )
        GROUP BY CUBE ({attributes})
    """)
    assert_estimates(queries.approx_instance_cube(spark, data_dir), exact.fetchall())


def test_restated_summaries_are_within_tolerance(spark, sample):
    data_dir = sample("sf0.01").folder
    exact = connect_duckdb(data_dir).execute(f"""
        SELECT subscription_guid, year(usage_date) || ' Q' || quarter(usage_date),
               count(*), count(DISTINCT {NORMALIZED_ID_SQL})
        FROM (
            FROM usage_records WHERE usage_date NOT BETWEEN '2024-02-12' AND '2024-02-29'
            UNION ALL BY NAME
            FROM usage_stage WHERE usage_date BETWEEN '2024-02-12' AND '2024-02-29'
        )
        GROUP BY ALL
    """)
    assert_estimates(
        queries.mergeable_instance_counts(spark, data_dir), exact.fetchall()
    )


def test_daily_sketches_merge_at_high_cardinality_and_count_empty_id(spark, folder):
    charges = spark.range(300_000).selectExpr(
        "if(id = 0, 'small', 'large') AS subscription_guid",
        "DATE'2024-03-01' + int(id % 7) AS usage_date",
        "if(id = 0, '', concat('r', id % 100000)) AS instance_id",
    )
    summaries = estimates.DailySummaries(spark, folder)
    summaries.restate(charges)
    large, small = rows(summaries.counts("subscription_guid"))
    assert large == ("large", 299_999, pytest.approx(100_000, rel=0.03))
    assert small == ("small", 1, 1)


def test_approx_percentiles_are_observed_costs_within_rank_tolerance(spark, sample):
    tables = sample("sf0.01")
    costs = defaultdict(list)
    group_cols = [F.lower(F.rtrim("meter_category")), F.trunc("usage_date", "month")]
    for category, month, cost in rows(tables.records.select(*group_cols, "cost")):
        costs[category, month].append(cost)

    actual = queries.approx_cost_percentiles(spark, tables.folder).collect()
    assert len(actual) == len(costs)
    for row in actual:
        exact = costs[row.meter_category, row.usage_month]
        assert (row.records, row.min_cost, row.max_cost) == (
            len(exact),
            exact[0],
            exact[-1],
        )
        for q, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            lower_rank = bisect.bisect_left(exact, value, key=float)
            upper_rank = bisect.bisect_right(exact, value, key=float)
            assert lower_rank < upper_rank
            assert lower_rank <= (q + 0.005) * len(exact) and upper_rank >= (
                q - 0.005
            ) * len(exact)
