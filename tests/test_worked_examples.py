"""Test reports and data quality checks on small datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from meterhouse.quality import exports, feed
from meterhouse.quality.records import find_duplicate_charges
from meterhouse.reports import chargeback, pricing, resources, trends
from tests.builders import charge, csv_file, guid, march, record_line, rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def on(day, cost, **fields):
    return charge(
        usage_date=march(day) if isinstance(day, int) else day, cost=cost, **fields
    )


def rows_without_subscription_guid(df):
    return rows(df.drop("subscription_guid"))


def test_month_over_month(make):
    records_df = make.records(
        on(JANUARY, -4, meter_category="A"),
        on(FEBRUARY, 6, meter_category="a "),
        on(MARCH, 1, meter_category="b"),
    )
    assert rows_without_subscription_guid(
        trends.compute_month_over_month(records_df)
    ) == [
        ("a", JANUARY, -4, 0, -4, None),
        ("a", FEBRUARY, 6, -4, 10, 2.5),
        ("a", MARCH, 0, 6, -6, -1.0),
        ("b", MARCH, 1, 0, 1, None),
    ]


def test_running_costs(make):
    records_df = make.records(on(0, 1), on(1, 2), on(7, 4))
    assert rows_without_subscription_guid(trends.compute_running_costs(records_df)) == [
        (march(0), 1, 1, 1, 1),
        (march(1), 2, 2, 3, 3),
        *((march(day), 0, 2, 3, 3) for day in range(2, 7)),
        (march(7), 4, 6, 7, 6),
    ]


def test_cost_spikes(make):
    costs = [1, 1, 2, 2, 3, 3, 90, 6, 7]
    records_df = make.records(
        *(on(day, cost) for day, cost in enumerate(costs, start=1))
    )
    spikes = rows(
        trends.detect_cost_spikes(records_df),
        "usage_date",
        "cost",
        "baseline",
        "history_days",
    )
    assert spikes == [(march(9), 7, 2, 8)]


def test_tag_coverage(make):
    history = make.history(on(1, 1, tags={"Env": "x"}), on(1, 2, tags={"env": " "}))
    assert rows_without_subscription_guid(
        chargeback.compute_required_tag_coverage(*history, ["env", "team"])
    ) == [
        (MARCH, "env", 2, 3, 1, 2, 0.5),
        (MARCH, "team", 2, 3, 2, 3, 0.0),
    ]


def test_chargeback(make):
    history = make.history(
        on(1, 1, cost_center="B", tags={"CostCenter": "A"}),
        on(1, 2, cost_center="B", tags={"costcenter": ""}),
        on(1, 4),
    )
    assert rows(chargeback.compute_chargeback(*history)) == [
        (MARCH, 1, "", "none", 1, 4),
        (MARCH, 1, "a", "tag", 1, 1),
        (MARCH, 1, "b", "account", 1, 2),
    ]


def test_shared_cost_allocation(make):
    team_charges = (
        on(1, cost, tags={"team": team})
        for team, cost in [("a", 1), ("b", 3), ("c", -5)]
    )
    allocated_df = chargeback.allocate_shared_cost(
        *make.history(on(1, 8), *team_charges)
    )
    assert rows(allocated_df, "team", "allocated_cost") == [
        ("", -8),
        ("a", 2),
        ("b", 6),
        ("c", 0),
    ]


@pytest.fixture(scope="module")
def billed(make):
    return make.history(
        on(1, 1, instance_id="g/A", tags={"env": "dev"}),
        on(1, 1, instance_id="g/a ", tags={"env": "test"}),
        on(2, 1, instance_id="g/a"),
        on(5, 1, instance_id="g/a", tags={"env": "dev"}),
        on(31, 2, instance_id="g/a", tags={"env": "DEV"}),
        on(1, 2, instance_id="b"),
        on(2, 8, instance_id=""),
    )


def test_inventory(billed):
    assert rows(resources.build_inventory(billed[0])) == [
        ("b", "b", "", march(1), march(1), 1, 1, 2),
        ("g/a", "a", "", march(1), march(31), 4, 5, 6),
    ]


def test_top_resources(billed):
    top_resources_df = resources.get_top_resources(billed[0], count=1)
    assert rows_without_subscription_guid(top_resources_df) == [
        (MARCH, 1, "g/a", 6, 6 / 16)
    ]


def test_active_resource_counts(billed):
    assert rows(resources.count_active_resources(billed[0])) == [
        (1, march(1), 2, 2, 2),
        (1, march(2), 2, 3, 1),
        (1, march(5), 1, 3, 0),
        (1, march(31), 1, 2, 0),
    ]


def test_activity_spans(billed):
    assert rows(resources.find_activity_spans(billed[0])) == [
        ("b", march(1), march(1), 2, None),
        ("g/a", march(1), march(2), 3, None),
        ("g/a", march(5), march(5), 1, 2),
        ("g/a", march(31), march(31), 2, 25),
    ]


def test_tag_validity_periods(billed):
    assert rows(resources.build_tag_validity_periods(*billed)) == [
        ("g/a", "env", march(1), march(1), "dev", 1),
        ("g/a", "env", march(5), march(31), "dev", 2),
    ]


def test_daily_version_history_preserves_decimal_precision(make):
    large_cost = Decimal("2000000000000000.0000000000000000000001")
    expected_delta = Decimal("1999999999999999.0000000000000000000001")
    batches_df = make.batches((7, 1, 1, 1), (3, 1, 1, 2), (5, 1, 2, 3), (9, 1, 1, 4))
    charges_df = make.feed(
        on(1, 1, batch_id=7), on(1, large_cost, batch_id=3), on(2, 5, batch_id=5)
    )
    assert rows(feed.build_daily_version_history(charges_df, batches_df)) == [
        (
            3,
            march(1),
            2,
            31,
            1,
            large_cost,
            0,
            expected_delta,
            large_cost.copy_negate(),
        ),
        (5, march(1), 3, 31, 0, 0, -1, large_cost.copy_negate(), 0),
        (5, march(2), 1, 30, 1, 5, None, None, 0),
        (7, march(1), 1, 31, 1, 1, None, None, -1),
    ]


def test_feed_defect_counts(make):
    valid_charge = on(
        1, 1, instance_id="/subscriptions/g/rg/r/providers/p/t/n", consumed_service="p"
    )
    charges_df = make.feed(
        valid_charge,
        valid_charge,
        on(2, 1, instance_id="bare"),
        on(1, 1, resource_guid=None),
    )
    assert rows(
        feed.count_defects(charges_df, make.batches((1, 1, 1, 1), (2, 1, 1, 2)))
    ) == [
        (1, 4, 1, 1, 1, 2, 1, 1),
        (2, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_duplicate_charges(make):
    duplicate = on(1, 2, tags={"a": "x", "b": "y"})
    retagged = on(1, 2, tags={"a": "X", "b": "y"})
    duplicates_df = find_duplicate_charges(
        *make.history(retagged, duplicate, duplicate, duplicate, on(1, 2))
    )
    assert rows(duplicates_df, "first_record_id", "copies", "extra_cost") == [
        ("r1", 3, 4)
    ]


def test_field_length_stats(make):
    extra_field_line = record_line(product="long" * 9) + ","
    lines = csv_file(record_line(product='é "x"'), record_line(), extra_field_line)
    stats_df = exports.compute_field_length_stats(make.lines(lines)).where(
        "field_name IN ('Product', 'Date')"
    )
    assert rows(stats_df) == [("Date", 10, 2, 0), ("Product", 5, 2, 1)]


def test_price_and_volume_effects(make):
    def make_charge(month, meter_name, cost, quantity):
        return on(month, cost, meter_name=meter_name, consumed_quantity=quantity)

    records_df = make.records(
        *(make_charge(FEBRUARY, "both", 20, 10), make_charge(MARCH, "BOTH", 45, 15)),
        *(
            make_charge(FEBRUARY, "stopped", 7, 1),
            make_charge(MARCH, "started", 100, 1),
        ),
        *(make_charge(FEBRUARY, "refund", 3, 1), make_charge(MARCH, "refund", -3, 0)),
    )
    assert rows_without_subscription_guid(
        pricing.compute_price_volume_effects(records_df)
    ) == [
        (FEBRUARY, 30, 0, 30, 0, 0, 0, 0, 0),
        (MARCH, 142, 30, 100, -7, -6, 30, 10, 15),
    ]


@pytest.mark.parametrize(
    ("discount", "expected"),
    [("0.5", (2, 6, 0.75, 4)), ("0.6", (6, 14, 14 / 24, 8.8)), ("0", (0, 0, None, 0))],
)
def test_optimal_commitments(make, discount, expected):
    usage_by_day = {0: 99, 1: 8, 2: -1, 3: 6, 4: 2}
    records_df = make.records(
        *(
            on(day, 8, consumed_quantity=quantity, unit_of_measure="1 Hour")
            for day, quantity in usage_by_day.items()
        ),
        on(4, 50, subscription_guid=guid(2), unit_of_measure="1 GB"),
    )
    (row,) = rows(
        pricing.find_optimal_commitments(
            records_df, period_days=4, discount=Decimal(discount)
        )
    )
    assert row[4:] == pytest.approx((16, 32, *expected))
