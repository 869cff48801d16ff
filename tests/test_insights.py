"""Tests for the insight models against held-out data, brute force and injected patterns."""

import decimal
import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from meterhouse.insights import queries, segments
from meterhouse.insights.anomalies import find_anomaly_causes
from meterhouse.insights.environment import suggest_environments
from meterhouse.insights.forecast import forecast_latest_days
from meterhouse.insights.synonyms import cost_by_merged_tag
from meterhouse.operators.tagging import visible_tags
from meterhouse.reports.model import UsageModel
from tests.builders import charge, guid, march, rows


def test_frequent_tag_sets_match_brute_force(spark, sample):
    tables = sample("sf0.01")
    baskets = defaultdict(list)
    for record_id, name, value in rows(visible_tags(tables.tags)):
        baskets[record_id].append(f"{name}={value}")
    costs = dict(rows(tables.records, "record_id", "cost"))
    costs_by_subset = defaultdict(list)
    for record_id, items in baskets.items():
        for size in range(1, len(items) + 1):
            for subset in itertools.combinations(sorted(items), size):
                costs_by_subset[subset].append(costs[record_id])

    with decimal.localcontext(prec=38):
        expected = sorted(
            ("; ".join(subset), len(subset), len(subset_costs), sum(subset_costs))
            for subset, subset_costs in costs_by_subset.items()
            if len(subset_costs) * 1000 >= len(costs)
        )
    assert rows(queries.frequent_tag_sets(spark, tables.folder)) == expected


def test_forecast_beats_trailing_mean_baseline_on_held_out_days(spark, sample):
    tables = sample("sf0.1")
    forecast = queries.forecast_subscription_cost(spark, tables.folder).collect()
    first_test_day = min(row.usage_date for row in forecast)
    age_days = F.date_diff(F.lit(first_test_day), "usage_date")
    recent_usage = tables.records.where(age_days.between(1, 28)).groupBy(
        "subscription_guid"
    )
    means = dict(rows(recent_usage.agg(F.sum("cost") / 28)))

    forecast_error = sum(
        abs(float(row.actual_cost) - row.forecast_cost) for row in forecast
    )
    baseline_error = sum(
        abs(row.actual_cost - means.get(row.subscription_guid, 0)) for row in forecast
    )
    assert forecast_error < 0.8 * float(baseline_error)
    assert set(Counter(row.subscription_guid for row in forecast).values()) == {14}


def test_forecast_learns_weekly_seasonality_from_training_data_only(make):
    days = [march(1) + timedelta(n) for n in range(56)]
    records = make.records(
        *(
            charge(usage_date=day, cost=2 if day.weekday() > 4 else 10)
            for day in days[:42]
        ),
        charge(usage_date=days[38], cost=900),
        *(charge(usage_date=day, cost=5000) for day in days[42:]),
        charge(usage_date=days[41], subscription_guid=guid(2), cost=-3),
        charge(usage_date=days[50], subscription_guid=guid(3)),
    )
    assert rows(forecast_latest_days(records)) == [
        *((guid(1), day, 5000, 2 if day.weekday() > 4 else 10) for day in days[42:]),
        *((guid(2), day, 0, 0) for day in days[42:]),
    ]


def test_forecast_does_not_treat_feed_gap_as_zero_spend(make):
    billed_days = [day for day in range(1, 57) if not 36 <= day <= 42]
    records = make.records(
        *(charge(usage_date=march(day), cost=7) for day in billed_days)
    )
    assert set(rows(forecast_latest_days(records), "forecast_cost")) == {(7,)}


def test_environment_prediction_beats_majority_baseline_on_held_out_resources(
    spark, sample
):
    resources = queries.predict_env_tag(spark, sample("sf0.1").folder).collect()
    train_counts = Counter(
        row.known_env for row in resources if row.known_env and not row.held_out
    )
    held_out = [row for row in resources if row.known_env and row.held_out]

    assert len(held_out) >= 100
    baseline_accuracy = np.mean(
        [row.known_env == train_counts.most_common(1)[0][0] for row in held_out]
    )
    accuracy = np.mean([row.known_env == row.predicted_env for row in held_out])
    assert accuracy > baseline_accuracy + 0.3
    assert all(
        row.predicted_env in train_counts and 0 <= row.confidence <= 1
        for row in resources
    )


def test_held_out_label_is_excluded_from_training(make):
    # The MD5 hash of 'a' starts with 0 (held out); the hash of 'b' starts with 9.
    history = make.history(
        charge(instance_id="a", tags={"env": "Prod"}), charge(instance_id="b")
    )
    assert rows(suggest_environments(*history)) == [
        ("a", "prod", True, None, None),
        ("b", None, False, None, None),
    ]


def assert_segments_converged(segments_df, records, num_segments):
    spend = (
        records.where("cost > 0")
        .selectExpr(
            "subscription_guid",
            "lower(rtrim(meter_category)) AS category",
            "double(cost)",
        )
        .toPandas()
        .pivot_table("cost", "subscription_guid", "category", "sum", fill_value=0)
    )
    profiles = spend.div(spend.sum(axis=1), axis=0)
    assignments = (
        segments_df.toPandas().set_index("subscription_guid").loc[profiles.index]
    )
    centroids = profiles.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == list(range(num_segments))
    assert list(distances.argmin(axis=1)) == list(assignments.segment)
    assert np.allclose(distances.min(axis=1), assignments.distance)


def test_subscriptions_are_assigned_to_nearest_centroid(spark, sample):
    tables = sample("sf0.01")
    assert_segments_converged(
        queries.segment_subscriptions(spark, tables.folder), tables.records, 5
    )


def test_near_identical_profiles_leave_no_empty_segments(make):
    records = make.records(
        *(
            charge(subscription_guid=guid(n), meter_category="a", cost=1000)
            for n in range(40)
        ),
        *(
            charge(subscription_guid=guid(n), meter_category="b", cost=f"{n}e-6")
            for n in range(5)
        ),
    )
    assert segments.cluster_by_spend(records).select("segment").distinct().count() == 5
    assert segments.cluster_by_spend(records.where("cost < 0")).isEmpty()


def test_clustering_handles_high_cardinality_categories(spark):
    records = spark.range(60_000).selectExpr(
        "string(id % 12) AS subscription_guid",
        "string(id % 20000) AS meter_category",
        "cast(1 + id % 7 AS decimal(28,22)) AS cost",
    )
    assert_segments_converged(segments.cluster_by_spend(records), records, 5)


def test_subscriptions_with_proportional_spend_share_a_segment(make):
    records = make.records(
        *(
            charge(
                subscription_guid=guid(n),
                meter_category=category,
                cost=f"{weight * scale}e-1",
            )
            for n, scale in enumerate([1, 3, 7])
            for category, weight in [("a", 1), ("b", 2)]
        ),
        charge(subscription_guid=guid(3), meter_category="b"),
        charge(subscription_guid=guid(4), cost=-1),
    )
    assert_segments_converged(segments.cluster_by_spend(records), records, 2)


def test_injected_anomalies_are_attributed_to_their_slices(make):
    rng, charges = random.Random(5), []
    for day, group in itertools.product(range(1, 61), range(6)):
        baseline_cost = (40 if march(day).weekday() > 4 else 100) + rng.randint(-1, 1)
        if (day, group) != (47, 1):
            charges.append(
                charge(
                    usage_date=march(day),
                    resource_group=f"g{group}",
                    meter_name=f"m{group % 2}",
                    usage_location=f"L{group % 3}",
                    cost=baseline_cost + (500 if (day, group) == (40, 2) else 0),
                )
            )
    causes = find_anomaly_causes(UsageModel.of_store(*make.history(*charges))).collect()
    actual = sorted(
        (row.usage_date, row.level, row.slice[-2:], math.copysign(1, row.excess_cost))
        for row in causes
    )
    assert actual == [
        (march(40), "meter_name", "m0", 1),
        (march(40), "resource_group", "g2", 1),
        (march(40), "usage_location", "L2", 1),
        (march(47), "meter_name", "m1", -1),
        (march(47), "resource_group", "g1", -1),
        (march(47), "usage_location", "L1", -1),
    ]


def test_injected_synonyms_are_merged_without_false_positives(make):
    charges = []
    for group in range(8):
        env, synonym = [("prod", "live"), ("test", "qa")][group % 2]
        cost_center = f"cc-100{group}"
        base_tags = {
            "env": env,
            "owner": f"p{group}",
            "costcenter": cost_center,
            "billable": "true",
        }
        variants = [
            {"stage": synonym},
            {"stage": env, "encrypted": "true"},
            {"cost-center": cost_center},
            {"costcentre": cost_center},
            {"owner": f"p{group}", "reviewer": f"p{(group + 1) % 8}"},
        ]
        for tags in [base_tags] * 3 + variants:
            charges.append(charge(resource_group=f"g{group}", tags=tags))
    charges.append(charge(resource_group="g0", tags={"env": "prdo", " env": "prod"}))

    merged = cost_by_merged_tag(*make.history(*charges)).collect()
    assert {
        row.tag_name: row.merged_name
        for row in merged
        if row.tag_name != row.merged_name
    } == {
        " env": "env",
        "stage": "env",
        "cost-center": "costcenter",
        "costcentre": "costcenter",
    }
    remapped_values = {
        r.tag_value: r.merged_value for r in merged if r.tag_value != r.merged_value
    }
    assert remapped_values == {"live": "prod", "qa": "test", "prdo": "prod"}
    prod_totals = {
        (r.merged_records, r.merged_cost) for r in merged if r.merged_value == "prod"
    }
    assert prod_totals == {(21, 21)}
