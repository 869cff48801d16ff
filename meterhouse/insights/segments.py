"""Cluster subscriptions by spend profile for peer comparison.

Profiles and centroids are both stored with one row per category, and distances are computed with a
join and a sum, so there is no limit on the number of categories.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.money import safe_divide
from meterhouse.functions.text import case_fold_columns
from meterhouse.operators.lookup import Lookup, with_group_totals
from meterhouse.runtime.scratch import checkpoint

NUM_SEGMENTS = 5
CONVERGENCE_TOLERANCE = 0.01
# Round shares to this many digits so that equal proportions produce identical profiles.
_SHARE_DIGITS = 12
# Reassign a profile only if the improvement exceeds rounding error.
_REASSIGNMENT_FACTOR = 1 - 1e-9


def cluster_by_spend(
    records: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Return each subscription's ``spend``, ``segment`` and ``distance`` to the segment centroid.

    A subscription's profile is the share of its positive costs in each meter category. K-means
    clusters the profiles into ``num_segments`` non-empty segments, or fewer if there are not enough
    distinct profiles. It converges when the fraction of subscriptions that are closer to another
    segment's centroid is at most ``tolerance``.
    """
    shares = _compute_spend_shares(records)
    fingerprint = F.expr(
        "sum(cast(xxhash64(meter_category, share) AS decimal(28))) AS profile"
    )
    subscriptions = checkpoint(
        shares.groupBy("subscription_guid", "spend").agg(fingerprint)
    )
    profiles = Lookup(
        subscriptions.groupBy("profile").agg(
            F.min("subscription_guid").alias("subscription_guid"),
            F.count("*").alias("members"),
        ),
        "subscription_guid",
    )
    points = checkpoint(profiles.join(shares, spread_by="meter_category"))
    initial_assignments = profiles.table.selectExpr(
        "profile", "members", "0 AS segment"
    )
    assignments = _k_means(
        points,
        initial_assignments,
        min(num_segments, initial_assignments.count()),
        tolerance,
    )
    return (
        Lookup(assignments, "profile")
        .join(subscriptions, spread_by="subscription_guid")
        .select(
            "subscription_guid", "spend", "segment", F.sqrt("gap").alias("distance")
        )
    )


def _compute_spend_shares(records: DataFrame) -> DataFrame:
    costs = (
        records.where("cost > 0")
        .groupBy("subscription_guid", *case_fold_columns("meter_category"))
        .agg(F.sum("cost").alias("cost"))
    )
    return with_group_totals(
        costs, ["subscription_guid"], spread_by="meter_category", spend=F.sum("cost")
    ).withColumn("share", F.round(safe_divide("cost", "spend"), _SHARE_DIGITS))


def _k_means(
    points: DataFrame, assignments: DataFrame, num_segments: int, tolerance: float
) -> DataFrame:
    """Return each profile's final ``segment`` and squared distance (``gap``) to its centroid.

    Each iteration assigns profiles to their nearest centroid. If a segment is empty, it is seeded
    with one profile, sampled in proportion to its squared distance to the nearest centroid, as in
    k-means++. Both steps reduce the sum of squared distances.
    """
    if num_segments == 0:
        return assignments.withColumn("gap", F.lit(0.0))
    for iteration in itertools.count():
        sizes = dict(assignments.groupBy("segment").sum("members").collect())
        distances = checkpoint(_compute_centroid_distances(points, assignments, sizes))
        should_reassign = F.col("nearest.gap") < F.col("gap") * _REASSIGNMENT_FACTOR
        segment = F.when(should_reassign, F.col("nearest.segment")).otherwise(
            F.col("segment")
        )
        if empty_segments := set(range(num_segments)) - sizes.keys():
            exponential_draw = -F.log(
                (F.pmod(F.xxhash64("profile", F.lit(iteration)), F.lit(2**40)) + 0.5)
                / 2**40
            )
            seed_profile = distances.agg(
                F.max_by("profile", F.col("nearest.gap") / exponential_draw)
            ).first()[0]
            segment = F.when(
                F.col("profile") == seed_profile, min(empty_segments)
            ).otherwise(segment)
        else:
            num_to_reassign = (
                distances.where(should_reassign).agg(F.sum("members")).first()[0] or 0
            )
            if num_to_reassign <= tolerance * sum(sizes.values()):
                return distances.select("profile", "segment", "gap")
        assignments = distances.select("profile", "members", segment.alias("segment"))


def _compute_centroid_distances(
    points: DataFrame, assignments: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Return each profile's squared distance (``gap``) to its centroid, and the ``nearest`` one."""
    points = Lookup(assignments.select("profile", "segment"), "profile").join(
        points, spread_by="meter_category"
    )
    centroid_aggs = (
        F.expr(f"sum(members * share) FILTER (WHERE segment = {n}) / {size} AS mean{n}")
        for n, size in sizes.items()
    )
    centroids = Lookup(
        points.groupBy("meter_category").agg(*centroid_aggs), "meter_category"
    )
    centroid_stats = centroids.table.selectExpr(
        *(f"(count(mean{n}), sum(pow(mean{n}, 2)))" for n in sizes)
    )

    # Each category missing from a profile contributes the square of the centroid's value for it.
    distances_sql = ", ".join(
        f"struct(sum(pow(share - coalesce(mean{n}, 0), 2)) + if(count(mean{n}) = {num_categories}, 0,"
        f" greatest({squared_norm!r}D - coalesce(sum(pow(mean{n}, 2)), 0), 0)) AS gap, {n} AS segment)"
        for n, (num_categories, squared_norm) in zip(
            sizes, centroid_stats.first(), strict=True
        )
    )
    return (
        centroids.join(points, spread_by="profile")
        .groupBy("profile", "members", "segment")
        .agg(F.expr(f"array({distances_sql}) AS gaps"))
        .withColumn("nearest", F.array_min("gaps"))
        .withColumn("gap", F.expr("filter(gaps, own -> own.segment = segment)[0].gap"))
    )
