"""Connected components over candidate buckets, using only DataFrame functions.

A node is a value of any orderable type. A forest is a DataFrame of ``node`` and ``root``, with one
row for every node except the smallest in each component.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.frames import materialize, aggregate_by_key

_PROBE_GROWTH = 64


def union_find(edges: DataFrame) -> DataFrame:
    """Return the forest of connected components for the edges (``a``, ``b``).

    In each iteration, a node takes its smallest neighbour as its parent and jumps to its
    grandparent, while its other edges move to the parents (Liu and Tarjan, 2019). Path lengths
    halve each time, adjacency lists are never collected, and there is no iteration limit.
    """
    edges = materialize(_orient_edges(edges))
    while not _is_star_forest(edges):
        parents = aggregate_by_key(edges, "node", parent=F.min("root"))
        updated_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("root", "next"), "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) AS a", "coalesce(next, root) AS b"
            )
        )
        edges = materialize(_orient_edges(updated_edges))
    return edges


def connect_buckets(
    postings: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    prefilter: str = "true",
    extra_pairs: DataFrame | None = None,
) -> DataFrame:
    """Return the same forest as verifying every pair of ``node`` values within each ``bucket``.

    Avoids enumerating all pairs. Each bucket's smallest node first probes the others, resolving a
    group of duplicates in linear time. Later passes draw a growing number of probes from outside
    the bucket's largest component and compare them only with nodes in other components. Used probes
    are removed from their bucket, and a bucket is resolved once a single component remains.

    ``verify_pairs`` filters candidates (``a``, ``b``) to true matches. ``prefilter`` is a cheap SQL
    predicate applied first, over the extra columns of two postings aliased ``probe`` and ``member``.
    ``extra_pairs`` holds additional candidates with ``a`` < ``b``, verified in the first pass.
    """
    bucket_stats = aggregate_by_key(
        postings, "bucket", smallest=F.min("node"), n=F.count("*")
    )
    members = postings.join(bucket_stats, "bucket").selectExpr(
        *postings.columns, "node AS root", "node = smallest AS probes", "n"
    )
    forest = members.select("node", "root").limit(0)
    for iteration in itertools.count(1):
        members = materialize(members)
        pairs = _generate_probe_pairs(members, prefilter)
        if iteration == 1 and extra_pairs is not None:
            pairs = pairs.unionByName(extra_pairs).distinct()
        elif members.isEmpty():
            break
        forest = union_find(verify_pairs(pairs).select("a", "b").union(forest))
        remaining_postings = members.where("NOT probes AND n > 2").select(
            postings.columns
        )
        labeled_postings = remaining_postings.join(forest, "node", "left")
        labeled_postings = materialize(
            labeled_postings.withColumn("root", F.coalesce("root", "node"))
        )
        members = _with_next_probes(labeled_postings, iteration)
    return forest


def bucket_pairs(postings: DataFrame, prefilter: str = "true") -> DataFrame:
    """Return the distinct pairs ``a`` < ``b`` that pass ``prefilter`` in a shared bucket.

    Unlike ``connect_buckets``, this is quadratic in the size of a near-duplicate group.
    """
    return _generate_probe_pairs(
        postings.selectExpr("*", "node AS root", "true AS probes"), prefilter
    )


def is_similar(left: str, right: str, total_size: Column, percent: int) -> Column:
    """Check whether two sets have a Jaccard similarity of at least ``percent``.

    ``total_size`` is the sum of both set sizes. The arrays may omit elements that cannot be shared.
    """
    overlap = F.size(F.array_intersect(left, right)).cast("long")
    return (100 + percent) * overlap >= percent * total_size.cast("long")


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    return oriented.where("node != root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root appears in no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(points) AND count(*) > 1 AS is_busy")
    )
    return node_flags.where("is_busy").count() == 0


def _generate_probe_pairs(members: DataFrame, prefilter: str) -> DataFrame:
    return (
        members.where("probes")
        .alias("probe")
        .join(members.alias("member"), "bucket")
        .where(
            "probe.root != member.root AND (NOT member.probes OR probe.node < member.node)"
        )
        .where(prefilter)
        .selectExpr(
            "least(probe.node, member.node) AS a",
            "greatest(probe.node, member.node) AS b",
        )
        .distinct()
    )


def _with_next_probes(labeled_postings: DataFrame, iteration: int) -> DataFrame:
    """Return the members of buckets with multiple components, flagging the next ``probes``."""
    component_sizes = labeled_postings.groupBy("bucket", "root").count()
    bucket_stats = aggregate_by_key(
        component_sizes,
        "bucket",
        largest=F.max(F.struct("count", "root"))["root"],
        outsiders=F.sum("count") - F.max("count"),
        n=F.sum("count"),
    )
    is_sampled = _sampling_score(iteration) * F.col("outsiders") < float(
        _PROBE_GROWTH**iteration
    )
    is_probe = (F.col("root") != F.col("largest")) & is_sampled
    unresolved = labeled_postings.join(bucket_stats.where("outsiders > 0"), "bucket")
    return unresolved.select(*labeled_postings.columns, is_probe.alias("probes"), "n")


def _sampling_score(iteration: int) -> Column:
    """Hash each node to [0, 1), so buckets with the same members sample the same probes."""
    return F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(2**52)) / 2**52
