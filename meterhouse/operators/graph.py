"""Connected components and nearest-label search on undirected (``source``, ``target``) edges.

Both algorithms run to convergence with no iteration limit. Neither collects unbounded adjacency
lists, so a high-degree node costs no more than its edges, and both traverse a chain in a
logarithmic number of iterations.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.frames import union_all
from meterhouse.operators.lookup import Lookup
from meterhouse.runtime.scratch import checkpoint

_EXTRA_POINTER_JUMPS = 2
_PLAIN_BFS_STEPS = 4
_MAX_BYPASS_DEGREE = 8
_MAX_UNMERGED_FRONTIERS = 8


def with_connected_components(
    nodes: DataFrame, key: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` ID that rows share if and only if their ``key`` nodes are connected.

    Uses randomised contraction, following Bögeholz, Brand and Todor, "In-database connected
    component analysis" (2020): nodes merge into nearby leaders until no edges remain. The leader
    mappings are then composed in reverse order.
    """
    leader_mappings: list[Lookup] = []
    edges = checkpoint(_deduplicate_edges(edges))
    while not edges.isEmpty():
        leaders = _assign_leaders(edges, step=len(leader_mappings))
        edges = _map_to_leaders(edges, "source", leaders, spread_by="target")
        edges = _map_to_leaders(edges, "target", leaders, spread_by="source")
        edges = checkpoint(_deduplicate_edges(edges))
        leader_mappings.append(leaders)

    labelled_nodes = nodes.withColumn("component", F.col(key))
    if not leader_mappings:
        return labelled_nodes
    final_mapping = leader_mappings.pop()
    for earlier_mapping in reversed(leader_mappings):
        final_mapping = _compose_leader_mappings(earlier_mapping, final_mapping)
    return _map_to_leaders(labelled_nodes, "component", final_mapping, spread_by=key)


def find_nearest_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the nearest ``label`` and its ``hops`` for each ``node`` that has or can reach one.

    ``labels`` has one row per labelled node. Ties are broken by the smallest label. Chains are
    first contracted to single weighted routes. Labels then propagate from the frontier (the nodes
    updated in the previous iteration) until it is empty. If convergence is slow, each iteration
    also adds shortcuts around low-degree nodes to speed up traversal of long, sparse subgraphs.
    """
    seeds = checkpoint(
        labels.selectExpr("node AS end", "struct(0L AS hops, label) AS nearest")
    )
    routes = _find_routes_to_chain_ends(edges, seeds.selectExpr("end AS node"))
    frontier = Lookup(seeds, "end")
    found = [seeds.limit(0)]
    can_bypass = True
    for step in itertools.count(1):
        frontier = _next_frontier(frontier, routes, union_all(found))
        if frontier.is_empty:
            break
        found.append(frontier.table)
        if len(found) > _MAX_UNMERGED_FRONTIERS:
            found = [checkpoint(_merge_nearest_labels(found))]
        if step >= _PLAIN_BFS_STEPS and can_bypass:
            bypassed = Lookup(_find_bypassable_routes(routes, frontier, step), "end")
            if can_bypass := not bypassed.is_empty:
                routes = checkpoint(_build_shortcut_routes(bypassed, routes))
    return seeds.unionByName(_merge_nearest_labels(found)).selectExpr(
        "end AS node", "nearest.label", "nearest.hops"
    )


def _merge_nearest_labels(found: list[DataFrame]) -> DataFrame:
    return union_all(found).groupBy("end").agg(F.min("nearest").alias("nearest"))


def _next_frontier(frontier: Lookup, routes: DataFrame, found: DataFrame) -> Lookup:
    """Propagate the frontier's labels and return the nodes whose nearest label improves."""
    candidates = frontier.join(routes, spread_by="source").selectExpr(
        "source AS end", "struct(nearest.hops + hops AS hops, nearest.label) AS nearest"
    )
    best = Lookup(_merge_nearest_labels([candidates]), "end")
    unimproved = best.join(found.toDF("end", "held"), spread_by="held").where(
        "held <= nearest"
    )
    return Lookup(best.table.join(unimproved.select("end"), "end", "left_anti"), "end")


def _find_bypassable_routes(
    routes: DataFrame, frontier: Lookup, step: int
) -> DataFrame:
    """Return the outgoing routes (``onward``) of an independent set of low-degree nodes.

    Frontier nodes are excluded because they have not propagated their labels yet.
    """
    low_degree_nodes = (
        routes.selectExpr("stack(2, source, true, end, false) AS (end, leaves)")
        .groupBy("end")
        .agg(F.count_if("leaves").alias("ways"), F.count("*").alias("mentions"))
        .where(f"ways BETWEEN 1 AND {_MAX_BYPASS_DEGREE} AND mentions > ways")
        .selectExpr("end", f"struct(ways, xxhash64({step}, end) AS lot) AS rank")
    )
    ranks = checkpoint(
        frontier.join(low_degree_nodes, spread_by="end", how="left_anti")
    )
    return (
        routes.join(ranks.toDF("source", "own_rank"), "source")
        .join(ranks, "end", "left")
        .groupBy("source")
        .agg(
            F.expr("every(rank IS NULL OR own_rank < rank) AS is_first"),
            F.collect_list(F.struct("end", "hops")).alias("onward"),
        )
        .where("is_first")
        .selectExpr("source AS end", "onward")
    )


def _build_shortcut_routes(bypassed: Lookup, routes: DataFrame) -> DataFrame:
    """Extend each route that ends at a bypassed node along all of that node's outgoing routes."""
    return (
        bypassed.join(routes, spread_by="source", how="left")
        .selectExpr("source", "end", "hops", "explode_outer(onward) AS next")
        .groupBy("source", F.expr("coalesce(next.end, end) AS end"))
        .agg(F.expr("min(hops + coalesce(next.hops, 0)) AS hops"))
        .where("source != end")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, normalise edge direction and remove duplicates."""
    return (
        edges.where("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def _assign_leaders(edges: DataFrame, step: int) -> Lookup:
    """Map each ``_node`` to the ``_leader`` it merges into.

    Each node points to its neighbour with the lowest hash, seeded by ``step``. These pointer chains
    quickly end in a two-node cycle, and the smaller of the two nodes becomes the leader.
    """
    min_hash_neighbour = F.expr(
        f"min(struct(xxhash64({step}, target), target)).target AS _leader"
    )
    pointers = Lookup(
        _symmetrize_edges(edges)
        .groupBy(F.expr("source AS _node"))
        .agg(min_hash_neighbour),
        "_node",
    )
    walks = pointers.table.toDF("start", "end")
    for _ in range(_EXTRA_POINTER_JUMPS):
        walks = _map_to_leaders(
            walks.withColumn("before", F.col("end")), "end", pointers, "start"
        )
    return Lookup(
        walks.selectExpr("start AS _node", "least(before, end) AS _leader"), "_node"
    )


def _compose_leader_mappings(earlier: Lookup, later: Lookup) -> Lookup:
    """Compose two leader mappings, applying ``earlier`` and then ``later``."""
    composed = _map_to_leaders(
        earlier.table.toDF("start", "end"), "end", later, spread_by="start"
    )
    return Lookup(composed.selectExpr("start AS _node", "end AS _leader"), "_node")


def _map_to_leaders(
    df: DataFrame, column: str, leaders: Lookup, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmapped nodes unchanged."""
    joined = leaders.join(
        df.withColumnRenamed(column, "_node"), spread_by=spread_by, how="left"
    )
    return joined.withColumn(column, F.coalesce("_leader", "_node")).drop(
        "_leader", "_node"
    )


def _find_routes_to_chain_ends(
    edges: DataFrame, labelled_nodes: DataFrame
) -> DataFrame:
    """Follow each edge out of an unlabelled ``source`` to its chain's ``end``, counting ``hops``.

    A chain runs through unlabelled nodes with out-degree two. An unfinished route stores its next
    node in ``onward``, and each iteration joins it to the route that continues through that node.
    If an iteration finishes no routes, only closed cycles remain, and those are discarded.
    """
    outgoing_edges = _prune_dead_end_edges(edges, labelled_nodes)
    chain_nodes = (
        outgoing_edges.groupBy(F.col("source").alias("target"))
        .agg(
            F.count("*").alias("ways"),
            F.min("target").alias("a"),
            F.max("target").alias("b"),
        )
        .where("ways = 2")
    )
    routes = checkpoint(
        Lookup(chain_nodes, "target")
        .join(outgoing_edges, spread_by="source", how="left")
        .selectExpr(
            "source",
            "target AS via",
            "target AS end",
            "CASE source WHEN a THEN b WHEN b THEN a END AS onward",
            "1L AS hops",
        )
    )
    previous_unfinished_count = None
    while True:
        unfinished_count = routes.where("onward IS NOT NULL").count()
        if unfinished_count in (0, previous_unfinished_count):
            break
        previous_unfinished_count = unfinished_count
        routes = checkpoint(_apply_path_doubling(routes))
    return routes.where("onward IS NULL").select("source", "end", "hops")


def _prune_dead_end_edges(edges: DataFrame, labelled_nodes: DataFrame) -> DataFrame:
    """Return the outgoing edges of unlabelled nodes, excluding edges into unlabelled leaves."""
    labelled_lookup = Lookup(labelled_nodes.selectExpr("node AS source"), "source")
    outgoing_edges = checkpoint(
        labelled_lookup.join(
            _symmetrize_edges(_deduplicate_edges(edges)),
            spread_by="target",
            how="left_anti",
        )
    )
    dead_ends = (
        outgoing_edges.groupBy(F.expr("source AS target")).count().where("count = 1")
    )
    return Lookup(dead_ends, "target").join(
        outgoing_edges, spread_by="source", how="left_anti"
    )


def _apply_path_doubling(routes: DataFrame) -> DataFrame:
    # Each route is the continuation of at most one other, so the join key is not skewed.
    continuations = routes.selectExpr(
        "source AS end", "via AS onward", "struct(end, onward, hops) AS rest"
    )
    extended_routes = routes.join(continuations, ["end", "onward"]).selectExpr(
        "source", "via", "rest.end", "rest.onward", "hops + rest.hops AS hops"
    )
    return routes.where("onward IS NULL").unionByName(extended_routes)
