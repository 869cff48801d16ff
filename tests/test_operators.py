"""Tests for the generic operators against brute force on small graphs and skewed tables."""

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterhouse.operators import graph
from meterhouse.operators.itemsets import (
    SUBSET_ENUMERATION_LIMIT,
    find_frequent_itemsets,
)
from meterhouse.operators.lookup import Lookup, salted_join
from meterhouse.operators.ranking import with_running_cost
from tests.builders import rows

EDGE_SCHEMA = "source string, target string"


def make_chain_edges(prefix, length):
    return list(itertools.pairwise(f"{prefix}{number}" for number in range(length)))


def make_mixed_graph():
    """Build a long chain with leaves, a cycle, a star, a self-loop, duplicate and random edges."""
    rng = random.Random(7)
    return [
        *make_chain_edges("c", 300),
        *((f"c{number}", f"leaf{number}") for number in range(0, 300, 2)),
        *make_chain_edges("ring", 9),
        ("ring8", "ring0"),
        *(("hub", f"spoke{number}") for number in range(150)),
        ("alone", "alone"),
        ("c1", "c0"),
        *((f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(60)),
    ]


def bfs_distances(edges, start):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    distances, frontier = {}, {start}
    for hops in itertools.count():
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - distances.keys()


def skewed_rows(spark):
    return spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_matches_regular_join(spark, no_broadcasts, how):
    fact_df = skewed_rows(spark)
    dim_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    lookup = Lookup(dim_df, "key")
    assert not lookup.is_small
    assert rows(lookup.join(fact_df, spread_by="id", how=how)) == rows(
        fact_df.join(dim_df, "key", how)
    )


def test_lookup_is_broadcast_based_on_measured_size(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "2KB")
    assert Lookup(spark.range(10), "id").is_small
    assert not Lookup(
        spark.range(10).withColumn("text", F.repeat(F.lit("x"), 500)), "id"
    ).is_small


def test_salted_join_distributes_hot_key_across_partitions(
    spark, no_broadcasts, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = salted_join(
        skewed_rows(spark), spark.range(9000).toDF("key"), ["key"], spread_by="id"
    )
    partition_counts = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == 0)
    )
    assert (
        max(hot_key_count for _, hot_key_count in partition_counts.collect()) < 3000 / 2
    )


def test_running_cost_is_exact_across_range_partitions(make, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    costs = [(f"r{n:03d}", Decimal(n % 7 - 2) + Decimal("1e-22")) for n in range(300)]
    ranked_df = with_running_cost(
        make.table("id string, cost decimal(38,22)", costs),
        [F.desc("cost"), F.asc("id")],
    )
    ordered = sorted(costs, key=lambda row: (-row[1], row[0]))
    running_totals = itertools.accumulate(cost for _, cost in ordered)
    expected = [
        (rank, row[0], total)
        for rank, (row, total) in enumerate(zip(ordered, running_totals), 1)
    ]
    assert rows(ranked_df, "cost_rank", "id", "cumulative_cost") == expected


def test_connected_components_match_bfs(make):
    edges = make_mixed_graph()
    nodes = {node for edge in edges for node in edge} | {"unlinked"}
    nodes_df = make.table("id string", zip(nodes))
    result = graph.with_connected_components(
        nodes_df, "id", make.table(EDGE_SCHEMA, edges)
    )
    components = defaultdict(set)
    for row in result.collect():
        components[row.component].add(row.id)
    assert set(map(frozenset, components.values())) == {
        frozenset(bfs_distances(edges, n)) for n in nodes
    }


def test_isolated_nodes_form_singleton_components(make):
    result = graph.with_connected_components(
        make.table("id string", zip("ab")), "id", make.table(EDGE_SCHEMA, [])
    )
    assert rows(result, "id", "component") == [("a", "a"), ("b", "b")]


def test_nearest_labels_match_bfs_and_converge_in_few_iterations(make, monkeypatch):
    edges = make_mixed_graph()
    labels = {
        "c0": "b",
        "c10": "a",
        "spoke1": "z",
        "spoke2": "y",
        "n1": "k",
        "n2": "j",
        "far": "x",
    }
    candidates = defaultdict(list)
    for start, label in labels.items():
        for node, hops in bfs_distances(edges, start).items():
            candidates[node].append((hops, label))

    calls, checkpoint = [], graph.checkpoint
    monkeypatch.setattr(
        graph, "checkpoint", lambda df: calls.append(1) or checkpoint(df)
    )
    result = graph.find_nearest_labels(
        make.table(EDGE_SCHEMA, edges),
        make.table("node string, label string", labels.items()),
    )
    assert rows(result, "node", "hops", "label") == sorted(
        (n, *min(c)) for n, c in candidates.items()
    )
    assert len(calls) < 25


def test_nearest_labels_converge_in_few_iterations_on_ladder_graph(make, monkeypatch):
    cross_edges = [(f"a{n}", f"b{n}") for n in range(1000)]
    edges = cross_edges + [
        edge for chain in zip(*cross_edges) for edge in itertools.pairwise(chain)
    ]
    calls, next_frontier = [], graph._next_frontier
    monkeypatch.setattr(
        graph, "_next_frontier", lambda *args: calls.append(1) or next_frontier(*args)
    )
    labels = make.table("node string, label string", [("a0", "x")])
    result = graph.find_nearest_labels(make.table(EDGE_SCHEMA, edges), labels)
    assert dict(rows(result, "node", "hops")) == bfs_distances(edges, "a0")
    assert len(calls) <= 40


@pytest.mark.parametrize("longest", [4, SUBSET_ENUMERATION_LIMIT + 3])
def test_frequent_itemsets_match_brute_force(make, longest):
    rng = random.Random(longest)
    baskets = [
        (sorted(rng.sample("abcdefghijkl", size)), n % 3 + 1, Decimal(n - 9))
        for n, size in enumerate(rng.randint(1, longest) for _ in range(60))
    ]
    support, cost = Counter(), Counter()
    for items, record_count, basket_cost in baskets:
        for size in range(1, len(items) + 1):
            for subset in itertools.combinations(items, size):
                support[subset] += record_count
                cost[subset] += basket_cost

    baskets_df = make.table(
        "items array<string>, records bigint, cost decimal(38,22)", baskets
    )
    expected = sorted(
        (list(s), support[s], cost[s]) for s in support if support[s] >= 6
    )
    assert rows(find_frequent_itemsets(baskets_df, 6)) == expected


def test_infrequent_large_basket_avoids_full_subset_enumeration(make):
    items = [f"t{number:02d}" for number in range(60)]
    baskets = [(items, 1, Decimal(1)), *(([item], 5, Decimal(1)) for item in items)]
    baskets_df = make.table(
        "items array<string>, records bigint, cost decimal(38,22)", baskets
    )
    assert rows(find_frequent_itemsets(baskets_df, 5)) == [
        ([item], 6, 2) for item in items
    ]
