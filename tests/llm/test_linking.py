"""Test union-find and bucket probing against pure-Python reference results."""

import itertools
import random

from meterhouse.llm.linking import connect_buckets, union_find
from meterhouse.runtime.session import create_local_dataframe
from tests.llm.prose import find_component_roots


def without_roots(roots):
    return {node: root for node, root in roots.items() if node != root}


def test_union_find_on_chain_star_and_random_graphs(spark, no_broadcasts):
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(rng.sample(range(100, 200), 100)),
    ]
    edges += [(299, leaf) for leaf in range(200, 300)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    forest = union_find(
        create_local_dataframe(spark, edges, "a long, b long")
    ).collect()
    assert sorted(forest) == sorted(
        without_roots(find_component_roots(range(500), edges)).items()
    )


def test_finds_edges_missed_by_initial_probes(spark):
    postings = spark.range(300).selectExpr("0 AS bucket", "id AS node")
    forest = connect_buckets(
        postings, lambda pairs: pairs.where("a > 0 AND a + 150 = b")
    )
    assert dict(forest.collect()) == {node + 150: node for node in range(1, 150)}


def test_extra_pairs_are_verified_with_or_without_buckets(spark):
    postings = create_local_dataframe(spark, [(0, 2), (0, 3)], "bucket long, node long")
    extra_df = create_local_dataframe(spark, [(1, 2), (1, 2), (3, 9)], "a long, b long")
    for members, expected in (postings, {2: 1, 3: 1}), (postings.limit(0), {2: 1}):
        forest = connect_buckets(
            members, lambda pairs: pairs.where("b < 9"), extra_pairs=extra_df
        )
        assert dict(forest.collect()) == expected


def test_comparison_count_is_linear_for_large_duplicate_cluster(spark):
    pair_counts = []

    def match_all_except_outlier(pairs):
        pair_counts.append(pairs.count())
        return pairs.where("a != 77 AND b != 77")

    postings = spark.range(5000).selectExpr(
        "explode(array(1, 2, 3)) AS bucket", "id AS node"
    )
    forest = connect_buckets(postings, match_all_except_outlier)
    assert forest.where("root = 0").count() == forest.count() == 4998
    assert sum(pair_counts) < 2 * 5000
