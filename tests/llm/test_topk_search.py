"""Test top-k search against brute-force pairwise scoring."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from meterhouse.llm.topk_search import BlockIndex, top_inner_products
from meterhouse.runtime.session import create_local_dataframe


def top_k_by_brute_force(vectors, query_ids, k):
    weights = {
        vec_id: [math.floor(256 * Fraction(x)) for x in vector]
        for vec_id, vector in vectors.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id in sorted(query_ids & weights.keys()):
        scores = {
            vec_id: max(
                -(2**63), min(sum(map(math.prod, zip(weights[query_id], w))), 2**63 - 1)
            )
            for vec_id, w in weights.items()
            if vec_id != query_id
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        yield from (
            (query_id, n + 1, hit, scores[hit]) for n, hit in enumerate(ranked[:k])
        )


def assert_top_k_matches_brute_force(spark, vectors, every, **search_options):
    df = create_local_dataframe(
        spark, vectors.items(), "vec_id long, embedding array<double>"
    )
    result = top_inner_products(df, df.where(f"vec_id % {every} = 0"), **search_options)
    query_ids = {vec_id for vec_id in vectors if vec_id % every == 0}
    assert sorted(map(tuple, result.collect())) == list(
        top_k_by_brute_force(vectors, query_ids, 5)
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_vectors": 70, "batch_queries": 9}])
def test_handles_ties_and_negative_weights_across_shard_and_batch_sizes(spark, sizes):
    rng = random.Random(1)
    vectors = {n: rng.choices([-0.5, -0.001, 0.0, 0.25], k=4) for n in range(-20, 400)}
    assert_top_k_matches_brute_force(spark, vectors, every=10, **sizes)


def test_handles_invalid_short_and_large_magnitude_vectors(spark):
    edge_cases = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf, 1.0],
        [],
        [0.5],
        [1e30, -1e30],
    ]
    vectors = dict(
        enumerate([*edge_cases, [3e5, 1e-9], [3e5 + 0.01, 0.5], [0.1, 0.2, 0.3]])
    )
    assert_top_k_matches_brute_force(spark, vectors, every=1)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    assert_top_k_matches_brute_force(
        spark, {n: [-1.0 * n, 0.5] for n in range(count)}, every=1
    )


def test_search_prunes_irrelevant_blocks():
    rng = np.random.default_rng(1)
    weights = np.repeat(np.eye(40), 200, axis=0) * rng.integers(50, 200, (8000, 1))
    index = BlockIndex(np.arange(8000), weights)
    _, _, scores = index.search(np.array([0]), weights[:1], k=5)
    assert list(scores) == sorted(weights[1:] @ weights[0], reverse=True)[:5]
    assert index.blocks_scored <= 32
