"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import pytest

from meterhouse.llm import jaccard_join
from meterhouse.llm.jaccard_join import find_document_links, cluster_similar_documents
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    find_similarity_roots,
    spaced_words,
)


def shingle_sets(texts, width):
    return {
        doc_id: {
            tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
        }
        - {()}
        for doc_id, words in enumerate(map(spaced_words, texts))
    }


def components_by_brute_force(texts, width, threshold_pct):
    sets = shingle_sets(texts, width)
    return sorted(
        (n, len(sets[n]), root)
        for n, root in find_similarity_roots(sets, threshold_pct).items()
    )


@pytest.mark.parametrize("boundary", [None, 0, 40, 10_000])
def test_components_are_independent_of_size_boundary(docs_of, boundary):
    rng = RandomTextGenerator(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for size in (8, 13, 44, 50, 120):
        base = rng.words(size)
        texts += [
            rng.edited(" ".join(base), edits) for edits in (0, 0, 1, 1, 1, 2, 2, 3, 4)
        ]
        texts += [
            " ".join(base + rng.words(extra))
            for extra in (1, 2, size // 4 - 1, size // 4)
        ]
    chain = rng.words(200)
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 140, 5)]
    rng.shuffle(texts)
    result = cluster_similar_documents(
        docs_of(texts), boundary=boundary, shard_size=900
    )
    assert sorted(result.collect()) == components_by_brute_force(texts, 5, 80)


@pytest.mark.parametrize("percent", [50, 70])
def test_clusters_small_sets_of_frequent_tokens(docs_of, percent):
    rng = RandomTextGenerator(percent)
    vocab = rng.words(40)
    texts = [" ".join(rng.sample(vocab, rng.randint(1, 6))) for _ in range(150)]
    result = cluster_similar_documents(
        docs_of(texts), shingle_words=1, percent=percent, boundary=4
    )
    assert sorted(result.collect()) == components_by_brute_force(texts, 1, percent)


@pytest.mark.parametrize("boundary", [0, 60])
def test_lists_and_counts_all_links_within_clusters(docs_of, boundary):
    rng = RandomTextGenerator(3)
    base, chain = rng.text(120), rng.words(100)
    texts = [base] * 3 + [rng.edited(base, edits) for edits in (1, 1, 1, 1, 2, 2, 3, 9)]
    texts += [
        " ".join(chain[start : start + 62 + start % 5]) for start in range(0, 30, 2)
    ]
    texts += texts[::4] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    sets = shingle_sets(texts, 5)
    canonical = {
        a: min(b for b in sets if sets[b] == x) if x else a for a, x in sets.items()
    }
    neighbors = {
        a: [
            b
            for b, y in sets.items()
            if x and a != b and 5 * len(x & y) >= 4 * len(x | y)
        ]
        for a, x in sets.items()
    }
    links = find_document_links(docs_of(texts), boundary=boundary)
    assert sorted(links.documents.collect()) == [
        (a, canonical[a], len(neighbors[a])) for a in sets
    ]
    assert sorted(links.pairs.collect()) == [
        (a, b)
        for a in sets
        for b in neighbors[a]
        if canonical[a] == a < b == canonical[b]
    ]


def test_long_texts_are_compared_without_truncation(docs_of):
    rng = RandomTextGenerator(2)
    prefix = rng.text(20_000)
    suffix = rng.text(10_000)
    texts = [
        prefix + suffix,
        prefix + rng.text(10_000),
        rng.edited(prefix, 50) + suffix,
    ]
    result = cluster_similar_documents(docs_of(texts)).orderBy("doc_id")
    assert [row.component_id for row in result.collect()] == [0, 1, 0]


def test_uses_subsets_when_posting_lists_contain_many_dissimilar_sets(spark):
    def choose_boundary(small_set_expr):
        elements = (
            f"if(id < 1900, {small_set_expr}, sequence(id * 1000 + 1, id * 1000 + 200))"
        )
        sets_df = spark.range(2000).selectExpr("id AS node", f"{elements} AS elements")
        sized_df = sets_df.selectExpr(
            "*", "size(elements) AS size", "int(size * 0.8) AS needs"
        )
        return jaccard_join._choose_size_boundary(sized_df)

    assert 10 <= choose_boundary("array_append(sequence(1L, 9L), -id)") < 200
    assert choose_boundary("sequence(1L, 40L)") == 0
