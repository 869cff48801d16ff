"""Test the n-gram automaton's scores against the smoothing formula applied token by token."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterhouse.llm.language_model import score_texts
from tests.llm.prose import EDGE_CASE_TEXTS, RandomTextGenerator, spaced_words

END = None


def compute_reference_scores(texts, is_held_out, strengths):
    """Return each document's held-out flag, token counts (all, known, training) and both scores."""
    tokens_by_doc = {
        doc_id: (END, *spaced_words(text), END) for doc_id, text in texts.items()
    }
    counts = Counter(
        tokens[end - order : end]
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id)
        for end in range(2, len(tokens) + 1)
        for order in range(1, min(end, len(strengths) + 1) + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)
    scores = {}
    for doc_id, tokens in tokens_by_doc.items():
        base_score = score = 0.0
        for pos, token in enumerate(tokens[1:], start=1):
            p = (counts[token,] + 1) / (total + len(unigram_counts) + 1)
            base_score += math.log10(p)
            for context_len, strength in enumerate(strengths[:pos], start=1):
                context = tokens[pos - context_len : pos]
                p = (counts[*context, token] + strength * p) / (
                    counts[context] + strength
                )
            score += math.log10(p)
        num_known = sum((token,) in counts for token in tokens[1:])
        scores[doc_id] = (
            is_held_out(doc_id),
            len(tokens) - 1,
            num_known,
            total,
            base_score,
            score,
        )
    return scores


def assert_scores(result, expected):
    actual = {row.doc_id: tuple(row)[1:] for row in result.collect()}
    assert actual == {
        doc_id: pytest.approx(row, rel=1e-9) for doc_id, row in expected.items()
    }


@pytest.mark.parametrize("strengths", [(), (4.0,), (5.0, 2.0), (5.0, 2.0, 1.0)])
def test_scores_match_reference_for_each_ngram_order(docs_of, strengths):
    rng = RandomTextGenerator(1)
    vocab = rng.words(12)
    texts = [" ".join(rng.choices(vocab, k=n % 40)) for n in range(90)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        rng.text(20),
        " ".join(rng.choices(vocab, k=30_000)),
    ]
    result = score_texts(
        docs_of(texts), F.expr("doc_id % 4 = 0"), strengths, shard_size=5000
    )
    expected = compute_reference_scores(
        dict(enumerate(texts)), lambda n: n % 4 == 0, strengths
    )
    assert_scores(result, expected)


def test_word_order_affects_score(docs_of):
    texts = ["the cat sat on the mat"] * 30 + ["mat the on sat cat the"]
    held_out_df = score_texts(docs_of(texts), F.expr("doc_id >= 29"), (5.0, 2.0)).where(
        "held_out"
    )
    fluent, shuffled = held_out_df.orderBy("doc_id").collect()
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.score > fluent.base_score > shuffled.score


def test_empty_training_set_yields_zero_scores(docs_of):
    assert_scores(
        score_texts(docs_of(["a b"]), F.lit(True)), {0: (True, 3, 0, 0, 0.0, 0.0)}
    )
