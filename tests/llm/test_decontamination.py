"""Test winnowing-based decontamination against a brute-force n-gram search."""

import re

import pytest

from meterhouse.llm.decontamination import find_benchmark_overlaps
from meterhouse.runtime.session import create_local_dataframe
from tests.llm.prose import EDGE_CASE_TEXTS, RandomTextGenerator, ascii_lower

ITEM_SCHEMA = "item_id long, text string"


def bare_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def overlaps_by_brute_force(texts, items):
    ngram_index = {}
    for item_id, text in items:
        words = bare_words(text)
        for start in range(
            max(len(words) - 9, 1) if words and item_id is not None else 0
        ):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    overlaps = {}
    for doc_id, words in enumerate(map(bare_words, texts)):
        for length in {*map(len, ngram_index)}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    positions, matched_ids = overlaps.setdefault(doc_id, (set(), set()))
                    positions.update(range(start, start + length))
                    matched_ids.update(item_ids)
    return overlaps


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_finds_all_ngram_overlaps(spark, docs_of, setting, broadcast_limit):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = RandomTextGenerator(1)
    words = rng.words(40)
    binary_text = " ".join(rng.choices("ab", k=60))
    items = [
        (1, " ".join(words)),
        (2, " ".join(words[25:])),
        (2, "Short one"),
        (3, binary_text),
    ]
    items += [
        (4, "ha " * 12),
        (5, "É"),
        (6, rng.text(7)),
        (7, None),
        (8, "?!"),
        (None, "one"),
    ]
    texts = [
        *(
            " ".join([*rng.words(n), *words[n : n + size]])
            for n in range(14)
            for size in (9, 10)
        ),
        *(" ".join(rng.choices("ab", k=30)) for _ in range(20)),
        ", ".join(words).title() + " " + rng.text(30_000) + " " + "-".join(words[3:17]),
        *(
            "ha " * 9,
            "HA " * 45,
            "a SHORT, one",
            "shorter one",
            "é",
            f"x {items[6][1]} y",
        ),
        *EDGE_CASE_TEXTS,
    ]
    result = find_benchmark_overlaps(
        docs_of(texts), create_local_dataframe(spark, items + items, ITEM_SCHEMA)
    )
    assert overlaps_by_brute_force(texts, items) == {
        row.doc_id: (
            {pos for span in row.spans for pos in range(*span)},
            set(row.item_ids),
        )
        for row in result.collect()
    }


def test_empty_benchmark_returns_no_overlaps(spark, docs_of):
    assert find_benchmark_overlaps(
        docs_of(["some words"]), create_local_dataframe(spark, [], ITEM_SCHEMA)
    ).isEmpty()
