"""Test bin completion against brute force and tokenized pieces against the tokenizer's output."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterhouse.llm.bin_completion import best_fit_decreasing, complete_bins
from meterhouse.llm.packing import (
    pack_pieces,
    tokenize_in_pieces,
    resolve_tokenizer_path,
)
from tests.llm.prose import EDGE_CASE_TEXTS, RandomTextGenerator


def can_pack(sizes, capacities):
    if not sizes:
        return True
    return any(
        can_pack(
            sizes[1:], [*capacities[:n], capacity - sizes[0], *capacities[n + 1 :]]
        )
        for n, capacity in enumerate(capacities)
        if capacity >= sizes[0] and capacity not in capacities[:n]
    )


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(itertools.chain(*bins)) == sorted(sizes)
    assert all(0 < sum(items) <= capacity for items in bins)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(5, 14), max_size=13))
def test_small_cases_are_packed_optimally(sizes):
    bins = complete_bins(sizes, 30, effort=10**6)
    assert_valid_packing(bins, sizes, 30)
    assert not sizes or not can_pack(
        sorted(sizes, reverse=True), [30] * (len(bins) - 1)
    )


@pytest.mark.parametrize("effort", [0, 10, 5000])
def test_bin_completion_never_uses_more_bins_than_best_fit(effort):
    rng = random.Random(1)
    sizes = [rng.randint(400, 900) for _ in range(900)]
    bins = complete_bins(sizes, 2048, effort)
    best_fit = best_fit_decreasing(sizes, 2048)
    assert_valid_packing(bins, sizes, 2048)
    assert len(bins) <= len(best_fit) * (0.95 if effort > 1000 else 1)


def test_search_continues_after_suboptimal_improvement():
    sizes = [5, 4, 3, 3, 3, 2] + [9] * 12
    assert (
        len(best_fit_decreasing(sizes, 10)),
        len(complete_bins(sizes, 10, 1000)),
    ) == (15, 14)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_contain_every_token_exactly_once(docs_of, vocabulary):
    generator = RandomTextGenerator(1)
    path = resolve_tokenizer_path(vocabulary)
    texts = [*EDGE_CASE_TEXTS, *(generator.text(n) for n in range(60))]
    texts += [generator.text(3000), "a " * 63, "a " * 64]
    texts += ["It's <|endoftext|> <|ENDOFTEXT|>, 's e ́ ΟΔΟΣ 2024 x\x1cy\x0bz"]
    texts += ["Straße, ÉTÉ!! Naïve... a.b. (so) µ ÿ× ... don't. x'"]
    pieces = tokenize_in_pieces(docs_of(texts), path, capacity=64)
    rows = pack_pieces(pieces, capacity=64, group_pieces=100).collect()

    tokens = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows):
        assert row.start == len(tokens[row.doc_id]) == 64 * row.piece
        assert len(row.ids) == 4 * row.length
        tokens[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    encode = Tokenizer.from_file(path).encode
    for doc_id, text in enumerate(texts):
        assert tokens[doc_id] == [*encode(text or "", add_special_tokens=False).ids, 0]
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 64 and sum(
        sequence_lengths.values()
    ) > 0.97 * 64 * len(sequence_lengths)
