"""Test substring deduplication against a brute-force substring index."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.llm.suffix_dedup import (
    longest_previous_factors,
    remove_duplicate_substrings,
)
from tests.llm.prose import EDGE_CASE_TEXTS, RandomTextGenerator


def deduplicate_by_brute_force(texts, width, keep_first):
    """Return the remaining bytes and the number of removed spans for each document."""
    contents = {doc_id: (texts[doc_id] or "").encode() for doc_id in sorted(texts)}
    substring_index = defaultdict(list)
    for doc_id, content in contents.items():
        for start in range(len(content) - width + 1):
            substring_index[content[start : start + width]].append((doc_id, start))
    removal_masks = {
        doc_id: np.zeros(len(content), bool) for doc_id, content in contents.items()
    }
    for occurrences in substring_index.values():
        for doc_id, start in occurrences[keep_first:] if len(occurrences) > 1 else ():
            removal_masks[doc_id][start : start + width] = True
    return {
        doc_id: (
            np.frombuffer(content, np.uint8)[~removal_masks[doc_id]].tobytes(),
            np.count_nonzero(np.diff(removal_masks[doc_id], prepend=0) == 1),
        )
        for doc_id, content in contents.items()
    }


def kept(result):
    return {row.doc_id: (bytes(row.kept), len(row.spans)) for row in result.collect()}


@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(text):
    def lcp_length(a, b):
        return len(os.path.commonprefix([text[a:], text[b:]]))

    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_array = [0, *map(lcp_length, suffix_array, suffix_array[1:])]
    factors, sources = longest_previous_factors(
        np.array(suffix_array), np.array(lcp_array)
    )
    for start, factor, source in zip(suffix_array, factors, sources, strict=True):
        assert factor == max(
            (lcp_length(start, earlier) for earlier in range(start)), default=0
        )
        assert (
            factor == 0
            or suffix_array[source] < start
            and lcp_length(start, suffix_array[source]) == factor
        )


@pytest.mark.parametrize(
    ("width", "keep_first", "sort_bytes"),
    [
        (400, False, 2**26),
        (400, True, 400 * 300),
        (23, False, 23 * 60),
        (23, True, 2**26),
    ],
)
def test_deduplicates_documents_shared_passages_and_periodic_text(
    docs_of, width, keep_first, sort_bytes
):
    generator = RandomTextGenerator(width)
    passage = generator.text(90)
    body = generator.text(300)
    boundary_text = "x" + "0123456789abcdefghijklmn" * 20
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generator.text(n * 7)} {passage} {generator.text(30)}" for n in range(12)),
        *(body, body, generator.edited(body, 1), generator.edited(body, 3), body[500:]),
        *(
            "a" * width,
            "b" * (width + 1),
            "c" * 5000,
            "é😀" * 300,
            "xyz" * (width // 3 + 2),
        ),
        *(
            f"<{boundary_text[: width - 1]}>",
            f"[{boundary_text[: width - 1]}]",
            "d" * (width - 1),
            "d",
        ),
        "".join(generator.choices("ef", k=3000)),
        f"{(repeated_text := generator.text(80))} {generator.text(25_000)} {repeated_text}",
    ]
    generator.shuffle(texts)
    result = remove_duplicate_substrings(docs_of(texts), width, keep_first, sort_bytes)
    assert kept(result) == deduplicate_by_brute_force(
        dict(enumerate(texts)), width, keep_first
    )


def test_keeps_first_occurrence_and_returns_valid_utf8(docs_of):
    result = remove_duplicate_substrings(
        docs_of({7: "12 abcdé", 3: "abcdè!"}), min_bytes=5
    )
    assert {
        row.doc_id: (row.text, [*map(tuple, row.spans)]) for row in result.collect()
    } == {
        3: ("abcdè!", []),
        7: ("12 �", [(3, 8)]),
    }
