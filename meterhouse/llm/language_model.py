"""Score texts with an n-gram model of the corpus, implemented as a weighted backoff automaton.

Each order is smoothed towards the next lower order with a Dirichlet prior (MacKay and Peto, 1995),
and unigrams use add-one smoothing:

    p(w | h) = (count(h w) + strength * p(w | h without its first token)) / (count(h) + strength)

The automaton's states are histories and its arcs are observed n-grams. Any other token follows the
failure arc to the shorter history, with weight strength / (count(h) + strength), as in Allauzen,
Mohri and Roark (2003). The full automaton grows with the corpus and is never materialized: each
block of documents builds only the part that it can reach.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import arrays
from meterhouse.llm.corpus import get_document_texts
from meterhouse.llm.word_blocks import TOKENS_PER_SHARD, WordBlock, WordBlocks

# Dirichlet prior strengths for one- and two-token histories, giving a trigram model.
SMOOTHING_STRENGTHS = (3000.0, 100.0)

_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)
_LANE_TOKENS = 64
_ROOT = 0


def score_texts(
    docs: DataFrame,
    held_out: Column,
    strengths: Sequence[float] = SMOOTHING_STRENGTHS,
    shard_size: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Train on documents not matching ``held_out``, a predicate on doc_id, and score all documents.

    A text is tokenized into words plus an end marker, so an empty text has one token. ``score`` is
    its log10 probability, and ``base_score`` is the same under an add-one unigram model.
    ``n_known`` counts how many of its ``n_tokens`` were seen in training, and ``train_tokens`` is
    the training token count. Out-of-vocabulary words are treated as one word with count zero. With
    no training data, all scores are 0. See ``corpus`` for how irregular rows are handled.
    """
    is_training = ~F.coalesce(held_out, F.lit(False))
    blocks = WordBlocks(get_document_texts(docs), is_training, shard_size)
    ngram_counts = [
        blocks.count(functools.partial(_weighted_ngrams, order=order))
        for order in range(1, len(strengths) + 2)
    ]
    train_tokens, vocab_size = (
        ngram_counts[0].agg(F.sum("total"), F.sum("kinds")).first()
    )

    def score_block(block: WordBlock, counts: list[np.ndarray]) -> pa.Table:
        automaton = _Automaton(block, counts, train_tokens + vocab_size + 1, strengths)
        doc_starts = arrays.lengths_to_offsets(block.n_tokens)[:-1]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": block.is_counted == 0,
                "n_tokens": block.n_tokens,
                "n_known": np.add.reduceat(
                    automaton.is_known[block.tokens], doc_starts, dtype="i8"
                ),
                "train_tokens": np.full(len(doc_starts), train_tokens),
                "base_score": np.add.reduceat(
                    automaton.base_weights[block.tokens], doc_starts
                ),
                "score": np.add.reduceat(automaton.traverse(block.tokens), doc_starts),
            }
        )

    return blocks.visit(ngram_counts, score_block, _SCHEMA)


def _ngram_ends(block: WordBlock, order: int) -> np.ndarray:
    """Return the end positions of the n-grams that do not begin before the start marker."""
    return np.flatnonzero(block.places + 2 >= order)


def _weighted_ngrams(block: WordBlock, order: int) -> tuple[np.ndarray, np.ndarray]:
    ends = _ngram_ends(block, order)
    weights = np.repeat(block.is_counted, block.n_tokens)
    return block.ngrams(order, across_start=True)[ends], weights[ends]


class _Automaton:
    """The states and arcs reachable by one block's n-grams. Weights are in log10 space."""

    def __init__(
        self,
        block: WordBlock,
        counts: list[np.ndarray],
        unigram_denominator: int,
        strengths: Sequence[float],
    ) -> None:
        self._width = len(block.vocabulary)
        self._end_mark = block.end_mark
        self._memory = len(strengths)

        # The root has an arc for every token, and a token's unigram state is 1 + token.
        used_tokens = np.flatnonzero(np.bincount(block.tokens))
        history_counts = np.zeros(self._width, np.int64)
        history_counts[used_tokens] = counts[0][
            arrays.distinct_hashes(block.vocabulary[used_tokens])[1]
        ]
        probability = (history_counts + 1) / unigram_denominator
        self.is_known = history_counts > 0
        self.base_weights = np.log10(probability)
        tokens = np.arange(self._width)
        arcs = [(tokens, 1 + tokens if strengths else 0 * tokens, self.base_weights)]
        failure_arcs = [(np.array([_ROOT]), np.zeros(1))]

        ngram_ids = block.tokens
        state_offset = 1
        backoff_states = np.full(self._width, _ROOT)
        for order, strength in enumerate(strengths, start=2):
            failure_arcs.append(
                (backoff_states, np.log10(strength / (history_counts + strength)))
            )
            ends = _ngram_ends(block, order)
            inverse = arrays.distinct_hashes(
                block.ngrams(order, across_start=True)[ends]
            )[1]
            ngram_counts = counts[order - 1]
            example_ends = np.empty(len(ngram_counts), np.int64)
            example_ends[inverse] = ends
            history = ngram_ids[example_ends - 1]
            suffix = ngram_ids[example_ends]
            token = block.tokens[example_ends]

            probability = ngram_counts + strength * probability[suffix]
            probability /= history_counts[history] + strength
            source = state_offset + history
            backoff_states = state_offset + suffix
            state_offset += len(history_counts)
            target = (
                backoff_states
                if order == len(counts)
                else state_offset + np.arange(len(example_ends))
            )
            target = np.where(token == self._end_mark, 1 + self._end_mark, target)
            arc_columns = (source * self._width + token, target, np.log10(probability))
            arcs.append(tuple(column[ngram_counts > 0] for column in arc_columns))

            history_counts = ngram_counts
            ngram_ids = np.zeros(len(block.tokens), np.int64)
            ngram_ids[ends] = inverse

        labels, self._targets, self._weights = map(
            np.concatenate, zip(*arcs, strict=True)
        )
        self._labels = pd.Index(labels)
        self._fallbacks, self._penalties = map(
            np.concatenate, zip(*failure_arcs, strict=True)
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        A state depends only on the last few tokens, so the sequence is split into lanes that are
        processed in lockstep. Each lane first reads the tokens before it to initialize its state.
        """
        padding = (self._memory, -len(tokens) % _LANE_TOKENS)
        padded = np.pad(tokens, padding, constant_values=self._end_mark)
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        steps = range(self._memory + _LANE_TOKENS)
        weights = [self._advance(states, padded[lane_starts + step]) for step in steps]
        return np.stack(weights[self._memory :], axis=1).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by its token, following failure arcs until an arc matches."""
        weights = np.zeros(len(states))
        active_lanes = np.arange(len(states))
        while len(active_lanes):
            labels = states[active_lanes] * self._width + tokens[active_lanes]
            arcs = self._labels.get_indexer(labels)
            has_arc = arcs >= 0
            matched_lanes = active_lanes[has_arc]
            arcs = arcs[has_arc]
            active_lanes = active_lanes[~has_arc]
            weights[matched_lanes] += self._weights[arcs]
            states[matched_lanes] = self._targets[arcs]
            weights[active_lanes] += self._penalties[states[active_lanes]]
            states[active_lanes] = self._fallbacks[states[active_lanes]]
        return weights
