"""Corpus-wide word n-gram counts, joined back to the documents that contain them.

One row per n-gram would shuffle ten times the corpus size, so documents are tokenised once into
blocks of a few megabytes. A block requests each of its distinct n-grams once, in one packed row per
shard, and the shard responds with the totals in the same order. This avoids skew from frequent
words, and no count table is ever broadcast or collected.

Words and n-grams are identified by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import arrays
from meterhouse.llm.frames import materialize
from meterhouse.operators.frames import union_all

TOKENS_PER_SHARD = 1_500_000

_PACKED_FIELDS = ("doc_ids", "is_counted", "n_tokens", "tokens", "vocabulary")
_BLOCK_SCHEMA = "block_id long, size long, " + ", ".join(
    f"{f} binary" for f in _PACKED_FIELDS
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordBlock:
    """Whole documents concatenated into ``tokens``, each followed by an end-of-document token.

    A token is an index into ``vocabulary``, an array of fingerprints whose last entry is the
    end-of-document marker.
    """

    doc_ids: np.ndarray
    is_counted: np.ndarray
    n_tokens: np.ndarray
    tokens: np.ndarray
    vocabulary: np.ndarray

    @property
    def end_mark(self) -> int:
        """The end-of-document token."""
        return len(self.vocabulary) - 1

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each token within its document."""
        return arrays.positions_in_runs(self.n_tokens)[1]

    def ngrams(self, order: int, *, across_start: bool) -> np.ndarray:
        """Return the fingerprint of the n-gram of up to ``order`` tokens ending at each token.

        N-grams are truncated at the start of the document. With ``across_start``, the preceding
        end-of-document token counts as the document's first token.
        """
        word_hashes = self.vocabulary.view(np.uint64)[self.tokens]
        context_lengths = self.places + across_start
        ngram_hashes = word_hashes
        for lag in range(1, order):
            extended_hashes = (
                ngram_hashes ^ (ngram_hashes >> np.uint64(31))
            ) * _HASH_MULTIPLIER + np.roll(word_hashes, lag)
            ngram_hashes = np.where(
                context_lengths >= lag, extended_hashes, ngram_hashes
            )
        return ngram_hashes.view(np.int64)


# Returns the fingerprints to count for a block and the weight of each occurrence.
OccurrenceExtractor = Callable[[WordBlock], tuple[np.ndarray, np.ndarray]]


class WordBlocks:
    """A corpus tokenised into blocks, split on ASCII whitespace and with A-Z lowercased."""

    def __init__(self, texts: DataFrame, is_counted: Column, shard_size: int) -> None:
        docs = texts.select(
            "doc_id", "text", is_counted.cast("long").alias("is_counted")
        )
        self._table = materialize(docs.mapInArrow(_build_blocks, _BLOCK_SCHEMA))
        self._shards = (
            self._table.agg(F.sum("size")).first()[0] or 0
        ) // shard_size + 1

    def count(self, extract_occurrences: OccurrenceExtractor) -> DataFrame:
        """Count fingerprints across the corpus and return one response per block and shard.

        Across all responses, ``total`` sums to the number of counted occurrences and ``kinds`` to
        the number of distinct fingerprints among them.
        """
        n_shards = self._shards

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    block = _unpack_block(batch, row_index)
                    yield _build_count_requests(
                        block.doc_ids[0], *extract_occurrences(block), n_shards
                    )

        requests = self._table.mapInArrow(
            build_requests, "block_id long, shard long, gaps binary, n binary"
        )
        response_schema = (
            "block_id long, shard long, counts binary, total long, kinds long"
        )
        return materialize(
            requests.groupBy("shard").applyInArrow(
                _resolve_count_requests, response_schema
            )
        )

    def visit(
        self,
        count_dfs: Sequence[DataFrame],
        func: Callable[[WordBlock, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its counts.

        ``func`` receives one array of counts per DataFrame in ``count_dfs``, in fingerprint order.
        """

        def apply_with_counts(block: pa.Table, responses: pa.Table) -> pa.Table:
            count_chunks = [[np.empty(0, np.int64)] for _ in range(n_count_dfs)]
            for response in responses.sort_by("shard").to_pylist():
                count_chunks[response["answer"]].append(
                    arrays.unpack_integers(response["counts"])
                )
            return func(
                _unpack_block(block, 0),
                [np.concatenate(chunks) for chunks in count_chunks],
            )

        n_count_dfs = len(count_dfs)
        responses = union_all(
            count_df.select("block_id", "shard", "counts", F.lit(index).alias("answer"))
            for index, count_df in enumerate(count_dfs)
        )
        cogrouped = self._table.groupBy("block_id").cogroup(
            responses.groupBy("block_id")
        )
        return cogrouped.applyInArrow(apply_with_counts, schema)


def _build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches):
        words, tokens, n_words = arrays.split_words(pc.ascii_lower(batch["text"]))
        word_bytes = [
            *words.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            b"\n",
        ]
        block = WordBlock(
            doc_ids=batch["doc_id"].to_numpy(),
            is_counted=batch["is_counted"].to_numpy(),
            n_tokens=n_words + 1,
            tokens=np.insert(tokens, np.cumsum(n_words), len(words)),
            vocabulary=np.fromiter(
                map(xxhash.xxh3_64_intdigest, word_bytes), "u8"
            ).view("i8"),
        )
        packed = {
            name: [arrays.pack_integers(getattr(block, name))]
            for name in _PACKED_FIELDS
        }
        yield pa.record_batch(
            {"block_id": block.doc_ids[:1], "size": [len(block.tokens)]} | packed
        )


def _unpack_block(blocks: pa.RecordBatch | pa.Table, row_index: int) -> WordBlock:
    return WordBlock(
        **{
            name: arrays.unpack_integers(blocks[name][row_index].as_py())
            for name in _PACKED_FIELDS
        }
    )


def _build_count_requests(
    block_id: int, keys: np.ndarray, weights: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build one request per shard, range-partitioning the keys to preserve their sort order."""
    keys, inverse = arrays.distinct_hashes(keys)
    counts = np.bincount(inverse, weights).astype(np.int64)
    shard_ids = ((keys >> 32) + 2**31) * n_shards >> 32
    starts = arrays.run_starts(shard_ids)
    shard_slices = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    return pa.record_batch(
        {
            "block_id": np.full(len(shard_slices), block_id),
            "shard": shard_ids[starts],
            "gaps": pa.array(
                (
                    arrays.pack_integers(np.diff(keys[s], prepend=0))
                    for s in shard_slices
                ),
                "binary",
            ),
            "n": pa.array(
                (arrays.pack_integers(counts[s]) for s in shard_slices), "binary"
            ),
        }
    )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    keys = [
        np.cumsum(arrays.unpack_integers(deltas))
        for deltas in questions["gaps"].to_pylist()
    ]
    counts = np.concatenate(
        [arrays.unpack_integers(packed) for packed in questions["n"].to_pylist()]
    )
    offsets = arrays.lengths_to_offsets([len(request_keys) for request_keys in keys])
    inverse = arrays.distinct_hashes(np.concatenate(keys))[1]
    totals = np.bincount(inverse, counts).astype(np.int64)
    is_first_row = np.arange(len(questions)) == 0
    return pa.table(
        {
            "block_id": questions["block_id"],
            "shard": questions["shard"],
            "counts": [
                arrays.pack_integers(totals[inverse[start:end]])
                for start, end in pairwise(offsets)
            ],
            "total": is_first_row * totals.sum(),
            "kinds": is_first_row * np.count_nonzero(totals),
        }
    )
