"""Sequence packing for tokenised documents, aiming to minimise the number of training sequences.

Pieces are hash-partitioned into groups so that each group reflects the corpus's length distribution.
Each group is then packed by bin completion. Only piece lengths are shuffled, never their tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterhouse.llm import arrays
from meterhouse.llm.bin_completion import complete_bins
from meterhouse.llm.corpus import get_document_texts
from meterhouse.llm.frames import materialize
from meterhouse.llm.tokens import TextEncoder

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def tokenize_in_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id`` and split only if it exceeds ``capacity``.

    Each row has ``doc_id``, a zero-based ``piece`` index, the piece's ``start`` and ``length`` in
    tokens, and its ``ids`` as little-endian uint32 values. Empty text yields one single-token piece.
    The tokenizer file is only needed on the driver. See ``corpus`` for how malformed rows are handled.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in arrays.rebatch_by_text_size(batches):
            encoder = encoder or TextEncoder(Tokenizer.from_str(tokenizer_json.value))
            token_ids, lengths = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, np.cumsum(lengths), eos_token_id)
            lengths = lengths + 1
            doc_indices, piece_indices = arrays.positions_in_runs(
                -(-lengths // capacity)
            )
            piece_lengths = np.minimum(
                lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": _to_binary_array(token_ids, piece_lengths),
                }
            )

    return get_document_texts(docs).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = 16_384,
    search_budget: int = 16_384,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    Pieces are keyed by ``doc_id`` and ``piece``, and have a ``length`` from 1 to ``capacity``. Each
    group tries up to ``search_budget`` bin completions. Regardless of the budget, its packing is
    never worse than best-fit decreasing.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_groups = pieces.count() // group_pieces + 1
    group_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_groups))
    grouped_pieces = pieces.select(
        "*", group_id.alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        bins = complete_bins(table["length"].to_pylist(), capacity, search_budget)
        lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        bin_indices, positions = arrays.positions_in_runs(
            [len(items) for items in bins]
        )
        group_offsets = arrays.lengths_to_offsets(lengths)[:-1]
        offsets = group_offsets - group_offsets[np.arange(len(lengths)) - positions]
        length_order = np.argsort(lengths, kind="stable")
        sequence_ids = (
            bin_indices[length_order] * num_groups + table["sequence_id"].to_numpy()
        )
        return (
            table.drop_columns(["sequence_id", "offset"])
            .append_column("sequence_id", [sequence_ids])
            .append_column("offset", [offsets[length_order]])
        )

    return grouped_pieces.groupBy("sequence_id").applyInArrow(
        pack_group, grouped_pieces.schema.toNullable()
    )


def _to_binary_array(token_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (arrays.lengths_to_offsets(lengths) * token_ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
