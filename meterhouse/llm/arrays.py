"""Array steps that run inside tasks, on Arrow batches of a bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

BATCH_BYTES = 4 * 1024 * 1024


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, whole, in batches whose ``text`` exceeds ``size`` bytes by at most one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        for first, stop in pairwise([*run_starts(ends // size), len(batch)]):
            yield batch.slice(first, stop - first)
    # The worker lives on after its task, and should not sit on the executor's memory meanwhile.
    pa.default_memory_pool().release_unused()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which they start and the last ends."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if offsets[-1] == 0:
        return np.empty(0, np.uint8), offsets
    texts = texts.cast(pa.large_binary())
    _, positions, content = texts.buffers()
    first = np.frombuffer(positions, np.int64)[texts.offset]
    return np.frombuffer(content, np.uint8)[first : first + offsets[-1]], offsets


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space: the distinct words, each word's index, each text's count."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    indexes = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[indexes] > 0
    bounds = lengths_to_offsets(is_word)[
        lengths_to_offsets(parts.value_lengths().to_numpy())
    ]
    return encoded.dictionary, indexes[is_word], np.diff(bounds)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs of these lengths: its run, and its place there from 0."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def run_starts(values: np.ndarray) -> np.ndarray:
    """The indexes of the values that differ from the one before."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit hashes in order, and the index of each hash among them.

    Sorting numbers is several times faster than sorting indexes by them. So each index rides in the
    low bits of its hash, and a merge sort mends the few neighbours that differed only there.
    """
    low_bits = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~low_bits | np.arange(len(hashes))) & low_bits
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        mended = np.argsort(ordered, kind="stable")
        order, ordered = order[mended], ordered[mended]
    which = np.zeros(len(hashes), np.int64)
    which[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return ordered[run_starts(ordered)], which


def pack_integers(numbers: np.ndarray) -> bytes:
    """64-bit integers, compressed by byte plane so that small ones take little room."""
    planes = np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack_integers(packed: bytes) -> np.ndarray:
    """The integers that ``pack`` was given."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(list(planes), axis=1).view("<i8").ravel()
