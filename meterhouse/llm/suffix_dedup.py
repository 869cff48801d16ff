"""Exact substring deduplication using longest previous factors over a bucketed suffix array.

Only suffixes that share a ``min_bytes`` prefix matter, and those have the same minimizer (the
smallest k-gram hash within that prefix). The suffix array is therefore bucketed by minimizer, which
is stored in the ``anchor`` column. Adjacent suffixes usually share a minimizer and are shuffled
together as a single run.

A non-periodic run that is alone in its bucket has no match, and identical runs are sorted only
once, so most suffixes are never sorted. Within a bucket, each suffix's longest previous factor (LPF)
comes from the nearest suffixes on either side that start earlier (Crochemore and Ilie, 2008).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import arrays
from meterhouse.llm.corpus import get_document_texts
from meterhouse.llm.frames import materialize, merge_spans, aggregate_by_key

SORT_BYTES = 64 * 1024 * 1024

_SUFFIX_RUNS_SCHEMA = (
    "doc_id long, start long, n long, anchor long, is_periodic boolean, digest binary"
)
_SPANS_SCHEMA = "doc_id long, start long, end long"
_FIRST_OCCURRENCE_DTYPE = np.dtype(
    [("high", "u8"), ("low", "u8"), ("doc_id", "i8"), ("start", "i8")]
)
_SCAN_BYTES = 128 * 1024
_MAX_RUN_LENGTH = 2048
_COMPARISON_BATCH_SIZE = 4096
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    sort_bytes: int = SORT_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by (doc_id, offset) and may overlap within a document. If ``keep_first``
    is false, first occurrences are removed too. Returns one row per ``doc_id`` with the original
    UTF-8 length ``n_bytes``, the removed ``spans``, the ``kept`` bytes, and their decoded ``text``,
    in which a split character becomes U+FFFD. See ``corpus`` for handling of invalid rows.
    """
    texts = get_document_texts(docs).selectExpr("doc_id", "binary(text) AS text")
    spans = merge_spans(
        _find_duplicate_spans(texts, min_bytes, keep_first, sort_bytes // min_bytes)
    )
    kept_segments_sql = (
        "zip_with(concat(array(0L), spans.end), concat(spans.start, array(n_bytes)), "
        "(start, end) -> string(substr(text, int(start) + 1, int(end - start))))"
    )
    return (
        texts.join(spans.hint("merge"), "doc_id", "left")
        .withColumn("n_bytes", F.length("text").cast("long"))
        .withColumn("spans", F.coalesce("spans", F.array()))
        .selectExpr(
            "doc_id",
            "n_bytes",
            "spans",
            f"binary(array_join({kept_segments_sql}, '')) AS kept",
        )
        .withColumn("text", F.expr("make_valid_utf8(string(kept))"))
    )


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, at_least: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and rank of each suffix's longest earlier match, in suffix array order.

    ``lcp`` holds the length of each suffix's longest common prefix with its predecessor. Matches
    shorter than ``at_least`` are skipped and reported with length 0.
    """
    left_ranks, left_lcp = _previous_smaller(suffix_array, lcp, at_least)
    right_ranks, right_lcp = _previous_smaller(
        suffix_array[::-1], np.roll(lcp, -1)[::-1], at_least
    )
    right_ranks = len(suffix_array) - 1 - right_ranks[::-1]
    right_lcp = right_lcp[::-1]
    return np.maximum(left_lcp, right_lcp), np.where(
        left_lcp >= right_lcp, left_ranks, right_ranks
    )


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, at_least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's nearest preceding rank with a smaller position, and their LCP length.

    Uses pointer jumping until the candidate has a smaller position or no longer matches.
    """
    nearest = np.arange(len(positions)) - 1
    min_lcp = np.where((lcp >= at_least) & (nearest >= 0), lcp, 0)
    ranks = np.arange(len(positions))
    while len(
        ranks := ranks[
            (min_lcp[ranks] > 0) & (positions[nearest[ranks]] > positions[ranks])
        ]
    ):
        skipped = nearest[ranks]
        min_lcp[ranks], nearest[ranks] = (
            np.minimum(min_lcp[ranks], min_lcp[skipped]),
            nearest[skipped],
        )
    return nearest, min_lcp


def _find_duplicate_spans(
    texts: DataFrame, width: int, keep_first: bool, suffixes_per_sort: int
) -> DataFrame:
    """Return the byte spans to remove, which may overlap."""

    def extract_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            yield from _extract_suffix_runs(batch, width)

    runs = materialize(texts.mapInArrow(extract_runs, _SUFFIX_RUNS_SCHEMA))
    counted_runs = materialize(
        _add_duplicate_counts(
            materialize(_filter_candidate_runs(runs).drop("suffixes"))
        )
    )
    duplicate_runs = counted_runs.where("NOT is_first" if keep_first else "copies > 1")
    distinct_runs = counted_runs.where("is_first")
    n_groups = (
        2 * (distinct_runs.agg(F.sum("n")).first()[0] or 0) // suffixes_per_sort + 1
    )

    def sort_group(group: pa.Table) -> pa.Table:
        return _sort_suffix_group(group, width, keep_first, n_groups)

    def merge_shard(shard: pa.Table) -> pa.Table:
        return _merge_shard(shard, width, keep_first)

    # Salt buckets too large for one task, then merge the first occurrences from each split.
    n_splits = F.ceil(F.col("suffixes") / suffixes_per_sort)
    salt = F.pmod(F.xxhash64("doc_id", "start"), n_splits)
    group_id = F.pmod(F.xxhash64("anchor", salt), F.lit(n_groups))
    sort_results = materialize(
        _fetch_run_bytes(_filter_candidate_runs(distinct_runs), texts, width)
        .withColumns({"group": group_id, "is_part": n_splits > 1})
        .groupBy("group")
        .applyInArrow(sort_group, f"{_SPANS_SCHEMA}, shard long, firsts binary")
    )
    return (
        duplicate_runs.selectExpr("doc_id", "start", f"start + n + {width - 1} AS end")
        .union(sort_results.where("shard IS NULL").select("doc_id", "start", "end"))
        .union(
            sort_results.where("shard IS NOT NULL")
            .groupBy("shard")
            .applyInArrow(merge_shard, _SPANS_SCHEMA)
        )
    )


def _filter_candidate_runs(runs: DataFrame) -> DataFrame:
    """Keep runs whose bucket may contain a match, adding its suffix count as ``suffixes``."""
    can_match = F.expr("count(*) > 1 OR any(is_periodic)")
    buckets = aggregate_by_key(runs, "anchor", can_match=can_match, suffixes=F.sum("n"))
    return runs.join(buckets.where("can_match").drop("can_match"), "anchor")


def _add_duplicate_counts(runs: DataFrame) -> DataFrame:
    """Add each run's occurrence count (``copies``) and a first-occurrence flag (``is_first``)."""
    position = F.struct("doc_id", "start")
    digest_stats = aggregate_by_key(
        runs, "digest", first=F.min(position), copies=F.count("*")
    )
    joined = runs.join(digest_stats, "digest")
    return joined.withColumn("is_first", position == F.col("first")).drop(
        "first", "digest"
    )


def _fetch_run_bytes(runs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    content = F.expr(f"substr(text, int(start) + 1, int(n) + {width - 1}) AS content")
    return runs.join(texts.hint("merge"), "doc_id").select(*runs.columns, content)


def _extract_suffix_runs(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Yield runs of ``n`` suffixes that share a minimizer and are at least ``width`` bytes long."""
    content, offsets = arrays.get_bytes_and_offsets(batch["text"])
    start_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    boundaries = np.concatenate([offsets, start_limits])
    for base in range(0, len(content) - width + 1, _SCAN_BYTES):
        chunk = content[base : base + _SCAN_BYTES + width - 1]
        minimizers, starts_with_minimizer = _compute_minimizers(chunk, width)
        split_points = (
            boundaries[(boundaries > base) & (boundaries < base + len(minimizers))]
            - base
        )
        starts = np.union1d(arrays.run_starts(minimizers), split_points)
        lengths = np.diff(starts, append=len(minimizers))
        run_indices, split_indices = arrays.positions_in_runs(
            -(-lengths // _MAX_RUN_LENGTH)
        )
        starts = starts[run_indices] + split_indices * _MAX_RUN_LENGTH
        n_suffixes = np.diff(starts, append=len(minimizers))

        # Two suffixes in a run can only match if it extends past an occurrence of its minimizer.
        starts_with_minimizer[starts + n_suffixes - 1] = False
        is_periodic = np.logical_or.reduceat(starts_with_minimizer, starts)
        doc_indices = np.searchsorted(offsets, base + starts, side="right") - 1
        view, ends = memoryview(chunk), starts + n_suffixes + width - 1
        digests = [
            xxhash.xxh3_128_digest(view[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": base + starts - offsets[doc_indices],
                "n": n_suffixes,
                "anchor": minimizers[starts].view(np.int64),
                "is_periodic": is_periodic,
                "digest": digests,
            }
        ).filter(pa.array(base + starts < start_limits[doc_indices]))


def _compute_minimizers(
    content: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizer of each ``width``-byte window, and whether the window starts with it.

    The rolling hashes and sliding minima are both computed by doubling their span at each step.
    A k-gram covers up to a third of a window.
    """
    hashes, gram_size = content + np.uint64(1), 1
    while 6 * gram_size <= width:
        hashes = (
            hashes[:-gram_size] * np.uint64(pow(_HASH_MULTIPLIER, gram_size, 2**64))
            + hashes[gram_size:]
        )
        gram_size *= 2
    hashes *= np.uint64(_HASH_MULTIPLIER)
    minima, span = hashes, 1
    while step := min(span, width - gram_size + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima, minima == hashes[: len(minima)]


def _sort_suffix_group(
    runs: pa.Table, width: int, keep_first: bool, n_shards: int
) -> pa.Table:
    """Sort the suffixes in a group of buckets and return the duplicate spans.

    For split buckets, also return the first occurrences (``firsts``) to merge across splits.
    """
    runs = runs.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    content, offsets = arrays.get_bytes_and_offsets(runs["content"].combine_chunks())
    run_indices, offsets_in_run = arrays.positions_in_runs(runs["n"].to_numpy())
    prefixes = sliding_window_view(content, width)[
        offsets[run_indices] + offsets_in_run
    ]
    suffix_array = np.argsort(prefixes.view(f"V{width}").ravel())
    lcp = _compute_lcp_array(prefixes, suffix_array)
    lpf, source_ranks = longest_previous_factors(suffix_array, lcp, at_least=width)

    is_duplicate = np.zeros(len(suffix_array), bool)
    is_duplicate[suffix_array[lpf > 0]] = True
    if not keep_first:
        is_duplicate[suffix_array[source_ranks[lpf > 0]]] = True
    doc_ids = runs["doc_id"].to_numpy()[run_indices]
    starts = runs["start"].to_numpy()[run_indices] + offsets_in_run
    span_indices = arrays.run_starts(2 * run_indices + is_duplicate)
    ends = (
        starts[span_indices]
        + np.diff(span_indices, append=len(is_duplicate))
        + width
        - 1
    )
    spans = pa.table(
        {"doc_id": doc_ids[span_indices], "start": starts[span_indices], "end": ends}
    )

    first_indices = suffix_array[lpf == 0]
    first_indices = first_indices[
        runs["is_part"].to_numpy()[run_indices[first_indices]]
    ]
    digests = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(prefixes[i]) for i in first_indices), "u8"
    )
    first_occurrences = np.rec.fromarrays(
        [digests[::2], digests[1::2], doc_ids[first_indices], starts[first_indices]],
        _FIRST_OCCURRENCE_DTYPE,
    )
    tables = [
        spans.filter(pa.array(is_duplicate[span_indices])),
        _pack_by_shard(first_occurrences, n_shards),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _pack_by_shard(first_occurrences: np.ndarray, n_shards: int) -> pa.Table:
    first_occurrences = first_occurrences[
        np.argsort(first_occurrences["high"] % n_shards)
    ]
    shard_ids = (first_occurrences["high"] % n_shards).astype(np.int64)
    starts = arrays.run_starts(shard_ids)
    packed = (chunk.tobytes() for chunk in np.split(first_occurrences, starts)[1:])
    return pa.table(
        {"shard": shard_ids[starts], "firsts": pa.array(packed, pa.binary())}
    )


def _merge_shard(shard: pa.Table, width: int, keep_first: bool) -> pa.Table:
    """Return the spans of per-split first occurrences that are duplicated in another split."""
    occurrences = np.sort(
        np.frombuffer(b"".join(shard["firsts"].to_pylist()), _FIRST_OCCURRENCE_DTYPE)
    )
    is_duplicate = np.ones(len(occurrences), bool)
    is_duplicate[arrays.run_starts(occurrences[["high", "low"]])] = False
    to_remove = occurrences[
        is_duplicate if keep_first else is_duplicate | np.roll(is_duplicate, -1)
    ]
    starts = to_remove["start"]
    return pa.table(
        {"doc_id": to_remove["doc_id"], "start": starts, "end": starts + width}
    )


def _compute_lcp_array(prefixes: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor."""
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(lcp), _COMPARISON_BATCH_SIZE):
        rows = prefixes[suffix_array[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        mismatches = rows[1:] != rows[:-1]
        batch_lcp = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]
        )
        lcp[start : start + len(batch_lcp)] = batch_lcp
    return lcp
