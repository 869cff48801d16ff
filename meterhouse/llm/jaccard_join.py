"""An exact, size-aware Jaccard similarity self-join on word shingles.

The join uses prefix filtering on shingles sorted by ascending frequency: two similar sets must
share one shingle in their prefixes, and two if the prefixes are extended by one. Following Deng,
Tao and Li, "Overlap set similarity joins with theoretical guarantees" (2018), small sets enumerate
the two-element subsets of their prefix, which are selective even when the shingles are common.
Large sets would produce too many subsets and scan the inverted lists of their prefix instead. The
size boundary between the two is chosen to minimize the total cost.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.selection import pushdown_barrier
from meterhouse.llm import arrays
from meterhouse.llm.corpus import get_document_texts
from meterhouse.llm.frames import materialize, aggregate_by_key
from meterhouse.llm.linking import bucket_pairs, connect_buckets, is_similar
from meterhouse.llm.word_blocks import TOKENS_PER_SHARD, WordBlock, WordBlocks

# Approximate cost of shuffling and writing a posting, relative to scanning one inverted list entry.
_POSTING_COST = 32
_SIZE_CLASSES_PER_DOUBLING = 4
_CANDIDATE_CONDITION = (
    "(probe.seeks OR member.seeks) "
    "AND probe.size <= member.largest_partner AND member.size <= probe.largest_partner"
)


@dataclass(frozen=True)
class DocumentLinks:
    """The similarity graph of a corpus. The smallest id represents documents with identical sets.

    ``pairs`` holds each edge between representatives once, with ``a`` < ``b``. ``documents`` maps
    each ``doc_id`` to its ``representative_id`` and ``n_links``, its number of similar documents.
    """

    pairs: DataFrame
    documents: DataFrame


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    boundary: int | None = None,
    shard_size: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles`` and ``component_id`` for each ``doc_id``.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``.
    ``component_id`` is the smallest id in the connected component. A text shorter than a shingle
    counts as one shingle; a text without words is never linked. ``boundary`` is the maximum size of
    a small set. It defaults to a cost-based estimate and never affects the result. See ``corpus``
    for how irregular rows are handled.
    """
    sets, distinct_sets, postings = _build_index(
        docs, shingle_words, percent, boundary, shard_size
    )
    candidates = sets.where("digest IS NOT NULL")
    forest = connect_buckets(
        postings,
        lambda pairs: _verified(pairs, distinct_sets, percent),
        _CANDIDATE_CONDITION,
    )
    components = materialize(
        distinct_sets.join(forest, "node", "left").selectExpr(
            "digest", "coalesce(root, node) AS root"
        )
    )
    clustered = candidates.join(components, "digest").select("doc_id", "size", "root")
    singletons = sets.where("digest IS NULL").selectExpr(
        "doc_id", "size", "doc_id AS root"
    )
    return clustered.union(singletons).toDF("doc_id", "n_shingles", "component_id")


def find_document_links(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    boundary: int | None = None,
    shard_size: int = TOKENS_PER_SHARD,
) -> DocumentLinks:
    """Return the full similarity graph for ``cluster_similar_documents`` with the same arguments.

    Exact duplicates are only counted, but every pair of distinct near-duplicates is verified.
    """
    sets, distinct_sets, postings = _build_index(
        docs, shingle_words, percent, boundary, shard_size
    )
    verified_pairs = _verified(
        bucket_pairs(postings, _CANDIDATE_CONDITION), distinct_sets, percent
    )
    pairs = materialize(verified_pairs.select("a", "b"))
    candidates = sets.where("digest IS NOT NULL")
    duplicate_counts = (
        candidates.groupBy("digest")
        .count()
        .join(distinct_sets.select("digest", "node"), "digest")
    )
    near_duplicate_counts = (
        pairs.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .join(duplicate_counts.selectExpr("node AS other", "count"), "other")
        .groupBy("node")
        .agg(F.sum("count").alias("near"))
    )
    totals = materialize(duplicate_counts.join(near_duplicate_counts, "node", "left"))
    link_counts = candidates.join(totals, "digest").selectExpr(
        "doc_id",
        "node AS representative_id",
        "count - 1 + coalesce(near, 0) AS n_links",
    )
    singletons = sets.where("digest IS NULL").selectExpr(
        "doc_id", "doc_id AS representative_id", "0L"
    )
    return DocumentLinks(pairs, link_counts.union(singletons))


def _build_index(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    boundary: int | None,
    shard_size: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-document shingle sets, the deduplicated candidate sets and their postings."""
    sets = materialize(
        _build_shingle_sets(
            get_document_texts(docs), shingle_words, percent, shard_size
        )
    )
    distinct_sets = materialize(
        sets.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.expr("min_by(struct(doc_id AS node, size, elements), doc_id) AS first"))
        .selectExpr(
            "digest", "first.*", f"int((first.size * {percent} + 99) div 100) AS needs"
        )
    )
    if boundary is None:
        boundary = _choose_size_boundary(distinct_sets)
    return (
        sets,
        distinct_sets,
        materialize(_prune_postings(_build_postings(distinct_sets, boundary, percent))),
    )


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, percent: int, shard_size: int
) -> DataFrame:
    """Return each set's ``size`` and its ``elements`` that recur in the corpus, rarest first.

    Most sets have too few of those to match any other. They get a null ``digest`` and no elements.
    """

    def get_occurrences(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        shingles, _ = _extract_shingles(block, shingle_words)
        return shingles, np.ones(len(shingles))

    def build_sets(block: WordBlock, corpus_counts: list[np.ndarray]) -> pa.Table:
        doc_indices, shingles, counts = _sort_by_frequency(
            *_extract_shingles(block, shingle_words), corpus_counts[0]
        )
        sizes = np.bincount(doc_indices, minlength=len(block.doc_ids))
        n_shared = np.bincount(doc_indices[counts > 1], minlength=len(sizes))
        candidate_mask = (sizes > 0) & (100 * n_shared >= percent * sizes)
        digests = (
            xxhash.xxh3_128_digest(elements) if is_candidate else None
            for elements, is_candidate in zip(
                np.split(shingles, np.cumsum(sizes)), candidate_mask
            )
        )
        offsets = arrays.lengths_to_offsets(n_shared * candidate_mask).astype(np.int32)
        elements = shingles[(counts > 1) & candidate_mask[doc_indices]]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "elements": pa.ListArray.from_arrays(offsets, elements),
            }
        )

    blocks = WordBlocks(texts, F.lit(True), shard_size)
    schema = "doc_id long, size long, digest binary, elements array<long>"
    return blocks.visit([blocks.count(get_occurrences)], build_sets, schema)


def _extract_shingles(
    block: WordBlock, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint and document index of each shingle in a block."""
    doc_indices, positions = arrays.positions_in_runs(block.n_tokens)
    n_words = block.n_tokens[doc_indices] - 1
    is_shingle_end = (positions < n_words) & (
        positions + 1 >= np.minimum(shingle_words, n_words)
    )
    return (
        block.ngrams(shingle_words, across_start=False)[is_shingle_end],
        doc_indices[is_shingle_end],
    )


def _sort_by_frequency(
    shingles: np.ndarray, doc_indices: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (document, shingle, count) triples sorted by document, count and shingle."""
    unique_shingles, inverse = np.unique(shingles, return_inverse=True)
    frequency_order = np.argsort(counts, kind="stable")
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(ranks))
    packed_keys = np.sort(doc_indices << 32 | ranks[inverse])
    packed_keys = packed_keys[arrays.run_starts(packed_keys)]
    shingle_indices = frequency_order[packed_keys & 0xFFFFFFFF]
    return packed_keys >> 32, unique_shingles[shingle_indices], counts[shingle_indices]


def _prefix(overlap: int) -> Column:
    """Return the set prefix with which any similar set shares at least ``overlap`` elements."""
    return F.expr(f"slice(elements, 1, size(elements) - needs + {overlap})")


def _inverted_list_entries(sets: DataFrame) -> DataFrame:
    """Return one entry per prefix element, with that element as the ``bucket``.

    ``reach`` is the maximum overlap with a set whose first shared element is the ``bucket``.
    """
    entries = sets.select("*", F.posexplode(_prefix(1)).alias("place", "bucket"))
    return entries.selectExpr(
        "bucket", "node", "size", "needs", "size(elements) - place AS reach"
    )


def _subset_entries(sets: DataFrame) -> DataFrame:
    """Like ``_inverted_list_entries``, but ``bucket`` hashes the first two shared elements."""
    return (
        sets.select("*", F.posexplode(_prefix(2)).alias("place", "second"))
        .selectExpr("*", "explode(slice(elements, 1, place)) AS first")
        .withColumn("bucket", F.xxhash64("first", "second"))
        .selectExpr(
            "bucket", "node", "size", "needs", "1 + size(elements) - place AS reach"
        )
    )


def _choose_size_boundary(sets: DataFrame) -> int:
    """Return the size cutoff at which subset enumeration saves the most over inverted list scans.

    One probe resolves a whole group of near-duplicates, so a list's effective length is its number
    of groups. Groups are identified by their minimum element, which similar sets usually share.
    """
    size_class = F.ceil(F.log2("size") * _SIZE_CLASSES_PER_DOUBLING).alias("size_class")
    scan_costs = (
        _inverted_list_entries(
            sets.withColumn("node", pushdown_barrier(F.array_min("elements")))
        )
        .groupBy("bucket", size_class)
        .agg(F.count("*").alias("count"), F.count_distinct("node").alias("groups"))
        .groupBy("bucket")
        .agg(
            F.expr("double(sum(groups)) AS n"),
            F.expr("collect_list((size_class, count)) AS of"),
        )
        .selectExpr("n", "inline(of)")
        .selectExpr("size_class", f"count * ({_POSTING_COST} + n) AS saving")
    )
    prefix_length = F.size(_prefix(2)).cast("double")
    subset_costs = sets.select(
        size_class, -_POSTING_COST * prefix_length * (prefix_length - 1) / 2
    )
    savings_by_class = sorted(
        scan_costs.union(subset_costs).groupBy("size_class").sum("saving").collect()
    )
    boundaries = [
        0,
        *(
            int(2 ** (class_id / _SIZE_CLASSES_PER_DOUBLING))
            for class_id, _ in savings_by_class
        ),
    ]
    cumulative_savings = list(
        accumulate((saving for _, saving in savings_by_class), initial=0)
    )
    return boundaries[cumulative_savings.index(max(cumulative_savings))]


def _build_postings(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Build inverted list postings for large sets and subset postings for small sets.

    Small sets that could match a large set are also added to the lists, but do not probe them.
    """
    is_large = (F.col("size") > boundary) | (F.col("needs") < 2)
    indexed_sets = sets.where(is_large | (100 * F.col("size") > percent * boundary))
    list_postings = _inverted_list_entries(indexed_sets).withColumn("seeks", is_large)
    subset_postings = _subset_entries(sets.where(F.col("size") <= boundary))
    return list_postings.union(
        subset_postings.withColumn("seeks", F.lit(True))
    ).selectExpr(
        "bucket",
        "node",
        "size",
        "seeks",
        f"{100 + percent}L * reach div {percent} - size AS largest_partner",
    )


def _prune_postings(postings: DataFrame) -> DataFrame:
    """Drop postings that cannot have a match in their bucket."""
    bucket_stats = aggregate_by_key(
        postings,
        "bucket",
        is_wanted=F.expr("count(*) > 1 AND any(seeks)"),
        smallest=F.min("size"),
        most_allowed=F.max("largest_partner"),
    )
    return (
        postings.join(bucket_stats.where("is_wanted"), "bucket")
        .where("smallest <= largest_partner AND size <= most_allowed")
        .select(postings.columns)
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    sets = sets.selectExpr("node", "struct(size, elements)")
    joined = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    total_size = F.col("left.size") + F.col("right.size")
    return joined.where(
        is_similar("left.elements", "right.elements", total_size, percent)
    )
