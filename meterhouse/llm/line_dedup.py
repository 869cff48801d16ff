"""Corpus-wide exact and near-duplicate line removal, without Python UDFs.

Exact duplicates are dropped first. Each distinct line gets a MinHash signature of its character
shingles, and lines that match on an LSH band become candidate pairs. Candidates are verified by
exact Jaccard similarity and clustered with union-find, keeping the first line of each component.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.selection import pushdown_barrier
from meterhouse.llm.corpus import deduplicate_by_id, get_document_texts
from meterhouse.llm.frames import materialize, with_settings
from meterhouse.llm.linking import connect_buckets, is_similar
from meterhouse.operators.lookup import find_hot_keys

# Bytes per code unit. Lines are sliced as UTF-16, which allows constant-time indexing.
_UNIT = 2
# Aggregation cost is mostly per row, so each row holds several shingle hashes.
_HASH_COLUMNS = [f"h{n}" for n in range(16)]
_BITMAP_WORDS = range(32)
_SKEW_SAMPLE_FRACTION = 0.01
_LINE_KEYS = ("doc_id", "line_no")
_WHITESPACE = " \t\r\f\v"
_SPARK_CONF = {
    # Codegen fuses the bitmap comparison and its join into a method too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Intermediate data is mostly hashes, so Parquet would build dictionaries only to discard them.
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class LineSimilarity:
    """Jaccard threshold and MinHash LSH parameters for near-duplicate lines.

    The defaults give 98 percent recall at the threshold and 99.98 percent at a similarity of 0.9.
    A character outside the Basic Multilingual Plane counts as two characters.
    """

    percent: int = 80
    shingle_chars: int = 8
    bands: int = 8
    rows_per_band: int = 4

    def __post_init__(self) -> None:
        if self.bins not in (4, 8, 16, 32):
            raise ValueError("a signature has 4, 8, 16 or 32 minima")

    @property
    def bins(self) -> int:
        """The length of the MinHash signature."""
        return self.bands * self.rows_per_band


def distinct_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and ``similar_to`` for the first occurrence of each line.

    ``similar_to`` is the smallest (doc_id, line_no) in the line's connected component, or null if
    that is the line itself. Lines are split on line feeds, numbered from 0 and trimmed before
    comparison. Lines shorter than a shingle match only exact duplicates; blank lines are ignored.
    See ``corpus`` for how malformed rows are handled.
    """
    texts = get_document_texts(docs)
    with with_settings(docs.sparkSession, _SPARK_CONF):
        bucketed_lines = materialize(
            _add_lsh_buckets(_drop_exact_duplicates(texts), similarity)
        )
        forest = _find_connected_components(
            texts, materialize(_drop_singleton_buckets(bucketed_lines)), similarity
        )
    near_duplicates = forest.selectExpr("node.*", "root AS similar_to")
    return bucketed_lines.select(*_LINE_KEYS).join(
        near_duplicates, list(_LINE_KEYS), "left"
    )


def deduplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each row as a ``doc`` struct with deduplicated text, plus ``removed`` line numbers.

    Keeps blank lines and the first line of each component from ``distinct_lines``. If no lines are
    removed from a document, its text is returned unchanged, including null.
    """
    retained_lines = _collect_line_numbers(
        distinct_lines(docs, similarity).where("similar_to IS NULL")
    )
    line_numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    duplicate_or_blank = F.array_except(line_numbers, F.coalesce("listed", F.array()))
    remaining_lines = F.transform(
        F.array_except(line_numbers, "removed"), lambda n: F.col("lines")[n]
    )
    text = F.when(F.size("removed") > 0, F.array_join(remaining_lines, "\n")).otherwise(
        F.col("doc.text")
    )
    return (
        deduplicate_by_id(docs)
        .select("doc_id", F.struct("*").alias("doc"))
        .join(retained_lines, "doc_id", "left")
        .withColumn(
            "lines", pushdown_barrier(F.split(F.coalesce("doc.text", F.lit("")), "\n"))
        )
        .withColumn(
            "removed",
            F.filter(duplicate_or_blank, lambda n: _trim_line(F.col("lines")[n]) != ""),
        )
        .select(F.col("doc").withField("text", text).alias("doc"), "removed")
    )


def _trim_line(line: Column) -> Column:
    """Trim whitespace, checking the end bytes first because ``btrim`` scans the whole line."""
    line_bytes = line.cast("binary")
    whitespace = [bytes([byte]) for byte in _WHITESPACE.encode()]
    is_padded = line_bytes.substr(1, 1).isin(whitespace) | line_bytes.substr(
        -1, 1
    ).isin(whitespace)
    return F.when(is_padded, F.btrim(line, F.lit(_WHITESPACE))).otherwise(line)


def _drop_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Keep each line's first occurrence, partitioned by digest so that MinHash needs no shuffle."""
    return (
        texts.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("line", _trim_line(F.col("line")))
        .groupBy(
            F.xxhash64("line").alias("digest"),
            F.xxhash64(F.lit(1), "line").alias("check"),
        )
        .agg(F.min(F.struct(*_LINE_KEYS, "line")).alias("first"))
        .select("digest", "check", "first.*")
        .where("line != ''")
    )


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("doc_id").agg(F.collect_list("line_no").alias("listed"))


def _fetch_lines(texts: DataFrame, lines: DataFrame) -> DataFrame:
    return (
        texts.join(_collect_line_numbers(lines), "doc_id")
        .withColumn("lines", F.split("text", "\n"))
        .selectExpr(
            "*", "explode(array_intersect(listed, sequence(0, size(lines)))) AS line_no"
        )
        .select(
            F.struct(*_LINE_KEYS).alias("node"),
            _trim_line(F.expr("lines[line_no]")).alias("line"),
        )
    )


def _shingle_hashes(
    lines: DataFrame, shingle_chars: int, hash_function: str
) -> DataFrame:
    """Explode each ``line`` into rows of shingle hashes, padded by repeating the last hash."""
    other_columns = [name for name in lines.columns if name != "line"]
    shingle_bytes = _UNIT * shingle_chars
    last_start = f"greatest(length(line) - {shingle_bytes - 1}, 1)"
    hash_exprs = (
        f"{hash_function}(substr(line, least(at + {_UNIT * n}, last), {shingle_bytes})) AS {name}"
        for n, name in enumerate(_HASH_COLUMNS)
    )
    return (
        lines.withColumn("line", F.encode("line", "UTF-16LE"))
        .selectExpr("*", f"{last_start} AS last")
        .selectExpr(
            "*",
            f"explode(sequence(1, {last_start}, {_UNIT * len(_HASH_COLUMNS)})) AS at",
        )
        .selectExpr(*other_columns, *hash_exprs)
    )


def _bin_minima(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Apply one-permutation hashing: bin hashes by their high bits and keep each bin's minimum.

    Each row is evaluated only for the bins set in its ``fills`` bitmask. XOR with a bin's mask
    makes that bin's hashes sort first, and capping at its upper bound excludes all other hashes.
    """
    shift = 33 - similarity.bins.bit_length()
    filled_bins_mask = " | ".join(
        f"shiftleft(1, shiftrightunsigned({name}, {shift}))" for name in _HASH_COLUMNS
    )

    def aggregate_bin_min(bin_index: int) -> Column:
        xor_mask = f"int({(bin_index << shift) - 2**31})"
        upper_bound = 2**shift - 2**31
        row_min = f"least({upper_bound}, {', '.join(f'{name} ^ {xor_mask}' for name in _HASH_COLUMNS)})"
        is_filled = f"shiftleft(fills, {31 - bin_index}) < 0"
        return F.expr(f"min({row_min}) FILTER (WHERE {is_filled}) ^ {xor_mask}")

    return (
        _shingle_hashes(lines, similarity.shingle_chars, "hash")
        .withColumn("fills", F.expr(filled_bins_mask))
        .groupBy("digest", "check", *_LINE_KEYS)
        .agg(F.array(*map(aggregate_bin_min, range(similarity.bins))).alias("bins"))
    )


def _densification_order(bin_index: int, bins: range) -> str:
    """Build a SQL array of ``bin_index``, then the other bins in a random order seeded by it."""
    order = sorted(
        bins,
        key=lambda n: (n != bin_index, hashlib.sha256(bytes([bin_index, n])).digest()),
    )
    return f"array({', '.join(map(str, order))})"


def _add_lsh_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute each line's LSH ``buckets``, one per band.

    Densification fills an empty bin from the first non-empty bin in its own fallback order. With a
    shared order, a short line's bands would be nearly identical, and one differing shingle would
    change them all.
    """
    bins = range(similarity.bins)
    bands = similarity.bands
    fallback_orders = f"array({', '.join(_densification_order(bin_index, bins) for bin_index in bins)})"
    fallback_values = ", ".join(f"bins[lenders[{n}]]" for n in bins)
    bucket_keys = (
        f"xxhash64({b}, {', '.join(f'm[{n}]' for n in bins[b::bands])})"
        for b in range(bands)
    )
    return (
        _bin_minima(lines, similarity)
        .selectExpr(
            *_LINE_KEYS,
            f"transform({fallback_orders}, lenders -> coalesce({fallback_values}, 0)) AS m",
        )
        .selectExpr(*_LINE_KEYS, f"array({', '.join(bucket_keys)}) AS buckets")
    )


def _drop_singleton_buckets(bucketed_lines: DataFrame) -> DataFrame:
    """Return postings in non-singleton buckets, flagging two-line buckets with ``is_pair``.

    Nearly all buckets are singletons, so map-side aggregation would not help. Hot buckets too large
    for one task are detected from a sample and salted; sampling does not affect the result. The
    salt is XORed into the bucket ID because Spark can radix sort a single numeric key.
    """
    sampled = bucketed_lines.sample(_SKEW_SAMPLE_FRACTION, seed=0).select(
        F.explode("buckets").alias("bucket")
    )
    shard = F.pmod(F.hash(*_LINE_KEYS), F.col("_shards"))
    salt = F.coalesce("shard", F.lit(0))
    postings = (
        bucketed_lines.select(
            *_LINE_KEYS, F.posexplode("buckets").alias("band", "bucket")
        )
        .join(F.broadcast(find_hot_keys(sampled, ["bucket"])), "bucket", "left")
        .withColumn("shard", shard)
        .select(
            *_LINE_KEYS,
            "band",
            "shard",
            F.col("bucket").bitwiseXOR(salt).alias("salted"),
        )
        .withColumn("n", F.count("*").over(Window.partitionBy("salted")))
    )
    return postings.where("n > 1 OR shard IS NOT NULL").select(
        "band",
        F.col("salted").bitwiseXOR(salt).alias("bucket"),
        F.struct(*_LINE_KEYS).alias("node"),
        F.expr("n = 2 AND shard IS NULL AS is_pair"),
    )


def _find_connected_components(
    texts: DataFrame, postings: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the union-find forest of similar lines that share a bucket.

    Most shared buckets hold only two lines, which are cheaper to verify directly than to build
    bitmaps for. Only lines in larger buckets go through bitmap filtering and probing.
    """
    candidates = materialize(_fetch_lines(texts, postings.select("node.*")))
    endpoints = F.min("node").alias("a"), F.max("node").alias("b")
    pairs = postings.where("is_pair").groupBy("bucket").agg(*endpoints).drop("bucket")

    band_buckets = (
        F.expr(f"max(bucket) FILTER (WHERE band = {n})")
        for n in range(similarity.bands)
    )
    large_bucket_nodes = (
        postings.where("NOT is_pair")
        .groupBy("node")
        .agg(F.array(*band_buckets).alias("buckets"))
    )
    bitmaps = _bitmaps(
        candidates.join(large_bucket_nodes, "node", "left_semi"), similarity
    )
    node_features = materialize(bitmaps.join(large_bucket_nodes, "node"))
    members = node_features.withColumn("bucket", F.explode("buckets")).where(
        "bucket IS NOT NULL"
    )
    verify_pairs = partial(_verified, candidates, similarity)
    return connect_buckets(
        members, verify_pairs, _candidate_condition(similarity), pairs
    )


def _bitmaps(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute the ``size`` and XOR bitmap (``bits``) of each line's shingle set.

    Shared shingles cancel out when two bitmaps are XORed, so they cannot mask differences.
    """
    shingles = F.array_distinct(F.flatten(F.collect_list(F.array(*_HASH_COLUMNS))))
    hash_exprs = {
        name: f"get(shingles, at + {n})" for n, name in enumerate(_HASH_COLUMNS)
    }
    bit_offsets = (
        f"coalesce(int({expr} & 63), 0) AS {name}" for name, expr in hash_exprs.items()
    )
    word_masks = (
        f"coalesce(shiftleft(1L, int(shiftrightunsigned({expr}, 59))), 0) AS word_{name}"
        for name, expr in hash_exprs.items()
    )
    xor_exprs = (
        " ^ ".join(
            f"shiftleft(shiftright(word_{name}, {word}) & 1, {name})"
            for name in _HASH_COLUMNS
        )
        for word in _BITMAP_WORDS
    )
    return (
        _shingle_hashes(lines.repartition("node"), similarity.shingle_chars, "xxhash64")
        .groupBy("node")
        .agg(shingles.alias("shingles"))
        .selectExpr(
            "*", f"explode(sequence(0, size(shingles) - 1, {len(_HASH_COLUMNS)})) AS at"
        )
        .selectExpr("node", "bigint(size(shingles)) AS size", *bit_offsets, *word_masks)
        .groupBy("node", "size")
        .agg(F.array(*(F.bit_xor(F.expr(expr)) for expr in xor_exprs)).alias("bits"))
    )


def _candidate_condition(similarity: LineSimilarity) -> str:
    """Build a SQL predicate that prunes dissimilar pairs by bitmap, with no false negatives.

    Each differing bit implies a shingle that occurs in only one of the two lines.
    Lines that share several ``buckets`` are paired only in the first.
    """
    hamming_distance = " + ".join(
        f"bit_count(probe.bits[{n}] ^ member.bits[{n}])" for n in _BITMAP_WORDS
    )
    similarity_pct = similarity.percent
    distance_pct = 100 - similarity.percent
    max_distance = (
        f"least({distance_pct} * (probe.size + member.size) div {100 + similarity_pct},"
        f" {distance_pct} * least(probe.size, member.size) div {similarity_pct})"
    )
    first_shared_bucket = " ".join(
        f"WHEN probe.buckets[{band}] = member.buckets[{band}] THEN probe.buckets[{band}]"
        for band in range(similarity.bands)
    )
    return f"bucket = CASE {first_shared_bucket} END AND {hamming_distance} <= {max_distance}"


def _verified(
    lines: DataFrame, similarity: LineSimilarity, pairs: DataFrame
) -> DataFrame:
    """Filter pairs by exact Jaccard similarity. Shuffles text, a tenth the size of its shingles."""
    pair_lines = (
        pairs.join(lines.toDF("a", "left"), "a")
        .join(lines.toDF("b", "right"), "b")
        .repartition("a", "b")
        .selectExpr("a", "b", "posexplode(array(left, right)) AS (side, line)")
    )
    hashes_by_side = [
        F.when(F.col("side") == side, F.array(*_HASH_COLUMNS)) for side in (0, 1)
    ]
    left, right = (
        F.array_distinct(F.flatten(F.collect_list(hashes))) for hashes in hashes_by_side
    )
    return (
        _shingle_hashes(pair_lines, similarity.shingle_chars, "xxhash64")
        .groupBy("a", "b")
        .agg(left.alias("left"), right.alias("right"))
        .where(
            is_similar(
                "left", "right", F.size("left") + F.size("right"), similarity.percent
            )
        )
    )
