"""Finding the passages of benchmark items in training texts. No Python runs in tasks.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the smallest k-gram hash of each sliding
window. Neighbouring windows mostly keep the same one, so few fingerprints remain, yet two texts
that share a window are sure to share its fingerprint. Each hit is then extended to the windows
around it, whose words are compared with the items' own.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.selection import pushdown_barrier
from meterhouse.llm.corpus import get_document_texts
from meterhouse.llm.frames import materialize, merge_spans
from meterhouse.operators.frames import union_all
from meterhouse.operators.lookup import Lookup

# A word is a run of digits, ASCII letters and characters beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_PHRASE = "concat_ws(' ', slice(words, start + 1, length)) AS phrase"


def find_benchmark_overlaps(
    docs: DataFrame, items: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Per ``doc_id`` that holds a window of an item: the ``spans`` of words hit, and ``item_ids``.

    A window is any ``window_words`` consecutive words of an item's ``text``, or all its words if it
    has fewer. A-Z match in either case. Items without an ``item_id`` or without words match
    nothing, and all texts under one id count as that item's. Odd documents: see ``corpus``.
    """
    texts = get_document_texts(docs)
    windows = materialize(_build_item_windows(items, window_words))
    short = (
        windows.where(F.col("length") < window_words)
        .select("length")
        .distinct()
        .collect()
    )
    lengths = [window_words, *sorted(row.length for row in short)]

    phrases = windows.selectExpr("length AS own_length", "split(phrase, ' ') AS words")
    of_items = _compute_fingerprints(phrases, lengths, gram_words).where(
        "length = own_length"
    )
    wanted = Lookup(of_items.select("fingerprint").distinct(), "fingerprint")
    of_texts = _compute_fingerprints(
        texts.select("doc_id", _extract_words()), lengths, gram_words
    )
    hits = wanted.join(of_texts, spread_by="doc_id", how="left_semi")
    if not wanted.is_small:
        # Fingerprints that have to be shuffled travel without their words.
        hits = _with_context(hits.drop("context"), texts)

    around = materialize(_extract_candidate_windows(hits))
    matches = around.join(windows, "phrase", "left_semi")
    found = around.select("doc_id", "phrase").distinct().join(windows, "phrase")
    item_ids = found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return merge_spans(matches).join(item_ids, "doc_id")


def word_count(text: str) -> Column:
    """The number of words in a text, as ``benchmark_overlaps`` counts them."""
    return F.regexp_count(text, F.lit(_WORD)).cast("long")


def _extract_words() -> Column:
    text = F.coalesce("text", F.lit(""))
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD), 0).alias("words")


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    return (
        items.where("item_id IS NOT NULL")
        .select("item_id", _extract_words())
        .selectExpr("*", f"least(size(words), {window_words}) AS length")
        .where("length > 0")
        .selectExpr("*", "explode(sequence(0, size(words) - length)) AS start")
        .selectExpr("item_id", "length", _PHRASE)
        .distinct()
    )


def _compute_fingerprints(
    texts: DataFrame, lengths: list[int], gram_words: int
) -> DataFrame:
    return union_all(
        _winnow(texts, length, min(gram_words, length)) for length in lengths
    )


def _winnow(texts: DataFrame, length: int, gram_words: int) -> DataFrame:
    """In place of ``words``, each ``fingerprint`` of the windows in a ``context`` from ``first``.

    A row takes several windows at once. They share their hashes, and all stays in generated code,
    which the functions over arrays do not.
    """
    stride = grams_per_window = length - gram_words + 1
    others = [name for name in texts.columns if name != "words"]
    firsts = f"if(size(words) < {length}, array(), sequence(0, size(words) - {length}, {stride}))"

    def listed(prefix: str, first: int, count: int) -> str:
        return ", ".join(f"{prefix}{n}" for n in range(first, first + count))

    context = f"slice(words, first + 1, {stride + length - 1}) AS context"
    words = (
        f"xxhash64(get(words, first + {n})) AS w{n}" for n in range(stride + length - 1)
    )
    grams = (
        f"xxhash64({listed('w', n, gram_words)}) AS g{n}"
        for n in range(stride + grams_per_window - 1)
    )
    minima = ", ".join(
        f"least(g{n}, {listed('g', n, grams_per_window)})" for n in range(stride)
    )
    return (
        texts.selectExpr("*", f"explode({firsts}) AS first")
        .selectExpr(*others, "first", context, *words)
        .selectExpr(*others, "first", "context", *grams)
        .selectExpr(
            *others,
            f"{length} AS length",
            "first",
            "context",
            f"explode(array_distinct(array({minima}))) AS fingerprint",
        )
    )


def _with_context(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the words at each hit. Only texts with hits are split again."""
    places = hits.groupBy("doc_id").agg(
        F.expr("collect_set((first, length)) AS places")
    )
    return (
        texts.join(materialize(places), "doc_id")
        .select("doc_id", "places", pushdown_barrier(_extract_words()).alias("words"))
        .selectExpr("doc_id", "words", "inline(places)")
        .withColumn("context", F.expr("slice(words, first + 1, 2 * length - 1)"))
    )


def _extract_candidate_windows(hits: DataFrame) -> DataFrame:
    """The ``phrase`` of each window that a hit may stand for, and its span in the text."""
    return (
        hits.selectExpr("doc_id", "first", "length", "context AS words")
        .selectExpr("*", "explode(sequence(0, size(words) - length)) AS start")
        .selectExpr(
            "doc_id", _PHRASE, "first + start + length AS end", "first + start AS start"
        )
    )
