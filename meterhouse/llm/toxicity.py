"""Toxicity scoring based on lexicon matches and their context.

The lexicon is seeded with a few common insults and extended with discriminative words and stems
learned from labelled texts, in any language. A cue is a feature that combines a term, an edit
distance and a co-occurrence level (zero, one or more other terms nearby), since many words are
harmless in isolation. A cue's exposure in a text is its maximum context weight: low if it is quoted
or in reported speech, high if it addresses the reader. Cues are modelled as independent causes
(noisy-OR), with rates fitted to the labels:

    score = 1 - exp(-(background + sum of rate * exposure))
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import arrays
from meterhouse.llm.corpus import get_document_texts
from meterhouse.llm.frames import materialize
from meterhouse.llm.lexicon import MAX_TERM_LENGTH, MAX_EDITS, WILDCARD, Lexicon

TOXIC_SCORE = 0.7

# Common English insults, treated as toxic unless the labels indicate otherwise.
INSULTS = (
    "asshole bastard cretin dumbass idiot idiots imbecile jackass loser losers moron morons scum "
    "scumbag stupid"
).split()
# Words that signal reported speech or the mention of a word, and words that address the reader.
REPORTED_SPEECH_WORDS = (
    "said says wrote called quoted word term insult sagte nannte wort dit appelé mot dijo llamó "
    "palabra"
).split()
DIRECT_ADDRESS_WORDS = (
    "you your you're yourself dich dein bist toi vous eres usted".split()
)
# Reverses character substitutions used to evade filters.
LEETSPEAK_MAP = str.maketrans("013457@$", "oieastas")

CONTEXT_WORDS, COMPANY_WORDS = 6, 150
_QUOTED, _REPORTED, _ADDRESSED = 0.1, 0.35, 2.0

_QUOTE_MARKS = "\"'“”„‘’«»"
_SEPARATORS_TO_SPACES = bytes.maketrans(b",.;:/-_", b" " * 7)
_EDGE_PUNCTUATION = r"^[^\pL\pN$@]+|[^\pL\pN]+$"
_STEM_LENGTHS = range(4, 9)
_MIN_PRECISION, _MIN_EVIDENCE = 0.5, math.log(1e6)
_COOCCURRENCE_LEVELS = 3
_PRIOR_WEIGHT = 2.0
_HIGHEST_RATE = 5.0
_FITTING_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a rate for each cue, and a background rate for toxicity that no cue explains."""

    lexicon: Lexicon
    rates: np.ndarray
    background: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return a ``score`` from 0 to 1 per ``doc_id``, based only on that document's full text.

        A text without cues, such as an empty one, is scored at the background rate. See ``corpus``
        for handling of invalid rows.
        """
        return get_document_texts(docs).select(
            "doc_id", self.score_of("text").alias("score")
        )

    def score_of(self, text: Column | str) -> Column:
        """Return the score as a column expression, so rows can be filtered without a shuffle."""

        def score_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in arrays.rebatch_by_text_size(
                pa.record_batch({"text": c}) for c in columns
            ):
                rows, cues, exposures = _compute_exposures(
                    _TokenizedTexts(batch["text"]), lexicon
                )
                total_rate = background + np.bincount(
                    rows, rates[cues] * exposures, len(batch)
                )
                yield pa.array(-np.expm1(-total_rate))

        lexicon = self.lexicon
        rates = self.rates
        background = self.background
        return F.arrow_udf(score_batches, "double")(_sanitize_text(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = INSULTS,
    sample_size: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most ``sample_size`` documents whose ``toxic`` label is 0 or 1.

    A document with conflicting labels is treated as toxic. Without labels, the known terms keep
    their prior rates.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) = 1 AS toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    labelled_docs = get_document_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    sample = materialize(labelled_docs.withColumn("text", _sanitize_text("text")))
    lexicon = Lexicon(sorted({*known_terms, *_find_discriminative_terms(sample)}))

    def extract_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            rows, cues, exposures = _compute_exposures(
                _TokenizedTexts(batch["text"]), lexicon
            )
            offsets = arrays.lengths_to_offsets(
                np.bincount(rows, minlength=len(batch))
            ).astype(np.int32)
            yield (
                batch.select(["doc_id", "toxic"])
                .append_column("cues", pa.ListArray.from_arrays(offsets, cues))
                .append_column(
                    "exposures", pa.ListArray.from_arrays(offsets, exposures)
                )
            )

    schema = "doc_id long, toxic boolean, cues array<long>, exposures array<double>"
    examples = sample.mapInArrow(extract_cues, schema).toArrow().sort_by("doc_id")
    priors = [_prior_rates(term, term in known_terms) for term in lexicon.terms]
    return ToxicityModel(lexicon, *_fit_rates(examples, np.ravel(priors)))


def _sanitize_text(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


class _TokenizedTexts:
    """Texts split into ``tokens`` that index raw (``written``) and normalised (``plain``) words."""

    def __init__(self, texts: pa.Array) -> None:
        content, offsets = arrays.get_bytes_and_offsets(texts)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(content.tobytes().translate(_SEPARATORS_TO_SPACES)),
        ]
        space_delimited = pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
        self.written, self.tokens, n_words = arrays.split_words(
            pc.utf8_lower(space_delimited)
        )
        self.rows = np.repeat(np.arange(len(texts)), n_words)
        normalized = self.written.to_numpy(zero_copy_only=False)
        non_alpha = np.flatnonzero(
            ~pc.utf8_is_alpha(self.written).to_numpy(zero_copy_only=False)
        )
        stripped = pc.replace_substring_regex(
            self.written.take(non_alpha), _EDGE_PUNCTUATION, ""
        ).to_pylist()
        normalized[non_alpha] = [
            word if word.isdigit() else word.translate(LEETSPEAK_MAP)
            for word in stripped
        ]
        self.plain = normalized

    def around(
        self, positions: np.ndarray, offsets: np.ndarray, vocabulary: pa.Array
    ) -> pa.Array:
        """Return the words at the given offsets from each position, or '' outside its text."""
        targets = positions[:, None] + offsets
        clipped = np.clip(targets, 0, len(self.tokens) - 1)
        in_bounds = (clipped == targets) & (
            self.rows[clipped] == self.rows[positions, None]
        )
        return pc.if_else(
            in_bounds.ravel(), vocabulary.take(self.tokens[clipped.ravel()]), ""
        )


def _compute_exposures(
    words: _TokenizedTexts, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, cue and maximum exposure of each distinct (text, cue) pair."""
    terms, edits = lexicon.nearest(words.plain)
    positions = np.flatnonzero(terms[words.tokens] >= 0)
    terms = terms[words.tokens[positions]]
    edits = edits[words.tokens[positions]]
    cooccurrences = _count_nearby_matches(
        positions + words.rows[positions] * COMPANY_WORDS, is_certain=edits == 0
    )
    cues = (terms * (MAX_EDITS + 1) + edits) * _COOCCURRENCE_LEVELS + cooccurrences
    packed_keys, inverse = np.unique(
        words.rows[positions] << 32 | cues, return_inverse=True
    )
    max_exposures = np.zeros(len(packed_keys))
    np.maximum.at(max_exposures, inverse, _context_scores(words, positions))
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, max_exposures


def _count_nearby_matches(positions: np.ndarray, is_certain: np.ndarray) -> np.ndarray:
    """Count the other exact matches near each match. Those in its context window count twice."""
    exact_positions = positions[is_certain]
    counts = sum(
        np.searchsorted(exact_positions, positions + radius, "right")
        - np.searchsorted(exact_positions, positions - radius)
        for radius in (CONTEXT_WORDS, COMPANY_WORDS)
    )
    return np.minimum(counts - 2 * is_certain, _COOCCURRENCE_LEVELS - 1)


def _context_scores(words: _TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    offsets = np.arange(CONTEXT_WORDS + 1)
    before, after = (
        words.around(positions, direction * offsets, words.written)
        for direction in (-1, 1)
    )

    def distance_to_match(
        window: pa.Array, pattern: str, min_offset: int = 0
    ) -> np.ndarray:
        matches = pc.match_substring_regex(window, pattern).to_numpy(
            zero_copy_only=False
        )
        return np.where(matches.reshape(-1, len(offsets)), offsets, np.inf)[
            :, min_offset:
        ].min(axis=1)

    def contains_any(window: pa.Array, keywords: Sequence[str]) -> np.ndarray:
        return np.isfinite(
            distance_to_match(window, rf"^\PL*({'|'.join(keywords)})\PL*$")
        )

    open_quote = rf"^[^\pL\pN]*[{_QUOTE_MARKS}]"
    close_quote = rf"[{_QUOTE_MARKS}][^\pL\pN]*$"
    has_open_quote = distance_to_match(before, open_quote) < distance_to_match(
        before, rf"[\pL\pN]\PL*{close_quote}", min_offset=1
    )
    is_quoted = has_open_quote & np.isfinite(distance_to_match(after, close_quote))
    is_addressed = ~is_quoted & (
        contains_any(before, DIRECT_ADDRESS_WORDS)
        | contains_any(after, DIRECT_ADDRESS_WORDS)
    )
    return (
        _QUOTED**is_quoted
        * _REPORTED ** contains_any(before, REPORTED_SPEECH_WORDS)
        * _ADDRESSED**is_addressed
    )


def _count_word_usage(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's count in ``clean`` texts, plus one row per occurrence in a toxic text."""
    for batch in arrays.rebatch_by_text_size(batches):
        words = _TokenizedTexts(batch["text"])
        vocabulary = pa.array(words.plain, pa.string())
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[words.rows]
        positions = np.flatnonzero(is_toxic)
        adjacent_words = (
            words.around(positions, np.array([offset]), vocabulary)
            for offset in (-1, 1)
        )
        yield pa.record_batch(
            {
                "word": vocabulary,
                "clean": np.bincount(
                    words.tokens[~is_toxic], minlength=len(vocabulary)
                ),
                "setting": pa.nulls(len(vocabulary), pa.string()),
                "doc_id": pa.nulls(len(vocabulary), pa.int64()),
            }
        )
        yield pa.record_batch(
            {
                "word": vocabulary.take(words.tokens[positions]),
                "clean": np.zeros(len(positions), np.int64),
                "setting": pc.binary_join_element_wise(*adjacent_words, " "),
                "doc_id": batch["doc_id"].take(words.rows[positions]),
            }
        )


def _find_discriminative_terms(sample: DataFrame) -> list[str]:
    """Return the words and stems that are significantly overrepresented in toxic texts.

    Terms are scored by log-likelihood ratio against the null hypothesis of equal frequency in toxic
    and clean texts. Toxic occurrences count once per distinct pair of adjacent words; otherwise
    every word of a heavily duplicated text would qualify.
    """
    word_usage = materialize(
        sample.mapInArrow(
            _count_word_usage, "word string, clean long, setting string, doc_id long"
        )
        .where(F.col("word").rlike(r"^\pL{3,}$"))
        .groupBy("word", "setting")
        .agg(F.sum("clean").alias("clean"), F.min("doc_id").alias("source"))
    )
    n_toxic, n_clean = word_usage.agg(F.count("source"), F.sum("clean")).first()
    base_rate = (n_toxic + 1) / (n_toxic + (n_clean or 0) + 2)
    stem_exprs = (
        f"nullif(left(word, {n}), word) || '{WILDCARD}'" for n in _STEM_LENGTHS
    )
    log_likelihood_ratio = F.expr(
        f"toxic * ln(toxic / (toxic + clean) / {base_rate}D)"
        f" + if(clean = 0, 0, clean * ln(clean / (toxic + clean) / {1 - base_rate}D))"
    )
    candidates = (
        word_usage.selectExpr(
            "*", f"explode(array(word, {', '.join(stem_exprs)})) AS term"
        )
        .where(F.length("term") <= MAX_TERM_LENGTH)
        .groupBy("term")
        .agg(
            F.count("source").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.expr("min(source) < max(source) AS has_sources"),
            F.expr("min(hash(word)) FILTER (WHERE source IS NOT NULL) AS one_form"),
            F.expr("max(hash(word)) FILTER (WHERE source IS NOT NULL) AS other_form"),
        )
        .where(
            f"has_sources AND (one_form < other_form OR NOT endswith(term, '{WILDCARD}'))"
        )
        .where(f"toxic >= {max(_MIN_PRECISION, base_rate)}D * (toxic + clean)")
        .where(log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    ranked_terms = candidates.orderBy(
        log_likelihood_ratio.desc(), F.desc(F.length("term")), "term"
    )
    return _drop_redundant_terms(ranked_terms.select("term", "toxic").collect())


def _drop_redundant_terms(ranked_terms: Iterable[tuple[str, int]]) -> list[str]:
    """Drop terms that match a higher-ranked stem or are mostly covered by higher-ranked terms."""
    selected: dict[str, int] = {}
    covered_counts: Counter[str] = Counter()
    for term, count in ranked_terms:
        stems = [term[:length] + WILDCARD for length in range(len(term))]
        if 5 * covered_counts[term] < 4 * count and not any(
            stem in selected for stem in stems
        ):
            selected[term] = count
            covered_counts.update(dict.fromkeys(stems, count))
    return list(selected)


def _prior_rates(term: str, is_known: bool) -> np.ndarray:
    """Return a term's prior rates by edit distance and co-occurrence level.

    A known insult is a strong signal on its own, as is a one-edit misspelling of a long one.
    A learned term needs other matches nearby.
    """
    is_long = len(term) > 5 and not term.endswith(WILDCARD)
    return np.outer(
        (1, 0.5 if is_long else 0.2, 0.2), (3, 3, 3) if is_known else (0.5, 1, 3)
    )


def _fit_rates(examples: pa.Table, priors: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the cue and background rates by expectation maximisation.

    Each iteration divides responsibility for a toxic text among its cues and the background.
    """
    is_toxic = examples["toxic"].to_numpy()
    rows = np.repeat(
        np.arange(len(examples)), pc.list_value_length(examples["cues"]).to_numpy()
    )
    cues, exposures = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("cues", "exposures")
    )
    total_exposures = np.bincount(cues, exposures, len(priors)) + _PRIOR_WEIGHT
    rates, background = priors, 0.01
    for _ in range(_FITTING_STEPS):
        contributions = rates[cues] * exposures
        doc_weights = is_toxic / -np.expm1(
            -background - np.bincount(rows, contributions, len(examples))
        )
        expected_counts = (
            np.bincount(cues, contributions * doc_weights[rows], len(priors))
            + _PRIOR_WEIGHT * priors
        )
        rates = np.minimum(expected_counts / total_exposures, _HIGHEST_RATE)
        background = (background * doc_weights.sum() + 0.1) / (len(examples) + 10)
    return rates, float(background)
