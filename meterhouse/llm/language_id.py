"""Bayesian language identification for web pages, based on their text, markup and URL.

    posterior(language) ~ P(text | language) * P(declared | language) * P(language | URL)

The text likelihood comes from byte trigram counts in labelled documents. The reliability of
declared languages is estimated from the input pages. The prior is the language distribution of the
host's other pages, smoothed hierarchically towards the domain, the suffix and the whole crawl.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import arrays
from meterhouse.llm.corpus import deduplicate_by_id
from meterhouse.llm.frames import materialize, aggregate_by_key

UNDETERMINED = "und"

# Country-code TLDs with one dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

# Cap the total number of model weights, regardless of the number of languages.
_MODEL_CELLS, _MOST_BUCKETS = 2**22, 2**16
# Down-weight trigrams: they overlap and words repeat, so they are not independent observations.
_TRIGRAM_WEIGHT = 0.2
_PSEUDO_COUNT, _MOST_TRUST = 0.5, 0.99

# Unclosed scripts, styles and comments extend to the end of the page. Nav and footer elements may
# be nested and are removed only if closed; stopping at the next unclosed one keeps matching linear.
_UP_TO_OWN_TAG = r"(?:[^<]++|<(?!/?\2[\s/>]))*+"
_BOILERPLATE = (
    r"(?is)<(script|style)[\s/>].*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    rf"|<(nav|footer)[\s/>]{_UP_TO_OWN_TAG}"
    rf"(?:<\2[\s/>]{_UP_TO_OWN_TAG}</\2\s*>{_UP_TO_OWN_TAG})*+</\2\s*>"
)
_MARKUP = r"(?:<[^<>]*+>|&#?\w{1,10};)\s*+"
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST = r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[/?#:]|$)"
_DOMAIN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed byte trigrams, by language and hash bucket."""

    languages: list[str]
    weights: np.ndarray


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit a trigram model on every ``text`` whose ``lang`` starts with a 2- or 3-letter code."""
    lang_code = F.regexp_extract(F.lower("lang"), r"^([a-z]{2,3})(?![a-z])", 1)
    labelled = docs.select(lang_code.alias("lang"), "text").where(
        "lang != '' AND text IS NOT NULL"
    )
    languages = sorted(row.lang for row in labelled.select("lang").distinct().collect())
    n_buckets = min(_MODEL_CELLS // max(len(languages), 1), _MOST_BUCKETS)

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * n_buckets, np.int64)
        for batch in arrays.rebatch_by_text_size(batches, arrays.BATCH_BYTES // 4):
            trigrams, lengths = _hash_trigrams(batch["text"], n_buckets)
            lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            cell_indices = np.repeat(lang_indices * n_buckets, lengths) + trigrams
            counts += np.bincount(cell_indices, minlength=len(counts))
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    cell_counts = (
        labelled.mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), n_buckets))
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    # Use the same probability floor for all languages so that unseen trigrams favour none of them.
    totals = counts.sum(axis=1, keepdims=True) + 1
    return TextModel(
        languages, np.log(counts / totals + _PSEUDO_COUNT / totals.max(initial=1))
    )


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict ``lang`` and its ``confidence`` for each ``page_id`` from ``url`` and ``html``.

    ``text_lang``, ``declared_lang`` and ``host`` report the signals used and are null when missing.
    A page with no signals gets the crawl's most common language. Ties are broken alphabetically,
    and a model with no languages returns 'und'. ``smoothing`` is the weight, in pages, given to the
    parent level of the URL hierarchy. See ``corpus`` for how irregular rows are handled.
    """
    languages = model.languages or [UNDETERMINED]
    signals = materialize(_extract_language_signals(pages, model))
    vote_sums = F.array(*(F.sum(F.col("vote")[i]) for i in range(len(languages))))
    declared_index = (
        F.array_position(F.lit(languages), F.col("declared_lang")).cast("int") - 1
    )
    agreement = F.when(F.col("text_lang").isNotNull(), F.get("vote", declared_index))
    crawl_votes, agreement_sum, n_compared = signals.agg(
        vote_sums, F.sum(agreement), F.count(agreement)
    ).first()
    match_prob = min(((agreement_sum or 0) + 9) / (n_compared + 10), _MOST_TRUST)

    host_votes = materialize(
        signals.groupBy("suffix", "domain", "host").agg(vote_sums.alias("vote"))
    )
    votes_by_level = host_votes.withColumnRenamed("vote", "host_votes")
    for level in ("domain", "suffix"):
        votes_by_level = votes_by_level.join(
            aggregate_by_key(host_votes, level, **{f"{level}_votes": vote_sums}), level
        )

    prior = _prior_by_suffix(languages, [(total or 0) + 1 for total in crawl_votes])
    for level in ("suffix", "domain", "host"):
        prior = _smooth_vote_shares(F.col(f"{level}_votes"), prior, smoothing)
    mismatch_prob = (1 - match_prob) / max(len(languages) - 1, 1)
    joint_probs = F.transform(
        F.zip_with(
            "likelihood", prior, lambda likelihood, url_prior: likelihood * url_prior
        ),
        lambda prob, i: prob
        * F.when(declared_index == i, match_prob).otherwise(mismatch_prob),
    )
    best_position = F.array_position("joint", F.array_max("joint")).cast("int")
    return (
        signals.join(votes_by_level.drop("suffix", "domain"), "host")
        .withColumn("joint", joint_probs)
        .select(
            "page_id",
            F.element_at(F.lit(languages), best_position).alias("lang"),
            (F.array_max("joint") / _array_sum(F.col("joint"))).alias("confidence"),
            "text_lang",
            "declared_lang",
            F.nullif("host", F.lit("")).alias("host"),
        )
    )


def _hash_trigrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each byte trigram and the number of trigrams per text."""
    text_bytes, offsets = arrays.get_bytes_and_offsets(pc.ascii_lower(texts))
    padded = np.pad(text_bytes, (0, 2)).astype(np.uint32)
    hashes = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(
        0x9E3779B1
    ) >> 16
    is_within_text = np.ones(len(text_bytes) + 2, bool)
    is_within_text[offsets], is_within_text[offsets + 1] = False, False
    return hashes[is_within_text[2:]] * np.uint32(n_buckets) >> 16, np.maximum(
        np.diff(offsets) - 2, 0
    )


def _extract_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's URL parts, declared language, text ``likelihood`` and host ``vote``."""
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    html = F.coalesce("html", F.lit(""))
    content = F.regexp_replace(html, _BOILERPLATE, "")
    host = F.regexp_extract(F.lower(F.trim(F.coalesce("url", F.lit("")))), _HOST, 1)
    declarations = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _DECLARATIONS
    )
    parsed = pages.select(
        F.col("page_id").cast("long"),
        host.alias("host"),
        F.regexp_extract(host, _DOMAIN, 1).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.lower(F.coalesce(*declarations)).alias("declared_lang"),
        F.trim(F.regexp_replace(content, _MARKUP, " ")).alias("text"),
    )
    weights = model.weights if model.languages else np.zeros((1, 1))
    languages = np.array(model.languages or [UNDETERMINED])

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, arrays.BATCH_BYTES // 4):
            trigrams, lengths = _hash_trigrams(batch["text"], weights.shape[1])
            row_indices = np.repeat(np.arange(len(batch)), lengths)
            has_text = np.array(pc.match_substring_regex(batch["text"], r"\pL")) & (
                lengths > 0
            )
            log_probs = np.stack(
                [
                    np.bincount(row_indices, lang_weights[trigrams], len(batch))
                    for lang_weights in weights
                ],
                1,
            )
            log_probs = _TRIGRAM_WEIGHT * log_probs * has_text[:, None]
            likelihood = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
            vote = (
                likelihood / likelihood.sum(axis=1, keepdims=True) * has_text[:, None]
            )
            yield (
                batch.drop_columns("text")
                .append_column(
                    "text_lang",
                    pa.array(languages[log_probs.argmax(axis=1)], mask=~has_text),
                )
                .append_column("likelihood", pa.array(list(likelihood)))
                .append_column("vote", pa.array(list(vote)))
            )

    passthrough_schema = parsed.drop("text").schema.toNullable().toDDL()
    score_schema = "text_lang string, likelihood array<double>, vote array<double>"
    return parsed.mapInArrow(score_batches, f"{passthrough_schema}, {score_schema}")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _prior_by_suffix(languages: list[str], crawl_votes: list[float]) -> Column:
    """Return the crawl-wide prior, giving half the weight to the country TLD's language, if any."""
    shares = np.array(crawl_votes) / sum(crawl_votes)
    prior = F.lit(shares.tolist())
    for language, one_hot in zip(languages, np.eye(len(languages)), strict=True):
        if language in COUNTRY_SUFFIXES:
            matches_suffix = F.col("suffix").isin(COUNTRY_SUFFIXES[language].split())
            prior = F.when(
                matches_suffix, F.lit(((shares + one_hot) / 2).tolist())
            ).otherwise(prior)
    return prior


def _smooth_vote_shares(
    votes: Column, parent_prior: Column, smoothing: float
) -> Column:
    """Return a level's leave-one-out vote shares, smoothed towards the parent level's prior."""
    has_host = (F.col("host") != "").cast("double")
    other_votes = F.zip_with(
        votes,
        "vote",
        lambda total, page_vote: F.greatest(total - page_vote, F.lit(0.0)),
    )
    total_weight = has_host * _array_sum(other_votes) + smoothing
    return F.zip_with(
        other_votes,
        parent_prior,
        lambda n, share: (has_host * n + smoothing * share) / total_weight,
    )
