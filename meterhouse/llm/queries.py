"""Queries that run each corpus operator with standard parameters on a data directory's tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.corpus import in_fold, read_table, get_document_texts
from meterhouse.llm.decontamination import find_benchmark_overlaps, word_count
from meterhouse.llm.frames import covered_length
from meterhouse.llm.jaccard_join import cluster_similar_documents
from meterhouse.llm.language_id import fit_text_model, identify_languages
from meterhouse.llm.language_model import score_texts
from meterhouse.llm.line_dedup import deduplicate_lines
from meterhouse.llm.packing import (
    pack_pieces,
    tokenize_in_pieces,
    resolve_tokenizer_path,
)
from meterhouse.llm.pseudonyms import pseudonymize
from meterhouse.llm.suffix_dedup import remove_duplicate_substrings
from meterhouse.llm.topk_search import top_inner_products
from meterhouse.llm.toxicity import TOXIC_SCORE, ToxicityModel, fit_toxicity

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.meterhouse.pseudonyms.secret"
TOKENIZER = "word_bpe_49k.json"

_DEMO_SECRET = "for trying out only"
_TOXICITY_TEST_FOLD = (1, 3)
_LANGUAGE_MODEL_TEST_FOLD = (2, 7)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using a text model trained on the documents."""
    model = fit_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of any 400-byte substring that appears more than once in the corpus.

    ``n_bytes`` is the original size, ``spans`` the removed byte ranges and ``text`` the remainder.
    """
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        covered_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
        "text",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the counts and digest from ``deduplicated_substrings``, for a compact report."""
    return deduplicated_substrings(spark, data_dir).drop("spans", "text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, held_out=in_fold(*_LANGUAGE_MODEL_TEST_FOLD))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that overlap benchmark passages, and the items matched, per document."""
    docs = read_table(spark, data_dir, "documents")
    overlaps = find_benchmark_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    item_ids = F.sort_array(
        F.coalesce(F.col("item_ids").cast("array<string>"), F.array())
    )
    word_counts = get_document_texts(docs).select(
        "doc_id", word_count("text").alias("n_words")
    )
    return word_counts.join(overlaps, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(covered_length("spans"), F.lit(0)).alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        F.col("spans").isNotNull().alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80 percent Jaccard similarity over five-word shingles."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    scores = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scores.select(
        "doc_id",
        in_fold(*_TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the secret from the session config."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_SETTING
        )
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents"), secret or _DEMO_SECRET
    )
    return pseudonymized.withColumn("n_replaced", F.size("findings").cast("long"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return deduplicate_lines(docs).select(
        "doc.*", F.size("removed").cast("long").alias("n_removed"), "removed"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a 2048-token training sequence."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for testing."""
    train_labels = read_table(spark, data_dir, "labels").where(
        ~in_fold(*_TOXICITY_TEST_FOLD)
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise and pack documents, replacing each piece's token IDs with a CRC32 checksum."""
    pieces = tokenize_in_pieces(docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
