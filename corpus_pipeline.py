"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Stages handle irregular rows as described in ``meterhouse.llm.corpus`` and keep null and empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.corpus import deduplicate_by_id, read_table
from meterhouse.llm.decontamination import find_benchmark_overlaps
from meterhouse.llm.frames import materialize
from meterhouse.llm.jaccard_join import cluster_similar_documents
from meterhouse.llm.line_dedup import deduplicate_lines
from meterhouse.llm.queries import build_sequence_layout, train_toxicity_model
from meterhouse.llm.toxicity import TOXIC_SCORE


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return deduplicate_by_id(docs).where(
        train_toxicity_model(spark, sf_dir).score_of("text") < TOXIC_SCORE
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents that become blank."""
    deduped_df = deduplicate_lines(docs)
    filtered_df = deduped_df.where(
        (F.size("removed") == 0) | F.col("doc.text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length("doc.text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.size("removed") > 0, length).otherwise(F.col("doc.n_chars"))
        filtered_df = filtered_df.withColumn(
            "doc", F.col("doc").withField("n_chars", n_chars)
        )
    return filtered_df.select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return _exclude_documents(
        docs, cluster_similar_documents(docs).where("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return _exclude_documents(
        docs, find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    docs = deduplicate_by_id(docs)
    rejected_ids_df = materialize(rejected_df.select("doc_id"))
    return docs.join(
        rejected_ids_df, docs["doc_id"] == rejected_ids_df["doc_id"], "left_anti"
    )
