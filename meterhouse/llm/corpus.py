"""Corpus tables and the edge-case rules that all operators follow.

- Rows with a null id are dropped.
- Rows are deduplicated by id, keeping the row with the maximum content value.
- Null text is treated as an empty string.
- Columns that an operator does not reference are ignored, regardless of their names.
- An empty table produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``TABLE_SCHEMAS``, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Keep one full row per non-null id. If there are no duplicates, only ids are shuffled."""
    df = df.where(F.col(id_column).isNotNull())
    if df.groupBy(id_column).count().where("count > 1").count() == 0:
        return df
    sort_key = F.struct(content_column, F.struct("*").cast("string"))
    return (
        df.groupBy(id_column)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return a unique, non-null ``doc_id`` and a non-null ``text`` for each document."""
    return deduplicate_by_id(
        docs.selectExpr(
            "cast(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
        )
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` is in ``fold`` of a deterministic split into equal folds."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
