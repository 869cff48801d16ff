"""Exact top-k search by inner product, with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning"
(2024). A vector's components are its term weights. Vectors are sorted by id and grouped into small
blocks, each storing the maximum and minimum weight of every term. A query visits the blocks in
descending order of upper bound, scores them using their forward indexes, and stops once a bound
falls below its kth best score.

Vectors and queries both grow with the data, so neither is broadcast. Each task searches one vector
shard for one query batch, and the per-shard top-k results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.llm import arrays
from meterhouse.llm.corpus import deduplicate_by_id

_BLOCK_VECTORS = 8
_BLOCKS_PER_STEP = 16
_QUERY_CHUNK_SIZE = 64
_LONG = np.iinfo(np.int64)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    shard_vectors: int = 16_384,
    batch_queries: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` vectors: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an ``embedding``, whose components x are quantised as
    floor(scale * x). Ties go to the smaller id, and self-matches are excluded. Vectors that are
    null or have a null or non-finite component are dropped. Shorter vectors are zero-padded, and
    scores are clipped to the int64 range. See ``corpus`` for handling of invalid rows.
    """
    vectors = _get_valid_vectors(vectors)
    queries = _get_valid_vectors(queries)
    n_shards = vectors.count() // shard_vectors + 1
    n_batches = queries.count() // batch_queries + 1

    def search_shard(shard: pa.Table, batch: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(shard) and len(batch):
            shard = shard.sort_by("vec_id")
            vector_weights, query_weights = _weights(
                shard["embedding"], batch["embedding"], scale
            )
            index = BlockIndex(shard["vec_id"].to_numpy(), vector_weights)
            query_ids = batch["vec_id"].to_numpy()
            for start in range(0, len(query_ids), _QUERY_CHUNK_SIZE):
                chunk = slice(start, start + _QUERY_CHUNK_SIZE)
                hits.append(index.search(query_ids[chunk], query_weights[chunk], k))
        return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])

    vector_groups = _assign_tiles(
        vectors, "shard", n_shards, "batch", n_batches
    ).groupBy("shard", "batch")
    query_groups = _assign_tiles(
        queries, "batch", n_batches, "shard", n_shards
    ).groupBy("shard", "batch")
    candidates = vector_groups.cogroup(query_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class BlockIndex:
    """Blocks of vectors in id order, each with a forward index and per-term min/max weights."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray) -> None:
        slots = np.arange(len(ids) + -len(ids) % _BLOCK_VECTORS).reshape(
            -1, _BLOCK_VECTORS
        )
        rows = np.minimum(slots, len(ids) - 1)
        self._is_filled = slots < len(ids)
        self._ids = ids[rows]
        self._forward = weights[rows]
        self._maxima, self._minima = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self.blocks_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the top-k hits as a (3, n_hits) array of query ids, vector ids and scores."""
        upper_bounds = (
            np.maximum(queries, 0) @ self._maxima.T
            + np.minimum(queries, 0) @ self._minima.T
        )
        upper_bounds = _clip_to_int64(upper_bounds)
        block_order = np.argsort(-upper_bounds, axis=1)
        top_scores = np.full((len(queries), k), -np.inf, queries.dtype)
        top_ids = np.zeros((len(queries), k), np.int64)

        active = np.arange(len(queries))
        for start in range(0, block_order.shape[1], _BLOCKS_PER_STEP):
            active = active[
                upper_bounds[active, block_order[active, start]]
                >= top_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = block_order[active, start : start + _BLOCKS_PER_STEP]
            new_ids, new_scores = self._score(
                blocks, query_ids[active], queries[active]
            )
            can_improve = new_scores.max(axis=1) >= top_scores[active, -1]
            for query_index, candidate_ids, candidate_scores in zip(
                active[can_improve], new_ids[can_improve], new_scores[can_improve]
            ):
                all_ids = np.append(top_ids[query_index], candidate_ids)
                all_scores = np.append(top_scores[query_index], candidate_scores)
                top_k = np.lexsort((all_ids, -all_scores))[:k]
                top_ids[query_index], top_scores[query_index] = (
                    all_ids[top_k],
                    all_scores[top_k],
                )

        is_hit = top_scores > -np.inf
        hit_query_ids = np.repeat(query_ids, is_hit.sum(axis=1))
        return np.stack(
            [hit_query_ids, top_ids[is_hit], top_scores[is_hit].astype(np.int64)]
        )

    def _score(
        self, blocks: np.ndarray, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        self.blocks_scored += blocks.size
        ids = self._ids[blocks].reshape(len(queries), -1)
        weights = self._forward[blocks].reshape(*ids.shape, -1)
        scores = _clip_to_int64((weights @ queries[:, :, None])[:, :, 0])
        is_valid = self._is_filled[blocks].reshape(ids.shape) & (
            ids != query_ids[:, None]
        )
        return ids, np.where(is_valid, scores, -np.inf)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "cast(vec_id AS bigint) AS vec_id",
        "cast(embedding AS array<double>) AS embedding",
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    return deduplicate_by_id(typed.where(is_finite), "vec_id", "embedding")


def _assign_tiles(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition the rows and replicate them to every partition of the other input."""
    return df.selectExpr(
        "vec_id AS vec_id",
        "embedding AS embedding",
        f"pmod(xxhash64(vec_id), {n_partitions}L) AS {partition_col}",
        f"explode(sequence(0L, {n_replicas - 1}L)) AS {replica_col}",
    )


def _weights(
    vectors: pa.ChunkedArray, queries: pa.ChunkedArray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Quantise the embeddings to integer weights.

    Uses doubles if they represent every inner product exactly, else arbitrary-precision integers.
    """
    embeddings = pa.concat_arrays([*vectors.chunks, *queries.chunks])
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), max(lengths.max(), 1)))
    matrix[arrays.positions_in_runs(lengths)] = embeddings.flatten().to_numpy()
    if np.abs(matrix).max() < ((2**53 / matrix.shape[1]) ** 0.5 - 1) / scale:
        weights = np.floor(matrix * scale)
    else:
        numerators, denominators = np.frompyfunc(float.as_integer_ratio, 1, 2)(matrix)
        weights = numerators * scale // denominators
    return weights[: len(vectors)], weights[len(vectors) :]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, _LONG.min, _LONG.max) if scores.dtype == object else scores
