"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995) in each shard.

Each dimension is a term, and its postings are the shard's values in that dimension. For a given query, terms whose
combined upper bounds are below the current k-th best score are *non-essential*: they alone cannot put a vector in the
top k. Essential terms are scanned in full, and non-essential terms are only probed for the remaining candidates.

Vectors are partitioned into shards and queries into blocks, both of bounded size, and each shard-block pair is a
task. Nothing is broadcast, so both inputs can scale. Each task returns k rows per query, which are then merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.columns import column
from vaultweave.tuning import get_shuffle_partitions

_INT64_LIMITS = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""

    def is_invalid(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return F.when(
        ~F.exists(vector, is_invalid),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "vector",
    shard_rows: int = 16_384,
    block_rows: int = 1024,
) -> DataFrame:
    """Return the top ``k`` ``vectors`` for each query, excluding those with the query's own key.

    The result has ``query_id``, a 1-based ``rank``, the key and ``score``. Both inputs need an integer ``key`` and an
    integer array ``vector``; other columns are ignored. Ties go to the smaller key. Rows with a null key, vector or
    component are dropped, and shorter vectors are zero-padded. Rows are deduplicated, but distinct vectors with the
    same key are treated separately. A query with fewer than ``k`` candidates returns all of them. Scores that
    overflow 64 bits are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    queries_df = _prepare_vectors(queries, key, vector)
    vectors_df = _prepare_vectors(vectors, key, vector)
    num_blocks = max(1, ceil(queries.count() / block_rows))
    num_shards = max(1, ceil(vectors.count() / shard_rows))
    num_partitions = min(
        num_blocks * num_shards * 2, get_shuffle_partitions(vectors.sparkSession)
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed_df = df.withColumn(
            bucket_col, F.pmod("row_hash", F.lit(num_buckets)).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated_df.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    tiles = group_by_tile(queries_df, "block", num_blocks, "shard", num_shards).cogroup(
        group_by_tile(vectors_df, "shard", num_shards, "block", num_blocks)
    )
    candidates_df = tiles.applyInArrow(
        lambda block, shard: _search_tile(block, shard, k),
        "query_id long, query_hash long, id long, score long",
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "id"
    )
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(rank_window)
    ).where(F.col("rank") <= k)
    return ranked_df.select("query_id", "rank", F.col("id").alias(key), "score")


def _prepare_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    projected_df = df.select(
        column(key).cast("long").alias("id"),
        column(vector).cast("array<long>").alias("vector"),
    )
    valid_df = projected_df.where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.distinct().withColumn("row_hash", F.xxhash64("id", "vector"))


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    query_rows, ids, scores = [], [], []
    if len(block) and len(shard):
        shard = shard.sort_by("id")
        queries, vectors = _to_matrices(block["vector"], shard["vector"])
        index = ShardIndex(vectors, k)
        keys = shard["id"].to_numpy()
        for row, (query, query_id) in enumerate(
            zip(queries, block["id"].to_numpy(), strict=True)
        ):
            top_rows, top_scores = index.search(query, keys != query_id)
            query_rows += [row] * len(top_rows)
            ids += keys[top_rows].tolist()
            scores += [
                min(max(int(score), _INT64_LIMITS.min), _INT64_LIMITS.max)
                for score in top_scores
            ]
    query_keys = block.select(["id", "row_hash"]).take(pa.array(query_rows, pa.int64()))
    columns = [
        *query_keys.columns,
        pa.array(ids, pa.int64()),
        pa.array(scores, pa.int64()),
    ]
    return pa.table(columns, ["query_id", "query_hash", "id", "score"])


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices of equal width, using the fastest dtype that keeps inner products exact."""
    list_arrays = [vectors.combine_chunks() for vectors in columns]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = max(1, *(int(length.max()) for length in lengths))
    matrices, score_bound = [], width
    for vectors, length in zip(list_arrays, lengths, strict=True):
        matrix = np.zeros((len(vectors), width), np.int64)
        matrix[np.arange(width) < length[:, None]] = vectors.flatten().to_numpy()
        matrices.append(matrix)
        score_bound *= max(int(matrix.max()), -int(matrix.min()), 1)
    exact_dtype = (
        np.float32
        if score_bound < 1 << 23
        else np.float64 if score_bound < 1 << 52 else object
    )
    return [matrix.astype(exact_dtype) for matrix in matrices]


class ShardIndex:
    """An inverted index of one shard: each term's postings, its extreme values and the rows that hold them."""

    def __init__(self, vectors: np.ndarray, k: int) -> None:
        self._k = k
        self._vectors = vectors
        self._postings = np.ascontiguousarray(vectors.T)
        self._least, self._most = self._postings.min(axis=1), self._postings.max(axis=1)
        sorted_rows = np.argsort(self._postings, axis=1)
        self._lowest_rows = sorted_rows[:, : k + 1]
        self._highest_rows = sorted_rows[:, -k - 1 :]

    def search(
        self, query: np.ndarray, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ``allowed`` rows and their scores. Ties go to the lower row index."""
        upper_bounds = np.maximum(
            np.maximum(query * self._most, query * self._least), 0
        )
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms])]
        cumulative_bounds = np.cumsum(upper_bounds[terms])

        seed_rows = np.where(
            (query > 0)[:, None], self._highest_rows, self._lowest_rows
        )
        threshold = self._kth_score(query, np.unique(seed_rows[allowed[seed_rows]]))
        num_probed = np.count_nonzero(cumulative_bounds < threshold)
        essential_terms = terms[num_probed:]
        rows = np.flatnonzero(allowed)
        scores = (query[essential_terms] @ self._postings[essential_terms])[rows]

        if len(rows) > self._k:
            top_candidates = rows[np.argpartition(scores, -self._k)[-self._k :]]
            threshold = max(threshold, self._kth_score(query, top_candidates))
        for term, remaining_bound in zip(
            terms[:num_probed][::-1], cumulative_bounds[:num_probed][::-1], strict=True
        ):
            competitive = np.flatnonzero(scores + remaining_bound >= threshold)
            rows = rows[competitive]
            scores = scores[competitive] + query[term] * self._postings[term][rows]
        top_indices = np.argsort(-scores, kind="stable")[: self._k]
        return rows[top_indices], scores[top_indices]

    def _kth_score(self, query: np.ndarray, rows: np.ndarray) -> float:
        """Return the k-th highest score among ``rows`` (-inf if too few), a lower bound for any top-k result."""
        return (
            np.sort(self._vectors[rows] @ query)[-self._k]
            if len(rows) >= self._k
            else -np.inf
        )
