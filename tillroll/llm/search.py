"""Exact top-k search by integer inner product, using block-max pruning.

Each dimension is a term. A block stores the maximum and minimum weight of every term across its
candidates, and combining these with a query's weights gives an upper bound on the block's scores.
A query scores blocks in descending order of bound and stops once the bound is below its k-th best
score (Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning", 2024). Pruning works
best on sparse or topically clustered vectors; on uniform dense ones nearly all blocks are scored.

Queries and candidates are both hash-partitioned into shards of bounded size, and each task searches
one candidate shard for one query shard. Neither side is broadcast or needs to fit in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_run_ids, range_indexes

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_QUERY_BATCH_SIZE = 1024
_MAX_BLOCKS_PER_BATCH = 32


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to `floor(scale * x)`. Null or non-finite input yields a null vector."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    is_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(scale * x)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    key: str = "vec_id",
    vector: str = "vector",
    exclude_self: bool = True,
    block_size: int = 32,
    weights_per_shard: int = 1 << 20,
) -> DataFrame:
    """Return up to `k` best candidates per query as (`query_id`, 1-based `rank`, `key`, `score`).

    Both inputs need an integer `key` and an integer array `vector`; other columns are ignored. Ties
    are broken by ascending key. Rows with a null key, vector or component are dropped, and short
    vectors are zero-padded. Duplicate candidates are ranked separately. Queries are deduplicated by
    key, keeping the smallest vector. Scores are clamped to the signed 64-bit range.

    Args:
        exclude_self: Exclude candidates with the same key as the query.
        block_size: Candidates per block. Does not affect the result.
        weights_per_shard: Vector components per shard. Does not affect the result.
    """
    if min(k, block_size, weights_per_shard) < 1:
        raise ValueError("k, block_size and weights_per_shard must be at least 1")
    query_vectors, candidate_vectors = (
        _select_valid_vectors(df, key, vector) for df in (queries, candidates)
    )
    n_query_shards, n_candidate_shards = (
        _shard_count(df, weights_per_shard) for df in (query_vectors, candidate_vectors)
    )
    query_vectors = query_vectors.groupBy("id").agg(F.min("weights").alias("weights"))
    # Keep at most k copies of identical rows, since no result can contain more.
    candidate_vectors = (
        candidate_vectors.groupBy("id", "weights")
        .agg(F.least(F.count("*"), F.lit(k)).cast("int").alias("copies"))
        .selectExpr("explode(array_repeat(id, copies)) AS id", "weights")
    )

    def group_by_shard_pair(
        df: DataFrame,
        shard_col: str,
        n_shards: int,
        other_shard_col: str,
        n_other_shards: int,
    ):
        return (
            df.withColumn(shard_col, F.pmod(F.hash("id", "weights"), F.lit(n_shards)))
            .withColumn(
                other_shard_col,
                F.explode(F.sequence(F.lit(0), F.lit(n_other_shards - 1))),
            )
            .groupBy("query_shard", "shard")
        )

    def search(query_shard, candidate_shard):
        return _search_shard(query_shard, candidate_shard, k, block_size, exclude_self)

    hits = (
        group_by_shard_pair(
            query_vectors, "query_shard", n_query_shards, "shard", n_candidate_shards
        )
        .cogroup(
            group_by_shard_pair(
                candidate_vectors,
                "shard",
                n_candidate_shards,
                "query_shard",
                n_query_shards,
            )
        )
        .applyInArrow(search, "query_id bigint, id bigint, score bigint")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = hits.select(
        "query_id", rank.alias("rank"), F.col("id").alias(key), "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return df.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(vector).cast("array<bigint>").alias("weights"),
    ).filter("id IS NOT NULL AND forall(weights, weight -> weight IS NOT NULL)")


def _shard_count(df: DataFrame, weights_per_shard: int) -> int:
    n_rows, n_dims = df.agg(F.count("*"), F.max(F.size("weights"))).first()
    return n_rows * (n_dims or 1) // weights_per_shard + 1


class BlockIndex:
    """Candidates in blocks of `block_size`, each with a forward index and per-term min/max weights.

    Candidates are sorted by dominant term, so blocks hold similar vectors and have tight bounds.
    """

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_size: int) -> None:
        dominant_terms = np.abs(weights).argmax(axis=1)
        order = np.lexsort(
            (ids, weights[np.arange(len(ids)), dominant_terms] < 0, dominant_terms)
        )
        ids, weights, starts = (
            ids[order],
            weights[order],
            np.arange(0, len(ids), block_size),
        )
        self._ids = np.split(ids, starts[1:])
        self._forward = np.split(weights, starts[1:])
        self._extremes = np.hstack(
            [np.maximum.reduceat(weights, starts), np.minimum.reduceat(weights, starts)]
        )
        self.blocks_scored = 0

    def search(
        self, weights: np.ndarray, k: int, excluded_ids: np.ndarray | None
    ) -> np.ndarray:
        """Return (query index, id, score) rows for the top `k` hits of each row of `weights`."""
        weights_by_sign = np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)])
        upper_bounds = _products(weights_by_sign, self._extremes)
        order = np.argsort(upper_bounds, axis=1)[:, ::-1]
        accumulator = _TopKAccumulator(len(weights), k)
        n_visited = 0
        while True:
            # Advance all queries together, in growing batches of blocks, to vectorize the scoring.
            blocks = order[
                :, n_visited : n_visited + min(n_visited + 1, _MAX_BLOCKS_PER_BATCH)
            ]
            should_score = (
                np.take_along_axis(upper_bounds, blocks, axis=1)
                >= accumulator.kth_scores[:, None]
            )
            if not should_score.any():
                return accumulator.hits
            n_visited += blocks.shape[1]
            query_indexes = np.nonzero(should_score)[0]
            blocks = blocks[should_score]
            self.blocks_scored += len(blocks)
            block_order = np.argsort(blocks, kind="stable")
            unique_blocks, group_starts = np.unique(
                blocks[block_order], return_index=True
            )
            block_hits = []
            for block, block_queries in zip(
                unique_blocks,
                np.split(query_indexes[block_order], group_starts[1:]),
                strict=True,
            ):
                scores = _products(weights[block_queries], self._forward[block])
                block_hits.append(
                    accumulator.improvements(block_queries, self._ids[block], scores)
                )
            hits = np.concatenate(block_hits)
            accumulator.merge(
                hits
                if excluded_ids is None
                else hits[hits[:, 1] != excluded_ids[hits[:, 0]]]
            )


class _TopKAccumulator:
    """Tracks up to k hits per query, using the k-th best as the threshold for new hits."""

    def __init__(self, n_queries: int, k: int) -> None:
        self._k = k
        self._kth_ids = np.full(n_queries, _HIGHEST)
        self.kth_scores = np.full(n_queries, _LOWEST)
        self.hits = np.zeros((0, 3), np.int64)

    def improvements(
        self, query_indexes: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        thresholds = self.kth_scores[query_indexes, None]
        meets_threshold = (scores > thresholds) | (scores == thresholds) & (
            ids <= self._kth_ids[query_indexes, None]
        )
        rows, columns = np.nonzero(meets_threshold)
        return np.column_stack(
            [query_indexes[rows], ids[columns], scores[rows, columns]]
        )

    def merge(self, hits: np.ndarray) -> None:
        hits = np.concatenate([self.hits, hits])
        hits = hits[np.lexsort((hits[:, 1], ~hits[:, 2], hits[:, 0]))]
        ranks = range_indexes(1, np.bincount(hits[:, 0]))
        query_indexes, ids, scores = hits[ranks == self._k].T
        self._kth_ids[query_indexes], self.kth_scores[query_indexes] = ids, scores
        self.hits = hits[ranks <= self._k]


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    if products.dtype == object:
        products = products.clip(_LOWEST, _HIGHEST)
    return products.astype(np.int64)


def _search_shard(
    queries: pa.Table, candidates: pa.Table, k: int, block_size: int, exclude_self: bool
) -> pa.Table:
    hit_batches = [np.zeros((0, 3), np.int64)]
    if len(queries) and len(candidates):
        query_matrix, candidate_matrix = _to_matrices(
            queries["weights"], candidates["weights"]
        )
        index = BlockIndex(candidates["id"].to_numpy(), candidate_matrix, block_size)
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            query_ids = queries["id"][batch_slice].to_numpy()
            hits = index.search(
                query_matrix[batch_slice], k, query_ids if exclude_self else None
            )
            hits[:, 0] = query_ids[hits[:, 0]]
            hit_batches.append(hits)
    return pa.table(
        list(np.concatenate(hit_batches).T), names=["query_id", "id", "score"]
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build equal-width matrices, using floats if inner products stay exact and Python ints if not."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    n_dims = max(int(counts.max(initial=1)) for counts in lengths)
    matrices, score_bound = [], n_dims
    for column, counts in zip(columns, lengths, strict=True):
        matrix = np.zeros((len(column), n_dims), np.int64)
        matrix[lengths_to_run_ids(counts), range_indexes(0, counts)] = pc.list_flatten(
            column
        ).to_numpy()
        matrices.append(matrix)
        score_bound *= max(int(matrix.max()), -int(matrix.min()), 1)
    return [
        matrix.astype(float if score_bound < 2**53 else object) for matrix in matrices
    ]
