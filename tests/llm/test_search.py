"""Tests for top-k search against a brute-force reference."""

import random

import numpy as np
import pytest

from tests.llm.support import assert_query_matches_sql, table, add_conflicting_columns
from tests.support import rows_of
from tillroll.llm.search import BlockIndex, quantize, top_k

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in sorted(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return results


@pytest.mark.parametrize(
    ("largest", "weights_per_shard"), [(1, 90), (900, 1 << 20), (2**29, 500)]
)
def test_top_k_matches_brute_force(spark, largest, weights_per_shard):
    rng = random.Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(6)] for _ in range(400)]
    rows = [
        (n - 50, vectors[0] if n % 3 == 0 else vector)
        for n, vector in enumerate(vectors)
    ]
    queries = table(spark, VECTORS_SCHEMA, rows[::10])
    candidates = table(spark, VECTORS_SCHEMA, rows)
    result = top_k(
        queries, candidates, 7, block_size=4, weights_per_shard=weights_per_shard
    )
    assert rows_of(result) == brute_force_top_k(rows[::10], rows, 7)


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    weights = rng.integers(0, 5, (4000, 40)).astype(float)
    weights[np.arange(4000), rng.integers(0, 40, 4000)] += 100
    index = BlockIndex(np.arange(4000), weights, block_size=20)
    hits = index.search(weights[:50], 10, None)
    expected_scores = np.sort(weights[:50] @ weights.T, axis=1)[:, :-11:-1]
    assert hits[:, 2].tolist() == expected_scores.ravel().tolist()
    assert index.blocks_scored < 0.1 * 50 * 200


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [0, -1, *[5] * 50_000])]
    rows = [*valid_rows, (5, None), (6, [1, None]), (None, [9, 9])]
    vectors = add_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "id", "weights", "rank", "score", "shard"
    )
    assert rows_of(top_k(vectors, vectors)) == brute_force_top_k(
        dict(valid_rows).items(), valid_rows, 10
    )


def test_only_finite_vectors_are_quantized(spark):
    embeddings = [[0.5, -0.0001], [float("nan")], [1.0, float("-inf")], [None], None]
    vectors = table(
        spark, "vec_id bigint, embedding array<float>", enumerate(embeddings)
    )
    result = rows_of(vectors.select("vec_id", quantize("embedding", 1024)))
    assert [vector for _, vector in result] == [[512, -1], None, None, None, None]


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    single_df = table(spark, VECTORS_SCHEMA, [(1, [1])])
    assert [
        top_k(*inputs).count()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_sample_embeddings_match_sql(spark, medium_dir):
    assert_query_matches_sql(spark, medium_dir, "nearest_vectors")
