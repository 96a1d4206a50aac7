"""Test near-duplicate grouping against brute-force pairwise comparison. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    documents,
    table,
    add_conflicting_columns,
    words,
)
from tests.support import rows_of
from tillroll.llm.components import find_components
from tillroll.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillroll.llm.shingles import OnePermutationHasher, Similarity, hash_shingles


def brute_force_duplicate_groups(texts: list[str | None], percent: int) -> list[tuple]:
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in tokenized_texts
    ]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_id, n == group_id)
        for n, group_id in enumerate(group_ids)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for word in words(rng, num_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate near-threshold clusters, a long transitive chain and texts with a shared passage.

    About a third of the texts are exact duplicates.
    """
    rng = random.Random(1)
    texts = []
    for _ in range(8):
        cluster = [words(rng, rng.choice([30, 80, 150]))]
        for _ in range(20):
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(1, 3))
            )
        texts += cluster
    chain_words = words(rng, 300)
    shared_passage = words(rng, 60)
    texts += [chain_words[start : start + 100] for start in range(0, 200, 5)]
    texts += [shared_passage + words(rng, rng.randint(3, 25)) for _ in range(40)]
    texts += [texts[0]] * 130
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "Éa b",
        "éa b",
        "a\tb\n\nc",
        "A B C",
    ]


@pytest.mark.parametrize(("percent", "block_shingles"), [(85, 2_000_000), (80, 600)])
def test_groups_match_brute_force(spark, percent, block_shingles):
    texts = generate_near_duplicate_texts()
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), Similarity(percent), block_shingles=block_shingles
    )
    assert rows_of(groups_df) == brute_force_duplicate_groups(texts, percent)


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    rng = random.Random(2)
    first = words(rng, 104)
    second = words(rng, 104)
    long_text = words(rng, 300_000)
    texts = [first, first[:89], second, second[:88]]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[:200_000] + words(rng, 100_000),
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, map(" ".join, texts)), Similarity(85)
    )
    assert [row[2] for row in rows_of(groups_df)] == [0, 0, 2, 3, 4, 4, 6]


@pytest.mark.parametrize("length", [12, 60, 3000])
def test_densified_signatures_estimate_jaccard_similarity(length):
    rng = random.Random(length)
    hasher = OnePermutationHasher(32, 8)
    errors = []
    for _ in range(40):
        tokens = words(rng, length + 4)
        pair = pa.array([" ".join(tokens), " ".join(tokens[: length * 3 // 4 + 4])])
        full_signature, prefix_signature = hasher.signatures(*hash_shingles(pair, 5))
        errors.append(np.mean(full_signature == prefix_signature) - 0.75)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_handles_duplicate_rows_null_keys_and_conflicting_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "A B"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    extra_columns = ("id", "kept", "count", "size", "component_id")
    docs = add_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows), *extra_columns
    )
    expected = [(1, "a b"), (3, None), (4, None), (None, "a b")]
    assert rows_of(drop_near_duplicates(docs)) == [
        (*row, *extra_columns) for row in expected
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_merge_across_tasks(spark):
    edges_df = table(
        spark, "source bigint, target bigint", [(n, n + 2) for n in range(60)]
    )
    assert rows_of(find_components(edges_df, links_per_task=20)) == [
        (n, n % 2) for n in range(62)
    ]


def test_sample_documents_match_sql(spark, medium_dir):
    assert_query_matches_sql(spark, medium_dir, "near_duplicates")
