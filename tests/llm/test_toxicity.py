"""Tests for toxicity scoring. The texts and their "toxic" words are synthetic letter strings."""

import math
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    table,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows
from tillroll.llm.kneser_ney import Smoothing, fit_class_models
from tillroll.llm.queries import read_table, toxicity_scores
from tillroll.llm.toxicity import fit_toxicity, score_toxicity

LABELLED_SCHEMA = "text string, toxic int"
VOCABULARY = words(random.Random(0), 120)
TOXIC_WORDS = [f"zzyxqw{suffix}" for suffix in "abcdefghijklmnop"]


def generate_text(rng: random.Random, toxic: int, length: int = 60) -> str:
    tokens = rng.choices(VOCABULARY, k=length) + rng.choices(
        TOXIC_WORDS, k=toxic * length // 12
    )
    return " ".join(rng.sample(tokens, len(tokens)))


class ReferenceModels:
    """Dictionary-based reference implementation of the two per-class language models."""

    def __init__(self, rows: list[tuple[str, int]], smoothing: Smoothing) -> None:
        trigrams = set(), set()
        for text, label in rows:
            tokens = ["", "", *text.split()]
            trigrams[label].update(zip(tokens, tokens[1:], tokens[2:], strict=False))
        self.bigrams = [
            Counter(trigram[1:] for trigram in ngrams) for ngrams in trigrams
        ]
        self.words = [Counter(word for _, word in ngrams) for ngrams in self.bigrams]
        self.shared = self.words[0] + self.words[1]
        self.smoothing = smoothing

    def distribution(self, label: int, previous: str) -> dict[str, float]:
        probs = {
            word: count / self.shared.total() for word, count in self.shared.items()
        }
        for length in (4, 6, None):
            stems = [Counter(word[:length] for word in vocab) for vocab in self.words]
            stem_probs = self.shares(stems if length else self.words, label)
            stem_totals = Counter(word[:length] for word in self.shared.elements())
            for word, count in self.shared.items():
                probs[word] *= 1 - sum(stem_probs.values())
                probs[word] += (
                    stem_probs.get(word[:length], 0)
                    * count
                    / stem_totals[word[:length]]
                )
        discounted = self.kept(self.bigrams, label)
        next_counts = {
            word: n for (context, word), n in discounted if context == previous
        }
        denominator = sum(self.bigrams[label][previous, word] for word in next_counts)
        denominator += self.smoothing.concentration
        backoff = 1 - sum(next_counts.values()) / denominator
        return {
            word: next_counts.get(word, 0) / denominator + backoff * probs[word]
            for word in probs
        }

    def kept(self, counts_by_class: list[Counter], label: int) -> list[tuple]:
        class_counts = counts_by_class[label]
        other_counts = counts_by_class[1 - label]
        rate = self.smoothing.contrast * class_counts.total() / other_counts.total()
        return [
            (
                item,
                max(
                    count - self.smoothing.discount - rate * (other_counts[item] + 1), 0
                ),
            )
            for item, count in class_counts.items()
        ]

    def shares(self, counts_by_class: list[Counter], label: int) -> dict:
        return {
            item: n / counts_by_class[label].total()
            for item, n in self.kept(counts_by_class, label)
        }


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(generate_text(rng, n % 4 == 0), int(n % 4 == 0)) for n in range(400)]
    return fit_toxicity(
        table(spark, LABELLED_SCHEMA, [*rows, *rows[:1] * 200, (None, 0), ("a", None)])
    )


@pytest.mark.parametrize(
    "smoothing", [Smoothing(0.75, 0, 0.01), Smoothing(0.5, 0.3, 5)]
)
def test_log_ratios_match_reference(spark, smoothing):
    rng = random.Random(2)
    rows = [(generate_text(rng, n % 2), n % 2) for n in range(120)]
    fitted = fit_class_models(table(spark, "text string, label int", rows), smoothing)
    reference = ReferenceModels(rows, smoothing)
    for text in (generate_text(rng, 1, 12), generate_text(rng, 0, 12), rows[1][0]):
        ratios = []
        for previous, word in pairwise(["", *text.split()]):
            non_toxic, toxic = (
                reference.distribution(label, previous) for label in (0, 1)
            )
            assert [sum(non_toxic.values()), sum(toxic.values())] == pytest.approx(
                [1, 1]
            )
            ratios.append(math.log(toxic[word] / non_toxic[word]))
        assert fitted.log_ratios(pa.array([text]))[0] == pytest.approx(np.mean(ratios))


def test_classifies_new_texts_unseen_suffixes_and_long_texts(spark, model):
    rng = random.Random(3)
    texts = [generate_text(rng, n % 2) for n in range(100)]
    long_text = generate_text(rng, 0, 300_000)
    texts += [texts[0], f"{texts[0]} ZZYXQWISH, zzyxqwed zzyxqwing zzyxqwer!"]
    texts += [long_text, f"{long_text} {generate_text(rng, 1, 400_000)}"]
    result = collect_sorted(score_toxicity(documents(spark, texts), model))
    assert [row.predicted for row in result] == [0, 1] * 52


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "score", "log_ratio", "predicted"
    )
    result = collect_sorted(score_toxicity(docs, model))
    assert all(0 <= row.score < 0.3 and row.predicted == 0 for row in result)
    scores = [row.score for row in result]
    assert scores == scores[: len(EDGE_CASE_TEXTS)] * 2
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("rows", [[], [("some words here", 1), ("and some more", 1)]])
def test_score_is_constant_when_training_data_lacks_a_class(spark, rows):
    constant_model = fit_toxicity(table(spark, LABELLED_SCHEMA, rows))
    result = score_toxicity(
        documents(spark, ["some words", "else", None]), constant_model
    ).collect()
    [score] = {row.score for row in result}
    assert 0 <= score <= 1


@pytest.mark.parametrize(
    ("scale", "rates"), [("sf0.01", (0.8, 0.8)), ("sf0.1", (0.98, 0.9))]
)
def test_held_out_recall_exceeds_threshold_for_each_class(
    spark, medium_dir, scale, rates
):
    data_dir = str(Path(medium_dir).with_name(scale))
    labels = read_table(spark, data_dir, "labels")
    held_out = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label, min_recall in enumerate(rates):
        assert (
            np.mean([row.predicted == label for row in held_out if row.toxic == label])
            > min_recall
        )


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    flipped = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels = read_table(spark, small_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, small_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = toxicity_scores(spark, small_dir).collect()
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), expected)
