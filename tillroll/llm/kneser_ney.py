"""Two Kneser-Ney bigram models, one per text class, that back off to shared counts.

Each model interpolates bigrams, words, progressively shorter stems (byte prefixes of words), and
finally the word distribution pooled over both classes. At each level, for each class:

    P(item) = max(count - discount, 0) / total + backoff_weight * P_lower_order(item).

All counts are continuation counts: a bigram is counted once per distinct preceding word, a word
once per distinct bigram, and a stem once per distinct word. Duplicated passages therefore count
only once. The discount increases with the item's count in the other class, so items that are rare,
or about equally common in both classes, back off to the shared counts and favour neither class.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import mix64, range_indexes, sum_runs
from tillroll.llm.texts import NUM_CODE_POINTS, TextBatch, code_points_in, split_batches
from tillroll.operators.frames import lookup_join
from tillroll.scratch import materialize

_STEM_BYTES = (4, 6)
_COUNTS = ("count_0", "count_1")
_TRIGRAM_SCHEMA = "label int, earlier int, previous bigint, word bigint, stem bigint"

# (keys, values), with one value per class for each key.
LookupTable = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters that control how much probability mass goes to lower-order models.

    Attributes:
        discount: Absolute discount subtracted from every count.
        contrast: Multiplier for an additional discount: the other class's count plus 1, scaled to
            the size of this class.
        concentration: Pseudocount added to every context total and assigned to the lower order.
    """

    discount: float = 0.75
    contrast: float = 6.0
    concentration: float = 10_000.0


@dataclass(frozen=True)
class ClassModels:
    """Fitted models that store only items with a positive discounted count in either class.

    Tables hold the first term of the formula, divided by the shared probability, which cancels in
    the likelihood ratio. `context_left` holds the backoff weights of each bigram context.
    `lower_levels` holds a table and backoff weights for each stem length and then for words.
    """

    bigrams: LookupTable
    context_left: LookupTable
    lower_levels: tuple[tuple[LookupTable, np.ndarray], ...]
    word_characters: np.ndarray

    def unseen_log_ratio(self) -> float:
        """Return the log-likelihood ratio (class 1 over 0) of a word unseen in both classes."""
        return float(
            sum(
                np.log(backoff[1, 0] / backoff[0, 0])
                for _, backoff in self.lower_levels
            )
        )

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-word log-likelihood ratio (class 1 over 0) of each text.

        Texts without words are scored with `unseen_log_ratio`.
        """
        words, stems, counts, offsets = _tokenize(texts, self.word_characters)
        previous = _lag_words(words, counts, 1)
        odds = 1.0
        level_keys = [*(stems % 256**length for length in _STEM_BYTES), words]
        for keys, (table, backoff) in zip(level_keys, self.lower_levels, strict=True):
            odds = _lookup_values(table, keys, 0) + backoff * odds
        odds *= _lookup_values(self.context_left, previous, 1)
        odds += _lookup_values(self.bigrams, _hash_bigrams(previous, words), 0)
        totals = sum_runs(np.log(odds[1] / odds[0]), offsets)
        return np.where(
            counts > 0, totals / np.maximum(counts, 1), self.unseen_log_ratio()
        )


def fit_class_models(df: DataFrame, smoothing: Smoothing = Smoothing()) -> ClassModels:
    """Fit one model per `label` (0 or 1) on `text`. Limit the input, as model size grows with it.

    Words are lowercased runs of letters, combining marks and digits.
    """
    word_characters = np.zeros(NUM_CODE_POINTS, np.uint8)
    word_characters[code_points_in(r"\p{L}\p{M}\p{N}")] = 1
    characters_broadcast = df.sparkSession.sparkContext.broadcast(word_characters)
    trigrams_df = df.select("text", F.col("label").cast("int")).mapInArrow(
        lambda batches: _extract_trigrams(batches, characters_broadcast.value),
        _TRIGRAM_SCHEMA,
    )
    label_counts = [
        F.count_if(F.col("label") == n).alias(name) for n, name in enumerate(_COUNTS)
    ]
    continuation_counts = [F.count_if(F.col(name) > 0).alias(name) for name in _COUNTS]
    bigrams_df = materialize(
        trigrams_df.distinct().groupBy("previous", "word", "stem").agg(*label_counts)
    )
    words_df = materialize(
        bigrams_df.groupBy("word", "stem")
        .agg(*continuation_counts)
        .withColumn("shared", F.col("count_0") + F.col("count_1"))
    )
    shared_prob = (F.col("shared") / sum(_sum_class_counts(words_df))).alias("shared")

    def build_level(counts_df: DataFrame, key: str) -> tuple[LookupTable, np.ndarray]:
        totals = _sum_class_counts(counts_df)
        level_df = _discount_counts(counts_df, totals, smoothing).select(
            key, "own_0", "own_1", shared_prob
        )
        keys, *discounted, shared_probs = _collect_sorted_columns(level_df)
        discounted = np.stack(discounted) / np.array(totals)[:, None]
        return (keys, discounted / shared_probs), 1 - discounted.sum(
            axis=1, keepdims=True
        )

    def count_stems(length: int) -> DataFrame:
        stem = (F.col("stem") % 256**length).alias("stem")
        return words_df.groupBy(stem).agg(
            *continuation_counts, F.sum("shared").alias("shared")
        )

    lower_levels = *(
        build_level(count_stems(length), "stem") for length in _STEM_BYTES
    ), build_level(words_df, "word")
    pruned_df = _discount_counts(
        bigrams_df, _sum_class_counts(bigrams_df), smoothing
    ).drop(*_COUNTS)
    contexts_df = bigrams_df.groupBy("previous").agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )
    pruned_df = lookup_join(
        lookup_join(pruned_df, contexts_df, ["previous"]),
        words_df.select("word", shared_prob),
        ["word"],
    )
    return ClassModels(
        *_build_bigram_tables(pruned_df, smoothing), lower_levels, word_characters
    )


def _sum_class_counts(counts_df: DataFrame) -> list[int]:
    return [total or 1 for total in counts_df.agg(*map(F.sum, _COUNTS)).first()]


def _discount_counts(
    counts_df: DataFrame, totals: Sequence[int], smoothing: Smoothing
) -> DataFrame:
    """Add per-class discounted counts as `own_0` and `own_1`, dropping rows where both are zero."""

    def apply_discount(label: int) -> Column:
        expected = (F.col(_COUNTS[1 - label]) + 1) * (totals[label] / totals[1 - label])
        discount = smoothing.discount + smoothing.contrast * expected
        return F.greatest(F.col(_COUNTS[label]) - discount, F.lit(0.0))

    return counts_df.withColumns(
        {"own_0": apply_discount(0), "own_1": apply_discount(1)}
    ).filter("own_0 > 0 OR own_1 > 0")


def _build_bigram_tables(
    pruned_df: DataFrame, smoothing: Smoothing
) -> tuple[LookupTable, LookupTable]:
    previous, word, shared_probs, *counts = _collect_sorted_columns(
        pruned_df.select("previous", "word", "shared", "own_0", "own_1", *_COUNTS)
    )
    discounted = np.stack(counts[:2]) / (np.stack(counts[2:]) + smoothing.concentration)
    contexts, context_indexes = np.unique(previous, return_inverse=True)
    backoff = 1 - np.stack(
        [np.bincount(context_indexes, probs) for probs in discounted]
    )
    return (_hash_bigrams(previous, word), discounted / shared_probs), (
        contexts,
        backoff,
    )


def _collect_sorted_columns(df: DataFrame) -> list[np.ndarray]:
    """Collect all columns as arrays, sorting rows so that sums do not depend on task order."""
    table = df.toArrow().sort_by([(name, "ascending") for name in df.columns])
    return [column.to_numpy() for column in table.columns]


def _lookup_values(table: LookupTable, keys: np.ndarray, default: float) -> np.ndarray:
    table_keys, values = table
    indexes = (
        pc.index_in(keys, pa.array(table_keys)).fill_null(len(table_keys)).to_numpy()
    )
    return np.append(values, np.full((2, 1), float(default)), axis=1).take(
        indexes, axis=1
    )


def _hash_bigrams(previous: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(previous.view(np.uint64)).view(np.int64) ^ words


def _tokenize(texts: pa.Array, word_characters: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each word's hash and longest stem, and each text's word count and word offset."""
    batch = TextBatch.of(pc.utf8_lower(texts))
    spans = batch.runs(batch.classify(word_characters))
    lengths = np.minimum(spans.ends - spans.starts, max(_STEM_BYTES))
    stems = batch.eight_bytes(spans.starts).view(np.int64) & (1 << 8 * lengths) - 1
    return (
        batch.hashes(spans).view(np.int64),
        stems,
        np.diff(spans.offsets),
        spans.offsets,
    )


def _lag_words(words: np.ndarray, counts: np.ndarray, lag: int) -> np.ndarray:
    """Return the word `lag` positions earlier in the same text, or 0 if there is none."""
    return np.where(range_indexes(0, counts) >= lag, np.roll(words, lag), 0)


def _extract_trigrams(
    batches: Iterator[pa.RecordBatch], word_characters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words, stems, counts, _ = _tokenize(batch["text"], word_characters)
        yield pa.record_batch(
            {
                "label": np.repeat(batch["label"].to_numpy(), counts),
                "earlier": _lag_words(words, counts, 2).astype(np.int32),
                "previous": _lag_words(words, counts, 1),
                "word": words,
                "stem": stems,
            }
        )
