"""Span-level language identification for mixed-language text.

Text is tokenized into words (runs of letters in the same script), and each word's script determines
its candidate languages. Candidates are scored on the word's byte n-grams. Viterbi decoding then
assigns a language to every word, applying a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    factorize,
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    range_indexes,
    sum_runs,
    struct_array,
)
from tillroll.llm.columns import expand_struct
from tillroll.llm.texts import (
    NUM_CODE_POINTS,
    TextBatch,
    broadcast_model,
    code_points_in,
    split_batches,
    sliced_udf,
    hash_to_unit_interval,
    sanitize_text,
)
from tillroll.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
# This limit keeps the model under 200 MB.
MAX_LANGUAGES = 256

# Inclusive code point ranges of each script's Unicode blocks. Letters outside these ranges are
# assigned to a single catch-all script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

# Feature layout: hashed byte 4-grams, followed by all byte bigrams. The training counts append one
# extra entry per script.
_HASH_BITS = 18
_NGRAM_FEATURE_COUNT = (1 << _HASH_BITS) + (1 << 16)
_SCRIPT_COUNT = len(SCRIPT_RANGES) + 2
_MIN_SCRIPT_SHARE = 0.02

# Scores are fixed-point integers with this many units per nat, so Viterbi decoding is exact.
_SCORE_SCALE = 16
# Overlapping n-grams overcount the same evidence by roughly this factor.
_NGRAM_OVERLAP = 3
# Caps how much one word, such as a name or loanword, can count against a candidate language.
_MAX_SCORE_GAP = 6 * _SCORE_SCALE
_EXCLUDED_SCORE = -(1 << 14)

_RESULT_SCHEMA = (
    "struct<lang_pred: string, score: double, "
    "spans: array<struct<lang: string, start: bigint, end: bigint>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A byte n-gram model for language identification.

    `weights[language, feature]` holds the n-gram scores, and `written_in[language, script]` marks
    the candidate languages for each script.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    written_in: np.ndarray
    scripts: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 5000,
) -> LanguageModel:
    """Fit a model on about `texts_per_language` full texts per language, or all of them if fewer.

    Texts are sampled by hash and deduplicated. Rows with a null text or label are ignored; if no
    rows remain, the model has no languages.
    """
    valid_df = labelled_df.filter(
        F.col(text).isNotNull() & F.col(label).isNotNull()
    ).select(
        sanitize_text(text).alias("text"), F.col(label).cast("string").alias("label")
    )
    label_counts = (
        valid_df.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"Column {label} names more than {MAX_LANGUAGES} languages")
    languages = tuple(name for name, _ in label_counts)
    script_table = _build_script_table()
    counts = np.zeros(
        (len(languages), _NGRAM_FEATURE_COUNT + _SCRIPT_COUNT), np.float32
    )
    if languages:
        language_index = (
            F.array_position(F.lit(list(languages)), F.col("label")).cast("int") - 1
        )
        sample_fraction = F.lit(
            [texts_per_language / size for _, size in label_counts]
        )[language_index]
        sample_df = valid_df.filter(
            hash_to_unit_interval("text", "language sample") < sample_fraction
        )
        broadcast_table = valid_df.sparkSession.sparkContext.broadcast(script_table)
        feature_totals = (
            sample_df.select("text", language_index.alias("language"))
            .distinct()
            .mapInArrow(
                lambda batches: _count_features(batches, broadcast_table.value),
                "language bigint, feature bigint, count double",
            )
            .groupBy("language", "feature")
            .sum("count")
            .toArrow()
        )
        language, feature, count = (
            column.to_numpy() for column in feature_totals.columns
        )
        counts[language, feature] = count

    ngram_freqs, script_shares = (
        _normalize_counts(part)
        for part in np.split(counts, [_NGRAM_FEATURE_COUNT], axis=1)
    )
    background_freqs = ngram_freqs.sum(axis=0) / max(len(languages), 1) + 1e-9
    weights = np.log(ngram_freqs / background_freqs + 0.02) * (
        _SCORE_SCALE / _NGRAM_OVERLAP
    )
    return LanguageModel(
        languages,
        np.rint(weights).astype(np.int16),
        script_shares >= _MIN_SCRIPT_SHARE,
        script_table,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans`, replacing any existing columns with those names.

    `spans` holds the `lang`, `start` and `end` (in code points) of each run of words in the same
    language, with `und` for scripts that no model language uses. `lang_pred` is the language with
    the most letters, with ties broken in favour of the one with more labelled texts. `score`, from
    0 to 1, is that language's fraction of the letters times the probability that its spans are
    labelled correctly, so it is 0 if no script is known. A null text, a text without letters or a
    model without languages yields `und` with score 0. Rows are processed independently, so
    duplicates get the same result and no shuffle is needed.

    Args:
        switch_penalty: Cost of a language switch, in nats. One word contributes at most 6 nats.
    """
    return expand_struct(
        docs, _build_prediction_column(docs, model, text, switch_penalty)
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    min_score: float = 0.5,
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Keep rows whose `identify_languages` score is at least `min_score`, with columns unchanged.

    By default, a text is dropped unless one model language accounts for most of its letters. If the
    model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col(text).rlike(r"\p{L}"))
    return docs.filter(
        _build_prediction_column(docs, model, text, switch_penalty)["score"]
        >= min_score
    )


def _build_prediction_column(
    docs: DataFrame, model: LanguageModel, text: str, switch_penalty: float
) -> Column:
    scaled_penalty = round(switch_penalty * _SCORE_SCALE)
    if not 0 <= scaled_penalty < -_EXCLUDED_SCORE // 4:
        raise ValueError(
            f"The penalty must be from 0 to below {-_EXCLUDED_SCORE // 4 // _SCORE_SCALE}"
        )
    get_model = broadcast_model(docs.sparkSession, model)

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _identify_batch(batch, get_model(), scaled_penalty) for batch in batches
        )

    return sliced_udf(identify, _RESULT_SCHEMA)(sanitize_text(text))


def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to 1-based script ID, with 0 for non-letters."""
    script_ids = np.full(NUM_CODE_POINTS, _SCRIPT_COUNT - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            script_ids[first : last + 1] = script_id
    table = np.zeros_like(script_ids)
    letters = code_points_in(r"\p{L}")
    table[letters] = script_ids[letters]
    return table


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


class _TokenizedTexts:
    """A batch of texts tokenized into lowercase words.

    `examples[codes[i]]` is the index of a representative word with the same spelling as word `i`.
    """

    def __init__(self, texts: pa.Array, script_table: np.ndarray) -> None:
        self.batch = TextBatch.of(pc.utf8_lower(texts))
        script_ids = self.batch.classify(script_table)
        self.spans = self.batch.runs(script_ids)
        self.scripts = script_ids[self.spans.starts]
        self.codes, self.examples = factorize(self.batch.hashes(self.spans))

    def grams(self, word_indexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram features of the given words and each word's offset into them.

        One 4-gram and one bigram end at each byte of a word and at the padding byte after it.
        """
        starts = self.spans.starts[word_indexes]
        lengths = self.spans.ends[word_indexes] - starts
        padded_offsets = lengths_to_offsets(lengths + 4)
        padded_bytes = np.zeros(padded_offsets[-1], np.uint8)
        word_bytes = self.batch.data[range_indexes(starts, lengths)]
        padded_bytes[range_indexes(padded_offsets[:-1] + 3, lengths)] = word_bytes
        ngram_starts = range_indexes(padded_offsets[:-1], lengths + 1)
        fourgrams = (
            TextBatch(padded_bytes, padded_offsets)
            .eight_bytes(ngram_starts)
            .astype(np.uint32)
        )
        hashes = (fourgrams * np.uint32(0x9E3779B1)) >> (32 - _HASH_BITS)
        features = np.stack(
            [hashes, (fourgrams >> 16) + (1 << _HASH_BITS)], dtype=np.int64
        )
        return features, lengths_to_offsets(lengths + 1)

    def code_point_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its text, in code points."""
        code_point_offsets = lengths_to_offsets(self.batch.data & 0xC0 != 0x80)
        text_starts = np.repeat(
            code_point_offsets[self.batch.offsets[:-1]], np.diff(self.spans.offsets)
        )
        return (
            code_point_offsets[self.spans.starts] - text_starts,
            code_point_offsets[self.spans.ends] - text_starts,
        )


def _count_features(
    batches: Iterator[pa.RecordBatch], script_table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        languages = batch["language"].to_numpy()
        for language in np.unique(languages).tolist():
            words = _TokenizedTexts(
                batch["text"].filter(languages == language), script_table
            )
            features, offsets = words.grams(words.examples)
            occurrences = np.repeat(np.bincount(words.codes), np.diff(offsets))
            ngram_counts = np.bincount(
                features.ravel(), np.tile(occurrences, 2), _NGRAM_FEATURE_COUNT
            )
            script_byte_counts = np.bincount(
                words.scripts, words.spans.ends - words.spans.starts, _SCRIPT_COUNT
            )
            counts = np.concatenate([ngram_counts, script_byte_counts], dtype=float)
            nonzero_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(nonzero_ids), language),
                    "feature": nonzero_ids,
                    "count": counts[nonzero_ids],
                }
            )


def _score_words(words: _TokenizedTexts, model: LanguageModel) -> np.ndarray:
    """Score each language relative to each word's best one. Words in unknown scripts get all 0s."""
    scores = np.zeros((max(len(model.languages), 1), len(words.examples)), np.int16)
    scripts = words.scripts[words.examples]
    for script in np.unique(scripts):
        candidates = np.flatnonzero(model.written_in[:, script])
        if not len(candidates):
            continue
        vocab_indexes = np.flatnonzero(scripts == script)
        features, offsets = words.grams(words.examples[vocab_indexes])
        ngram_weights = (
            model.weights[language].take(features) for language in candidates
        )
        totals = np.stack(
            [
                sum_runs(fourgram + bigram, offsets, np.int64)
                for fourgram, bigram in ngram_weights
            ]
        )
        scores[:, vocab_indexes] = _EXCLUDED_SCORE
        scores[np.ix_(candidates, vocab_indexes)] = (totals - totals.max(axis=0)).clip(
            -_MAX_SCORE_GAP
        )
    return scores.take(words.codes, axis=1)


def _identify_batch(
    texts: pa.Array, model: LanguageModel, scaled_penalty: int
) -> pa.Array:
    words = _TokenizedTexts(texts, model.scripts)
    offsets = words.spans.offsets
    scores = _score_words(words, model)
    word_to_row = lengths_to_run_ids(np.diff(offsets))
    is_first_word = np.diff(word_to_row, prepend=-1) > 0
    unknown_label = len(scores)
    has_known_script = model.written_in.any(axis=0)[words.scripts]
    labels = np.where(
        has_known_script,
        viterbi_decode(scores, is_first_word, scaled_penalty),
        unknown_label,
    )

    starts, ends = words.code_point_ranges()
    letter_counts = np.bincount(
        word_to_row * (unknown_label + 1) + labels,
        ends - starts,
        len(texts) * (unknown_label + 1),
    )
    letter_counts = letter_counts.reshape(len(texts), -1)
    row_indexes = np.arange(len(texts))
    predictions = letter_counts[:, :unknown_label].argmax(axis=1)
    letter_fraction = letter_counts[row_indexes, predictions] / np.maximum(
        letter_counts.sum(axis=1), 1
    )
    matches_prediction = labels == predictions[word_to_row]
    logits = (
        np.stack(
            [
                sum_runs(word_scores * matches_prediction, offsets, np.int64)
                for word_scores in scores
            ]
        )
        / _SCORE_SCALE
    )
    likelihoods = np.exp(logits - logits.max(axis=0))

    label_names = pa.array([*(model.languages or [UNDETERMINED]), UNDETERMINED])
    span_bounds = np.append(
        np.flatnonzero(is_first_word | (np.diff(labels, prepend=-1) != 0)), len(labels)
    )
    first_words = span_bounds[:-1]
    last_words = span_bounds[1:] - 1
    spans = struct_array(
        lang=label_names.take(labels[first_words]),
        start=starts[first_words],
        end=ends[last_words],
    )
    return struct_array(
        lang_pred=label_names.take(
            np.where(np.diff(offsets) > 0, predictions, unknown_label)
        ),
        score=letter_fraction
        * likelihoods[predictions, row_indexes]
        / likelihoods.sum(axis=0),
        spans=list_array(spans, np.searchsorted(first_words, offsets)),
    )
