"""Corpus-wide passage deduplication using sliding windows of sentences.

Every span of consecutive sentences is hashed. A single shuffle of hashes and byte ranges matches
each span to its first occurrence in the corpus, and sentences covered by later occurrences are
removed. Each task deduplicates its own spans in large blocks beforehand. This limits skew: even a
passage shared by a third of all texts sends only one row per block to its shuffle key.

A passage may fall within sentences so long that it contains no complete span, as in lists or
unpunctuated text. Only in that case are word n-grams used as fallback spans. They are selected by
winnowing (Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting", 2003), which
picks the same n-grams wherever the passage occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    range_indexes,
    hash_runs,
    rolling_min,
)
from tillroll.llm.columns import (
    let,
    temp_column_name,
    expand_struct,
    left_join_as_struct,
)
from tillroll.llm.texts import Spans, TextBatch, split_batches
from tillroll.scratch import materialize

_MAX_ID = 2**63 - 1
_SPAN_SCHEMA = (
    "hash long, check int, id long, version long, start int, end int, is_later boolean"
)
_SPANS_PER_BLOCK = 1 << 18

# Sentence terminators at the end of a word, and the closing punctuation that may follow them.
_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))
# In scripts written without spaces, these terminators end a sentence at any position.
_CJK_TERMINATOR_PATTERN = re.compile("。|！|？".encode())


@dataclass(frozen=True)
class SpanLength:
    """Span length settings. Byte counts cover words only and exclude whitespace.

    A span contains `sentences` sentences and is extended if it is shorter than `min_bytes`, so that
    short phrases matching by chance are not treated as duplicates. It ends early once it reaches
    `enough_bytes`, so that passages of one or two long sentences are also detected.

    Every window of `passage_words` words contains a span: either a sentence span or a fallback of
    `run_words` words. Exact duplicates of that length are always found, regardless of punctuation.
    """

    sentences: int = 3
    min_bytes: int = 100
    enough_bytes: int = 160
    passage_words: int = 51
    run_words: int = 32

    def __post_init__(self) -> None:
        if self.sentences < 1 or self.enough_bytes < max(self.min_bytes, 1):
            raise ValueError(
                "A span needs a sentence, and enough_bytes of at least min_bytes"
            )
        if not 1 <= self.run_words <= self.passage_words:
            raise ValueError("run_words must be from 1 to passage_words")


class _HashedSpans(NamedTuple):
    """The half-open word index range `[first, after)` and two hashes for each span."""

    first: np.ndarray
    after: np.ndarray
    hashes: np.ndarray
    checks: np.ndarray


def remove_repeated_spans(
    docs: DataFrame,
    span_length: SpanLength = SpanLength(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the sentences of every previously seen span from each text.

    Spans are equal if their sentences have the same words. Occurrences are ordered by the integer
    column `key` (nulls last) and then by position, so duplicates within a text are also removed.
    Rows with equal keys are not deduplicated against each other. Sentences end at line feeds and at
    `.`, `!` or `?` followed by whitespace, and are removed along with their trailing whitespace. If
    a long sentence is only partly duplicated, only duplicated words are removed.

    Returns every row with `text` replaced. Adds `removed_ranges` (`start` and `end` as UTF-8 byte
    offsets into the original text) and `removed_chars`, overwriting any columns with those names.
    Null and empty texts are unchanged.
    """
    match_col = temp_column_name()
    ranges = F.col(match_col)["ranges"]
    result = let(
        _remove_ranges(F.col(text), ranges),
        lambda cleaned_text: F.struct(
            cleaned_text.alias(text),
            F.coalesce(ranges, F.array()).alias("removed_ranges"),
            F.zeroifnull(F.length(text) - F.length(cleaned_text))
            .cast("bigint")
            .alias("removed_chars"),
        ),
    )
    return expand_struct(
        _with_removal_ranges(docs, span_length, key, text, match_col), result
    ).drop(match_col)


def strip_repeated_spans(
    docs: DataFrame,
    span_length: SpanLength = SpanLength(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Like `remove_repeated_spans`, but only updates `text` and adds no columns."""
    match_col = temp_column_name()
    cleaned_text = _remove_ranges(F.col(text), F.col(match_col)["ranges"])
    return (
        _with_removal_ranges(docs, span_length, key, text, match_col)
        .withColumn(text, cleaned_text)
        .drop(match_col)
    )


def _with_removal_ranges(
    docs: DataFrame, span_length: SpanLength, key: str, text: str, name: str
) -> DataFrame:
    """Add a struct column with the `ranges` to remove from each text, or null if there are none."""
    join_keys = {
        "id": F.coalesce(F.col(key).cast("bigint"), F.lit(_MAX_ID)),
        "version": F.xxhash64(text),
    }
    texts = docs.select(
        *(value.alias(column) for column, value in join_keys.items()),
        F.col(text).cast("binary").alias("text"),
    )
    spans = texts.mapInArrow(
        lambda batches: map(
            _deduplicate_block_spans,
            _coalesce_batches(_generate_span_batches(batches, span_length)),
        ),
        _SPAN_SCHEMA,
    )
    removal_ranges = materialize(_merge_ranges(_find_duplicate_spans(spans)))
    return left_join_as_struct(
        docs, removal_ranges, join_keys, name, 96 + 32 * F.size("ranges")
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return spans that also occur in a text with a smaller id or are already flagged `is_later`."""
    first_id = F.min("id").over(Window.partitionBy("hash", "check"))
    return spans.withColumn("first_id", first_id).filter("is_later OR id > first_id")


def _merge_ranges(spans: DataFrame) -> DataFrame:
    """Merge each text's spans into disjoint byte ranges.

    Starts and ends are sorted independently, which removes nesting but covers the same bytes.
    """

    def sort_endpoints(ranges: Column) -> Column:
        return F.arrays_zip(
            *(F.sort_array(ranges[field]).alias(field) for field in ("start", "end"))
        )

    def merge_overlapping(sorted_ranges: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return F.coalesce(left["end"] < right["start"], F.lit(True))

        first_spans = F.filter(
            sorted_ranges, lambda span, i: has_gap(F.get(sorted_ranges, i - 1), span)
        )
        last_spans = F.filter(
            sorted_ranges, lambda span, i: has_gap(span, F.get(sorted_ranges, i + 1))
        )
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last["end"]),
        )

    sorted_ranges = let(F.collect_set(F.struct("start", "end")), sort_endpoints)
    return spans.groupBy("id", "version").agg(
        let(sorted_ranges, merge_overlapping).alias("ranges")
    )


def _remove_ranges(text: Column, ranges: Column) -> Column:
    def extract_remaining_segments(data: Column) -> Column:
        starts = F.array_prepend(ranges["end"], 0)
        ends = F.array_append(ranges["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.when(ranges.isNull(), text).otherwise(
        F.array_join(let(text.cast("binary"), extract_remaining_segments), "")
    )


def _generate_span_batches(
    batches: Iterator[pa.RecordBatch], span_length: SpanLength
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per span, each with a 96-bit fingerprint."""
    for record_batch in split_batches(batches, "text"):
        batch = TextBatch.of(record_batch["text"])
        words, sentence_bounds = _split_sentences(batch)
        word_hashes = batch.hashes(words)
        sentence_spans = _hash_sentence_spans(
            words, word_hashes, sentence_bounds, span_length
        )
        fallback_spans = _hash_fallback_word_spans(
            words, word_hashes, sentence_spans, span_length
        )
        starts, ends, hashes, checks = map(
            np.concatenate, zip(sentence_spans, fallback_spans, strict=True)
        )
        text_indexes = np.searchsorted(words.offsets, starts, "right") - 1
        byte_offsets = np.append(words.starts, len(batch.data))
        text_starts = batch.offsets[text_indexes]
        text_ends = batch.offsets[text_indexes + 1]
        yield pa.record_batch(
            {
                "hash": hashes.view(np.int64),
                "check": checks.astype(np.int32),
                "id": record_batch["id"].take(text_indexes),
                "version": record_batch["version"].take(text_indexes),
                "start": (byte_offsets[starts] - text_starts).astype(np.int32),
                "end": (np.minimum(byte_offsets[ends], text_ends) - text_starts).astype(
                    np.int32
                ),
            }
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach `_SPANS_PER_BLOCK` rows, never splitting a text."""
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _SPANS_PER_BLOCK:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _deduplicate_block_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Return a block's distinct spans, setting `is_later` on those seen earlier in the block.

    Flagged spans are known duplicates and need no further comparison, so they are rekeyed by their
    text's id and version. This spreads a frequent span's occurrences across partitions.
    """
    columns = [column.to_numpy() for column in spans.columns]
    order = np.lexsort(columns[::-1])
    hashes, checks, ids, versions, starts, ends = (column[order] for column in columns)

    def equals_previous(values: np.ndarray) -> np.ndarray:
        return np.append(False, values[1:] == values[:-1])

    same_span = equals_previous(hashes) & equals_previous(checks)
    same_text = same_span & equals_previous(ids) & equals_previous(versions)
    is_later = same_text | (ids > ids[~same_span][np.cumsum(~same_span) - 1])
    hashes = np.where(
        is_later, mix64(ids.astype(np.uint64)).view(np.int64) ^ versions, hashes
    )
    checks[is_later] = 0
    flagged_spans = pa.record_batch(
        [hashes, checks, ids, versions, starts, ends, is_later],
        [*spans.column_names, "is_later"],
    )
    return flagged_spans.filter(~(same_text & equals_previous(starts)))


def _split_sentences(batch: TextBatch) -> tuple[Spans, np.ndarray]:
    """Return word spans and sentence bounds: each sentence's first word index, then the word count."""
    data = batch.data
    cjk_breaks = np.array(
        [match.end() for match in _CJK_TERMINATOR_PATTERN.finditer(data.tobytes())],
        np.int64,
    )
    segment_words = TextBatch(data, np.union1d(batch.offsets, cjk_breaks)).words()
    words = Spans(
        segment_words.starts,
        segment_words.ends,
        np.searchsorted(segment_words.starts, batch.offsets),
    )

    last_positions = words.ends - 1
    last_positions -= _IS_CLOSING_PUNCTUATION[data[last_positions]] & (
        last_positions > words.starts
    )
    is_boundary = np.append(True, _IS_SENTENCE_TERMINATOR[data[last_positions]])
    breaks = np.concatenate([np.flatnonzero(data == 0x0A), cjk_breaks, batch.offsets])
    is_boundary[np.searchsorted(words.starts, breaks)] = True
    return words, np.flatnonzero(is_boundary)


def _hash_sentence_spans(
    words: Spans,
    word_hashes: np.ndarray,
    sentence_bounds: np.ndarray,
    span_length: SpanLength,
) -> _HashedSpans:
    cumulative_bytes = lengths_to_offsets(words.ends - words.starts)[sentence_bounds]
    starts, ends = _sliding_span_bounds(
        cumulative_bytes, np.searchsorted(sentence_bounds, words.offsets), span_length
    )
    sentence_indexes = range_indexes(starts, ends - starts)
    hashes = (
        hash_runs(
            hash_runs(word_hashes, np.diff(sentence_bounds), seed)[sentence_indexes],
            ends - starts,
        )
        for seed in (1, 2)
    )
    return _HashedSpans(sentence_bounds[starts], sentence_bounds[ends], *hashes)


def _hash_fallback_word_spans(
    words: Spans,
    word_hashes: np.ndarray,
    sentence_spans: _HashedSpans,
    span_length: SpanLength,
) -> _HashedSpans:
    """Select the minimum-hash word n-gram of each passage with no complete sentence span.

    Spans touching a passage boundary do not count, since their sentence may continue past that
    boundary in another occurrence.
    """
    passage_words = span_length.passage_words
    ngram_size = span_length.run_words
    passage_starts = range_indexes(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - passage_words + 1, 0)
    )
    next_ends = np.append(sentence_spans.after, len(word_hashes))[
        sentence_spans.first.searchsorted(passage_starts, "right")
    ]
    fallback_starts = passage_starts[next_ends >= passage_starts + passage_words]

    prefix_sums = lengths_to_offsets(word_hashes.view(np.int64)).view(np.uint64)
    rolling_hashes = mix64(prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]).view(
        np.int64
    )
    indexed_hashes = rolling_hashes << 32 | np.arange(len(rolling_hashes))
    starts = np.unique(
        rolling_min(indexed_hashes, passage_words - ngram_size + 1)[fallback_starts]
        & 0xFFFFFFFF
    )
    sizes = np.full(len(starts), ngram_size)
    span_word_hashes = word_hashes[range_indexes(starts, sizes)]
    return _HashedSpans(
        starts,
        starts + ngram_size,
        *(hash_runs(span_word_hashes, sizes, seed) for seed in (1, 2)),
    )


def _sliding_span_bounds(
    cumulative_bytes: np.ndarray, offsets: np.ndarray, span_length: SpanLength
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) sentence indexes of every span.

    Includes the shortest span starting at each sentence and the shortest span ending at it, so that
    a duplicated passage is fully covered by the spans it contains.
    """
    text_indexes = lengths_to_run_ids(np.diff(offsets))
    starts = np.arange(len(text_indexes))
    end_limits = offsets[text_indexes + 1] + 1

    def find_ends(min_bytes: int) -> np.ndarray:
        return np.searchsorted(cumulative_bytes, cumulative_bytes[:-1] + min_bytes)

    ends = np.maximum(starts + span_length.sentences, find_ends(span_length.min_bytes))
    ends = np.minimum(ends, find_ends(span_length.enough_bytes))
    next_ends = np.minimum(np.append(ends[1:], end_limits[-1:]), end_limits)
    counts = np.where(ends < end_limits, np.maximum(next_ends - ends, 1), 0)
    return np.repeat(starts, counts), range_indexes(ends, counts)
