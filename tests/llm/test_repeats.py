"""Tests for repeated span removal. All texts are synthetic."""

import random
import re
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_paragraph,
    generate_sentence,
    table,
    add_conflicting_columns,
    words,
)
from tests.support import rows_of
from tillroll.llm import repeats
from tillroll.llm.repeats import SpanLength, remove_repeated_spans, strip_repeated_spans

PASSAGE = generate_paragraph(random.Random(0), 4)


def reference_remove_repeats(texts: list[list[str]], length: SpanLength) -> list[str]:
    """Remove repeated spans by brute force. Each input text is a list of sentences."""
    seen, cleaned = set(), []
    for sentences in texts:
        sizes = [len("".join(sentence.split()).encode()) for sentence in sentences]
        eligible_spans = {
            (start, end)
            for end in range(len(sentences) + 1)
            for start in range(end)
            if sum(sizes[start:end])
            >= (
                length.min_bytes
                if end - start >= length.sentences
                else length.enough_bytes
            )
        }
        covered = set()
        for start, end in sorted(eligible_spans):
            if not {(start + 1, end), (start, end - 1)} <= eligible_spans:
                span = tuple(
                    tuple(sentence.split()) for sentence in sentences[start:end]
                )
                covered.update(range(start, end) if span in seen else ())
                seen.add(span)
        cleaned.append(
            "".join(
                sentence for i, sentence in enumerate(sentences) if i not in covered
            )
        )
    return cleaned


def get_removed_byte_offsets(row) -> set[int]:
    return {offset for start, end in row.removed_ranges for offset in range(start, end)}


@pytest.mark.parametrize("length", [SpanLength(), SpanLength(2, 0, 10**6)])
def test_span_removal_matches_brute_force(spark, length):
    rng = random.Random(1)
    pool = [
        generate_sentence(rng, rng.choice([1, 3, 8, 35]), "abcdé") for _ in range(12)
    ]
    texts = [
        [
            sentence + rng.choice([" ", "\n", " \t"])
            for sentence in rng.choices(pool, k=rng.randint(0, 14))
        ]
        for _ in range(150)
    ]
    docs = documents(spark, map("".join, texts))
    sentence_rows = collect_sorted(
        remove_repeated_spans(docs, replace(length, passage_words=10**6))
    )
    assert [row.text for row in sentence_rows] == reference_remove_repeats(
        texts, length
    )
    result = collect_sorted(remove_repeated_spans(docs, length))
    for row, baseline, input_text in zip(
        result, sentence_rows, map("".join, texts), strict=True
    ):
        assert get_removed_byte_offsets(row) >= get_removed_byte_offsets(baseline)
        removed = b"".join(
            input_text.encode()[start:end] for start, end in row.removed_ranges
        )
        assert (
            row.removed_chars
            == len(removed.decode())
            == len(input_text) - len(row.text)
        )


@pytest.mark.parametrize("stop_chance", [0, 0.03, 0.15])
def test_removes_long_repeats_and_keeps_unique_text_regardless_of_punctuation(
    spark, stop_chance
):
    rng = random.Random(4)
    passage_words = SpanLength().passage_words

    def generate_tokens(count: int) -> list[str]:
        suffixes = rng.choices([".", ""], [stop_chance, 1 - stop_chance], k=count)
        return [f"{rng.getrandbits(32):x}{suffix}" for suffix in suffixes]

    source = generate_tokens(3000)
    starts = [rng.randrange(2800) for _ in range(200)]
    parts = [
        (
            generate_tokens(rng.randint(0, 40)),
            source[i : i + rng.choice([passage_words, 200])],
            generate_tokens(i % 40),
        )
        for i in starts
    ]
    texts = [
        " ".join(source),
        *(" ".join(head + copied + tail) for head, copied, tail in parts),
    ]
    source_row, *repeat_rows = collect_sorted(
        remove_repeated_spans(documents(spark, texts))
    )
    assert source_row.text == texts[0]
    for row, input_text, (head, copied, _) in zip(
        repeat_rows, texts[1:], parts, strict=True
    ):
        removed = get_removed_byte_offsets(row)
        mask = "".join(
            "x" if word.start() in removed else "-"
            for word in re.finditer(r"\S+", input_text)
        )
        copied_mask = mask[len(head) : len(head) + len(copied)]
        assert "-" * passage_words not in copied_mask
        assert copied_mask.count("x") == mask.count("x")


def test_removes_repeats_within_unpunctuated_document(spark):
    passage = " ".join(words(random.Random(5), 300))
    (row,) = remove_repeated_spans(
        documents(spark, [f"{passage} and {passage}"])
    ).collect()
    assert row.text.startswith(f"{passage} and ")
    assert len(row.text.split()) < 301 + SpanLength().passage_words


def test_frequent_passage_is_kept_only_in_first_document(spark):
    rng = random.Random(2)
    unique_pairs = [
        (generate_paragraph(rng, 2), generate_paragraph(rng, 2)) for _ in range(900)
    ]
    texts = [
        f"{a}\n{PASSAGE}\n{b}" if n % 3 == 0 else f"{a}\n{b}"
        for n, (a, b) in enumerate(unique_pairs)
    ]
    result = collect_sorted(strip_repeated_spans(documents(spark, texts)))
    assert [row.text for row in result] == [
        texts[0],
        *(f"{a}\n{b}" for a, b in unique_pairs[1:]),
    ]


def test_frequent_span_hash_is_shuffled_once_per_block(monkeypatch):
    monkeypatch.setattr(repeats, "_SPANS_PER_BLOCK", 1000)
    batches = [
        pa.record_batch(
            {"id": ids, "version": [0] * 100, "text": [PASSAGE.encode()] * 100}
        )
        for ids in (list(range(start, 2000, 20)) for start in range(20))
    ]
    blocks = list(
        map(
            repeats._deduplicate_block_spans,
            repeats._coalesce_batches(
                repeats._generate_span_batches(batches, SpanLength())
            ),
        )
    )
    spans = pa.concat_batches(blocks).to_pylist()
    assert 1 < len(blocks) < len(batches)
    assert max(Counter(span["hash"] for span in spans).values()) == len(blocks)
    assert len({span["id"] for span in spans if span["is_later"]}) == 2000 - len(blocks)


def test_preserves_edge_case_texts_and_removes_repeat_at_end_of_long_text(spark):
    long_text = generate_paragraph(random.Random(3), 40_000)
    cjk_text = "".join(chr(0x4E00 + n) * 20 + "。" for n in range(3))
    texts = [
        *EDGE_CASE_TEXTS,
        PASSAGE,
        cjk_text,
        f"{long_text} {PASSAGE}",
        f"前言。{cjk_text}",
    ]
    result = collect_sorted(remove_repeated_spans(documents(spark, texts)))
    assert [row.text for row in result] == [*texts[:-2], f"{long_text} ", "前言。"]
    assert (result[0].removed_chars, result[0].removed_ranges) == (0, [])


def test_handles_duplicate_rows_null_keys_and_conflicting_columns(spark):
    rows = [
        (None, f"Hello. {PASSAGE}"),
        (None, "Hi."),
        (5, PASSAGE),
        (5, PASSAGE),
        (7, PASSAGE),
    ]
    names = ("id", "version", "ranges", "start", "removed_chars")
    docs = add_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows), *names
    )
    expected = [(5, PASSAGE), (5, PASSAGE), (7, ""), (None, "Hello. "), (None, "Hi.")]
    assert rows_of(strip_repeated_spans(docs)) == [(*row, *names) for row in expected]
    assert collect_sorted(remove_repeated_spans(docs))[2].removed_chars == len(PASSAGE)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
