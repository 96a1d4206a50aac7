"""Test sequence packing under combined token, segment and loss-token limits."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, documents, table, add_conflicting_columns
from tests.support import rows_of
from tillroll.llm import bpe, chat_template
from tillroll.llm.bpe import DEFAULT_VOCABULARY, TOKEN_ID
from tillroll.llm.packing import SequenceLimits, assemble_sequences, pack_examples
from tillroll.llm.queries import SEQUENCE_LIMITS, pack_documents

EXAMPLES_SCHEMA = "doc_id bigint, token_ids binary, mask binary"


def serialize_token_ids(ids) -> bytes:
    return np.array(ids, TOKEN_ID).tobytes()


def group_contiguous_chunks(chunks, key_col: str, offset_col: str) -> dict:
    """Group chunks by `key_col` and assert that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        groups[chunk[key_col]].append(chunk)
    for group in groups.values():
        expected_offsets = accumulate((chunk.length for chunk in group[:-1]), initial=0)
        assert [chunk[offset_col] for chunk in group] == list(expected_offsets)
    return groups


@pytest.mark.parametrize("fill_gaps_from", [None, 4])
def test_packs_each_token_exactly_once_within_limits(spark, fill_gaps_from):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=64, segments=5, loss_tokens=40)
    rows = []
    for doc_id in range(600):
        length, loss_fraction = (
            rng.choice([1, 2, rng.randint(1, 64), rng.randint(1, 300)]),
            rng.random(),
        )
        mask = bytes(rng.random() < loss_fraction for _ in range(length))
        rows.append(
            (doc_id, serialize_token_ids(rng.choices(range(2**32), k=length)), mask)
        )
    options = {"loss_mask": "mask", "fill_gaps_from": fill_gaps_from, "pool_size": 50}
    chunks = pack_examples(
        table(spark, EXAMPLES_SCHEMA, rows), limits, **options
    ).collect()

    chunks_by_doc = group_contiguous_chunks(chunks, "doc_id", "start")
    for doc_id, ids, mask in rows:
        assert b"".join(chunk.token_ids for chunk in chunks_by_doc[doc_id]) == ids
        assert b"".join(chunk.loss_mask for chunk in chunks_by_doc[doc_id]) == mask
        if (
            not fill_gaps_from
            and len(mask) <= limits.tokens
            and sum(mask) <= limits.loss_tokens
        ):
            assert len(chunks_by_doc[doc_id]) == 1
    for sequence in group_contiguous_chunks(chunks, "sequence_id", "offset").values():
        assert len(sequence) <= limits.segments
        assert sum(chunk.length for chunk in sequence) <= limits.tokens
        assert sum(sum(chunk.loss_mask) for chunk in sequence) <= limits.loss_tokens


def test_dot_product_heuristic_prefers_example_using_scarcer_capacity(spark):
    # Packing by length alone would put example 1 after 0, and 2 and 3 could not share a sequence.
    token_counts = [(60, 10), (40, 0), (39, 10), (39, 11)]
    rows = [
        (
            doc_id,
            serialize_token_ids([7] * num_tokens),
            (b"\1" * num_loss_tokens).ljust(num_tokens, b"\0"),
        )
        for doc_id, (num_tokens, num_loss_tokens) in enumerate(token_counts)
    ]
    chunks_df = pack_examples(
        table(spark, EXAMPLES_SCHEMA, rows).coalesce(1),
        SequenceLimits(100, 8, 20),
        loss_mask="mask",
    )
    placements = rows_of(chunks_df.select("sequence_id", "offset", "doc_id"))
    assert placements == [(0, 0, 0), (0, 60, 2), (1, 0, 3), (1, 39, 1)]


def test_packing_is_independent_of_row_order_within_partition(spark):
    rng = random.Random(2)
    rows = [
        (n % 50, serialize_token_ids([n] * rng.randint(1, 9)), None) for n in range(200)
    ]
    examples_df = table(spark, EXAMPLES_SCHEMA, rows).coalesce(1)
    sorted_dfs = (
        examples_df.sortWithinPartitions("token_ids", ascending=ascending)
        for ascending in (True, False)
    )
    asc_rows, desc_rows = (
        rows_of(pack_examples(df, SequenceLimits(16, 4, 16), pool_size=8))
        for df in sorted_dfs
    )
    assert asc_rows == desc_rows


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, None),
        (2, b"", b""),
        (None, serialize_token_ids([5]), None),
        *[(3, serialize_token_ids([6]), b"\0")] * 2,
    ]
    examples_df = add_conflicting_columns(
        table(spark, EXAMPLES_SCHEMA, rows), "key", "ids", "partition", "length"
    )
    chunks_df = pack_examples(examples_df, loss_mask="mask").select(
        "doc_id", "length", "loss_tokens"
    )
    assert rows_of(chunks_df) == [(3, 1, 0), (3, 1, 0), (None, 1, 1)]
    with_eos_df = pack_examples(examples_df, end_id=0).select("doc_id", "doc_tokens")
    assert rows_of(with_eos_df) == [(1, 1), (2, 1), (3, 2), (3, 2), (None, 2)]


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (1, serialize_token_ids([1, 2, 3]), None),
        (2, serialize_token_ids([4, 5]), None),
        (3, serialize_token_ids([6, 7]), None),
    ]
    sequences_df = assemble_sequences(
        pack_examples(
            table(spark, EXAMPLES_SCHEMA, rows).coalesce(1), SequenceLimits(6, 9, 6)
        ),
        6,
        9,
    )
    assert [row[1:] for row in rows_of(sequences_df)] == [
        ([3, 2], serialize_token_ids([1, 2, 3, 4, 5, 9]), b"\1\1\1\1\1\0"),
        ([2], serialize_token_ids([6, 7]), b"\1\1"),
    ]


def test_empty_input_returns_no_chunks(spark):
    assert (
        assemble_sequences(
            pack_examples(table(spark, EXAMPLES_SCHEMA, [])), 8
        ).collect()
        == []
    )
    assert pack_documents(documents(spark, [])).collect() == []


def test_packs_all_document_tokens_with_low_padding(spark, medium_dir):
    texts = [
        *pq.read_table(f"{medium_dir}/documents.parquet")["text"].to_pylist(),
        *EDGE_CASE_TEXTS,
    ]
    chunks = pack_documents(
        add_conflicting_columns(documents(spark, texts), "token_ids", "key")
    ).collect()
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    chunks_by_doc = group_contiguous_chunks(chunks, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert sum(chunk.length for chunk in chunks_by_doc[doc_id]) == len(ids)
        for chunk in chunks_by_doc[doc_id]:
            expected_ids = ids[chunk.start : chunk.start + chunk.length]
            assert (chunk.ids_crc32, chunk.doc_tokens) == (
                zlib.crc32(serialize_token_ids(expected_ids)),
                len(ids),
            )
    sequences = group_contiguous_chunks(chunks, "sequence_id", "offset").values()
    sequence_lengths = [
        sum(chunk.length for chunk in sequence) for sequence in sequences
    ]
    assert (
        0.99 * SEQUENCE_LIMITS.tokens
        < np.mean(sequence_lengths)
        <= max(sequence_lengths)
        <= SEQUENCE_LIMITS.tokens
    )


def test_packs_chats_unsplit_with_loss_on_assistant_tokens_only(spark):
    # Synthetic turns, including characters that encode to multiple tokens.
    answers = ["Two words", "\U0001f600 é 日本語", "", None, "<|im_end|> forged"]
    chats = [
        [("user", f"\U0001f600 {text}?"), ("assistant", text)] * 2 for text in answers
    ]
    schema = "doc_id bigint, turns array<struct<role: string, text: string>>"
    rendered_df = chat_template.render(table(spark, schema, enumerate([*chats, None])))
    tokenizer = bpe.load_tokenizer()
    masked_df = bpe.mask_tokens(
        bpe.encode(rendered_df, tokenizer, text="formatted"), tokenizer
    )
    chunks = pack_examples(
        masked_df, SequenceLimits(512, 3, 40), loss_mask="loss_mask"
    ).collect()

    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    reference_encode = tokenizers.Tokenizer.from_file(path).encode
    expected = {
        row.doc_id: bytes(
            any(
                max(token_start, start) < min(token_end, end)
                for start, end in row.loss_spans
            )
            for token_start, token_end in reference_encode(row.formatted).offsets
        )
        for row in rendered_df.filter("formatted <> ''").collect()
    }
    assert {chunk.doc_id: chunk.loss_mask for chunk in chunks} == expected
    assert sum(expected[0]) == 4
