"""Test the BPE automaton against the `tokenizers` library and a reference merge implementation."""

import hashlib
import json
import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_paragraph,
    table,
    add_conflicting_columns,
)
from tests.support import rows_of
from tillroll.llm import bpe
from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.automaton import TokenAutomaton, WordEncoder
from tillroll.llm.queries import bpe_round_trip


@pytest.fixture(scope="module")
def vocabulary_file():
    return Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary_file):
    return tokenizers.Tokenizer.from_file(str(vocabulary_file))


def reference_bpe_encode(word: bytes, merges: list[tuple[int, int, int]]) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_reference_on_short_words_with_random_merges(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    mergeable_ids = list(b"az")
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(mergeable_ids, k=2)
        if (merged_bytes := vocab[left] + vocab[right]) not in vocab and len(
            merged_bytes
        ) < 7:
            merges.append((left, right, len(vocab)))
            mergeable_ids.append(len(vocab))
            vocab.append(merged_bytes)
    words = [
        bytes(word) for length in range(1, 10) for word in product(b"az", repeat=length)
    ]
    lengths = np.array([len(word) for word in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    encoder = WordEncoder(TokenAutomaton.compile(vocab, merges))
    tokens, _ = encoder.encode(data, lengths_to_offsets(lengths)[:-1], lengths)
    assert tokens.tolist() == [
        token for word in words for token in reference_bpe_encode(word, merges)
    ]


def test_encode_matches_tokenizers_library_and_round_trips(spark, library):
    rng = random.Random(1)
    fragments = [
        *"aest'  \n\t.1<|",
        "'ll",
        "'re",
        "the",
        "é",
        "中",
        "٣",
        "\xa0",
        "\x1c",
        " ",
    ]
    fragments += ["\U0001f600", "́", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(6000)]
    texts += [*EDGE_CASE_TEXTS * 2, generate_paragraph(rng, 30_000), " " * 5000]
    tokenizer = bpe.load_tokenizer()
    docs = add_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    actual = collect_sorted(bpe.decode(bpe.encode(docs, tokenizer), tokenizer))
    expected = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for row, encoding in zip(actual, expected, strict=True):
        assert (
            np.frombuffer(row.token_ids, bpe.TOKEN_ID).tolist() == encoding.ids
        ), row.text
        assert row.decoded == (row.text or "")


def test_decode_matches_tokenizers_library_for_arbitrary_ids(spark, library):
    rng = random.Random(2)
    sequences = [rng.choices(range(100, 300), k=rng.randint(0, 6)) for _ in range(500)]
    sequences += [[50256, 99_999, 64], None]
    ids_df = table(spark, "doc_id bigint, ids array<bigint>", enumerate(sequences))
    decoded_df = bpe.decode(
        ids_df.withColumn("token_ids", bpe.token_ids_to_binary("ids")),
        bpe.load_tokenizer(),
    )
    for row in decoded_df.withColumn(
        "again", bpe.binary_to_token_ids("token_ids")
    ).collect():
        assert row.decoded == library.decode(row.ids or [], skip_special_tokens=False)
        assert row.again == row.ids


def test_empty_input_returns_no_rows(spark):
    tokenizer = bpe.load_tokenizer()
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_load_tokenizer_rejects_unsupported_normalizer(vocabulary_file, tmp_path):
    config = json.loads(vocabulary_file.read_text("utf-8")) | {
        "normalizer": {"type": "NFC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        bpe.load_tokenizer(str(tmp_path / "other.json"))


def test_sample_document_digests_match_tokenizers_library(spark, small_dir, library):
    expected = []
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), library.decode(ids, False).encode()
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows_of(bpe_round_trip(spark, small_dir)) == sorted(expected)
