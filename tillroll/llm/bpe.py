"""Byte-level BPE encoding and decoding of DataFrames, using a tokenization automaton.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format that
trainers memory-map. `binary_to_token_ids` and `token_ids_to_binary` convert to and from arrays.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    binary_array,
    factorize,
    flatten_binary_array,
    lengths_to_offsets,
    range_indexes,
)
from tillroll.llm.automaton import TokenAutomaton, WordEncoder
from tillroll.llm.texts import (
    NUM_CODE_POINTS,
    TextBatch,
    broadcast_model,
    code_points_in,
    sliced_udf,
    sanitize_text,
)

TOKEN_ID = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes that the byte-level pre-tokenizer splits off, including the apostrophe.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


@dataclass(frozen=True)
class Tokenizer:
    """A compiled vocabulary. `label_offsets` locates each token's bytes in `label_bytes`."""

    automaton: TokenAutomaton
    splitter: PreTokenizer
    label_bytes: np.ndarray
    label_offsets: np.ndarray


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Compile a byte-level BPE `tokenizer.json`; by default `DEFAULT_VOCABULARY` in $TOKENIZER_DIR.

    The file is read only on the driver. Settings that would change the ids, such as a normalizer
    or dropout, raise ValueError. Truncation and padding are not applied.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return _compile_tokenizer(Path(path).read_text(encoding="utf-8"))


def encode(
    df: DataFrame,
    tokenizer: Tokenizer,
    *,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Encode each full text as token ids in column `output`, replacing it if it exists.

    Null or empty text produces no ids. The literal string of an added token, such as an
    end-of-text marker, is encoded as that token. Rows are processed independently, so duplicates
    are preserved and no shuffle is needed.
    """
    make_encoder = broadcast_encoder(df.sparkSession, tokenizer)
    ids = sliced_udf(lambda batches: map(make_encoder(), batches), "binary")(
        sanitize_text(text)
    )
    return df.withColumn(output, ids)


def broadcast_encoder(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[], Callable[[pa.Array], pa.Array]]:
    """Broadcast a tokenizer and return a factory that tasks call to get a text-to-ids encoder."""
    get_automaton = broadcast_model(spark, tokenizer.automaton)
    get_splitter = broadcast_model(spark, tokenizer.splitter)

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        word_encoder = WordEncoder(get_automaton())
        return lambda texts: _encode_batch(
            TextBatch.of(texts), get_splitter(), word_encoder
        )

    return make_encoder


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    *,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids to text in column `output`, replacing it if it exists.

    Null ids decode to an empty string and out-of-vocabulary ids are skipped. Invalid UTF-8, such
    as from a sequence truncated mid-character, is replaced with U+FFFD.
    """
    labels_broadcast = df.sparkSession.sparkContext.broadcast(
        (tokenizer.label_bytes, tokenizer.label_offsets)
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        data, starts = labels_broadcast.value
        label_lengths = np.append(np.diff(starts), 0)
        for batch in batches:
            tokens, offsets = flatten_binary_array(batch, TOKEN_ID)
            lengths = label_lengths.take(tokens, mode="clip")
            decoded = data.take(
                range_indexes(starts.take(tokens, mode="clip"), lengths)
            )
            yield binary_array(decoded, lengths_to_offsets(lengths)[offsets])

    decoded = sliced_udf(decode_batches, "binary")(F.col(ids))
    return df.withColumn(output, F.make_valid_utf8(decoded.cast("string")))


def mask_tokens(
    df: DataFrame,
    tokenizer: Tokenizer,
    *,
    ids: str = "token_ids",
    spans: str = "loss_spans",
    output: str = "loss_mask",
) -> DataFrame:
    """Add or replace column `output` with one byte per token: 1 if it overlaps a span, else 0.

    `spans` holds `start` and `end` code point offsets into the encoded text, as produced by
    `chat_template.render`. The result is a loss mask for `packing.pack_examples`. Null ids or
    spans are treated as empty.
    """
    is_lead_byte = np.append(tokenizer.label_bytes & 0xC0 != 0x80, True)
    code_point_offsets = lengths_to_offsets(is_lead_byte)[tokenizer.label_offsets]
    lookups = df.sparkSession.sparkContext.broadcast(
        (
            np.append(np.diff(code_point_offsets), 0),
            ~is_lead_byte[tokenizer.label_offsets],
        )
    )

    @F.udf("binary", useArrow=True)
    def build_mask(binary_ids, loss_spans):
        tokens = np.frombuffer(binary_ids or b"", TOKEN_ID)
        char_counts, starts_mid_char = (
            table.take(tokens, mode="clip") for table in lookups.value
        )
        offsets = lengths_to_offsets(char_counts)
        mask = np.zeros(len(tokens), np.uint8)
        starts = offsets[:-1] - starts_mid_char
        ends = offsets[1:]
        for span in filter(None, loss_spans or ()):
            if span["start"] < span["end"]:
                first = ends.searchsorted(span["start"], "right")
                mask[first : starts.searchsorted(span["end"])] = 1
        return mask.tobytes()

    return df.withColumn(output, build_mask(ids, spans))


def count_token_ids(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (F.octet_length(ids) / TOKEN_ID.itemsize).cast("bigint")


def binary_to_token_ids(ids: Column | str) -> Column:
    """Convert a binary value to an array of token ids."""
    hex_ids = F.regexp_extract_all(F.hex(ids), F.lit(".{8}"), 0)
    return F.transform(
        hex_ids, lambda hex_id: F.conv(_swap_bytes(hex_id), 16, 10).cast("bigint")
    )


def token_ids_to_binary(ids: Column | str) -> Column:
    """Convert an array of token ids to a binary value."""
    hex_ids = F.transform(ids, lambda token: _swap_bytes(F.lpad(F.hex(token), 8, "0")))
    return F.unhex(F.array_join(hex_ids, ""))


def _swap_bytes(hex_digits: Column) -> Column:
    return F.regexp_replace(hex_digits, "(..)(..)(..)(..)", "$4$3$2$1")


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text into words like the byte-level pre-tokenizer. Merges apply only within a word.

    A word is an added token, a contraction, whitespace, or a run of letters, of numbers or of
    other characters with an optional leading space.
    """

    classes: np.ndarray
    added_tokens: dict[bytes, int]

    def split(self, batch: TextBatch) -> tuple[np.ndarray, dict[int, int]]:
        """Return word start offsets plus the batch end, and a map of offset to added token id."""
        data = batch.data.tobytes()
        added_matches = list(self._find_added(data, batch.offsets))
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[batch.offsets] = True
        is_hard_boundary[
            [offset for match in added_matches for offset in match.span()]
        ] = True

        classes = batch.classify(self.classes)
        is_start = is_hard_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last character of a whitespace run: a space prefixes the next word, and
        # any other whitespace character becomes its own word.
        last_space = np.flatnonzero(
            (classes == _SPACE) & is_start[1:] & ~is_hard_boundary[1:]
        )
        is_start[last_space + 1] = batch.data[last_space] != 0x20
        while len(mid_char := np.flatnonzero(batch.data[last_space] & 0xC0 == 0x80)):
            last_space[mid_char] -= 1
        is_start[last_space] = True

        for match in _CONTRACTION.finditer(data):
            start, end = match.span()
            if is_start[start] and not (
                is_hard_boundary[start + 1] or is_hard_boundary[end - 1]
            ):
                is_start[start + 1], is_start[end] = False, True
        for match in added_matches:
            is_start[match.start() + 1 : match.end()] = False
        added_ids = {
            match.start(): self.added_tokens[match[0]] for match in added_matches
        }
        return np.flatnonzero(is_start), added_ids

    def _find_added(
        self, data: bytes, offsets: np.ndarray
    ) -> Iterator[re.Match[bytes]]:
        candidates = sorted(
            (token for token in self.added_tokens if token in data), key=len
        )
        if candidates:
            longest_match_pattern = re.compile(
                b"|".join(map(re.escape, reversed(candidates)))
            )
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                yield from longest_match_pattern.finditer(data, start, end)


def _encode_batch(
    batch: TextBatch, splitter: PreTokenizer, encoder: WordEncoder
) -> pa.Array:
    """Encode each distinct word once and reuse its tokens for every occurrence."""
    bounds, added_ids = splitter.split(batch)
    codes, unique_indexes = factorize(binary_array(batch.data, bounds))
    starts = bounds[unique_indexes]
    tokens, counts = encoder.encode(
        batch.data, starts, bounds[unique_indexes + 1] - starts
    )

    codes[np.searchsorted(bounds, list(added_ids))] = len(counts) + np.arange(
        len(added_ids)
    )
    tokens = np.append(
        tokens.astype(TOKEN_ID), np.array(list(added_ids.values()), TOKEN_ID)
    )
    counts = np.append(counts, np.ones(len(added_ids), np.int64))

    lengths = counts.take(codes)
    ids = tokens.take(range_indexes(lengths_to_offsets(counts).take(codes), lengths))
    return binary_array(
        ids, lengths_to_offsets(lengths)[np.searchsorted(bounds, batch.offsets)]
    )


@lru_cache(maxsize=2)
def _compile_tokenizer(content: str) -> Tokenizer:
    config = json.loads(content)
    _check_supported(config)
    vocabulary = config["model"]["vocab"]
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    alphabet = _byte_alphabet()
    token_bytes = {
        token: bytes(map(alphabet.__getitem__, name))
        for name, token in vocabulary.items()
        if alphabet.keys() >= set(name)
    }
    token_count = max([*vocabulary.values(), *added_tokens.values()]) + 1
    labels = [token_bytes.get(token, b"") for token in range(token_count)]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
    automaton = TokenAutomaton.compile(labels, merges)

    for label, token in added_tokens.items():
        labels[token] = label
    classes = np.full(NUM_CODE_POINTS, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        classes[code_points_in(pattern)] = char_class
    return Tokenizer(
        automaton,
        PreTokenizer(classes, added_tokens),
        *flatten_binary_array(pa.array(labels), np.uint8),
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary file characters to bytes.

    Printable Latin-1 bytes are stored as themselves; the rest are remapped starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    remapped = {chr(0x100 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if model.get("type", "BPE") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        raise ValueError("Only byte-level BPE tokenizers are supported")
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    settings = {option: model.get(option) for option in options} | {
        "normalizer": config.get("normalizer"),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        "use_regex": not pre_tokenizer.get("use_regex", True),
    }
    for option in ("lstrip", "rstrip", "single_word"):
        settings[option] = any(token.get(option) for token in config["added_tokens"])
    if unsupported := [option for option, value in settings.items() if value]:
        raise ValueError(f"Unsupported tokenizer settings: {', '.join(unsupported)}")
