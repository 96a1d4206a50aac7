"""Sequence packing under multiple limits, modelled as vector bin packing.

Each example has a demand vector: its token count, one segment and its loss token count. Sequences
are filled one at a time by picking the pending example whose demand has the largest dot product
with the remaining capacity, both normalized by the limits (Panigrahy et al., "Heuristics for Vector
Bin Packing", 2011). Each task packs its own partition from a bounded pool, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tillroll.llm.bpe import TOKEN_ID, Tokenizer, broadcast_encoder
from tillroll.llm.texts import split_batches, sanitize_text

_ID_BYTES = TOKEN_ID.itemsize
_ROWS_PER_BATCH = 1024
_COUNT_COLUMNS = (
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    key: str = "doc_id",
    content: str = "token_ids",
    tokenizer: Tokenizer | None = None,
    loss_mask: str | None = None,
    end_id: int | None = None,
    fill_gaps_from: int | None = None,
    pool_size: int = 1024,
) -> DataFrame:
    """Pack examples into sequences, assigning every token to exactly one sequence.

    Returns one row per chunk: `key`, `start` (token offset within its example), `length`,
    `loss_tokens`, `doc_tokens` (length of its example), `sequence_id`, `offset` (contiguous from
    0), `token_ids` and `loss_mask`. Sequence IDs are unique but not consecutive. Other input
    columns are ignored. Examples that exceed a limit are split. Null token IDs are treated as
    empty, and an example without tokens produces no chunks. Duplicate rows and rows with a null key
    are packed like any other. Each partition is sorted first, so task retries are deterministic.

    Args:
        content: A binary column produced by `bpe.encode`, or a text column if `tokenizer` is set.
        tokenizer: Encodes text like `bpe.encode`, but avoids a second Python process per task.
        loss_mask: A binary column with one byte per token, where 0 excludes the token from the
            loss. Tokens past the end of the mask count towards the loss, as do all tokens if the
            mask is null or omitted.
        end_id: A token ID to append to every example.
        fill_gaps_from: Minimum gap size, in tokens, for splitting an example when none fits whole.
            By default, examples that fit in a sequence are not split, as instruction data requires.
        pool_size: Maximum number of pending examples to choose from.
    """
    if pool_size < 1:
        raise ValueError("The pool must hold at least one example")
    schema = StructType(
        [StructField(key, examples.schema[key].dataType)]
        + [StructField(name, LongType()) for name in _COUNT_COLUMNS]
        + [StructField(name, BinaryType()) for name in ("token_ids", "loss_mask")]
    )
    arrow_schema = to_arrow_schema(schema)
    end_token_bytes = b"" if end_id is None else np.array([end_id], TOKEN_ID).tobytes()
    encoder_factory = tokenizer and broadcast_encoder(examples.sparkSession, tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        sub_batches = split_batches(chain([first_batch], batches), "content")
        partition_examples = _iter_examples(
            sub_batches, encoder_factory and encoder_factory(), end_token_bytes
        )
        sequences = _Packer(limits, pool_size, fill_gaps_from).sequences(
            partition_examples
        )
        rows = _iter_chunk_rows(sequences, first_batch["partition"][0].as_py() << 32)
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*batch_rows, strict=True)), schema=arrow_schema
            )

    mask_col = F.col(loss_mask) if loss_mask else F.lit(None).cast("binary")
    content_col = sanitize_text(content) if tokenizer else F.col(content)
    return (
        examples.select(
            F.col(key).alias("key"),
            content_col.alias("content"),
            mask_col.alias("mask"),
        )
        .sortWithinPartitions("key", "content", "mask")
        .withColumn("partition", F.spark_partition_id())
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(chunks: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `segment_lengths`, `token_ids` and `loss_mask`.

    Sequences are padded to `length`, and the padding is excluded from the loss. A sequence whose
    token count is a power of two is not padded, since it can be batched with others of that size.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_ids", "loss_mask"))
    )
    num_tokens = F.col("used")
    pad_length = (
        F.when(F.bit_count(num_tokens) == 1, 0)
        .otherwise(length - num_tokens)
        .cast("int")
    )
    pad_values = {
        "token_ids": np.array([pad_id], TOKEN_ID).tobytes(),
        "loss_mask": b"\0",
    }
    padded_cols = [
        F.concat(
            F.aggregate(
                F.col("parts")[name],
                F.lit(b""),
                lambda acc, chunk: F.concat(acc, chunk),
            ),
            F.unhex(F.repeat(F.lit(pad_value.hex()), pad_length)),
        ).alias(name)
        for name, pad_value in pad_values.items()
    ]
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            F.col("parts")["length"].alias("segment_lengths"),
            *padded_cols,
        )
    )


class _Chunk(NamedTuple):
    key: Any
    start: int
    doc_tokens: int
    ids: bytes
    mask: bytes

    def loss_tokens(self) -> int:
        return len(self.mask) - self.mask.count(0)

    def part(self, begin: int, end: int) -> _Chunk:
        ids = self.ids[begin * _ID_BYTES : end * _ID_BYTES]
        return _Chunk(
            self.key, self.start + begin, self.doc_tokens, ids, self.mask[begin:end]
        )

    def reach(self, begin: int, max_tokens: int, max_loss_tokens: int) -> int:
        """Return the end index of the longest slice from `begin` that satisfies both limits."""
        mask = self.mask[begin : begin + max_tokens]
        if len(mask) - mask.count(0) <= max_loss_tokens:
            return begin + len(mask)
        return begin + int(
            np.flatnonzero(np.frombuffer(mask, np.uint8))[max_loss_tokens]
        )


class _Packer:
    """Greedy packer over a pool of pending chunks. Free slots hold a demand too large to fit."""

    def __init__(
        self, limits: SequenceLimits, pool_size: int, fill_gaps_from: int | None
    ) -> None:
        self._limits = limits
        self._fill_gaps_from = fill_gaps_from
        self._capacity = np.array(
            [limits.tokens, limits.segments, limits.loss_tokens], float
        )
        self._weights = self._capacity**-2
        self._demands = np.tile(self._capacity[:, None] + 1, pool_size)
        self._waiting: dict[int, _Chunk] = {}
        self._free = list(reversed(range(pool_size)))

    def sequences(self, examples: Iterable[_Chunk]) -> Iterator[list[_Chunk]]:
        for chunk in chain.from_iterable(map(self._within_limits, examples)):
            if len(chunk.mask) == self._limits.tokens:
                yield [chunk]
                continue
            while not self._free:
                yield self._fill_sequence()
            self._add(chunk)
        while self._waiting:
            yield self._fill_sequence()

    def _within_limits(self, example: _Chunk) -> Iterator[_Chunk]:
        begin = 0
        while begin < example.doc_tokens:
            end = example.reach(begin, self._limits.tokens, self._limits.loss_tokens)
            yield example.part(begin, end)
            begin = end

    def _fill_sequence(self) -> list[_Chunk]:
        remaining, sequence = self._capacity.copy(), []
        tokens, _, loss_tokens = self._demands
        while remaining[0] and remaining[1] and self._waiting:
            fits = (tokens <= remaining[0]) & (loss_tokens <= remaining[2])
            slot = int((((remaining * self._weights) @ self._demands) * fits).argmax())
            if not fits[slot]:
                return sequence + self._gap_filler(int(remaining[0]), int(remaining[2]))
            remaining -= self._demands[:, slot]
            sequence.append(self._take(slot))
        return sequence

    def _gap_filler(self, max_tokens: int, max_loss_tokens: int) -> list[_Chunk]:
        """Split a prefix off the oldest pending chunk, if at least `fill_gaps_from` tokens fit."""
        if self._fill_gaps_from is None:
            return []
        slot, chunk = next(iter(self._waiting.items()))
        split_index = chunk.reach(0, max_tokens, max_loss_tokens)
        if split_index < max(self._fill_gaps_from, 1):
            return []
        self._add(self._take(slot).part(split_index, len(chunk.mask)))
        return [chunk.part(0, split_index)]

    def _add(self, chunk: _Chunk) -> None:
        slot = self._free.pop()
        self._waiting[slot] = chunk
        self._demands[:, slot] = len(chunk.mask), 1, chunk.loss_tokens()

    def _take(self, slot: int) -> _Chunk:
        self._free.append(slot)
        self._demands[0, slot] = self._limits.tokens + 1
        return self._waiting.pop(slot)


def _iter_examples(
    batches: Iterable[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.Array] | None,
    end_token_bytes: bytes,
) -> Iterator[_Chunk]:
    for batch in batches:
        encoded_batch = encode(batch["content"]) if encode else batch["content"]
        for key, encoded, mask in zip(
            batch["key"], encoded_batch, batch["mask"], strict=True
        ):
            ids = (encoded.as_py() or b"") + end_token_bytes
            num_tokens = len(ids) // _ID_BYTES
            full_mask = (mask.as_py() or b"")[:num_tokens].ljust(num_tokens, b"\1")
            yield _Chunk(key.as_py(), 0, num_tokens, ids, full_mask)


def _iter_chunk_rows(
    sequences: Iterable[list[_Chunk]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        offset = 0
        for chunk in sequence:
            counts = chunk.start, len(chunk.mask), chunk.loss_tokens(), chunk.doc_tokens
            yield chunk.key, *counts, sequence_id, offset, chunk.ids, chunk.mask
            offset += len(chunk.mask)
