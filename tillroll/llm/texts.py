"""Text batches stored as flat UTF-8 buffers for vectorized word splitting and hashing."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tillroll.llm.arrays import (
    flatten_binary_array,
    mix64,
    lengths_to_offsets,
    hash_runs,
)

NUM_CODE_POINTS = sys.maxunicode + 1
# Intermediate arrays use tens of times more memory than the input text.
SLICE_BYTES = 1 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Model = TypeVar("Model")


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch. The spans of text `i` are at indexes `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """A flat buffer where text `i` is `data[offsets[i]:offsets[i + 1]]`. Nulls are stored as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        return cls(*flatten_binary_array(texts, np.uint8))

    def classify(self, lookup_table: np.ndarray) -> np.ndarray:
        """Map each byte to the `lookup_table` entry for the code point it belongs to."""
        data = self.data
        classes = np.frombuffer(
            bytearray(data).translate(lookup_table[:256].tobytes()), np.uint8
        )
        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        for width in (2, 3, 4):
            starts = lead_positions[widths == width]
            code_points = data[starts].astype(np.int64) & (0x7F >> width)
            for offset in range(1, width):
                code_points = code_points << 6 | data[starts + offset] & 0x3F
            char_classes = lookup_table[code_points]
            for offset in range(width):
                classes[starts + offset] = char_classes
        return classes

    def runs(self, classes: np.ndarray) -> Spans:
        """Return the maximal runs of bytes with the same nonzero class within each text."""
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
        starts = boundaries[nonzero_runs]
        return Spans(
            starts, boundaries[nonzero_runs + 1], np.searchsorted(starts, self.offsets)
        )

    def words(self) -> Spans:
        """Return word spans, splitting on ASCII whitespace."""
        data = self.data
        return self.runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    def eight_bytes(self, positions: np.ndarray) -> np.ndarray:
        """Read eight bytes at each position as a little-endian unsigned 64-bit integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))[positions]

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's bytes. Spans must be non-empty."""
        lengths = spans.ends - spans.starts
        chunk_counts = (lengths + 7) >> 3
        offsets = lengths_to_offsets(chunk_counts)
        chunks = self.eight_bytes(
            np.repeat(spans.starts - 8 * offsets[:-1], chunk_counts)
            + np.arange(0, 8 * offsets[-1], 8)
        )
        chunks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
        return mix64(hash_runs(chunks, chunk_counts) + lengths.view(np.uint64))


@cache
def code_points_in(character_class: str) -> np.ndarray:
    r"""Return the code points in a class such as `\p{L}`, using the `tokenizers` Unicode tables."""
    all_chars = (
        np.r_[0:0xD800, 0xE000:NUM_CODE_POINTS]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    filter_chars = Replace(Regex(f"[^{character_class}]+"), "").normalize_str
    matched_chars = "".join(
        filter_chars(all_chars[start : start + 65536])
        for start in range(0, len(all_chars), 65536)
    )
    return np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a size is already configured.

    Spark's default 64 MB batch is held in several copies outside the executor heap. The setting is
    not restored, because DataFrames are evaluated lazily. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, 4 * SLICE_BYTES)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of `values` of about `SLICE_BYTES` each. Oversized values are not split."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        end = max(end_within_limit, start + 1)
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that `column` holds about `SLICE_BYTES` per batch."""
    return (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_slices(batch[column])
    )


def sliced_udf(
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that passes all of a task's values to `func` in slices of bounded size.

    The UDF is marked nondeterministic only to stop the optimizer from evaluating it a second time
    for a filter on its result.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_slices(batch)
        )

    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def hash_to_unit_interval(text: Column | str, salt: str) -> Column:
    """Hash `text` and `salt` to a deterministic pseudorandom value in [0, 1)."""
    return F.pmod(F.xxhash64(F.lit(salt), text), F.lit(1 << 48)) / (1 << 48)


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of bounded size and return a function that tasks call to retrieve it."""
    model_cls, broadcast_fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**broadcast_fields.value)
