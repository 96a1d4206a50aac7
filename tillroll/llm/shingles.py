"""Word shingling, one-permutation MinHash signatures and exact Jaccard similarity checks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    range_indexes,
    hash_runs,
    sum_runs,
)
from tillroll.llm.texts import TextBatch


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
        shingle_words: Words per shingle. A shorter text forms a single shingle.
        bins: Maximum signature length.
        miss_chance: Target false negative rate. Bands are made as long as possible while a pair
            exactly at the threshold has at most this probability of sharing no band. The
            probability drops sharply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    bins: int = 256
    miss_chance: float = 5e-4

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.bins) < 1:
            raise ValueError(
                "Similarity needs a percentage, a word per shingle and a bin"
            )

    def banding(self) -> tuple[int, int]:
        """Return the number of LSH bands and the number of rows (bins) per band."""
        valid_band_sizes = (
            rows_per_band
            for rows_per_band in range(1, self.bins + 1)
            if (1 - (self.percent / 100) ** rows_per_band)
            ** (self.bins // rows_per_band)
            <= self.miss_chance
        )
        rows_per_band = max(valid_band_sizes, default=1)
        return self.bins // rows_per_band, rows_per_band

    def holds(self, intersection_size, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Also accepts columns."""
        return (100 + self.percent) * intersection_size >= self.percent * (
            size + other_size
        )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and their offsets."""
    batch = TextBatch.of(pc.ascii_lower(texts))
    words = batch.words()
    word_counts = np.diff(words.offsets)
    # Zero-pad short texts to the length of one shingle.
    padded_counts = np.maximum(word_counts, shingle_words)
    padded_offsets = lengths_to_offsets(padded_counts)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[range_indexes(padded_offsets[:-1], word_counts)] = batch.hashes(words)
    window_hashes = padded_hashes
    for step in range(1, shingle_words):
        window_hashes = mix64(window_hashes[:-1]) + padded_hashes[step:]

    shingle_counts = np.where(word_counts > 0, padded_counts - shingle_words + 1, 0)
    hashes = mix64(window_hashes[range_indexes(padded_offsets[:-1], shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(sum_runs(is_first, offsets, np.int64))


class OnePermutationHasher:
    """Computes MinHash signatures from one hash per shingle, taking each equal-width bin's minimum.

    Empty bins are densified by copying the first non-empty bin in a random per-bin probe order that
    all sets share (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """

    def __init__(self, n_bands: int, rows_per_band: int) -> None:
        self._bands, self._rows = n_bands, rows_per_band
        n_bins = n_bands * rows_per_band
        self._floors = np.array([(i << 64) // n_bins for i in range(n_bins)], np.uint64)
        priorities = mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)).reshape(
            n_bins, n_bins
        )
        np.fill_diagonal(priorities, 0)
        # Bin i probes bin `_probes[i, n]` on attempt n, and bin j on attempt `_attempts[j, i]`.
        self._probes = np.argsort(priorities, axis=1)
        self._attempts = np.argsort(self._probes, axis=1).T.astype(np.uint16, order="C")

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per set from `hash_shingles`. Empty sets get all zeros."""
        bins = np.arange(len(self._floors))
        signatures = np.zeros((len(offsets) - 1, len(bins)), np.uint64)
        bounds = np.empty(len(bins) + 1, np.int64)
        for set_index in np.flatnonzero(np.diff(offsets)):
            set_hashes = hashes[offsets[set_index] : offsets[set_index + 1]]
            bounds[:-1], bounds[-1] = set_hashes.searchsorted(self._floors), len(
                set_hashes
            )
            attempts = self._attempts[bounds[1:] > bounds[:-1]].min(axis=0)
            signatures[set_index] = set_hashes[bounds[self._probes[bins, attempts]]]
        return signatures

    def buckets(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per set, hashing each band of its signature."""
        signature_values = self.signatures(hashes, offsets).ravel()
        band_hashes = hash_runs(
            signature_values, np.full(len(signature_values) // self._rows, self._rows)
        )
        return band_hashes.reshape(-1, self._bands) + np.arange(
            self._bands, dtype=np.uint64
        )


def find_spanning_edges(
    hashes: np.ndarray, offsets: np.ndarray, groups: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return set index pairs that merge `groups` into the same components as all similar pairs.

    Each set is compared with the later sets that are still in a different group. The largest group
    is processed last, so its members have no comparisons left. Most candidates are pruned using
    parity bitmaps, whose Hamming distance is a lower bound on the number of differing shingles.
    """
    sizes = np.diff(offsets)
    bitmaps = _parity_bitmaps(hashes, sizes)
    _, labels, group_sizes = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.argsort(group_sizes[labels], kind="stable")
    edges = []
    for next_position, source in enumerate(order, 1):
        candidates = order[next_position:][
            labels[order[next_position:]] != labels[source]
        ]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[source]).sum(
            1, dtype=np.int64
        )
        max_intersections = (sizes[source] + sizes[candidates] - hamming_distances) // 2
        source_hashes = hashes[offsets[source] : offsets[source + 1]]
        for target in candidates[
            similarity.holds(max_intersections, sizes[source], sizes[candidates])
        ]:
            if labels[target] == labels[source]:
                continue
            target_hashes = hashes[offsets[target] : offsets[target + 1]]
            intersection_size = np.count_nonzero(
                source_hashes.take(
                    source_hashes.searchsorted(target_hashes), mode="clip"
                )
                == target_hashes
            )
            if similarity.holds(
                intersection_size, len(source_hashes), len(target_hashes)
            ):
                edges.append((source, target))
                labels[labels == labels[target]] = labels[source]
    return np.array(edges, np.int64).reshape(-1, 2)


def _parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a bitmap per set, about twice the mean set size in bits. Each shingle flips one bit."""
    width = 4 + int(sizes.mean()) // 32
    bitmaps = np.zeros(len(sizes) * width, np.uint64)
    indexes = lengths_to_run_ids(sizes) * width + (
        (hashes >> np.uint64(6)) % np.uint64(width)
    ).view(np.int64)
    np.bitwise_xor.at(bitmaps, indexes, np.uint64(1) << (hashes & np.uint64(63)))
    return bitmaps.reshape(-1, width)
