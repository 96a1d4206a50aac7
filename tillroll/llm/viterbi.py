"""Viterbi decoding of long sequences with a constant penalty for switching labels.

The recurrence is sequential, but quickly becomes independent of its initial state (Maleki et al.,
"Parallelizing Dynamic Programming Through Rank Convergence", 2014). Positions are therefore split
into blocks that are processed in parallel, and a block is recomputed only if the boundary state
from its neighbour has changed. The result is identical to that of a single sequential pass.
"""

from __future__ import annotations

import numpy as np

_BLOCK_SIZE = 64


def viterbi_decode(
    scores: np.ndarray, is_first: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the label sequence that maximizes the total score minus the switching penalties.

    Args:
        scores: Integer array of shape (labels, positions).
        is_first: Marks the start of each sequence, where switching labels incurs no penalty.
    """
    if not len(is_first):
        return np.zeros(0, np.int64)
    deltas = _forward(_to_block_layout(scores), _to_block_layout(~is_first), penalty)
    labels = _backtrack(
        deltas, _to_block_layout(np.append(~is_first[1:], False)), penalty
    )
    return labels.T.ravel()[: len(is_first)]


def _to_block_layout(values: np.ndarray) -> np.ndarray:
    """Zero-pad and rearrange an array from (..., positions) to (block size, ..., blocks)."""
    padding = [(0, 0)] * (values.ndim - 1) + [(0, -values.shape[-1] % _BLOCK_SIZE)]
    blocks = np.pad(values, padding).reshape(*values.shape[:-1], -1, _BLOCK_SIZE)
    return np.moveaxis(blocks, -1, 0).copy()


def _forward(scores: np.ndarray, has_previous: np.ndarray, penalty: int) -> np.ndarray:
    """Compute each label's path score relative to the best label at each position.

    Scores carried to the next position are clipped at `-penalty`.
    """
    deltas = np.empty_like(scores)
    entry_states = np.zeros_like(scores[0])
    stale = np.arange(scores.shape[-1])
    while len(stale):
        state = entry_states.take(stale, axis=1)
        for step in range(_BLOCK_SIZE):
            totals = state * has_previous[step, stale] + scores[step].take(
                stale, axis=1
            )
            delta = deltas[step][:, stale] = totals - totals.max(axis=0)
            state = np.maximum(delta, -penalty)
        exit_states = np.maximum(deltas[-1, :, :-1], -penalty)
        stale = 1 + np.flatnonzero((exit_states != entry_states[:, 1:]).any(axis=0))
        entry_states[:, 1:] = exit_states
    return deltas


def _backtrack(deltas: np.ndarray, has_next: np.ndarray, penalty: int) -> np.ndarray:
    """Trace the path back, switching to the best label where it leads by at least `penalty`."""
    best_labels = deltas.argmax(axis=1)
    labels = np.empty_like(best_labels)
    exit_labels = best_labels[-1].copy()
    stale = np.arange(len(exit_labels))
    while len(stale):
        label = exit_labels[stale]
        for step in reversed(range(_BLOCK_SIZE)):
            keep_label = has_next[step, stale] & (deltas[step, label, stale] > -penalty)
            label = labels[step, stale] = np.where(
                keep_label, label, best_labels[step, stale]
            )
        stale = np.flatnonzero(labels[0, 1:] != exit_labels[:-1])
        exit_labels[:-1] = labels[0, 1:]
    return labels
