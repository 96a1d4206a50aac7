"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Arcs are labelled with tokens. Construction starts from a single state with a self-loop for every
byte, then applies a local rewrite (a gadget) for each merge (Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA", 2024). Every word matches exactly one path, whose labels are
its encoding, so encoding only looks up transitions and never ranks or applies merges.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets, sum_runs

START_STATE = 0
# Vectorized traversal is only faster while at least this many words are still active.
_MIN_VECTORIZED_BATCH = 24


@dataclass(frozen=True)
class TokenAutomaton:
    """DFA transition tables, whose size depends only on the vocabulary.

    All arcs with the same label lead to the same state, `targets[token]`. Bit `columns[token]` of
    row `arcs[state]` is set if the state has such an arc. The `node_` arrays store a trie of the
    labels in breadth-first order, used to find the labels that end at each byte of a word.
    """

    arcs: np.ndarray
    columns: np.ndarray
    targets: np.ndarray
    lengths: np.ndarray
    node_parents: np.ndarray
    node_bytes: np.ndarray
    node_tokens: np.ndarray
    nodes_per_depth: np.ndarray

    @classmethod
    def compile(
        cls, labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]
    ) -> TokenAutomaton:
        """Build the DFA from each token's bytes and (left, right, merged) triples in rank order."""
        byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
        if (
            len({labels[token] for token in byte_tokens}) != 256
            or len(byte_tokens) != 256
        ):
            raise ValueError(
                "A byte-level vocabulary needs exactly one token for each byte"
            )
        builder = _AutomatonBuilder(len(labels), byte_tokens)
        for left, right, merged in merges:
            builder.apply_gadget(left, right, merged)

        token_by_label = {labels[token]: token for token in builder.reachable}
        prefixes = {
            label[:end] for label in token_by_label for end in range(len(label) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        return cls(
            arcs=builder.table(),
            columns=np.array(builder.columns),
            targets=np.array(builder.targets),
            lengths=np.array([len(label) for label in labels]),
            node_parents=np.array([nodes[prefix[:-1]] for prefix in nodes]),
            node_bytes=np.array(
                [prefix[-1] if prefix else 0 for prefix in nodes], np.uint8
            ),
            node_tokens=np.array([token_by_label.get(prefix, -1) for prefix in nodes]),
            nodes_per_depth=np.bincount([len(prefix) for prefix in nodes]),
        )


class _AutomatonBuilder:
    """Incremental DFA builder. Tokens share rows and columns using copy-on-write."""

    def __init__(self, vocab_size: int, byte_tokens: Sequence[int]) -> None:
        self.reachable = set(byte_tokens)
        self.targets = [START_STATE] * vocab_size
        self.columns = [0] * vocab_size
        self._defined = set(byte_tokens)
        self._arcs = np.zeros((64, 8), np.uint8)
        self._arcs[START_STATE, 0] = 1
        # The start of a word counts as an extra reference to the start state.
        self._state_users = Counter({START_STATE: len(byte_tokens) + 1})
        self._column_users = Counter({0: len(byte_tokens)})

    def apply_gadget(self, left: int, right: int, merged: int) -> None:
        """Replace every path labelled `left`, `right` with one arc labelled `merged`."""
        if merged in self._defined or not {left, right} <= self._defined:
            raise ValueError("Each merge must make a new token out of earlier ones")
        self._defined.add(merged)
        column = self.columns[right]
        has_arc = self._arcs[self.targets[left], column >> 3] >> (column & 7) & 1
        if not (has_arc and {left, right} <= self.reachable):
            return
        self.reachable.add(merged)
        self.columns[merged], self.targets[merged] = (
            self.columns[left],
            self.targets[right],
        )
        self._column_users[self.columns[merged]] += 1
        self._state_users[self.targets[merged]] += 1
        middle_state = self._own_state(left)
        # With three identical tokens the first two merge, so `merged` cannot follow `left` either.
        for disallowed_token in (right, merged) if left == right else (right,):
            column = self._own_column(disallowed_token)
            self._arcs[middle_state, column >> 3] &= 0xFF ^ 1 << (column & 7)

    def table(self) -> np.ndarray:
        return self._arcs[
            : len(self._state_users), : (len(self._column_users) + 7) // 8
        ].copy()

    def _own_state(self, token: int) -> int:
        old_state, new_state = self._unshare(self.targets, self._state_users, token)
        if new_state == len(self._arcs):
            self._arcs = np.pad(self._arcs, ((0, new_state // 2), (0, 0)))
        self._arcs[new_state] = self._arcs[old_state]
        return new_state

    def _own_column(self, token: int) -> int:
        old_col, new_col = self._unshare(self.columns, self._column_users, token)
        if new_col >> 3 == self._arcs.shape[1]:
            self._arcs = np.pad(self._arcs, ((0, 0), (0, new_col >> 4)))
        if new_col != old_col:
            rows = self._arcs[: len(self._state_users)]
            rows[:, new_col >> 3] |= (rows[:, old_col >> 3] >> (old_col & 7) & 1) << (
                new_col & 7
            )
        return new_col

    @staticmethod
    def _unshare(slots: list[int], ref_counts: Counter, token: int) -> tuple[int, int]:
        """Move `token` to a new slot if its slot is shared. Return the old and current slots."""
        old_slot = slots[token]
        if ref_counts[old_slot] > 1:
            ref_counts[old_slot] -= 1
            slots[token] = len(ref_counts)
            ref_counts[slots[token]] = 1
        return old_slot, slots[token]


class WordEncoder:
    """Encoder that finds a word's DFA path in a single pass over its bytes.

    Every prefix of the word has a unique path. So, of the labels that end at a given byte, exactly
    one is a valid transition from the state reached at that label's start position.
    """

    def __init__(self, automaton: TokenAutomaton) -> None:
        self._arcs = automaton.arcs.ravel()
        self._lengths = automaton.lengths
        self._column_bytes = automaton.columns >> 3
        self._column_bits = (1 << (automaton.columns & 7)).astype(np.uint8)
        # Row offset in `_arcs` of each token's target state. Token -1 marks the start of a word.
        self._rows = np.append(automaton.targets, START_STATE) * automaton.arcs.shape[1]
        self._pages, self._moves, self._longest, self._shorter = _build_label_matcher(
            automaton
        )

    def encode(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words at `starts` in `data` as a flat token array and per-word token counts."""
        # Allocate one slot per word prefix, including the empty prefix, to hold its last token.
        offsets = lengths_to_offsets(lengths + 1)
        last_tokens = np.full(offsets[-1], -1, np.int32)
        on_path = np.zeros(offsets[-1], bool)
        order = np.argsort(-lengths, kind="stable")
        for i in order[:_MIN_VECTORIZED_BATCH]:
            span = slice(offsets[i], offsets[i + 1])
            self._walk_one(
                data[starts[i] :][: lengths[i]], last_tokens[span], on_path[span]
            )
        batch = order[_MIN_VECTORIZED_BATCH:]
        self._walk_many(
            data, starts[batch], lengths[batch], offsets[batch], last_tokens
        )
        positions = offsets[batch] + lengths[batch]
        while len(positions := positions[last_tokens[positions] >= 0]):
            on_path[positions] = True
            positions -= self._lengths.take(last_tokens[positions])
        return last_tokens[on_path], sum_runs(on_path, offsets, np.int64)

    def _walk_many(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        offsets: np.ndarray,
        last_tokens: np.ndarray,
    ) -> None:
        """Fill `last_tokens` for a batch of words, advancing all of them one byte per step.

        Words must be sorted by descending length.
        """
        nodes = np.zeros(len(starts), np.int32)
        active_counts = len(starts) - np.cumsum(np.bincount(lengths))[:-1]
        for depth, count in enumerate(active_counts):
            input_bytes = data.take(starts[:count] + depth)
            pages = self._pages.take(nodes[:count] << 4 | input_bytes >> 4)
            nodes = self._moves.take(pages << 4 | input_bytes & 15)
            tokens = self._longest.take(nodes)
            positions = offsets[:count] + (depth + 1)
            while len(positions):
                last_tokens[positions] = tokens
                rows = self._rows.take(
                    last_tokens.take(positions - self._lengths.take(tokens))
                )
                arc_bits = self._arcs.take(rows + self._column_bytes.take(tokens))
                misses = np.flatnonzero(arc_bits & self._column_bits.take(tokens) == 0)
                tokens = self._shorter.take(tokens.take(misses))
                positions = positions.take(misses)

    def _walk_one(
        self, word: np.ndarray, last_tokens: np.ndarray, on_path: np.ndarray
    ) -> None:
        node = 0
        for pos, byte in enumerate(word.tobytes(), 1):
            node = self._moves.item(self._pages.item(node, byte >> 4), byte & 15)
            token = self._longest.item(node)
            while not self._may_follow(
                last_tokens.item(pos - self._lengths.item(token)), token
            ):
                token = self._shorter.item(token)
            last_tokens[pos] = token
        pos = len(word)
        while pos:
            on_path[pos] = True
            pos -= self._lengths.item(last_tokens.item(pos))

    def _may_follow(self, previous_token: int, token: int) -> bool:
        arc_bits = self._arcs.item(
            self._rows.item(previous_token) + self._column_bytes.item(token)
        )
        return bool(arc_bits & self._column_bits.item(token))


def _build_label_matcher(automaton: TokenAutomaton) -> tuple[np.ndarray, ...]:
    """Expand the trie into Aho-Corasick tables, which are cheaper to rebuild than to transfer.

    The next node for a byte is `moves[pages[node, byte >> 4], byte & 15]`. Each node shares most
    pages with the target of its failure link, so this takes an eighth of the space of a dense
    table. Also return the longest label that ends at each node and, for each label, the longest
    label that is a proper suffix of it.
    """
    node_count = len(automaton.node_tokens)
    pages, moves = np.zeros((2, node_count, 16), np.int32)
    fail_links = np.zeros(node_count, np.int64)
    longest = automaton.node_tokens.copy()
    level_offsets = lengths_to_offsets(automaton.nodes_per_depth)
    for start, end in zip(level_offsets[1:-1], level_offsets[2:], strict=True):
        nodes = np.arange(start, end)
        high_nibbles, low_nibbles = np.divmod(automaton.node_bytes[nodes], 16)
        parent_entries = automaton.node_parents[nodes], high_nibbles
        fail_links[nodes] = moves[pages[parent_entries], low_nibbles]
        # Copy the parent's page before writing, indexing the copy by a child node on that page.
        moves[nodes] = moves[pages[parent_entries]]
        pages[parent_entries] = nodes
        moves[pages[parent_entries], low_nibbles] = nodes
        pages[nodes] = pages[fail_links[nodes]]
        longest[nodes] = np.where(
            longest[nodes] < 0, longest[fail_links[nodes]], longest[nodes]
        )
    is_terminal = automaton.node_tokens >= 0
    suffix_tokens = np.full(len(automaton.lengths), -1)
    suffix_tokens[automaton.node_tokens[is_terminal]] = longest[fail_links[is_terminal]]
    return pages, moves, longest, suffix_tokens
