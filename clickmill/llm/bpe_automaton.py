"""A byte-level BPE vocabulary compiled into a deterministic finite automaton (DFA) over its tokens.

The DFA accepts exactly the token sequences that BPE produces (Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA", 2024). It starts as a single state with a self-loop for each byte and
is extended once per merge rule. A word's encoding is the unique accepted path whose arc labels spell the
word, so merges never have to be applied at encoding time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_START_STATE = 0
_NO_TOKEN = -1
_DEAD_NODE, _ROOT_NODE = 0, 1

_PAGE_SHIFT = 10
_PAGE_BITS = 1 << _PAGE_SHIFT

# Below this many remaining words, a vectorized step is slower than processing each word individually.
_SMALL_BATCH_WORDS = 16

Merge = tuple[int, int, int]


class TokenAutomaton(NamedTuple):
    """Transition tables of the DFA. All arcs for a given token lead to the same `target` state.

    Each state's outgoing arcs are stored as a bitmap row with one `column` per token. Rows are mostly alike, so
    they are split into deduplicated `pages`, indexed by `page_of`. The nibble-based `trie` finds the longest
    label matching at a position, and `shorter` maps a token to the longest token that is a proper prefix of it.
    """

    target: np.ndarray
    column: np.ndarray
    page_of: np.ndarray
    pages: np.ndarray
    trie: np.ndarray
    token_at: np.ndarray
    shorter: np.ndarray
    length: np.ndarray

    def has_arc(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        column = self.column[token]
        page = self.page_of[state, column >> _PAGE_SHIFT]
        return (
            self.pages[page, (column & (_PAGE_BITS - 1)) >> 3] >> (column & 7)
        ) & 1 == 1

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the non-empty words of `data` delimited by `offsets`. Return the tokens and their per-word offsets.

        Tries the longest match first and backtracks at dead ends. Each prefix has exactly one accepted path,
        so no position is reached twice and the running time is linear in the word length.
        """
        candidates = self._longest_labels(data, offsets)
        state = np.full(len(data), _START_STATE, np.int32)
        prev_pos = np.full(len(data), -1)
        pos, end = offsets[:-1], offsets[1:]
        prev_pos[pos] = pos
        while len(pos) >= _SMALL_BATCH_WORDS:
            exhausted = candidates[pos] == _NO_TOKEN
            pos = np.where(exhausted, prev_pos[pos], pos)
            token = candidates[pos]
            can_advance = self.has_arc(state[pos], token) & ~exhausted
            candidates[pos] = np.where(can_advance, token, self.shorter[token])
            next_pos = pos + self.length[token] * can_advance
            active = next_pos < end
            advanced = np.flatnonzero(can_advance & active)
            prev_pos[next_pos[advanced]], state[next_pos[advanced]] = (
                pos[advanced],
                self.target[token[advanced]],
            )
            pos, end = next_pos[active], end[active]
        for word_pos, word_end in zip(pos.tolist(), end.tolist()):
            self._finish_word(candidates, state, prev_pos, word_pos, word_end)
        path = np.flatnonzero((prev_pos >= 0) & (candidates != _NO_TOKEN))
        return candidates[path], np.searchsorted(path, offsets)

    def _finish_word(
        self,
        candidates: np.ndarray,
        state: np.ndarray,
        prev_pos: np.ndarray,
        pos: int,
        end: int,
    ) -> None:
        while True:
            token = candidates[pos]
            if token != _NO_TOKEN and self.has_arc(state[pos], token):
                if (next_pos := pos + int(self.length[token])) == end:
                    return
                prev_pos[next_pos], state[next_pos], pos = (
                    pos,
                    self.target[token],
                    next_pos,
                )
            else:
                pos = int(prev_pos[pos]) if token == _NO_TOKEN else pos
                candidates[pos] = self.shorter[candidates[pos]]

    def _longest_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        longest = np.empty(len(data), np.int32)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[offsets] = True
        cursor = np.arange(len(data))
        node = _ROOT_NODE
        depth = 0
        while len(cursor):
            byte = data[cursor]
            node = self.trie[
                self.trie[np.int32(16) * node + (byte >> 4)] * 16 + (byte & 15)
            ]
            token = self.token_at[node]
            matched = np.flatnonzero(token != _NO_TOKEN)
            longest[cursor[matched] - depth] = token[matched]
            cursor, depth = cursor + 1, depth + 1
            active = np.flatnonzero((node != _DEAD_NODE) & ~is_word_start[cursor])
            cursor, node = cursor[active], node[active]
        return longest


def compile_merges(
    labels: Sequence[bytes], alphabet: Sequence[int], merges: Sequence[Merge]
) -> TokenAutomaton:
    """Build the DFA from each token's bytes, the 256 byte tokens, and (left, right, merged) rules in rank order.

    Each merge adds an arc for the merged token parallel to every `left`, `right` path. It then redirects
    the arcs for `left` to a new copy of their target state that has no outgoing arc for `right`.
    """
    columns, subtree_sizes = _allocate_columns(len(labels), alphabet, merges)
    rows = [((1 << _PAGE_BITS) - 1,) * (len(labels) // _PAGE_BITS + 1)]
    target = [_START_STATE] * len(labels)
    usable = set(alphabet)
    for left, right, merged in merges:
        row, blocked = rows[target[left]], columns[right]
        if (
            left in usable
            and right in usable
            and row[blocked.start >> _PAGE_SHIFT] >> blocked.start % _PAGE_BITS & 1
        ):
            usable.add(merged)
        # The merged token takes its columns from `left`, so it has arcs from exactly the same states as `left`.
        columns[left], columns[merged] = (
            columns[left][: -subtree_sizes[merged]],
            columns[left][-subtree_sizes[merged] :],
        )
        target[merged], target[left] = target[right], len(rows)
        rows.append(_clear_bits(row, blocked))

    page_ids: dict[int, int] = {}
    states, final_target = np.unique([_START_STATE, *target], return_inverse=True)
    page_of = [
        [page_ids.setdefault(page, len(page_ids)) for page in rows[state]]
        for state in states
    ]
    pages = b"".join(page.to_bytes(_PAGE_BITS // 8, "little") for page in page_ids)
    return TokenAutomaton(
        final_target[1:].astype(np.int32),
        np.array([column_range.start for column_range in columns], np.int32),
        np.array(page_of, np.min_scalar_type(len(page_ids))),
        np.frombuffer(pages, np.uint8).reshape(len(page_ids), -1),
        *_build_label_trie(labels, usable),
        np.array([len(label) for label in labels], np.int32),
    )


def _allocate_columns(
    n_tokens: int, alphabet: Sequence[int], merges: Sequence[Merge]
) -> tuple[list[range], list[int]]:
    """Assign each byte token a column range for its subtree: itself and all tokens that extend it to the right."""
    defined = set(alphabet)
    for left, right, merged in merges:
        if left not in defined or right not in defined or merged in defined:
            raise ValueError(
                f"token {merged} must come from a single merge of earlier tokens"
            )
        defined.add(merged)
    subtree_sizes = [1] * n_tokens
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    columns, offset = [range(0)] * n_tokens, 0
    for token in alphabet:
        columns[token] = range(offset, offset := offset + subtree_sizes[token])
    return columns, subtree_sizes


def _clear_bits(row: tuple[int, ...], columns: range) -> tuple[int, ...]:
    pages = list(row)
    for page_idx in range(columns[0] >> _PAGE_SHIFT, (columns[-1] >> _PAGE_SHIFT) + 1):
        offset = page_idx * _PAGE_BITS
        pages[page_idx] &= ~(
            (1 << min(columns.stop - offset, _PAGE_BITS))
            - (1 << max(columns.start - offset, 0))
        )
    return tuple(pages)


def _build_label_trie(
    labels: Sequence[bytes], usable: set[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    children: dict[int, int] = {}
    token_at = [_NO_TOKEN, _NO_TOKEN]
    longest_prefix = [_NO_TOKEN] * len(labels)
    for token in sorted(usable, key=labels.__getitem__):
        node = _ROOT_NODE
        for byte in labels[token]:
            if token_at[node] != _NO_TOKEN:
                longest_prefix[token] = token_at[node]
            for nibble in divmod(byte, 16):
                node = children.setdefault(16 * node + nibble, len(token_at))
                if node == len(token_at):
                    token_at.append(_NO_TOKEN)
        token_at[node] = token
    trie = np.full(16 * len(token_at), _DEAD_NODE, np.int32)
    trie[list(children)] = list(children.values())
    return trie, np.array(token_at, np.int32), np.array(longest_prefix, np.int32)
