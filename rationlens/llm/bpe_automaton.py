"""Deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

Construction starts with one state that has a self-loop for every byte, then applies each merge ``(u, v)`` by priority:

- wherever ``u`` can be followed by ``v``, add a transition on ``uv`` to the target state of ``v``;
- redirect ``u`` to a copy of its old target with no transition on ``v``, since that pair would have been merged.

See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). All transitions on a token have
the same target, so the transition table stores one target per token and one bit per (state, token) pair. Bitmap pages
are shared copy-on-write between a new state and its original, shrinking the table for 50,000 merges from 300 to 17 MB.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from rationlens.llm.ragged import Ragged
from rationlens.llm.trie import LOCKSTEP_BYTES, ByteTrie

START_STATE = 0

_PAGE_BITS = 1024


class TokenAutomaton:
    """BPE tokenization DFA compiled from a vocabulary (token bytes to id) and merges in priority order."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        vocab_size = max(vocabulary.values()) + 1
        byte_tokens = [vocabulary[bytes([byte])] for byte in range(256)]
        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        _validate_merge_order(byte_tokens, merge_rules)
        columns, blocked_ranges = _lay_out_columns(vocab_size, byte_tokens, merge_rules)

        targets = [START_STATE] * vocab_size
        reachable = set(byte_tokens)
        pages = [2**_PAGE_BITS - 1]
        rows = np.zeros((len(merge_rules) + 1, vocab_size // _PAGE_BITS + 1), np.int32)
        for new_state, ((left, right, merged), blocked_columns) in enumerate(
            zip(merge_rules, blocked_ranges), 1
        ):
            page, bit = divmod(columns[right], _PAGE_BITS)
            if (
                left in reachable
                and right in reachable
                and pages[rows[targets[left], page]] >> bit & 1
            ):
                reachable.add(merged)
                targets[merged] = targets[right]
                rows[new_state] = rows[targets[left]]
                _clear_columns(rows[new_state], pages, blocked_columns)
                targets[left] = new_state

        labels = {token: token_bytes for token_bytes, token in vocabulary.items()}
        self._labels = Ragged.from_bytes(
            pa.array(
                [labels.get(token) for token in range(vocab_size + 1)], pa.binary()
            )
        )
        self._label_lengths = self._labels.lengths
        self._trie = ByteTrie({labels[token]: token for token in reachable})
        self._columns = np.array(columns, np.int32)
        self._targets = np.array(targets, np.int32)
        self._rows = rows
        packed = b"".join(page.to_bytes(_PAGE_BITS // 8, "little") for page in pages)
        self._pages = np.frombuffer(packed, np.uint8).reshape(len(pages), -1)

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Check whether the tokens are the canonical BPE encoding of the word they decode to."""
        tokens = np.asarray(tokens, np.int32)
        states = np.concatenate([[START_STATE], self._targets[tokens]])[:-1]
        return bool(
            _has_transition(
                self._rows, self._pages, states, self._columns[tokens]
            ).all()
        )

    def encode(self, words: Ragged) -> Ragged:
        """Return the token ids of each word.

        Every prefix of a word has exactly one accepted path, so exactly one transition ends at each byte. A forward
        pass records the last token of each prefix, then backtracking from the final byte recovers the word's path.
        """
        last_tokens = np.zeros(len(words.values), np.int32)
        on_path = np.zeros(len(words.values), bool)
        lengths = words.lengths
        is_short = (lengths > 0) & (lengths <= LOCKSTEP_BYTES)
        self._walk_together(
            words.values,
            words.starts[is_short],
            words.ends[is_short],
            last_tokens,
            on_path,
        )
        for word_idx in np.flatnonzero(lengths > LOCKSTEP_BYTES):
            span = slice(words.starts[word_idx], words.ends[word_idx])
            self._walk_alone(
                words[word_idx].tobytes(), last_tokens[span].data, on_path[span].data
            )
        return words.with_values(last_tokens).where(on_path)

    def decode(self, tokens: Ragged) -> Ragged:
        """Concatenate the bytes of each row's tokens, skipping out-of-vocabulary ids."""
        unknown_id = len(self._labels) - 1
        in_vocab = (tokens.values >= 0) & (tokens.values < unknown_id)
        return self._labels.joined(
            tokens.with_values(
                np.where(in_vocab, tokens.values, unknown_id).astype(np.int32)
            )
        )

    def _walk_together(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        last_tokens: np.ndarray,
        on_path: np.ndarray,
    ) -> None:
        positions = starts
        limits = ends
        states = np.full(len(starts), START_STATE)
        while len(positions):
            for words, last_bytes, tokens in self._trie.matches(
                data, positions, limits
            ):
                valid = np.flatnonzero(
                    _has_transition(
                        self._rows, self._pages, states[words], self._columns[tokens]
                    )
                )
                last_tokens[last_bytes[valid]] = tokens[valid]
            active = np.flatnonzero(positions + 1 < limits)
            positions = positions[active] + 1
            limits = limits[active]
            states = self._targets[last_tokens[positions - 1]]
        positions = ends - 1
        while len(positions):
            on_path[positions] = True
            positions = positions - self._label_lengths[last_tokens[positions]]
            active = np.flatnonzero(positions >= starts)
            positions = positions[active]
            starts = starts[active]

    def _walk_alone(
        self, word: bytes, last_tokens: memoryview, on_path: memoryview
    ) -> None:
        rows = self._rows.data
        pages = self._pages.data
        columns = self._columns.data
        targets = self._targets.data
        for start, end, token in self._trie.matches_in(word):
            if _has_transition(
                rows,
                pages,
                targets[last_tokens[start - 1]] if start else START_STATE,
                columns[token],
            ):
                last_tokens[end - 1] = token
        position = len(word) - 1
        lengths = self._label_lengths.data
        while position >= 0:
            on_path[position] = True
            position -= lengths[last_tokens[position]]


def _has_transition(rows, pages, state, column):
    """Check whether the transition table has an entry for ``state`` and ``column``. Accepts scalars or arrays."""
    bit = column & (_PAGE_BITS - 1)
    return pages[rows[state, column // _PAGE_BITS], bit >> 3] >> (bit & 7) & 1 == 1


def _validate_merge_order(
    byte_tokens: Sequence[int], merge_rules: Sequence[tuple[int, int, int]]
) -> None:
    known_tokens = set(byte_tokens)
    for rank, (left, right, merged) in enumerate(merge_rules, 1):
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                f"Merge {rank} must join two earlier tokens into a new one."
            )
        known_tokens.add(merged)


def _lay_out_columns(
    vocab_size: int,
    byte_tokens: Sequence[int],
    merge_rules: Sequence[tuple[int, int, int]],
) -> tuple[list[int], list[range]]:
    """Return each token's transition table column and the range of columns blocked in each merge's new state.

    A state with no transition on ``v`` never gains one on a token that later merges build by extending ``v``. Each
    token is therefore followed by all its descendants, latest first, so the blocked columns form a contiguous range.
    """
    subtree_sizes = [1] * vocab_size
    blocked_widths = []
    offsets = []
    for left, right, merged in reversed(merge_rules):
        offsets.append(subtree_sizes[left])
        subtree_sizes[left] += subtree_sizes[merged]
        blocked_widths.append(subtree_sizes[right])
    columns, next_column = [0] * vocab_size, 0
    for token in byte_tokens:
        columns[token], next_column = next_column, next_column + subtree_sizes[token]
    blocked_ranges = []
    for (left, right, merged), offset, width in zip(
        merge_rules, reversed(offsets), reversed(blocked_widths)
    ):
        columns[merged] = columns[left] + offset
        blocked_ranges.append(range(columns[right], columns[right] + width))
    return columns, blocked_ranges


def _clear_columns(row: np.ndarray, pages: list[int], columns: range) -> None:
    for page in range(
        columns.start // _PAGE_BITS, (columns.stop - 1) // _PAGE_BITS + 1
    ):
        low = max(columns.start - page * _PAGE_BITS, 0)
        high = min(columns.stop - page * _PAGE_BITS, _PAGE_BITS)
        pages.append(pages[row[page]] & ~((1 << high) - (1 << low)))
        row[page] = len(pages) - 1
