"""Byte trie for matching vocabulary entries at given offsets in a buffer."""

from collections.abc import Iterator, Mapping

import numpy as np

# Words up to this length are matched together, one byte per vectorized NumPy step. Longer words are too rare to
# benefit from vectorization, so they are matched in plain Python, which gives the same result.
LOCKSTEP_BYTES = 64

_NOWHERE, _ROOT = 0, 1


class ByteTrie:
    """An array-backed trie. Each byte is looked up as two nibbles, which cuts the tables to a tenth of the size."""

    def __init__(self, vocab: Mapping[bytes, int]):
        prefixes = sorted(
            {token[:end] for token in vocab for end in range(len(token) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes, _ROOT)}
        parents = np.array([prefix_to_node[prefix[:-1]] for prefix in prefixes[1:]])
        last_bytes = np.array([prefix[-1] for prefix in prefixes[1:]])
        page_slots, page_ids = np.unique(
            16 * parents + (last_bytes >> 4), return_inverse=True
        )
        self._pages = np.zeros(16 * (len(prefixes) + 1), np.int32)
        self._pages[page_slots] = 16 * np.arange(1, len(page_slots) + 1)
        self._children = np.full(16 * (len(page_slots) + 1), _NOWHERE, np.int32)
        self._children[16 * (page_ids + 1) + (last_bytes & 15)] = (
            np.arange(len(parents)) + _ROOT + 1
        )
        self._entries = np.array(
            [-1, *(vocab.get(prefix, -1) for prefix in prefixes)], np.int32
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield matches within ``limits`` by increasing length: (indices into ``starts``, last byte offsets, IDs)."""
        rows = np.arange(len(starts))
        positions = starts
        nodes = np.full(len(starts), _ROOT, np.int32)
        while len(rows):
            byte = data.take(positions)
            nodes = self._children.take(
                self._pages.take(16 * nodes + (byte >> 4)) + (byte & 15)
            )
            token_ids = self._entries.take(nodes)
            matched = np.flatnonzero(token_ids >= 0)
            yield rows.take(matched), positions.take(matched), token_ids.take(matched)
            positions = positions + 1
            active = np.flatnonzero((nodes != _NOWHERE) & (positions < limits))
            rows = rows.take(active)
            positions = positions.take(active)
            nodes = nodes.take(active)
            limits = limits.take(active)

    def matches_in(self, word: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, token ID) for every vocabulary match in ``word``, ordered by start offset."""
        pages = self._pages.data
        children = self._children.data
        token_ids = self._entries.data
        for start in range(len(word)):
            node = _ROOT
            for pos in range(start, len(word)):
                node = children[pages[16 * node + (word[pos] >> 4)] + (word[pos] & 15)]
                if node == _NOWHERE:
                    break
                if token_ids[node] >= 0:
                    yield start, pos + 1, token_ids[node]
