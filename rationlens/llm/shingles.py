"""Word n-gram shingles, MinHash sketches and exact Jaccard similarity for batches of texts."""

import numpy as np
import pyarrow as pa

from rationlens.llm.ragged import Ragged, splitmix64
from rationlens.llm.words import hash_words, split_words

SKETCH_SIZE = 96
SKETCH_TOKEN_DTYPE = np.dtype("<u2")

_HASH_MULTIPLIERS = (splitmix64(np.arange(SKETCH_SIZE)) | np.uint64(1)).astype(
    np.uint32
)
_COLUMNS_PER_STEP = 4096


def hash_shingles(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the 64-bit hash of every shingle of ``shingle_size`` words, including duplicates.

    A shorter text yields a single padded shingle, or none if it has no words.
    """
    words = split_words(Ragged.from_bytes(texts))
    hashes = words.per_text(hash_words(words.spellings))
    pad_lengths = np.where(
        hashes.lengths > 0, np.maximum(shingle_size - hashes.lengths, 0), 0
    )
    padded = Ragged.from_lengths(
        np.insert(hashes.values, np.repeat(hashes.ends, pad_lengths), 0),
        hashes.lengths + pad_lengths,
    )

    rolling_hashes = padded.values.copy()
    is_complete = np.ones(len(padded.values), bool)
    for offset in range(1, shingle_size):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes[:-offset] += padded.values[offset:]
        is_complete[padded.ends[padded.lengths > 0] - offset] = False
    return padded.with_values(splitmix64(rolling_hashes).view(np.int64)).where(
        is_complete
    )


def deduplicate_shingles(shingles: Ragged) -> Ragged:
    sets = [np.unique(shingles[row]) for row in range(len(shingles))]
    return Ragged.from_lengths(
        np.concatenate(sets), np.array([len(members) for members in sets])
    )


def compute_minhash_sketches(shingles: Ragged) -> Ragged:
    """Compute each text's MinHash sketch: one token per permutation, identifying the text's minimum shingle.

    Two texts match on a token with probability equal to their Jaccard similarity. A text without shingles gets an empty
    sketch.
    """
    is_nonempty = shingles.lengths > 0
    values = shingles.values.astype(np.uint32)
    starts = shingles.starts[is_nonempty]
    permuted = np.empty_like(values)
    min_hashes = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
        for multiplier in _HASH_MULTIPLIERS
    ]
    return Ragged.from_lengths(
        splitmix64(np.stack(min_hashes, axis=1)).astype(SKETCH_TOKEN_DTYPE).ravel(),
        is_nonempty * SKETCH_SIZE,
    )


def pairwise_jaccard(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the exact Jaccard similarity of every left set with every right set by multiplying incidence matrices."""
    shingles, column_idx = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    sides = left.with_values(column_idx[: len(left.values)]), right.with_values(
        column_idx[len(left.values) :]
    )
    doc_frequencies = [
        np.bincount(side.values, minlength=len(shingles)) for side in sides
    ]
    # In a self-comparison, a shingle that occurs in just one set only affects the diagonal.
    is_shared = np.minimum(*doc_frequencies) > (left is right)
    compact_idx = np.cumsum(is_shared) - 1
    num_columns = np.count_nonzero(is_shared)
    entries = [
        (filtered.owners(), compact_idx[filtered.values])
        for filtered in (side.where(is_shared[side.values]) for side in sides)
    ]

    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, num_columns, _COLUMNS_PER_STEP):
        matrices = [
            np.zeros(
                (len(side), min(_COLUMNS_PER_STEP, num_columns - start)), np.float32
            )
            for side in sides
        ]
        for matrix, (rows, columns) in zip(matrices, entries):
            in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_STEP)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += matrices[0] @ matrices[1].T
    if left is right:
        np.fill_diagonal(intersection_sizes, left.lengths)
    return intersection_sizes / (
        left.lengths[:, None] + right.lengths - intersection_sizes
    )
