"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rationlens.llm.ragged import Ragged, concat_ranges, splitmix64

_BYTES = np.arange(256, dtype=np.uint8)

# Lookup tables of word bytes: everything except ASCII whitespace, or only digits, letters and non-ASCII bytes.
NOT_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch: each word's bytes, its offset in the text buffer, and the index of each text's first word."""

    spellings: Ragged
    positions: np.ndarray
    text_offsets: np.ndarray

    def per_text(self, values: np.ndarray) -> Ragged:
        """Group per-word values into one row per text."""
        return Ragged(values, self.text_offsets)

    def distinct(self) -> tuple[pa.Array, Ragged]:
        """Return the distinct words and the dictionary-encoded texts, so each word is processed only once."""
        encoded = self.spellings.to_bytes().dictionary_encode()
        return encoded.dictionary, self.per_text(encoded.indices.to_numpy())


def lower_ascii(data: np.ndarray) -> np.ndarray:
    is_upper = data - np.uint8(ord("A")) < 26
    return data + is_upper.view(np.uint8) * np.uint8(32)


def split_words(texts: Ragged, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Split each text into maximal runs of ``word_bytes``, lowercasing ASCII letters."""
    is_word_byte = word_bytes.take(texts.values)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = Ragged.from_lengths(lower_ascii(texts.values[is_word_byte]), ends - starts)
    return Words(words, starts, np.searchsorted(starts, texts.offsets))


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts into normalized runs of Unicode letters and digits, encoded as in ``Words.distinct``.

    Applies NFKC normalization and case folding, and drops invisible characters. Invalid UTF-8 bytes separate words.
    Texts are pre-tokenized on ASCII separators, so Unicode processing runs only once per distinct segment.
    """
    segments, codes = split_words(Ragged.from_bytes(texts), ALPHANUMERIC).distinct()
    lines = b"\n".join(segments.to_numpy(zero_copy_only=False)).decode(errors="replace")
    normalized = pa.array(
        [unicodedata.normalize("NFKC", lines).casefold()], pa.large_string()
    )
    visible = pc.replace_substring_regex(normalized, r"\p{Cf}", "")
    cleaned = pc.replace_substring_regex(visible, r"[^\p{L}\p{M}\p{N}\n]", " ")
    words, segment_word_ids = split_words(
        Ragged.from_bytes(pc.split_pattern(cleaned, "\n").flatten())
    ).distinct()
    return words, segment_word_ids.joined(codes)


def leading_bytes(words: Ragged, num_bytes: int) -> np.ndarray:
    """Pack the first ``num_bytes`` bytes (at most eight) of each word into an integer."""
    return _load_uint64(
        words.values, words.starts, np.minimum(words.lengths, num_bytes)
    )


def hash_words(words: Ragged) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    lengths = words.lengths
    hashes = splitmix64(leading_bytes(words, 8)) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_indices] - 1) // 8
    word_indices = np.repeat(long_indices, num_extra_blocks)
    offsets = 8 * (concat_ranges(num_extra_blocks) + 1)
    blocks = _load_uint64(
        words.values,
        words.starts[word_indices] + offsets,
        np.minimum(lengths[word_indices] - offsets, 8),
    )
    hashes[long_indices] += Ragged.from_lengths(
        splitmix64(blocks ^ splitmix64(offsets)), num_extra_blocks
    ).sums()
    return hashes


def _load_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_view[starts] & _PREFIX_MASKS[lengths]
