"""Vectorized pre-tokenization that splits a batch of texts into the words within which byte-level BPE merges apply.

A word is an English contraction suffix; a run of letters, digits or other symbols with an optional leading space; or a
run of whitespace, excluding its last character when more text follows.
"""

import re
from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from rationlens.llm.ragged import Ragged
from rationlens.llm.words import Words

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_LETTER, _DIGIT, _SIGN, _SPACE = range(4)


def split_for_bpe(texts: Ragged, special_tokens: Sequence[bytes] = ()) -> Words:
    """Split texts into words, preserving every byte.

    Each special token is a single word, and the text on either side of it is split independently.
    """
    data = texts.values
    special_spans = _find_special_tokens(texts, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[texts.offsets] = is_hard_boundary[special_spans.ravel()] = True

    char_classes = _classify_bytes(data)
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_space = char_classes == _SPACE
    last_space_idx = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    )
    is_word_start[last_space_idx + 1] = data[last_space_idx] != ord(" ")
    is_word_start[_find_character_starts(data, last_space_idx)] = True
    _split_contractions(data, is_word_start, is_hard_boundary)
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False

    offsets = np.flatnonzero(is_word_start)
    return Words(
        Ragged(data, offsets), offsets[:-1], np.searchsorted(offsets, texts.offsets)
    )


def _find_special_tokens(texts: Ragged, special_tokens: Sequence[bytes]) -> np.ndarray:
    spans = []
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(texts.offsets.tolist()):
            spans += [
                match.span()
                for match in pattern.finditer(texts.values.data, start, end)
            ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to. The input must be valid UTF-8."""
    ascii_classes = bytes(_classify_character(chr(byte)) for byte in range(128)).ljust(
        256
    )
    classes = np.frombuffer(bytearray(data.data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    char_idx = np.cumsum(data[non_ascii] >= 0xC0) - 1
    classes[non_ascii] = np.array(
        [_classify_character(chr(cp)) for cp in distinct.tolist()], np.uint8
    )[inverse[char_idx]]
    return classes


@cache
def _classify_character(character: str) -> int:
    """Classify a character using the ``tokenizers`` library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "0"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _find_character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    while (is_continuation := data[positions] >> 6 == 2).any():
        positions = positions - is_continuation
    return positions


def _split_contractions(
    data: np.ndarray, is_word_start: np.ndarray, is_hard_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for contraction in CONTRACTIONS:
        positions = apostrophes
        for offset, byte in enumerate(contraction[1:], 1):
            positions = positions[~is_hard_boundary[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        is_word_start[positions + 1], is_word_start[positions + len(contraction)] = (
            False,
            True,
        )
