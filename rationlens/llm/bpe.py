"""Byte-level BPE encoding and decoding of a text column, using an automaton compiled from a tokenizer file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from rationlens.llm.bpe_automaton import TokenAutomaton
from rationlens.llm.bpe_words import split_for_bpe
from rationlens.llm.ragged import Ragged
from rationlens.llm.tasks import with_arrow_columns

# Packed ids are little-endian unsigned 32-bit integers, the format that training code memory-maps.
PACKED_ID_DTYPE = np.dtype("<u4")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class BpeTokenizer:
    automaton: TokenAutomaton
    special_tokens: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "BpeTokenizer":
        """Compile a byte-level BPE file from the ``tokenizers`` library, ignoring truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        byte_decoder = _byte_alphabet()
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in config["model"]["vocab"]
        }
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        vocabulary = {
            token_bytes[token]: token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [(token_bytes[left], token_bytes[right]) for left, right in pairs]
        return cls(TokenAutomaton(special_tokens | vocabulary, merges), special_tokens)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Each distinct word in the batch is encoded only once."""
        special_tokens = list(self.special_tokens)
        words, word_indices = split_for_bpe(
            Ragged.from_bytes(_decode_utf8(texts)), special_tokens
        ).distinct()
        tokens = self.automaton.encode(Ragged.from_bytes(words))
        if special_tokens:
            special_ids = pa.array(
                [np.int32(id_).tobytes() for id_ in self.special_tokens.values()],
                words.type,
            )
            replacements = special_ids.take(
                pc.index_in(words, pa.array(special_tokens, words.type))
            )
            tokens = Ragged.from_bytes(
                pc.coalesce(replacements, tokens.to_bytes()), np.int32
            )
        return tokens.joined(word_indices)

    def decode(self, ids: Ragged) -> pa.Array:
        return _decode_utf8(self.automaton.decode(ids).to_bytes())


def encode_texts(
    docs: DataFrame, tokenizer: BpeTokenizer, *, packed: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column: an int array or, if ``packed``, a binary of 32-bit ids.

    Null or empty text produces no ids. Special tokens are never inserted, but any that appear in the text map to their
    ids. Rows are encoded independently, so duplicates are preserved and empty input gives empty output. No shuffle is
    needed; the automaton, whose size depends only on the vocabulary, is broadcast.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(texts)
        return [
            (
                ids.with_values(ids.values.astype(PACKED_ID_DTYPE)).to_bytes()
                if packed
                else ids.to_lists()
            )
        ]

    return with_arrow_columns(
        docs, "text", encode_batch, "ids binary" if packed else "ids array<int>"
    )


def decode_ids(df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``ids``, in array or packed form, into a ``decoded`` text column.

    A null ``ids`` value decodes to an empty string. Special tokens are included in the output, null and unknown ids
    are skipped, and invalid UTF-8, such as a character truncated at a token boundary, is replaced with U+FFFD.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    packed = isinstance(df.schema["ids"].dataType, BinaryType)

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [
            tokenizer_bc.value.decode(
                Ragged.from_bytes(ids, PACKED_ID_DTYPE)
                if packed
                else Ragged.from_lists(ids)
            )
        ]

    return with_arrow_columns(df, "ids", decode_batch, "decoded string")


def _decode_utf8(array: pa.Array) -> pa.Array:
    raw = array.cast(pa.large_binary()).fill_null(b"")
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in raw.to_pylist()],
            pa.large_string(),
        )


def _byte_alphabet() -> dict[int, int]:
    """Map placeholder code points back to the bytes they represent.

    Tokenizer files store visible Latin-1 bytes unchanged and map the rest, in order, to code points from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, 0x100))


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without normalization, affixes or dropout can be compiled."
        )
