import hashlib
import itertools
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rationlens.llm.bpe import (
    BpeTokenizer,
    decode_ids,
    encode_texts,
    resolve_tokenizer_path,
)
from rationlens.llm.bpe_automaton import TokenAutomaton
from rationlens.llm.queries import bpe_round_trip
from rationlens.llm.ragged import Ragged
from rationlens.sources.tables import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

CHARACTERS = "'stmdrevl aA1.!\n\t\x1c\x85\u00a0\u2003é東²🙂"
FRAGMENTS = [*CHARACTERS, "'ll", "  ", "<|endoftext|>", "<|endof", "text|>", "=" * 70]


def reference_bpe_merge(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for merge in merges:
        i = 0
        while i < len(tokens) - 1:
            if (tokens[i], tokens[i + 1]) == merge:
                tokens[i : i + 2] = [b"".join(merge)]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_reference_bpe(seed):
    rng = random.Random(seed)
    vocabulary = {bytes([byte]): byte for byte in range(256)}
    subwords = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        merge = rng.choice(subwords), rng.choice(subwords)
        if (token := b"".join(merge)) not in vocabulary:
            vocabulary[token] = len(vocabulary)
            subwords.append(token)
            merges.append(merge)
    words = [
        bytes(word)
        for length in range(9)
        for word in itertools.product(b"ab", repeat=length)
    ]
    words += [bytes(rng.choices(b"ab", k=length)) for length in (63, 64, 65, 300)]
    encoded = (
        TokenAutomaton(vocabulary, merges)
        .encode(Ragged.from_bytes(pa.array(words)))
        .to_lists()
        .to_pylist()
    )
    assert encoded == [
        [vocabulary[token] for token in reference_bpe_merge(word, merges)]
        for word in words
    ]


def test_automaton_accepts_only_canonical_tokenization(tokenizer, library_tokenizer):
    token_to_id = library_tokenizer.token_to_id
    assert tokenizer.automaton.accepts([token_to_id("the")])
    assert not tokenizer.automaton.accepts([token_to_id("t"), token_to_id("he")])
    assert not tokenizer.automaton.accepts([token_to_id("th"), token_to_id("e")])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=6,
    )
)
def test_encoding_matches_library_and_round_trips(tokenizer, library_tokenizer, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_lists().to_pylist() == [
        library_tokenizer.encode(text).ids for text in texts
    ]
    assert tokenizer.decode(encoded).to_pylist() == texts


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, tokenizer, library_tokenizer, packed):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "ids", "decoded", "outputs"
    )
    rows = decode_ids(encode_texts(docs, tokenizer, packed=packed), tokenizer).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_DOCS
    for row in rows:
        ids = library_tokenizer.encode(row.text or "").ids
        assert row.ids == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        assert (row.decoded, row.outputs) == (row.text or "", "extra")
    assert (
        decode_ids(
            encode_texts(docs.limit(0), tokenizer, packed=packed), tokenizer
        ).collect()
        == []
    )


def test_decoding_invalid_ids_matches_library(spark, tokenizer, library_tokenizer):
    truncated_ids = library_tokenizer.encode("a🙂").ids[:-1]
    df = create_small_df(
        spark,
        [(truncated_ids,), ([64, 10**6, -1, None, 65],), (None,)],
        "ids array<int>",
    )
    decoded = [row.decoded for row in decode_ids(df, tokenizer).collect()]
    assert decoded == [library_tokenizer.decode(truncated_ids), "ab", ""]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))


def test_round_trip_digests_on_sample_data(spark, small_data, library_tokenizer):
    expected = []
    for doc in read_sample_rows(small_data, "documents"):
        ids = library_tokenizer.encode(doc["text"]).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(bpe_round_trip(spark, small_data), expected)
