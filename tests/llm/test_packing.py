import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rationlens.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack,
)
from rationlens.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from rationlens.llm.queries import packed_documents
from rationlens.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    packings = {()}
    for size in sizes:
        packings = {
            tuple(sorted((*loads[:i], load + size, *loads[i + 1 :])))
            for loads in packings
            for i, load in enumerate((*loads, 0))
            if load + size <= capacity
        }
    return min(map(len, packings))


def count_gapless_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def expected_pieces(docs, library_tokenizer, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in docs:
        token_ids = [*library_tokenizer.encode(text or "").ids, 0]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            chunk = token_ids[max(0, end - capacity) : end]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    end - len(chunk),
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 30), max_size=10)
    | st.lists(st.integers(6, 15), min_size=8, max_size=11)
)
def test_packs_small_inputs_optimally(sizes):
    bins = pack(sizes, 30)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(sum(items) <= 30 for items in bins)
    assert bin_count_lower_bound(sizes, 30) <= len(bins) == optimal_bin_count(sizes, 30)


def test_bin_completion_uses_fewer_bins_than_best_fit():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert (len(best_fit_decreasing(sizes, 100)), len(pack(sizes, 100))) == (110, 90)


@pytest.mark.parametrize("sizes", [[1] * 9000, [700] * 3001, [3] * 5000 + [1000] * 77])
def test_many_equal_items_need_no_more_bins_than_best_fit(sizes):
    assert len(pack(sizes, 2048)) <= len(best_fit_decreasing(sizes, 2048))


def test_partitioned_packing_is_near_optimal(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 40) for _ in range(4000)] + [13] * 2000
    pieces_df = create_small_df(spark, [(length,) for length in lengths], "length int")
    rows = pack_pieces(pieces_df, capacity=64, pieces_per_search=200).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert count_gapless_sequences(rows, 64) <= sum(lengths) / 64 * 1.005


def test_splits_packs_and_assembles_edge_case_rows(spark, tokenizer, library_tokenizer):
    pieces_df = split_into_pieces(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS), "piece", "ids"),
        tokenizer,
        capacity=500,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "row", "search", "offset", "sequence_id"),
        capacity=500,
    )
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        expected_pieces(EDGE_CASE_DOCS, library_tokenizer, 500)
    )
    sequences = dict(assemble_sequences(packed_df).collect())
    assert len(sequences) == count_gapless_sequences(rows, 500)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        and row.row == "extra"
        for row in rows
    )


def test_pieces_with_invalid_lengths_are_unassigned(spark, tokenizer):
    rows = pack_pieces(
        create_small_df(spark, [(None,), (0,), (9,)], "length int"), capacity=8
    ).collect()
    assert [row[1:] for row in rows] == [(None, None)] * 3
    assert (
        pack_pieces(split_into_pieces(documents(spark, []), tokenizer)).collect() == []
    )


def test_sample_data_packs_into_minimum_sequence_count(
    spark, medium_data, library_tokenizer
):
    rows = packed_documents(spark, medium_data).collect()
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(medium_data, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(docs, library_tokenizer, 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_gapless_sequences(rows, 2048) == math.ceil(
        sum(row.length for row in rows) / 2048
    )
