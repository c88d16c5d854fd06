"""Packing tokenized documents into as few fixed-length training sequences as possible."""

import math
from collections import defaultdict
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from rationlens.llm import bin_completion
from rationlens.llm.bpe import PACKED_ID_DTYPE, BpeTokenizer
from rationlens.llm.ragged import Ragged, concat_ranges
from rationlens.llm.tasks import (
    Columns,
    iter_bounded_slices,
    map_partitions,
    map_whole_groups,
)
from rationlens.operators.partitioning import repartition_scan_if_needed
from rationlens.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
PIECES_PER_SEARCH = 32_768
# Maximum fraction of a search group's pieces deferred to the next pass. This bounds the number of passes.
MAX_REPACK_FRACTION = 0.25


def split_into_pieces(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    *,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize every document, append ``end_id``, and split it only if it is longer than ``capacity``.

    Returns doc_id, piece (zero-based), start (token offset in the document), length and the packed ``ids``; other
    columns are dropped. Only a document's first piece can be shorter than ``capacity``. A null or empty text yields one
    piece containing just the end id. Duplicate rows and null ids are processed normally.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        encoded = broadcast_tokenizer.value.encode(texts)
        ids = np.insert(encoded.values, encoded.ends, end_id).astype(PACKED_ID_DTYPE)
        doc_lengths = encoded.lengths + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_idx = concat_ranges(piece_counts)
        ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        return (
            doc_ids.take(doc_idx),
            piece_idx,
            ends - lengths,
            lengths,
            Ragged.from_lengths(ids, lengths).to_bytes(),
        )

    return map_partitions(
        repartition_scan_if_needed(docs.select("doc_id", "text")),
        lambda batches: (
            tokenize_and_split(*chunk.columns)
            for batch in batches
            for chunk in iter_bounded_slices(batch, batch["text"])
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_search: int = PIECES_PER_SEARCH,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding ``sequence_id`` and ``offset``. Sequences fill contiguously from offset 0.

    Each full piece is its own sequence. The rest are sorted by length and distributed round-robin into similar search
    groups of about ``pieces_per_search``, each packed by bin completion in one task. The least filled sequences of all
    groups are then repacked together, so partitioning barely reduces packing efficiency.

    Duplicate rows are placed separately, and rows of equal length are interchangeable. A row whose length is null or
    outside 1 to ``capacity`` gets nulls in both columns. Empty input returns an empty DataFrame.
    """
    piece_struct = struct("*").alias("piece")
    numbered = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("row"), piece_struct
    )
    materialized = materialize(
        numbered.withColumn("length", col("piece.length").cast("long")), "pieces"
    )
    is_short = coalesce(col("length").between(1, capacity - 1), lit(False))
    is_full = col("length") == capacity
    full_or_invalid = materialized.where(~is_short).select(
        "piece.*",
        when(is_full, col("row")).alias("sequence_id"),
        when(is_full, 0).cast("long").alias("offset"),
    )
    short_pieces = materialized.where(is_short)
    placements = _compute_placements(
        short_pieces.select("row", "length"), capacity, pieces_per_search
    )
    return full_or_invalid.unionByName(
        short_pieces.join(placements, "row").select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of placed pieces into training sequences, returning sequence_id and packed ``ids``."""
    ordered_ids = array_sort(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(concatenated_ids.alias("ids"))
    )


def _compute_placements(
    pending: DataFrame, capacity: int, pieces_per_search: int
) -> DataFrame:
    schema = "row long, length long, sequence_id long, offset long, reopened boolean"
    round_robin_key = monotonically_increasing_id() + F.hash(spark_partition_id())
    finalized = []
    while True:
        num_groups = max(1, math.ceil(pending.count() / pieces_per_search))
        assigned = pending.sortWithinPartitions("length", "row").withColumn(
            "search", pmod(round_robin_key, num_groups)
        )
        placements = materialize(
            map_whole_groups(
                assigned, ["search"], partial(_pack_search_groups, capacity), schema
            ),
            "places",
        )
        if num_groups == 1:
            return reduce(DataFrame.union, finalized, placements).select(
                "row", "sequence_id", "offset"
            )
        finalized.append(placements.where("NOT reopened"))
        pending = placements.where("reopened").select("row", "length")


def _pack_search_groups(
    capacity: int, pieces: pa.Table, searches: np.ndarray
) -> Columns:
    """Bin-pack each search group. A sequence's id is the row id of its first piece, which makes it unique."""
    row_ids = pieces["row"].to_pylist()
    lengths = pieces["length"].to_pylist()
    placements = []
    for start, end in pairwise(searches.tolist()):
        row_ids_by_length = defaultdict(list)
        for row_id, length in sorted(
            zip(row_ids[start:end], lengths[start:end]), reverse=True
        ):
            row_ids_by_length[length].append(row_id)
        for sequence in sorted(
            bin_completion.pack(lengths[start:end], capacity), key=sum
        ):
            should_repack = (
                sum(sequence) < capacity
                and len(placements) + len(sequence)
                <= start + (end - start) * MAX_REPACK_FRACTION
            )
            sequence_id = row_ids_by_length[sequence[0]][-1]
            offset = 0
            for length in sequence:
                placements.append(
                    (
                        row_ids_by_length[length].pop(),
                        length,
                        sequence_id,
                        offset,
                        should_repack,
                    )
                )
                offset += length
    return list(zip(*placements))
