"""Scoring documents by their marginal probability under a subword lattice, with a unigram word-count baseline.

A text is tokenized by splitting on ASCII whitespace, lowercasing A-Z, and appending one end token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    when,
)

from rationlens.llm.lattice import END_PIECE, PieceModel
from rationlens.llm.ragged import Ragged, to_single_chunk
from rationlens.llm.tasks import (
    Columns,
    iter_bounded_slices,
    map_partitions,
    with_arrow_columns,
)
from rationlens.llm.words import split_words
from rationlens.operators.joins import salted_join
from rationlens.operators.partitioning import repartition_scan_if_needed
from rationlens.sources.scratch import materialize

# The most frequent words up to this length are broadcast (at most 8 MB). They cover nearly all tokens.
MAX_FREQUENT_WORDS = 2**18
MAX_FREQUENT_WORD_BYTES = 32

_LATTICE_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``word_counts`` holds each training token's word and count; the empty word is the end token."""

    pieces: PieceModel
    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame, vocabulary: PieceModel, *, adaptation_rounds: int = 2
) -> LanguageModel:
    """Count the words in the corpus and adapt the vocabulary's weights to them by expectation maximization.

    The set of pieces never changes, and zero rounds also leaves the weights unchanged. Null texts are treated as empty,
    and duplicate rows are counted each time.
    """
    partial_counts = map_partitions(
        repartition_scan_if_needed(docs.select("text")),
        _count_words,
        "word binary, count long",
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word_counts"
    )
    is_end = octet_length("word") == 0
    totals = word_counts.agg(
        F.sum(when(is_end, col("count"))), F.sum("count"), count("*")
    ).first()
    num_documents, num_tokens, num_distinct_tokens = (total or 0 for total in totals)

    piece_model = vocabulary
    words = repartition_scan_if_needed(word_counts.where(~is_end))
    for _ in range(adaptation_rounds):
        counts = _expected_piece_counts(words, piece_model)
        counts[END_PIECE] = num_documents
        piece_model = vocabulary.reweighted(counts)
    return LanguageModel(
        piece_model, word_counts, num_documents, num_tokens, num_distinct_tokens
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, *, frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return one row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the log10 probability of the whole text, summed over all its segmentations into pieces. ``base_score``
    is the log10 probability under an add-one smoothed unigram model of the training words. ``n_known`` counts the
    tokens seen in training. Frequent words use a broadcast lookup; only rare words are joined with the full counts.

    A null or empty text consists of just the end token. Duplicate rows and null ids are scored normally, other columns
    are dropped, and empty input returns an empty DataFrame.
    """
    lookup = _select_frequent_words(model.word_counts, frequent_words)
    lookup = lookup.append_column(
        "log_p", [model.pieces.log_probabilities(Ragged.from_bytes(lookup["word"]))]
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast((model.pieces, lookup))

    texts = repartition_scan_if_needed(docs.select("doc_id", "text")).withColumn(
        "row", monotonically_increasing_id()
    )
    schema = "words long, log_counts double, score double, rare array<binary>"
    partial_scores = with_arrow_columns(
        texts, "text", lambda batch: _score_texts(*broadcast_state.value, batch), schema
    )
    partial_scores = materialize(
        partial_scores.drop("text").withColumn("rare_words", size("rare")),
        "partial_scores",
    )

    rare_counts = salted_join(
        partial_scores.select("row", explode("rare").alias("word")),
        model.word_counts,
        ["word"],
    )
    rare_totals = rare_counts.groupBy("row").agg(
        count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("logs")
    )
    num_tokens = col("words") + 1
    log_counts = (
        col("log_counts") + coalesce("logs", lit(0)) + math.log10(model.documents + 1)
    )
    return partial_scores.join(rare_totals, "row", "left").select(
        "doc_id",
        num_tokens.alias("n_tokens"),
        (expr("words - rare_words + nvl(known, 0)") + int(model.documents > 0)).alias(
            "n_known"
        ),
        lit(model.tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - num_tokens * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        "score",
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        yield [b""], [len(batch)]
        for texts in iter_bounded_slices(batch["text"], batch["text"]):
            words, codes = split_words(Ragged.from_bytes(texts)).distinct()
            yield words, np.bincount(codes.values)


def _expected_piece_counts(
    word_counts: DataFrame, piece_model: PieceModel
) -> np.ndarray:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(piece_model)

    def sum_expected_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        expected = np.zeros(len(broadcast_model.value.log_weights))
        for batch in batches:
            for chunk in iter_bounded_slices(
                batch, batch["word"], _LATTICE_SLICE_BYTES
            ):
                expected += broadcast_model.value.expected_counts(
                    Ragged.from_bytes(chunk["word"]), chunk["count"].to_numpy()
                )
        yield np.flatnonzero(expected), expected[expected > 0]

    partial_counts = map_partitions(
        word_counts, sum_expected_counts, "piece int, expected double"
    )
    totals = partial_counts.groupBy("piece").sum("expected").toArrow()
    counts = np.zeros(len(piece_model.log_weights))
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _select_frequent_words(word_counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` of the most frequent short words, using a log-count histogram to avoid a sort."""
    short_words = word_counts.where(
        octet_length("word").between(1, MAX_FREQUENT_WORD_BYTES)
    )
    bucket = floor(8 * log2("count"))
    histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(num_words for _, num_words in histogram)
    selected_buckets = [
        row[0] for row, total in zip(histogram, running_totals) if total <= max_words
    ]
    return short_words.where(
        bucket >= min(selected_buckets, default=math.inf)
    ).toArrow()


def _score_texts(piece_model: PieceModel, lookup: pa.Table, texts: pa.Array) -> Columns:
    """Return each text's word count, sum of log10(count + 1) over frequent words, score, and rare words."""
    words, codes = split_words(Ragged.from_bytes(texts)).distinct()
    lookup_idx = (
        pc.index_in(words, to_single_chunk(lookup["word"]).cast(words.type))
        .fill_null(-1)
        .to_numpy()
    )
    is_rare = lookup_idx < 0
    log_counts, log_p = np.zeros((2, len(words)))
    log_counts[~is_rare] = np.log10(
        lookup["count"].to_numpy()[lookup_idx[~is_rare]] + 1
    )
    log_p[~is_rare] = lookup["log_p"].to_numpy()[lookup_idx[~is_rare]]
    log_p[is_rare] = piece_model.log_probabilities(
        Ragged.from_bytes(words.filter(is_rare))
    )

    rare_codes = codes.where(is_rare[codes.values])
    score = (
        codes.with_values(log_p[codes.values]).sums()
        + piece_model.log_weights[END_PIECE]
    ) / math.log(10)
    rare_words = pa.LargeListArray.from_arrays(
        rare_codes.offsets, words.take(rare_codes.values)
    )
    return (
        codes.lengths,
        codes.with_values(log_counts[codes.values]).sums(),
        score,
        rare_words,
    )
