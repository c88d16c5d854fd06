import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rationlens.llm.lattice import END_PIECE, PieceModel
from rationlens.llm.lm_scoring import fit_language_model, score_documents
from rationlens.llm.queries import document_likelihoods
from rationlens.llm.ragged import Ragged
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

SCORES = {
    b" ": -2.0,
    b"a": -1.0,
    b"b": -1.5,
    b"ab": -1.2,
    b" a": -2.5,
    b"bab": -3.0,
    b"aa": -9.0,
}
PIECES = [None, *({bytes([byte]): 0 for byte in range(256)} | SCORES)]
MODEL = PieceModel.from_scores(SCORES)


def words(*tokens: bytes) -> Ragged:
    return Ragged.from_bytes(pa.array(tokens, pa.binary()))


def enumerate_segmentations(text: bytes) -> list[list[int]]:
    prefixes = [text[:end] for end in range(1, len(text) + 1) if text[:end] in PIECES]
    return [
        [PIECES.index(prefix), *tail]
        for prefix in prefixes
        for tail in enumerate_segmentations(text[len(prefix) :])
    ] or [[]]


def reference_baseline_scores(
    docs: list[tuple], training_docs: list[tuple]
) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in training_docs for token in tokenize(text))
    total, rows = counts.total(), []
    for doc_id, text in docs:
        frequencies = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        rows.append(
            (doc_id, len(frequencies), sum(map(bool, frequencies)), total, score)
        )
    return rows


def test_lattice_sums_over_all_segmentations():
    tokens = [b"a", b"abab", b"bababaab", "aéb".encode()]
    counts = np.array([1, 2, 3, 4])
    expected = np.zeros(len(PIECES))
    for token, count, log_p in zip(
        tokens, counts, MODEL.log_probabilities(words(*tokens))
    ):
        paths = [
            (path, math.exp(MODEL.log_weights[path].sum()))
            for path in enumerate_segmentations(b" " + token)
        ]
        assert math.exp(log_p) == pytest.approx(
            sum(probability for _, probability in paths), rel=1e-9, abs=0
        )
        for path, probability in paths:
            np.add.at(expected, path, count * probability / math.exp(log_p))
    assert np.allclose(MODEL.expected_counts(words(*tokens), counts), expected)


def test_long_word_does_not_underflow():
    log_p_single, log_p_double, log_p_long = MODEL.log_probabilities(
        words(b"xabab", b"xabab" * 2, b"xabab" * 2001)
    )
    assert log_p_long == pytest.approx(
        log_p_single + 2000 * (log_p_double - log_p_single)
    )


def test_weight_adaptation_increases_corpus_likelihood(spark):
    docs_df = documents(spark, [(1, "aaaa aaaaaa aa"), (2, "aaaa b")] * 500)
    models = [
        fit_language_model(docs_df, MODEL, adaptation_rounds=rounds).pieces
        for rounds in range(3)
    ]
    corpus = words(b"aaaa", b"aaaaaa", b"aa", b"aaaa", b"b")
    unadapted, one_round, two_rounds = (
        model.log_probabilities(corpus).sum() + 2 * model.log_weights[END_PIECE]
        for model in models
    )
    assert unadapted < one_round < two_rounds
    assert np.exp(models[-1].log_weights).sum() == pytest.approx(1)


@pytest.mark.parametrize("frequent_words", [2, 1000])
def test_handles_edge_case_rows(spark, frequent_words):
    rows = [*EDGE_CASE_DOCS, (20, "The\x0bUNSEEN É\x0cé one")]
    model = fit_language_model(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS), "word", "count"),
        MODEL,
    )
    docs_df = with_conflicting_columns(documents(spark, rows), "row", "score", "rare")
    scored_df = score_documents(docs_df, model, frequent_words=frequent_words)
    expected = []
    for (_, text), baseline in zip(
        rows, reference_baseline_scores(rows, EDGE_CASE_DOCS)
    ):
        log_p = model.pieces.log_probabilities(
            words(*(text or "").encode().lower().split())
        ).sum()
        expected.append(
            (
                *baseline,
                float(log_p + model.pieces.log_weights[END_PIECE]) / math.log(10),
            )
        )
    assert_same_rows(scored_df, expected)


def test_handles_empty_training_and_scoring_inputs(spark):
    model = fit_language_model(documents(spark, []), MODEL)
    assert score_documents(documents(spark, []), model).collect() == []
    assert_same_rows(
        score_documents(documents(spark, [(1, "a b")]), model).drop("score"),
        [(1, 3, 0, 0, 0.0)],
    )


def test_sample_data_baseline_and_held_out_scores(spark, small_data):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(small_data, "documents")
    ]
    training_docs = [doc for doc in docs if zlib.crc32(b"%d" % doc[0]) % 7 != 2]
    rows = document_likelihoods(spark, small_data).collect()
    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in rows],
        reference_baseline_scores(docs, training_docs),
    )
    assert {row.doc_id for row in rows if not row.held_out} == set(dict(training_docs))
    held_out = [row for row in rows if row.held_out]
    bits = -sum(row.score for row in held_out) * math.log2(10)
    assert bits / sum(len(dict(docs)[row.doc_id].encode()) for row in held_out) < 4
