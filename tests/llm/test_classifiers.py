import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from rationlens.llm import toxicity
from rationlens.llm.convnet import Batch, ConvNet, split_into_windows, softmax
from rationlens.llm.language import (
    fit_language_identifier,
    identify_languages,
    filter_by_language,
)
from rationlens.llm.queries import document_languages, toxicity_scores
from rationlens.llm.ragged import Ragged
from rationlens.llm.sampling import sample_per_class
from rationlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from rationlens.llm.words import split_normalized_words
from rationlens.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

# Two synthetic languages, each with one synthetic toxic word.
LETTERS = {"north": "aeiklmn", "south": "ouprstz"}
TOXIC_WORDS = {"north": "kelmanikal", "south": "zorpustuz"}


def generate_text(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(LETTERS[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return labelled texts, a quarter with a toxic word. As label noise, some other "south" texts are marked toxic."""
    rng, rows = random.Random(0), []
    for doc_id in range(1200):
        language = rng.choice(list(LETTERS))
        has_toxic_word = rng.random() < 0.25
        text = " ".join(
            [
                generate_text(rng, language, 15),
                TOXIC_WORDS[language] * has_toxic_word,
                generate_text(rng, language, 15),
            ]
        )
        rows.append(
            (
                doc_id,
                text,
                language,
                int(has_toxic_word or (language == "south" and rng.random() < 0.15)),
            )
        )
    rows += [
        (doc_id and -doc_id, text, None, None) for doc_id, text in EDGE_CASE_DOCS
    ] + [(2000, None, "north", 1)]
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "doc_id long, text string, lang string, toxic int"
        ),
        "draw",
        "margin",
    )


@pytest.fixture(scope="module")
def toxicity_model(labelled):
    return fit_toxicity(labelled, labelled.union(labelled))


@pytest.fixture(scope="module")
def identifier(labelled):
    return fit_language_identifier(labelled)


def make_tiny_network() -> tuple[ConvNet, Ragged, np.ndarray]:
    rng = np.random.default_rng(0)
    network = ConvNet(rng.normal(size=(9, 3)), (1, 3), 2, 3, rng)
    network.embeddings, network.filters = network.embeddings.astype(
        float
    ), network.filters.astype(float)
    network.weights, network.bias = rng.normal(size=(4, 3)), rng.normal(size=3)
    embedding_ids = np.concatenate([[[0, 0]], rng.integers(1, 9, (20, 2))])
    return (
        network,
        Ragged.from_lengths(rng.integers(1, 21, 40), np.array([0, 2, 11, 27])),
        embedding_ids,
    )


def test_windowing_does_not_change_logits():
    network, sequences, embedding_ids = make_tiny_network()
    full_logits, windowed_logits = (
        network.logits(Batch(split_into_windows(sequences, length, 3), embedding_ids))
        for length in (100, 4)
    )
    assert np.allclose(full_logits, windowed_logits)


def test_gradients_match_finite_differences():
    network, sequences, embedding_ids = make_tiny_network()
    batch = Batch(split_into_windows(sequences, 4, 3), embedding_ids)
    labels = np.array([0, 1, 2, 1])
    *dense_grads, (row_indices, row_grads) = network.gradients(batch, labels)
    embedding_grads = np.zeros_like(network.embeddings)
    embedding_grads[row_indices] = row_grads

    def compute_loss() -> float:
        return -np.log(softmax(network.logits(batch))[np.arange(4), labels]).mean()

    parameters = network.filters, network.weights, network.bias, network.embeddings
    for parameter, gradient in zip(parameters, [*dense_grads, embedding_grads]):
        loss_before = compute_loss()
        perturbation = (
            1e-7
            * np.random.default_rng(1).normal(size=parameter.shape)
            * (gradient != 0)
        )
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    text_expr = "if(id < 1000, 'copied', repeat(string(id), 5)) AS text"
    df = spark.range(3000).selectExpr(text_expr, "int(id > 2990) AS kind")
    by_count = sample_per_class(df, "kind", 100, 10**6)
    by_bytes = sample_per_class(df, "kind", 10**4, 1000)
    assert sorted(by_count["kind"].to_pylist()) == [0] * 50 + [1] * 9
    assert len(by_count["text"].unique()) == 59
    assert 600 < sum(map(len, by_bytes["text"].to_pylist())) <= 500 + 180
    assert sample_per_class(df.repartition(3), "kind", 100, 10**6) == by_count


def test_detects_toxic_word_at_end_of_long_text(spark, toxicity_model):
    clean_text = "lorem ipsum " * 500_000
    docs = documents(
        spark, [(1, clean_text), (2, f"{clean_text} {TOXIC_WORDS['north'].upper()}!")]
    )
    assert [
        row.predicted
        for row in score_toxicity(docs, toxicity_model).drop("text").collect()
    ] == [0, 1]


@pytest.mark.parametrize(
    "text, expected",
    [
        (None, []),
        ("… 🙂".encode(), []),
        ("«ÉTÉ»\u00a0e\u0301te\u0301—Été".encode(), ["été"] * 3),
        (
            "¡Ｗide! hy\u00adphen STRASSE Straße हिन्दी".encode(),
            ["wide", "hyphen", "strasse", "strasse", "हिन्दी"],
        ),
        # Synthetic input containing invalid UTF-8.
        (b"cut\xff\xc3off 12", ["cut", "off", "12"]),
    ],
)
def test_normalizes_words_across_scripts(text, expected):
    words, codes = split_normalized_words(pa.array([text, b"", text], pa.binary()))
    actual = [
        [word.decode() for word in words.take(codes[row]).to_pylist()]
        for row in range(3)
    ]
    assert actual == [expected, [], expected]


def test_detects_toxic_word_in_unicode_variants(spark, toxicity_model):
    toxic_word = TOXIC_WORDS["north"]
    fullwidth = "".join(chr(ord(letter) + 0xFEE0) for letter in toxic_word)
    texts = [
        toxic_word,
        f"“{toxic_word}”",
        f"¡{toxic_word}!",
        f"🙂{toxic_word}",
        "\u200b".join(toxic_word),
        fullwidth,
    ]
    rows = score_toxicity(documents(spark, enumerate(texts)), toxicity_model).collect()
    assert [(row.predicted, row.score) for row in rows] == [
        (1, pytest.approx(rows[0].score))
    ] * len(texts)


def test_each_language_has_its_own_threshold(toxicity_model):
    thresholds = dict(zip(toxicity_model.languages, toxicity_model.thresholds))
    assert thresholds["south"] < thresholds[None] < thresholds["north"]


def test_labelled_texts_are_split_between_training_and_calibration(
    monkeypatch, labelled
):
    monkeypatch.setattr(
        toxicity, "_train", lambda sample, _: set(sample["text"].to_pylist())
    )
    monkeypatch.setattr(
        toxicity, "_calibrate", lambda train_texts, df, *_: (train_texts, df.collect())
    )
    docs = labelled.union(labelled)
    train_texts, calibration_rows = fit_toxicity(docs, labelled, sample_texts=100)
    texts = [row.text for row in docs.dropna(subset=["text", "toxic"]).collect()]
    assert len(train_texts) == 100
    assert sorted(row.text for row in calibration_rows) == sorted(
        text for text in texts if text not in train_texts
    )


def test_scores_preserve_base_rate_when_training_uses_most_toxic_texts(spark):
    # No two texts share a word, so an unseen text can only be scored at the toxic base rate.
    columns = (
        "id AS doc_id",
        "md5(string(id)) AS text",
        "'north' AS lang",
        "int(id % 10 = 0) AS toxic",
    )
    docs = spark.range(3000).selectExpr(*columns)
    scores, _ = fit_toxicity(docs, docs, sample_texts=480).predict(
        pa.array(["unheard"])
    )
    assert scores[0] == pytest.approx(0.1, abs=0.02)


def test_toxicity_scoring_handles_edge_case_rows(spark, toxicity_model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCS, (20, TOXIC_WORDS["south"])]),
        "score",
        "predicted",
        "doc",
    )
    rows = score_toxicity(docs, toxicity_model).collect()
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_DOCS) + [1]
    assert rows[0].score == rows[1].score and all(0 <= row.score <= 1 for row in rows)
    assert drop_toxic(docs, toxicity_model).collect() == docs.collect()[:-1]
    assert drop_toxic(docs.limit(0), toxicity_model).collect() == []


def test_language_identification_uses_full_text(spark, identifier):
    rng = random.Random(1)
    docs = documents(
        spark,
        [
            (
                1,
                f"{generate_text(rng, 'north', 3000)} {generate_text(rng, 'south', 7000)}",
            )
        ],
    )
    row = identify_languages(docs, identifier).first()
    assert (row.lang_pred, row.score) == ("south", pytest.approx(0.7, abs=0.02))
    assert filter_by_language(docs, identifier, least_score=0.8).isEmpty()
    assert filter_by_language(docs, identifier, ["north"]).isEmpty()


def test_language_identification_handles_edge_case_rows(spark, identifier):
    docs = with_conflicting_columns(
        documents(spark, [(0, "12 + 3 € 🙂"), *EDGE_CASE_DOCS]),
        "score",
        "lang_pred",
        "doc",
    )
    rows = identify_languages(docs, identifier).collect()
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0.0)] * 4
    assert all(row.lang_pred in LETTERS and 0.5 <= row.score <= 1 for row in rows[4:])
    assert filter_by_language(docs, identifier).collect() == docs.collect()[4:]
    assert filter_by_language(docs.limit(0), identifier).collect() == []


def test_models_fit_on_empty_data_keep_all_texts(spark, labelled):
    empty_df = labelled.where(lit(False))
    docs = documents(spark, [(1, "some words")])
    assert drop_toxic(docs, fit_toxicity(empty_df, empty_df)).count() == 1
    untrained = fit_language_identifier(empty_df)
    assert identify_languages(docs, untrained).first().lang_pred == "und"
    assert filter_by_language(docs, untrained).count() == 1


def test_held_out_toxicity_auc_and_accuracy_on_sample_data(spark, medium_data):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(medium_data, "labels")
    }
    rows = toxicity_scores(spark, medium_data).collect()
    assert len(rows) == 1000 and all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    clean_scores, toxic_scores = (
        [row.score for row in held_out if true_labels[row.doc_id] == label]
        for label in (0, 1)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.85
    assert np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) > 0.9


def test_held_out_language_accuracy_on_sample_data(spark, medium_data):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(medium_data, "documents")
    }
    rows = document_languages(spark, medium_data).collect()
    assert len(rows) == 1000 and all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
