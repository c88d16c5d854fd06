"""Document-level toxicity scoring with a convolutional network over hashed words, calibrated per language."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rationlens.llm.convnet import PADDING, Batch, ConvNet, split_into_windows
from rationlens.llm.ragged import Ragged, splitmix64, to_single_chunk
from rationlens.llm.sampling import sample_per_class
from rationlens.llm.tasks import Columns, iter_bounded_slices, with_arrow_columns
from rationlens.llm.words import split_normalized_words, hash_words, leading_bytes
from rationlens.operators.joins import join_lookup
from rationlens.sources.scratch import materialize
from rationlens.sources.tables import create_small_df

# A word vector is the sum of the embeddings of the word's hash and its prefix hashes, so inflected forms of
# an insult share learned weights.
STEM_BYTES = (4, 5, 6, 7)
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
WINDOW_WORDS = 64

TEXTS_PER_STEP = 48
TRAINING_STEPS = 300
# One fold of the labelled texts is always held out from training for threshold calibration.
CALIBRATION_FOLDS = 5

_PARTS_PER_WORD = 1 + len(STEM_BYTES)
_NO_LANGUAGE = 0
_SAMPLE_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. Only hash ``buckets`` seen in at least two training texts get a nonzero embedding.

    Language is inferred by a plurality vote of the text's words, so the score depends only on the text.
    """

    buckets: np.ndarray
    network: ConvNet
    languages: list[str | None]
    language_votes: np.ndarray
    thresholds: np.ndarray
    steepness: float = 1.0

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's uncalibrated log-odds and the index of its language in ``languages``."""
        hashes, codes = _hash_word_features(texts)
        embedding_rows = _lookup_embedding_rows(self.buckets, hashes)
        token_ids = codes.with_values(codes.values + 1)
        logits = self.network.logits(
            Batch(
                split_into_windows(token_ids, WINDOW_WORDS, self.network.span),
                embedding_rows,
            )
        )

        num_languages = len(self.languages)
        vote_bins = codes.owners() * num_languages + self.language_votes[
            embedding_rows[:, 0]
        ].take(token_ids.values)
        votes = np.bincount(vote_bins, minlength=len(codes) * num_languages).reshape(
            -1, num_languages
        )
        votes[:, _NO_LANGUAGE] = 0
        return (logits[:, 1] - logits[:, 0]).astype(np.float64), votes.argmax(axis=1)

    def predict(self, texts: pa.Array) -> Columns:
        margins, lang_ids = self.margins(texts)
        scores = _sigmoid(self.steepness * (margins - self.thresholds[lang_ids]))
        return scores, scores >= 0.5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_texts: int = 16_000,
    sample_bytes: int = 40 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` (0 or 1) from document ``text``, with a threshold per ``lang``.

    The network is trained on at most ``sample_texts`` distinct texts and ``sample_bytes`` bytes, half per class.
    Thresholds are calibrated on all labelled texts outside that sample. Null texts and labels are ignored, and a
    document with several labels is toxic if any of them is 1. Without toxic examples nothing is flagged.
    """
    doc_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .dropna()
    )
    labelled_df = join_lookup(
        docs.select("doc_id", "text", "lang"),
        materialize(doc_labels, "labels"),
        ["doc_id"],
    )
    labelled_df = materialize(
        labelled_df.drop("doc_id").where("text IS NOT NULL"), "labelled_texts"
    )
    # Derive the fold and digest from the text so duplicates of training texts cannot leak into calibration.
    is_holdout = pmod(F.hash("text"), CALIBRATION_FOLDS) == 0
    labelled_df = labelled_df.withColumn("digest", xxhash64("text"))
    sample = sample_per_class(
        labelled_df.where(~is_holdout), "toxic", sample_texts, sample_bytes
    )
    model = _train(sample, np.random.default_rng(seed))
    train_digests_df = create_small_df(
        docs.sparkSession, zip(sample["digest"].to_pylist()), "digest long"
    )
    # Arrow would otherwise hold on to the sample's memory for the rest of the application.
    del sample
    pa.default_memory_pool().release_unused()
    calibration_df = labelled_df.join(
        broadcast(train_digests_df), "digest", "left_anti"
    )
    return _calibrate(
        model, calibration_df, labelled_df.agg(avg("toxic")).first()[0] or 0.0
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted``, 1 if ``score >= 0.5``.

    A score of 0.5 corresponds to the threshold for the text's language. Null and empty texts score the same as a text
    with no known words. Case, punctuation and typography do not affect the score. Duplicate rows are preserved, empty
    input gives empty output, and there is no shuffle. The model is broadcast; the training sample bounds its size.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        docs,
        "text",
        lambda texts: model_bc.value.predict(texts),
        "score double, predicted int",
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents predicted to be toxic, preserving all input columns."""
    scored_df = score_toxicity(docs.select(struct("*").alias("doc"), "text"), model)
    return scored_df.where("predicted = 0").select("doc.*")


def _hash_word_features(texts: pa.Array) -> tuple[np.ndarray, Ragged]:
    """Return the word and prefix hashes of each distinct word, and the texts encoded as word indices."""
    words, codes = split_normalized_words(texts)
    words = Ragged.from_bytes(words)
    prefix_hashes = [
        splitmix64(leading_bytes(words, length)) + np.uint64(256 * length)
        for length in STEM_BYTES
    ]
    return np.stack([hash_words(words), *prefix_hashes], axis=1), codes


def _lookup_embedding_rows(buckets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the embedding row indices for each token: the padding token first, then each word."""
    rows = (
        pc.index_in(hashes.ravel(), pa.array(buckets)).fill_null(PADDING - 1).to_numpy()
        + 1
    )
    return np.pad(rows.reshape(hashes.shape), [(1, 0), (0, 0)], constant_values=PADDING)


def _train(sample: pa.Table, rng: np.random.Generator) -> ToxicityModel:
    labels = sample["toxic"].to_numpy()
    encoded_lang = to_single_chunk(sample["lang"]).dictionary_encode()
    languages = [None, *encoded_lang.dictionary.to_pylist()]
    lang_ids = encoded_lang.indices.fill_null(-1).to_numpy() + 1
    hashes, token_ids = _encode_texts(sample["text"])
    bucket_stats = [
        _find_common_buckets(feature_hashes, token_ids, labels)
        for feature_hashes in hashes.T
    ]
    buckets, doc_counts, toxic_counts = map(np.concatenate, zip(*bucket_stats))
    embedding_rows = _lookup_embedding_rows(buckets, hashes)

    embeddings = 0.01 * rng.standard_normal(
        (len(buckets) + 1, EMBEDDING_SIZE), np.float32
    )
    # Max pooling propagates gradients to only a few words per text, so rare but informative words are slow to learn.
    # Warm-start one dimension per feature type (the full word or a prefix length) with a count-based toxicity score.
    feature_dims = np.repeat(
        np.arange(_PARTS_PER_WORD),
        [len(feature_buckets) for feature_buckets, *_ in bucket_stats],
    )
    embeddings[1 + np.arange(len(buckets)), feature_dims] = _toxicity_evidence(
        toxic_counts, doc_counts, (labels.sum() + 1) / (len(labels) + 2)
    )
    network = ConvNet(embeddings, FILTER_WIDTHS, FILTERS_PER_WIDTH, 2, rng)
    # Initialize every filter to respond positively to that score, and bias texts with no signal towards non-toxic.
    network.filters[:, :, :_PARTS_PER_WORD] = np.abs(
        network.filters[:, :, :_PARTS_PER_WORD]
    )
    network.bias[0] = 2
    if len(labels):
        network.train(
            _generate_batches(token_ids, embedding_rows, labels, rng),
            TRAINING_STEPS,
            rate=0.02,
            embedding_rate=0.001,
        )
    votes = np.zeros(len(embeddings), np.int32)
    votes[embedding_rows[:, 0]] = _language_votes(
        token_ids, lang_ids, len(embedding_rows)
    )
    votes[PADDING] = _NO_LANGUAGE
    return ToxicityModel(buckets, network, languages, votes, np.zeros(len(languages)))


def _encode_texts(texts: pa.ChunkedArray) -> tuple[np.ndarray, Ragged]:
    """Return the feature hashes of each distinct word in the sample, and the texts encoded as 1-based token IDs."""
    hashes = np.empty((0, _PARTS_PER_WORD), np.uint64)
    token_ids = [np.empty(0, np.int32)]
    lengths = [np.empty(0, int)]
    for chunk in iter_bounded_slices(texts, texts, _SAMPLE_SLICE_BYTES):
        chunk_hashes, codes = _hash_word_features(chunk)
        index_in_chunk = (
            pc.index_in(hashes[:, 0], pa.array(chunk_hashes[:, 0]))
            .fill_null(-1)
            .to_numpy()
        )
        global_ids = np.zeros(len(chunk_hashes), np.int32)
        global_ids[index_in_chunk[index_in_chunk >= 0]] = 1 + np.flatnonzero(
            index_in_chunk >= 0
        )
        new_indices = np.flatnonzero(global_ids == 0)
        global_ids[new_indices] = 1 + len(hashes) + np.arange(len(new_indices))
        hashes = np.concatenate([hashes, chunk_hashes[new_indices]])
        token_ids.append(global_ids[codes.values])
        lengths.append(codes.lengths)
    return hashes, Ragged.from_lengths(
        np.concatenate(token_ids), np.concatenate(lengths)
    )


def _find_common_buckets(
    hashes: np.ndarray, token_ids: Ragged, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one feature type's buckets seen in at least two texts, with their total and toxic document counts."""
    buckets, word_to_bucket = np.unique(hashes, return_inverse=True)
    counts_by_label = np.zeros((2, len(buckets)), np.int32)
    for text_idx, label in enumerate(labels):
        counts_by_label[label, word_to_bucket[token_ids[text_idx] - 1]] += 1
    is_common = counts_by_label.sum(axis=0) >= 2
    return (
        buckets[is_common],
        counts_by_label.sum(axis=0)[is_common],
        counts_by_label[1, is_common],
    )


def _toxicity_evidence(
    toxic_counts: np.ndarray, doc_counts: np.ndarray, base_rate: float, z: float = 3
) -> np.ndarray:
    """Return how far the Wilson lower bound of each bucket's toxic rate exceeds the base rate, scaled to [0, 1]."""
    half_width = z * np.sqrt(
        toxic_counts * (1 - toxic_counts / np.maximum(doc_counts, 1)) + z**2 / 4
    )
    lower_bound = (toxic_counts + z**2 / 2 - half_width) / (doc_counts + z**2)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def _generate_batches(
    token_ids: Ragged,
    embedding_rows: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> Iterator[tuple[Batch, np.ndarray]]:
    while True:
        for batch_indices in np.array_split(
            rng.permutation(len(labels)), -(-len(labels) // TEXTS_PER_STEP)
        ):
            texts = token_ids.take(batch_indices)
            unique_ids, codes = np.unique(
                np.append(texts.values, PADDING), return_inverse=True
            )
            windows = split_into_windows(
                texts.with_values(codes[:-1]), WINDOW_WORDS, max(FILTER_WIDTHS)
            )
            yield Batch(windows, embedding_rows[unique_ids]), labels[batch_indices]


def _language_votes(
    token_ids: Ragged, lang_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    """For each token, return the language, if any, in which it is far more frequent than in all others combined."""
    votes = np.zeros(vocab_size, np.int32)
    max_freq = np.zeros(vocab_size)
    total_freq = np.zeros(vocab_size)
    for lang_id in np.unique(lang_ids[lang_ids != _NO_LANGUAGE]):
        freq = np.zeros(vocab_size)
        for text_idx in np.flatnonzero(lang_ids == lang_id):
            np.add.at(freq, token_ids[text_idx], 1)
        freq /= max(1, freq.sum())
        votes[freq > max_freq] = lang_id
        max_freq = np.maximum(max_freq, freq)
        total_freq = total_freq + freq
    return np.where(max_freq > 0.8 * total_freq, votes, _NO_LANGUAGE)


def _calibrate(model: ToxicityModel, df: DataFrame, base_rate: float) -> ToxicityModel:
    """Fit Platt scaling with per-language intercepts on a histogram of the margins of all rows in ``df``.

    Languages with few labels shrink towards the global threshold, which in turn shrinks towards the network's own.
    Training oversamples the minority class, so the remaining rows are reweighted to match the toxic ``base_rate``.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(model)
    margins_df = with_arrow_columns(
        df,
        "text",
        lambda texts: model_bc.value.margins(texts),
        "margin double, language int",
    )
    margin_bin = F.round(greatest(least("margin", lit(30.0)), lit(-30.0)), 1)
    histogram = margins_df.groupBy(margin_bin, "language", "toxic").count().collect()
    margins, lang_ids, labels, weights = (
        np.array(sorted(histogram), float).reshape(-1, 4).T
    )
    if 0 < weights @ labels < weights.sum():
        observed_rate = weights @ labels / weights.sum()
        weights = weights * np.where(
            labels, base_rate / observed_rate, (1 - base_rate) / (1 - observed_rate)
        )

    features = np.column_stack(
        [
            margins,
            np.ones_like(margins),
            lang_ids[:, None] == np.arange(len(model.languages)),
        ]
    )
    prior = np.eye(1, features.shape[1])[0]
    slope, intercept, *lang_intercepts = _fit_penalized_logistic(
        features, labels, weights, prior
    )
    if slope <= 0:
        return model
    return replace(
        model,
        thresholds=-(intercept + np.array(lang_intercepts)) / slope,
        steepness=slope,
    )


def _fit_penalized_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return the MAP coefficients under a unit-variance normal prior, using Newton's method with step halving."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + np.sum((coefficients - prior) ** 2) / 2
        )

    estimate = prior
    for _ in range(30):
        probs = _sigmoid(features @ estimate)
        hessian = features.T * (weights * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, features.T @ (weights * (probs - labels)) + estimate - prior
        )
        estimate = min(
            (estimate - step / 2**halvings for halvings in range(12)), key=loss
        )
    return estimate


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
