"""Document-level language identification with a byte-level convolutional network."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from rationlens.llm.convnet import Batch, ConvNet, split_into_windows, softmax
from rationlens.llm.ragged import Ragged, concat_ranges
from rationlens.llm.sampling import sample_per_class
from rationlens.llm.tasks import Columns, with_arrow_columns
from rationlens.llm.words import lower_ascii

UNDETERMINED = "und"

WINDOW_BYTES = 96
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
EXAMPLES_PER_STEP = 64
STEPS_PER_LANGUAGE = 150

_BYTE_SYMBOLS = np.arange(256)[:, None]
_LETTER_BYTES = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    network: ConvNet | None

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language and probability, averaged over windows weighted by letter count."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        windows = _byte_windows(Ragged.from_bytes(texts))
        letter_counts = np.count_nonzero(
            _LETTER_BYTES.take(windows.values[:, :WINDOW_BYTES]), axis=1
        )
        scores = windows.with_values(
            softmax(self.network.logits(_single_window_batch(windows)))
            * letter_counts[:, None]
        ).sums()
        totals = scores.sum(axis=1)
        label_names = pa.array([*self.languages, UNDETERMINED])
        predictions = np.where(totals > 0, scores.argmax(axis=1), len(self.languages))
        return label_names.take(predictions), scores.max(axis=1) / np.where(
            totals > 0, totals, 1
        )


def fit_language_identifier(
    docs: DataFrame,
    *,
    sample_texts: int = 20_000,
    sample_bytes: int = 16 * 2**20,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text`` on at most ``sample_texts`` texts and ``sample_bytes`` bytes.

    The sample and the training steps are balanced across languages, and duplicates count once. Rows with a null
    language or no letters are ignored; if no rows remain, the returned identifier has no languages.
    """
    sample = sample_per_class(
        docs.select("text", "lang").where(_has_letter()),
        "lang",
        sample_texts,
        sample_bytes,
    )
    if not len(sample):
        return LanguageIdentifier([], None)
    label_names, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    languages = label_names.tolist()
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(size=(256, EMBEDDING_SIZE))
    network = ConvNet(embeddings, FILTER_WIDTHS, FILTERS_PER_WIDTH, len(languages), rng)
    batches = _generate_excerpt_batches(Ragged.from_bytes(sample["text"]), labels, rng)
    network.train(
        batches, STEPS_PER_LANGUAGE * len(languages), rate=0.02, embedding_rate=0.05
    )
    return LanguageIdentifier(languages, network)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full ``text`` and no other column.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the identifier has no languages.
    Ties are broken by language sort order. Duplicate rows are preserved, empty input produces empty output, and no
    shuffle is required.
    """
    broadcast_identifier = docs.sparkSession.sparkContext.broadcast(identifier)
    valid_text = when(_has_letter(), col("text"))
    return with_arrow_columns(
        docs,
        valid_text,
        lambda texts: broadcast_identifier.value.predict(texts),
        "lang_pred string, score double",
    )


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    languages: Collection[str] | None = None,
    least_score: float = 0.5,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with a probability of at least ``least_score``.

    All trained languages are allowed by default. An identifier with no languages only drops texts with no letters.
    """
    if not identifier.languages:
        return docs.where(_has_letter())
    predictions = identify_languages(
        docs.select(struct("*").alias("doc"), "text"), identifier
    )
    is_allowed = col("lang_pred").isin(
        list(identifier.languages if languages is None else languages)
    )
    return predictions.where(is_allowed & (col("score") >= least_score)).select("doc.*")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _byte_windows(texts: Ragged) -> Ragged:
    return split_into_windows(
        texts.with_values(lower_ascii(texts.values)), WINDOW_BYTES, max(FILTER_WIDTHS)
    )


def _single_window_batch(windows: Ragged) -> Batch:
    return Batch(
        Ragged(windows.values, np.arange(len(windows.values) + 1)), _BYTE_SYMBOLS
    )


def _generate_excerpt_batches(
    texts: Ragged, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[Batch, np.ndarray]]:
    """Yield batches of random excerpts indefinitely. Most are shorter than a window so the model learns short texts."""
    sampling_weights = texts.lengths / np.bincount(labels, texts.lengths)[labels]
    cumulative_weights = np.cumsum(sampling_weights)
    while True:
        text_idx = np.searchsorted(
            cumulative_weights,
            rng.uniform(0, cumulative_weights[-1], EXAMPLES_PER_STEP),
        )
        text_lengths = texts.ends[text_idx] - texts.starts[text_idx]
        lengths = np.minimum(
            text_lengths, (WINDOW_BYTES * 0.08 ** rng.random(len(text_idx))).astype(int)
        )
        starts = texts.starts[text_idx] + rng.integers(text_lengths - lengths + 1)
        excerpts = Ragged.from_lengths(
            texts.values[np.repeat(starts, lengths) + concat_ranges(lengths)], lengths
        )
        yield _single_window_batch(_byte_windows(excerpts)), labels[text_idx]
