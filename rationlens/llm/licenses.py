"""Scan every paragraph of a corpus for licence notices.

A logistic regression on sparse word n-grams classifies each paragraph as a licence family, ``unknown`` (a notice from
an unrecognised family) or non-licence text. Probabilities are calibrated on held-out examples. A family is confirmed
only if the paragraph matches one of its templates. Families in the same paragraph split the probability mass, so each
is scored one-vs-rest on its own matched words.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import split, xxhash64

from rationlens.llm.convnet import softmax
from rationlens.llm.license_wording import (
    LICENSE_FAMILIES,
    NOTICE_FORMATS,
    NON_LICENSE_SENTENCES,
    OTHER_LICENSE_NAMES,
    VERSION_SUFFIXES,
)
from rationlens.llm.ragged import Ragged, run_offsets
from rationlens.llm.sampling import sample_rows
from rationlens.llm.tasks import Columns, with_arrow_columns
from rationlens.llm.words import ALPHANUMERIC, Words, split_words

UNKNOWN = "unknown"
CLASSES = (None, UNKNOWN, *LICENSE_FAMILIES)

MAX_NGRAM_LENGTH = 3
EXAMPLES_PER_CLASS = 240
# Minimum fraction of a template's bigrams that a paragraph must contain to match it.
MIN_TEMPLATE_MATCH = 0.8

_LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|r[eé]serv|vorbehalten|permission|permitted|reproduc|public domain|commons|cc.?(by|0)|gpl"
_FINDING_SCHEMA = "struct<paragraph: int, family: string, probability: double, template_match: double>"
_ORDINARY = CLASSES.index(None)
_UNKNOWN = CLASSES.index(UNKNOWN)
_OOV_WORD_ID = 0


@dataclass(frozen=True)
class LicenseScanner:
    """Licence notice classifier over word n-grams.

    ``words`` is the vocabulary, with ids starting at 1. Each n-gram is encoded as an integer whose digits are its word
    ids, and ``ngrams`` holds the sorted codes used as features.
    """

    words: pa.Array
    ngrams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    templates: dict[str, list[set]]
    least_probability: float = 0.5

    def numbered(self, words: Words) -> np.ndarray:
        return (
            pc.index_in(words.spellings.to_bytes(), self.words)
            .fill_null(_OOV_WORD_ID - 1)
            .to_numpy()
            + 1
        )

    def features(self, paragraphs: Ragged) -> Ragged:
        """Return each paragraph's distinct feature indices, ignoring out-of-vocabulary n-grams."""
        paragraph_idx, ngram_codes = _extract_ngrams(paragraphs, len(self.words) + 1)
        feature_idx = np.searchsorted(self.ngrams, ngram_codes).clip(
            max=len(self.ngrams) - 1
        )
        pair_keys = np.sort(
            (paragraph_idx * len(self.ngrams) + feature_idx)[
                self.ngrams[feature_idx] == ngram_codes
            ]
        )
        paragraph_idx, feature_idx = np.divmod(
            pair_keys[run_offsets(pair_keys)[:-1]], len(self.ngrams)
        )
        return Ragged.from_lengths(
            feature_idx, np.bincount(paragraph_idx, minlength=len(paragraphs))
        )

    def logits(self, features: Ragged) -> np.ndarray:
        return (
            features.with_values(self.weights.take(features.values, axis=0)).sums()
            + self.bias
        )

    def scan(self, texts: pa.Array) -> Columns:
        data = Ragged.from_bytes(texts)
        words = split_words(data, ALPHANUMERIC)
        paragraphs = Ragged(self.numbered(words), _paragraph_offsets(data, words))
        class_probs = softmax(self.logits(self.features(paragraphs)))
        first_paragraphs = np.searchsorted(paragraphs.starts, words.text_offsets)

        findings = [[] for _ in texts]
        notice_idx = np.flatnonzero(class_probs[:, _ORDINARY] < 0.5)
        for paragraph_idx, text_idx in zip(
            notice_idx, np.searchsorted(first_paragraphs, notice_idx, side="right") - 1
        ):
            for finding in self._judge(
                paragraphs[paragraph_idx], class_probs[paragraph_idx]
            ):
                findings[text_idx].append(
                    {"paragraph": paragraph_idx - first_paragraphs[text_idx], **finding}
                )
        licenses = [
            sorted({finding["family"] for finding in text_findings})
            for text_findings in findings
        ]
        return np.diff(first_paragraphs), licenses, findings

    def _judge(self, word_ids: np.ndarray, class_probs: np.ndarray) -> list[dict]:
        """Return a finding per confirmed family, plus ``unknown`` if it is the top class or no family is confirmed."""
        bigrams = list(pairwise(word_ids.tolist()))
        family_scores = {}
        for family, (match_score, word_mask) in self._wordings(bigrams).items():
            probability = class_probs[CLASSES.index(family)]
            if probability < self.least_probability:
                masked_paragraph = Ragged(
                    np.where(word_mask, word_ids, _OOV_WORD_ID),
                    np.array([0, len(word_ids)]),
                )
                probability = softmax(self.logits(self.features(masked_paragraph)))[
                    0, CLASSES.index(family)
                ]
            if probability >= self.least_probability:
                family_scores[family] = probability, match_score
        top_class = CLASSES[_UNKNOWN + class_probs[_UNKNOWN:].argmax()]
        if not family_scores or top_class == UNKNOWN:
            match_score = max(
                _template_match_score(template, set(bigrams))
                for template in self.templates[top_class]
            )
            family_scores[UNKNOWN] = 1 - class_probs[_ORDINARY], match_score
        return [
            {
                "family": family,
                "probability": float(probability),
                "template_match": match_score,
            }
            for family, (probability, match_score) in sorted(family_scores.items())
        ]

    def _wordings(self, bigrams: list[tuple]) -> dict[str, tuple[float, np.ndarray]]:
        """Return the match score and matched-word mask for each family with a template matching the bigrams.

        Each bigram is assigned to the longest match that covers it, so "CC BY-SA" does not also match "CC BY".
        """
        bigram_set = set(bigrams)
        candidates = [
            (
                family,
                template,
                _run_lengths(np.array([bigram in template for bigram in bigrams])),
            )
            for family, templates in self.templates.items()
            for template in templates
            if _template_match_score(template, bigram_set) >= MIN_TEMPLATE_MATCH
        ]
        longest_runs = np.max([runs for *_, runs in candidates], axis=0, initial=1)
        matches = {}
        for family, template, runs in candidates:
            matched_idx = np.flatnonzero(runs == longest_runs)
            if (
                match_score := _template_match_score(
                    template, {bigrams[i] for i in matched_idx}
                )
            ) >= MIN_TEMPLATE_MATCH:
                best_score, word_mask = matches.get(
                    family, (0.0, np.zeros(len(bigrams) + 1, bool))
                )
                word_mask[matched_idx] = word_mask[matched_idx + 1] = True
                matches[family] = max(best_score, match_score), word_mask
        return matches


def fit_license_scanner(
    docs: DataFrame, *, sample_lines: int = 3000, seed: int = 0
) -> LicenseScanner:
    """Train a scanner on notices generated from known licence text, with up to ``sample_lines`` corpus negatives.

    A quarter of the examples is held out to calibrate the softmax temperature and the probability threshold
    below which a family is reported as unknown. The corpus may be empty.
    """
    texts, labels = zip(
        *_generate_examples(_sample_non_license_lines(docs, sample_lines), Random(seed))
    )
    scanner = _build_untrained_scanner()
    labels = np.array(labels)
    features = scanner.features(_encode_paragraphs(scanner, texts))
    train_idx, holdout_idx = np.split(np.arange(len(labels)), [3 * len(labels) // 4])
    scanner = _fit_logistic_regression(
        scanner, features.take(train_idx), labels[train_idx]
    )
    return _calibrate(scanner, features.take(holdout_idx), labels[holdout_idx])


def scan_licenses(docs: DataFrame, scanner: LicenseScanner) -> DataFrame:
    """Scan each full text and add ``n_paragraphs``, ``licenses`` (sorted families) and ``findings`` (one per notice).

    A finding holds the zero-based paragraph index, family, probability and template match score. A paragraph yields one
    finding per family it names; low-confidence or unconfirmed notices are reported as ``unknown``. A paragraph is a
    line containing words plus its wrapped continuation lines. Null and empty texts have no paragraphs or findings.
    Duplicate rows are preserved, empty input produces empty output, and no shuffle is required.
    """
    schema = (
        f"n_paragraphs int, licenses array<string>, findings array<{_FINDING_SCHEMA}>"
    )
    return with_arrow_columns(docs, "text", scanner.scan, schema)


def _template_match_score(template: set, bigrams: set) -> float:
    return len(template & bigrams) / len(template)


def _run_lengths(mask: np.ndarray) -> np.ndarray:
    """Return the length of the enclosing run at each True position, and 0 elsewhere."""
    lengths = np.diff(run_offsets(mask))
    return np.repeat(lengths, lengths) * mask


def _paragraph_offsets(texts: Ragged, words: Words) -> np.ndarray:
    """Return paragraph boundaries as word offsets.

    A newline starts a paragraph unless it is a line wrap: a single newline that does not follow sentence-ending
    punctuation and whose next word starts with a lowercase letter.
    """
    data = texts.values
    newlines = np.flatnonzero(data == ord("\n"))
    next_word = np.searchsorted(words.positions, newlines)
    newlines = newlines[next_word < len(words.positions)]
    next_word = next_word[next_word < len(words.positions)]
    prev_byte = data[newlines - 1 - (data[newlines - 1] == ord("\r"))]
    is_continuation = (
        data[words.positions[next_word]] - np.uint8(ord("a")) < 26
    ) & ~np.isin(prev_byte, list(b".!?\n"))
    return np.union1d(words.text_offsets, next_word[~is_continuation])


def _extract_ngrams(paragraphs: Ragged, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and integer code of each n-gram of in-vocabulary words, up to ``MAX_NGRAM_LENGTH``."""
    positions = np.flatnonzero(paragraphs.values != _OOV_WORD_ID)
    paragraph_idx = paragraphs.owners()[positions]
    codes = np.zeros(len(positions), np.int64)
    ngrams = []
    for _ in range(MAX_NGRAM_LENGTH):
        codes = codes * base + paragraphs.values[positions]
        ngrams.append((paragraph_idx, codes))
        active = np.flatnonzero(positions + 1 < paragraphs.ends[paragraph_idx])
        active = active[paragraphs.values[positions[active] + 1] != _OOV_WORD_ID]
        positions = positions[active] + 1
        paragraph_idx = paragraph_idx[active]
        codes = codes[active]
    return tuple(map(np.concatenate, zip(*ngrams)))


def _split(texts: Sequence[str]) -> Words:
    return split_words(Ragged.from_bytes(pa.array(texts)), ALPHANUMERIC)


def _encode_paragraphs(scanner: LicenseScanner, texts: Sequence[str]) -> Ragged:
    words = _split(texts)
    return words.per_text(scanner.numbered(words))


def _build_untrained_scanner() -> LicenseScanner:
    """Build a zero-weight scanner with the reference texts' n-grams as features and bigram templates per family."""
    family_texts = {
        family: [*wording.names, *wording.sentences]
        for family, wording in LICENSE_FAMILIES.items()
    }
    reference_texts = [
        *(text for texts in family_texts.values() for text in texts),
        *OTHER_LICENSE_NAMES,
        *NOTICE_FORMATS,
        *NON_LICENSE_SENTENCES,
    ]
    vocabulary = _split(reference_texts).distinct()[0]
    bias = np.zeros(len(CLASSES), np.float32)
    scanner = LicenseScanner(
        vocabulary, ngrams=np.empty(0), weights=np.empty(0), bias=bias, templates={}
    )
    ngrams = np.unique(
        _extract_ngrams(
            _encode_paragraphs(scanner, reference_texts), len(scanner.words) + 1
        )[1]
    )
    templates = {
        family: [
            set(pairwise(word_ids))
            for word_ids in _encode_paragraphs(scanner, texts).to_lists().to_pylist()
        ]
        for family, texts in {**family_texts, UNKNOWN: OTHER_LICENSE_NAMES}.items()
    }
    weights = np.zeros((len(ngrams), len(CLASSES)), np.float32)
    return replace(scanner, ngrams=ngrams, weights=weights, templates=templates)


def _sample_non_license_lines(docs: DataFrame, sample_size: int) -> list[str]:
    """Pick a random line per sampled document, dropping lines over 2,000 characters or with licence keywords."""
    sampled_docs = sample_rows(
        docs.select("text"), xxhash64("text"), docs.count(), sample_size
    )
    split_docs = sampled_docs.select(
        split("text", "\n").alias("lines"), F.hash("text").alias("draw")
    )
    lines = split_docs.selectExpr("lines[pmod(draw, size(lines))] AS line")
    return [
        row.line
        for row in lines.where("length(line) <= 2000").collect()
        if not re.search(_LICENSE_KEYWORD_PATTERN, row.line)
    ]


def _generate_examples(negatives: list[str], rng: Random) -> list[tuple[str, int]]:
    """Return shuffled (text, label) examples. About half of the notices are embedded in non-licence text."""
    negatives = [*negatives, *NON_LICENSE_SENTENCES * 30, *[""] * 100]

    def generate_notice(names: Sequence[str], sentences: Sequence[str]) -> str:
        notice = rng.choice([*names, *names, *sentences])
        if notice in names:
            notice = rng.choice(NOTICE_FORMATS).format(
                notice + rng.choice(VERSION_SUFFIXES)
            )
        return (
            notice
            if rng.random() < 0.5
            else f"{rng.choice(negatives)}. {notice}. {rng.choice(negatives)}"
        )

    synthetic_notices = [
        fmt.format("Example License") for fmt in NOTICE_FORMATS if fmt != "{}"
    ]
    wordings = [
        (
            OTHER_LICENSE_NAMES,
            [*synthetic_notices, "SPDX-License-Identifier: Example"] * 2,
        ),
        *LICENSE_FAMILIES.values(),
    ]
    examples = [(text, _ORDINARY) for text in negatives]
    for label, wording in enumerate(wordings, _UNKNOWN):
        examples += [
            (generate_notice(*wording), label) for _ in range(EXAMPLES_PER_CLASS)
        ]
    rng.shuffle(examples)
    return examples


def _fit_logistic_regression(
    scanner: LicenseScanner, features: Ragged, labels: np.ndarray, epochs: int = 12
) -> LicenseScanner:
    """Fit a multinomial logistic regression with a small L2 penalty using mini-batch AdaGrad."""
    scanner = replace(scanner, weights=scanner.weights.copy(), bias=scanner.bias.copy())
    accumulators = [
        np.full_like(param, 1e-2) for param in (scanner.weights, scanner.bias)
    ]
    batches = [
        (features.take(batch_idx), labels[batch_idx])
        for batch_idx in np.array_split(np.arange(len(labels)), 40)
    ]
    for batch, batch_labels in batches * epochs:
        error = softmax(scanner.logits(batch))
        error[np.arange(len(batch_labels)), batch_labels] -= 1
        weight_gradient = 2e-3 * scanner.weights
        np.add.at(weight_gradient, batch.values, error[batch.owners()])
        for param, gradient, accumulator in zip(
            (scanner.weights, scanner.bias),
            (weight_gradient, error.sum(axis=0)),
            accumulators,
        ):
            accumulator += gradient**2
            param -= 0.5 * gradient / np.sqrt(accumulator)
    return scanner


def _calibrate(
    scanner: LicenseScanner, features: Ragged, labels: np.ndarray
) -> LicenseScanner:
    """Apply temperature scaling and set the family threshold high enough to reject 99% of unknown-licence notices."""
    logits = scanner.logits(features).astype(np.float64)

    def negative_log_likelihood(temperature: float) -> float:
        return -np.log(
            softmax(logits / temperature)[np.arange(len(labels)), labels]
        ).sum()

    temperature = float(min(np.geomspace(0.5, 4, 19), key=negative_log_likelihood))
    wrong_family_probs = softmax(logits[labels == _UNKNOWN] / temperature)[
        :, _UNKNOWN + 1 :
    ].max(axis=1)
    threshold = max(scanner.least_probability, np.quantile(wrong_family_probs, 0.99))
    weights = scanner.weights / temperature
    bias = scanner.bias / temperature
    return replace(scanner, weights=weights, bias=bias, least_probability=threshold)
