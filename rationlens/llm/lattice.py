"""A unigram subword model in which a word's probability is the sum over all its segmentations."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

from rationlens.llm.ragged import Ragged, concat_ranges
from rationlens.llm.trie import LOCKSTEP_BYTES, ByteTrie

# Id of the end-of-text piece, which has no surface form.
END_PIECE = 0

# Strength of the prior (the vocabulary's own scores) when adapting to a corpus, as a total pseudo-count of pieces.
PRIOR_PIECES = 1000


@dataclass(frozen=True)
class PieceModel:
    """Unigram model over space-prefixed words. Every single byte is a piece, so any word can be segmented."""

    trie: ByteTrie
    log_weights: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> "PieceModel":
        """Build a model from per-piece log-weights. The end-of-text piece and missing bytes get the minimum weight."""
        min_score = min(scores.values())
        piece_scores = {bytes([byte]): min_score for byte in range(256)} | scores
        log_weights = np.array([min_score, *piece_scores.values()])
        piece_ids = {
            piece: piece_id
            for piece_id, piece in enumerate(piece_scores, END_PIECE + 1)
        }
        return cls(ByteTrie(piece_ids), log_weights - np.logaddexp.reduce(log_weights))

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceModel":
        """Load a SentencePiece model file.

        Unigram vocabulary scores are log-probabilities and are used as is. BPE vocabulary scores are
        negated integer ranks and are converted to weights using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([processor.get_score(piece_id) for piece_id in piece_ids])
        if (scores == scores.round()).all():
            scores = -np.log1p(np.minimum(-scores, len(processor)))
        pieces = (
            processor.id_to_piece(piece_id).replace("▁", " ").encode()
            for piece_id in piece_ids
        )
        return cls.from_scores(dict(zip(pieces, scores)))

    def log_probabilities(self, words: Ragged) -> np.ndarray:
        """Return the natural log of each word's marginal probability, using the forward algorithm in log space."""
        prefixed = _with_leading_space(words)
        is_short = prefixed.lengths <= LOCKSTEP_BYTES
        forward = np.full(len(prefixed.values), -np.inf)
        for _ in self._sweep(
            prefixed.values, prefixed.starts[is_short], prefixed.ends[is_short], forward
        ):
            pass
        log_probs = forward[prefixed.ends - 1]
        log_probs[~is_short] = [
            self._sweep_alone(prefixed[word_idx].tobytes())
            for word_idx in np.flatnonzero(~is_short)
        ]
        return log_probs

    def expected_counts(self, words: Ragged, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count given the word frequencies ``counts``, using forward-backward.

        Very long words are split into chunks, which only loses the few pieces that span a chunk boundary.
        """
        prefixed = _with_leading_space(words)
        num_chunks = -(-prefixed.lengths // LOCKSTEP_BYTES)
        starts = np.repeat(
            prefixed.starts, num_chunks
        ) + LOCKSTEP_BYTES * concat_ranges(num_chunks)
        ends = np.append(starts[1:], len(prefixed.values))
        forward, backward = np.full((2, len(prefixed.values)), -np.inf)
        arcs = list(self._sweep(prefixed.values, starts, ends, forward))

        backward[ends - 1] = np.log(np.repeat(counts, num_chunks)) - forward[ends - 1]
        expected = np.zeros(len(self.log_weights))
        for offset, first_pos, last_pos, piece_ids in reversed(arcs):
            suffix_scores = self.log_weights[piece_ids] + backward[last_pos]
            expected += np.bincount(
                piece_ids,
                np.exp(suffix_scores + (forward[first_pos - 1] if offset else 0)),
                len(expected),
            )
            if offset:
                backward[first_pos - 1] = np.logaddexp(
                    backward[first_pos - 1], suffix_scores
                )
        return expected

    def reweighted(self, counts: np.ndarray) -> "PieceModel":
        """Return a model with the same pieces and weights re-estimated from ``counts``, using this one as the prior."""
        weights = counts + PRIOR_PIECES * np.exp(self.log_weights)
        return replace(self, log_weights=np.log(weights / weights.sum()))

    def _sweep(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
        forward: np.ndarray,
    ) -> Iterator[tuple]:
        """Fill ``forward`` with the log-probability of every word prefix and yield lattice arcs in traversal order."""
        prefix_scores = np.zeros(len(positions))
        for offset in range(LOCKSTEP_BYTES):
            for word_idx, last_pos, piece_ids in self.trie.matches(
                data, positions, ends
            ):
                forward[last_pos] = np.logaddexp(
                    forward[last_pos],
                    prefix_scores[word_idx] + self.log_weights[piece_ids],
                )
                yield offset, positions[word_idx], last_pos, piece_ids
            active = np.flatnonzero(positions + 1 < ends)
            prefix_scores = forward[positions[active]]
            positions = positions[active] + 1
            ends = ends[active]

    def _sweep_alone(self, word: bytes) -> float:
        forward = np.full(len(word) + 1, -np.inf)
        forward[0] = 0
        for start, end, piece_id in self.trie.matches_in(word):
            forward[end] = np.logaddexp(
                forward[end], forward[start] + self.log_weights[piece_id]
            )
        return forward[-1]


def _with_leading_space(words: Ragged) -> Ragged:
    return Ragged.from_lengths(
        np.insert(words.values, words.starts, ord(" ")), words.lengths + 1
    )
