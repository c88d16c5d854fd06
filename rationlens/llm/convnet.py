"""A convolutional sequence classifier in NumPy: embeddings, filters of several widths, max pooling and softmax.

Sequences are split into overlapping fixed-length windows and processed in chunks, so memory use does not depend on the
longest sequence. The model is agnostic to whether the symbols are bytes or words.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rationlens.llm.ragged import Ragged, concat_ranges

# Symbol 0 pads windows. It maps to embedding 0, which stays zero and so never activates a filter.
PADDING = 0

# Sized so that one chunk's activations roughly fit in the CPU cache.
_POSITIONS_PER_STEP = 4096


@dataclass(frozen=True)
class Batch:
    """One or more ``windows`` of symbols per example. ``parts`` lists the embedding rows to sum for each symbol."""

    windows: Ragged
    parts: np.ndarray


def split_into_windows(sequences: Ragged, stride: int, kernel_size: int) -> Ragged:
    """Split each sequence into one or more padded windows of ``stride`` positions plus ``kernel_size - 1`` overlap."""
    counts = np.maximum(1, -(-sequences.lengths // stride))
    starts = np.repeat(sequences.starts, counts) + stride * concat_ranges(counts)
    width = stride + kernel_size - 1
    padded = np.concatenate(
        [sequences.values, np.full(width, PADDING, sequences.values.dtype)]
    )
    windows = sliding_window_view(padded, width)[starts]
    windows[
        np.arange(width) >= (np.repeat(sequences.ends, counts) - starts)[:, None]
    ] = PADDING
    return Ragged.from_lengths(windows, counts)


class ConvNet:
    """A 1D convolutional classifier. All filters are stored at the maximum width, with unused taps masked to zero."""

    def __init__(
        self,
        embeddings: np.ndarray,
        widths: Sequence[int],
        filters_per_width: int,
        num_classes: int,
        rng: np.random.Generator,
    ):
        self.embeddings = embeddings.astype(np.float32)
        self.embeddings[PADDING] = 0
        self.span = max(widths)
        dim = embeddings.shape[1]
        num_filters = len(widths) * filters_per_width
        self.taps = (
            np.arange(self.span) < np.repeat(widths, filters_per_width)[:, None]
        )[:, :, None]
        init_std = (self.taps.sum(axis=1, keepdims=True) * dim) ** -0.5
        self.filters = (
            rng.normal(size=(num_filters, self.span, dim)) * init_std * self.taps
        ).astype(np.float32)
        self.weights = np.zeros((num_filters, num_classes), np.float32)
        self.bias = np.zeros(num_classes, np.float32)

    def logits(self, batch: Batch) -> np.ndarray:
        maxima = np.concatenate(
            [activations.max(axis=0) for activations in self._responses(batch)]
        )
        pooled = (
            np.maximum.reduceat(maxima, batch.windows.starts)
            if len(maxima) > len(batch.windows)
            else maxima
        )
        return np.maximum(pooled, 0) @ self.weights + self.bias

    def train(
        self,
        batches: Iterable[tuple[Batch, np.ndarray]],
        num_steps: int,
        rate: float,
        embedding_rate: float,
    ) -> None:
        """Minimize cross-entropy with Adam, using one step per labelled batch and linear learning rate decay."""
        dense_optimizers = [
            _Adam(params, rate) for params in (self.filters, self.weights, self.bias)
        ]
        sparse_optimizer = _Adam(self.embeddings, embedding_rate)
        for step, (batch, labels) in zip(range(num_steps), batches):
            *dense_grads, (rows, row_grads) = self.gradients(batch, labels)
            for optimizer, grad in zip(dense_optimizers, dense_grads):
                optimizer.step(grad, 1 - step / num_steps)
            sparse_optimizer.step(row_grads, 1 - step / num_steps, rows)

    def gradients(self, batch: Batch, labels: np.ndarray) -> tuple:
        """Return the mean cross-entropy gradients for the filters, weights, bias and affected embedding rows."""
        parts = batch.parts[self._peak_symbols(batch)]
        inputs = self.embeddings[parts].sum(axis=3)
        pooled = np.maximum((inputs * self.filters).sum(axis=(2, 3)), 0)
        logit_grads = softmax(pooled @ self.weights + self.bias)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        conv_grads = (logit_grads @ self.weights.T * (pooled > 0))[:, :, None, None]

        rows, inverse = np.unique(parts, return_inverse=True)
        part_grads = np.repeat(
            (conv_grads * self.filters).reshape(-1, inputs.shape[-1]),
            parts.shape[-1],
            axis=0,
        )
        row_grads = np.stack(
            [np.bincount(inverse.ravel(), column) for column in part_grads.T], axis=1
        )
        non_padding = rows != PADDING
        filter_grads = (conv_grads * inputs).sum(axis=0) * self.taps
        return (
            filter_grads,
            pooled.T @ logit_grads,
            logit_grads.sum(axis=0),
            (rows[non_padding], row_grads[non_padding]),
        )

    def _responses(self, batch: Batch) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (positions, windows, filters), one chunk of windows at a time."""
        vectors = sum(self.embeddings.take(part, axis=0) for part in batch.parts.T)
        filters = self.filters.reshape(len(self.filters), -1).T.copy()
        patches = sliding_window_view(
            batch.windows.values, self.span, axis=1
        ).transpose(1, 0, 2)
        chunk_size = max(1, _POSITIONS_PER_STEP // len(patches))
        for start in range(0, patches.shape[1], chunk_size):
            inputs = vectors.take(patches[:, start : start + chunk_size], axis=0)
            yield (inputs.reshape(-1, len(filters)) @ filters).reshape(
                *inputs.shape[:2], -1
            )

    def _peak_symbols(self, batch: Batch) -> np.ndarray:
        """Return the symbols that produce each filter's maximum activation for each example."""
        chunk_results = [
            (activations.max(axis=0), activations.argmax(axis=0))
            for activations in self._responses(batch)
        ]
        maxima, positions = map(np.concatenate, zip(*chunk_results))
        starts = batch.windows.starts
        is_max = maxima == np.maximum.reduceat(maxima, starts)[batch.windows.owners()]
        best_window = np.maximum.reduceat(
            is_max * np.arange(len(maxima))[:, None], starts
        )
        best_position = np.take_along_axis(positions, best_window, axis=0)
        return batch.windows.values[
            best_window[:, :, None], best_position[:, :, None] + np.arange(self.span)
        ]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _Adam:
    """Adam optimizer that updates an array in place. Rows omitted from a step keep their values and moments."""

    def __init__(self, params: np.ndarray, rate: float):
        self.values = params
        self.rate = rate
        self.steps = 0
        self.mean = np.zeros_like(params)
        self.square = np.zeros_like(params)

    def step(
        self,
        grad: np.ndarray,
        rate_scale: float,
        rows: np.ndarray | slice = slice(None),
    ) -> None:
        self.steps += 1
        self.mean[rows] = first_moment = 0.9 * self.mean[rows] + 0.1 * grad
        self.square[rows] = second_moment = 0.99 * self.square[rows] + 0.01 * grad**2
        update = (
            first_moment
            / (1 - 0.9**self.steps)
            / (np.sqrt(second_moment / (1 - 0.99**self.steps)) + 1e-6)
        )
        self.values[rows] -= self.rate * rate_scale * update
