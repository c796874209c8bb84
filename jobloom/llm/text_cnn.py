"""A small convolutional text classifier in NumPy (Kim, 2014), with hashed embeddings and k-max pooling.

Each word vector is the sum of four hashed embeddings: two for the word, so that a single hash collision cannot conflate
two words, and two for its prefixes, which are shared by its inflected forms. Filters of several widths are convolved
over the vectors. The top k activations of each filter, regardless of position, feed a logistic output layer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from jobloom.llm.words import split_words

BUCKET_BITS = 18
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
POOL_TOP_K = 3

_PREFIX_LENGTHS = (4, 6)
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_FILTER_WIDTHS = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
_FILTER_INDICES = np.arange(len(_FILTER_WIDTHS))
# All filters are stored at the maximum width; the mask keeps the weights beyond a filter's own width at 0.
_FILTER_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
    < _FILTER_WIDTHS[:, None] * EMBEDDING_DIM
).astype(np.float32)
_WORDS_AT_ONCE = 1 << 13

_BATCH_SIZE = 16
_MIN_STEPS = 400
_LAYER_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.02
_STANDARD_ERRORS = 2.0


def embedding_indices(text: str) -> np.ndarray:
    """Return the four embedding table row indices of each word, as an array of shape ``(4, num_words)``."""
    words = split_words(text, _PREFIX_LENGTHS)
    hashes = np.stack(
        [
            words.hashes,
            words.hashes >> 15,
            words.prefixes[0] >> 30,
            words.prefixes[1] >> 45,
        ]
    )
    return (hashes & ((1 << BUCKET_BITS) - 1)).astype(np.int32)


@dataclass
class TextCnn:
    """The classifier and its weights. ``output`` has one weight per filter and top-k rank."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        epochs: int = 4,
        seed: int = 0,
    ) -> TextCnn:
        """Train on the ``embedding_indices`` of texts labelled 0 or 1. Training is deterministic for a given seed.

        The layers are optimised with Adam. The embeddings use plain SGD, which barely updates a word seen only once
        and so avoids overfitting to individual texts.
        """
        rng = np.random.default_rng(seed)
        model = cls._initial(_log_odds(examples, labels), rng)
        params = [model.filters, model.filter_bias, model.output, model.output_bias]
        adam = _Adam(params)
        num_epochs = max(epochs, math.ceil(_MIN_STEPS * _BATCH_SIZE / len(labels)))
        order = np.concatenate(
            [rng.permutation(len(labels)) for _ in range(num_epochs)]
        )
        for start in range(0, len(order), _BATCH_SIZE):
            lr_scale = 1 - start / len(order)
            batch_grads = [
                model.gradients(examples[i], labels[i])
                for i in order[start : start + _BATCH_SIZE]
            ]
            for _, rows, embedding_grads in batch_grads:
                np.subtract.at(
                    model.embeddings,
                    rows,
                    _EMBEDDING_LEARNING_RATE * lr_scale * embedding_grads,
                )
            adam.step(
                [
                    np.mean(g, axis=0)
                    for g in zip(*[layer_grads for layer_grads, _, _ in batch_grads])
                ],
                lr_scale,
            )
        return model

    def probability(self, rows: np.ndarray) -> float:
        """Return P(label = 1) from a text's ``embedding_indices``. Long texts are processed in overlapping chunks."""
        top_k = []
        for start in range(0, max(rows.shape[1], 1), _WORDS_AT_ONCE):
            windows = self._windows(
                rows[:, start : start + _WORDS_AT_ONCE + _MAX_KERNEL_WIDTH - 1]
            )
            is_last = start + _WORDS_AT_ONCE >= rows.shape[1]
            top_k.append(
                _k_max_pool(
                    self.filters @ (windows if is_last else windows[:_WORDS_AT_ONCE]).T
                )[0]
            )
        return self._decide(
            top_k[0] if len(top_k) == 1 else _k_max_pool(np.hstack(top_k))[0]
        )[1]

    def gradients(
        self, rows: np.ndarray, label: int
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate one text's log loss. Return the four layer gradients, embedding indices and word gradients."""
        windows = self._windows(rows)
        activations, positions = _k_max_pool(self.filters @ windows.T)
        pooled, probability = self._decide(activations)
        error = np.float32(probability - label)
        activation_grads = error * self.output * (pooled > 0)
        filter_grads = (
            np.einsum("fk,fkw->fw", activation_grads, windows[positions]) * _FILTER_MASK
        )
        word_grads = (activation_grads[:, :, None] * self.filters[:, None, :]).reshape(
            -1, EMBEDDING_DIM
        )
        word_positions = (positions[:, :, None] + np.arange(_MAX_KERNEL_WIDTH)).ravel()
        has_grad = (word_positions < rows.shape[1]) & word_grads.any(axis=1)
        layer_grads = [
            filter_grads,
            activation_grads.sum(axis=1, keepdims=True),
            error * pooled,
            np.array([error]),
        ]
        return layer_grads, rows[:, word_positions[has_grad]], word_grads[has_grad]

    @classmethod
    def _initial(cls, log_odds: np.ndarray, rng: np.random.Generator) -> TextCnn:
        """Initialise weights to favour discriminative words, since only the words max pooling selects get gradients."""
        embeddings = 0.01 * rng.standard_normal(
            (1 << BUCKET_BITS, EMBEDDING_DIM), np.float32
        )
        embeddings[:, 0] = log_odds / 4
        filters = 0.1 * rng.standard_normal(_FILTER_MASK.shape, np.float32)
        filters[:, ::EMBEDDING_DIM] += 1 / _FILTER_WIDTHS[:, None]
        bias = -rng.random((len(filters), 1), np.float32) / 2
        output = np.full((len(filters), POOL_TOP_K), 0.05, np.float32)
        return cls(
            embeddings, filters * _FILTER_MASK, bias, output, np.array([-3], np.float32)
        )

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        """Return sliding windows of word vectors, zero-padded at the end so that even an empty text can be pooled."""
        num_windows = rows.shape[1] + POOL_TOP_K
        vectors = np.zeros(
            (num_windows + _MAX_KERNEL_WIDTH - 1, EMBEDDING_DIM), self.embeddings.dtype
        )
        self.embeddings.take(rows, axis=0).sum(axis=0, out=vectors[: rows.shape[1]])
        return np.ndarray(
            (num_windows, _MAX_KERNEL_WIDTH * EMBEDDING_DIM),
            vectors.dtype,
            vectors,
            strides=vectors.strides,
        ).copy()

    def _decide(self, activations: np.ndarray) -> tuple[np.ndarray, float]:
        pooled = np.maximum(activations + self.filter_bias, 0)
        logit = float((pooled * self.output).sum() + self.output_bias[0])
        return pooled, (1 + math.tanh(logit / 2)) / 2


class _Adam:
    """The Adam optimiser (Kingma and Ba). Updates the given parameter arrays in place."""

    def __init__(self, params: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in params
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], lr_scale: float) -> None:
        self._steps += 1
        step_size = (
            _LAYER_LEARNING_RATE
            * lr_scale
            * math.sqrt(1 - 0.999**self._steps)
            / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)


def _k_max_pool(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's top ``POOL_TOP_K`` activations (descending) and their positions. Mutates the input."""
    values = np.empty((len(activations), POOL_TOP_K), activations.dtype)
    positions = np.empty(values.shape, np.intp)
    for rank in range(POOL_TOP_K):
        positions[:, rank] = max_positions = activations.argmax(axis=1)
        values[:, rank] = activations[_FILTER_INDICES, max_positions]
        activations[_FILTER_INDICES, max_positions] = -np.inf
    return values, positions


def _log_odds(examples: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return a lower confidence bound on each embedding row's log-likelihood ratio for label 1, clipped at 0."""
    counts = np.full((2, 1 << BUCKET_BITS), 0.5)
    for rows, label in zip(examples, labels):
        counts[label, rows.ravel()] += 1
    doc_freqs = counts / (np.bincount(labels, minlength=2)[:, None] + 1)
    return np.maximum(
        np.log(doc_freqs[1] / doc_freqs[0])
        - _STANDARD_ERRORS * np.sqrt((1 / counts).sum(axis=0)),
        0,
    )
