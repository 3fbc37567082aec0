"""A convolutional text classifier in NumPy (after Kim, 2014).

Filters of several widths slide over the word embeddings, followed by global max pooling and a
logistic output unit. Gradients flow only through the windows selected by max pooling, so
a training step costs little more than a forward pass.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from evenkeel.llm.arrays import prefix_sums, batch_slices

# This embedding is fixed at zero and used for padding and out-of-vocabulary words.
PADDING_INDEX = 0

# Texts longer than this are downsampled, so that a few of them cannot dominate training time.
_LONG_TEXT_WORDS = 10_000

# Fraction of words masked in each sampled negative example; masking cannot make it positive.
# Otherwise the network can learn to predict positive whenever familiar benign words are absent.
_WORD_DROPOUT = 0.15

# Matrix products over this many words fit in cache and are too small to trigger BLAS threading.
_CHUNK_WORDS = 400

_BATCH_SIZE = 32
_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 3.0
_ADAM_BETAS = (0.9, 0.999)


class ConvNet:
    """Text CNN. Each input is an array with one row per word, holding embedding indices to sum.

    ``priors`` initializes the first embedding dimension, which every filter initially weights
    (Li et al., 2017). Without it, a small training set rarely reveals one predictive word in
    thousands.
    """

    def __init__(
        self,
        priors: np.ndarray,
        n_dims: int,
        widths: Sequence[int],
        n_filters: int,
        seed: int,
    ):
        self._random = np.random.default_rng(seed)
        filter_widths = np.repeat(widths, n_filters)
        self._in_filter = (np.arange(max(widths))[:, None] < filter_widths)[:, :, None]
        self.embeddings = self._noise(len(priors), n_dims) * 0.1
        self.embeddings[:, 0] = priors
        self.embeddings[PADDING_INDEX] = 0
        self.filters = (
            self._noise(max(widths), len(filter_widths), n_dims) * self._in_filter
        )
        self.filters[0, :, 0] += 1
        self.filter_biases = self._noise(len(filter_widths))
        self.output = self._noise(len(filter_widths)) + 0.1
        self.output_bias = np.full(1, -2, np.float32)

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the positive-class probability for each text."""
        _, starts, feature_maps = self._convolve(texts)
        return self._classify(np.maximum.reduceat(feature_maps, starts[:-1], axis=1).T)[
            1
        ]

    def fit(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, n_steps: int
    ) -> None:
        """Minimize cross-entropy, using Adam for the dense weights and SGD for the embeddings."""
        dense_params = [self.filters, self.filter_biases, self.output, self.output_bias]
        moments = [np.zeros((2, *param.shape)) for param in dense_params]
        weights = 1 / np.maximum([len(text) for text in texts], _LONG_TEXT_WORDS)
        batches = self._random.choice(
            len(texts), (n_steps, _BATCH_SIZE), p=weights / sum(weights)
        )
        for step, batch in enumerate(batches, start=1):
            batch_texts = [
                texts[i] if labels[i] else self._thinned(texts[i]) for i in batch
            ]
            grads, embedding_ids, embedding_grads = self.gradients(
                batch_texts, labels[batch]
            )
            lr_scale = min(1.0, 2 * (1 - step / (n_steps + 1)))
            for param, grad, moment in zip(dense_params, grads, moments):
                param -= lr_scale * _LEARNING_RATE * _adam_direction(grad, moment, step)
            np.subtract.at(
                self.embeddings,
                embedding_ids,
                np.float32(lr_scale * _EMBEDDING_LEARNING_RATE * embedding_grads),
            )
            self.embeddings[PADDING_INDEX] = 0

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return (dense gradients, embedding indices, embedding gradients) for the mean loss."""
        words, starts, feature_maps = self._convolve(texts)
        max_idx = np.array(
            [a + feature_maps[:, a:b].argmax(axis=1) for a, b in pairwise(starts)]
        )
        activations, probs = self._classify(
            np.take_along_axis(feature_maps, max_idx.T, axis=1).T
        )
        logit_grads = (probs - labels) / len(texts)
        pooled_grads = logit_grads[:, None] * self.output * (activations > 0)
        embedding_ids = words[
            max_idx[:, None, :] + np.arange(len(self.filters))[:, None]
        ]
        windows = self.embeddings[embedding_ids].sum(axis=3)
        grads = [
            np.einsum("tf,twfd->wfd", pooled_grads, windows) * self._in_filter,
            pooled_grads.sum(axis=0),
            logit_grads @ activations,
            logit_grads.sum(keepdims=True),
        ]
        return (
            grads,
            embedding_ids,
            (pooled_grads[:, None, :, None] * self.filters)[:, :, :, None, :],
        )

    def _convolve(
        self, texts: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded, concatenated texts, their start offsets and the feature maps."""
        width = len(self.filters)
        padding = np.full((width, texts[0].shape[1]), PADDING_INDEX, texts[0].dtype)
        words = np.concatenate(
            [part for text in texts for part in (padding, text)] + [padding]
        )
        starts = prefix_sums(np.array([width + len(text) for text in texts]))
        vectors = sum(self.embeddings.take(column, axis=0) for column in words.T)
        filters = np.hstack(self.filters)
        n_dims = vectors.shape[1]
        windows = sliding_window_view(vectors[:-1].ravel(), width * n_dims)[::n_dims]
        feature_maps = np.empty((len(filters), len(windows)), vectors.dtype)
        for chunk in batch_slices(len(windows), _CHUNK_WORDS):
            np.matmul(filters, windows[chunk].copy().T, out=feature_maps[:, chunk])
        return words, starts, feature_maps

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled + self.filter_biases, 0).astype(np.float64)
        return (
            activations,
            (1 + np.tanh((activations @ self.output + self.output_bias) / 2)) / 2,
        )

    def _thinned(self, text: np.ndarray) -> np.ndarray:
        return np.where(
            self._random.random((len(text), 1)) < _WORD_DROPOUT, PADDING_INDEX, text
        )

    def _noise(self, *shape: int) -> np.ndarray:
        return self._random.standard_normal(shape, np.float32) * 0.1


def _adam_direction(grad: np.ndarray, moments: np.ndarray, step: int) -> np.ndarray:
    for moment, beta, value in zip(moments, _ADAM_BETAS, (grad, grad**2)):
        moment += (1 - beta) * (value - moment)
    m_hat, v_hat = (
        moment / (1 - beta**step) for moment, beta in zip(moments, _ADAM_BETAS)
    )
    return m_hat / (np.sqrt(v_hat) + 1e-8)
