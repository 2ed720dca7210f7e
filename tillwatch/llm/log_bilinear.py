"""A log-bilinear next-symbol model, trained by noise-contrastive estimation (NCE).

The embeddings of the preceding symbols are multiplied by position-specific matrices and summed into
a predicted vector. A symbol's logit is the dot product of its output embedding with that vector,
plus a bias, plus its log unigram probability. See Mnih and Teh, "A fast and simple algorithm for
training neural probabilistic language models" (2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.boosting import sigmoid

# Number of logit rows computed at once, sized to fit in the CPU cache.
MATMUL_BATCH_ROWS = 256
NOISE_TABLE_SIZE = 1 << 18


@dataclass(frozen=True)
class LogBilinear:
    """Model parameters, stored as views of one flat array so they can be averaged across tasks.

    Symbol ids start at 0, and ``shares`` holds their unigram probabilities. In a history, the id
    ``len(shares)`` is start-of-text padding. Histories have one row per context position, most
    recent first.
    """

    shares: np.ndarray
    context: int
    dimensions: int
    flat: np.ndarray

    @classmethod
    def untrained(
        cls, unigram_probs: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialise a trainable model that starts out predicting the unigram distribution."""
        num_params = (
            2 * len(unigram_probs) + 1 + context * dimensions
        ) * dimensions + len(unigram_probs)
        model = cls(
            unigram_probs, context, dimensions, np.zeros(num_params, np.float32)
        )
        input_embeddings, position_weights, _, _ = model.parts()
        input_embeddings[:] = np.random.default_rng(seed).normal(
            0, 0.1, input_embeddings.shape
        )
        position_weights[:] = np.eye(dimensions)
        return model

    def parts(self) -> list[np.ndarray]:
        """Return views of the input embeddings, position matrices, output embeddings and biases."""
        num_symbols = len(self.shares)
        dim = self.dimensions
        shapes = [
            (num_symbols + 1, dim),
            (self.context, dim, dim),
            (num_symbols, dim),
            (num_symbols,),
        ]
        split_points = lengths_to_offsets([np.prod(shape) for shape in shapes])[1:-1]
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(self.flat, split_points), shapes)
        ]

    def log_probabilities(
        self, histories: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's natural log-probability given its history, using a full softmax."""
        input_embeddings, position_weights, output_embeddings, biases = self.parts()
        projected = input_embeddings @ position_weights
        output_weights = np.ascontiguousarray(output_embeddings.T)
        logit_offsets = biases + np.log(self.shares).astype(np.float32)
        ones = np.ones(len(logit_offsets), np.float32)
        log_probs = np.empty(len(symbols))
        for start in range(0, len(symbols), MATMUL_BATCH_ROWS):
            rows = slice(start, start + MATMUL_BATCH_ROWS)
            predicted = sum(
                table[context_ids]
                for table, context_ids in zip(projected, histories[:, rows])
            )
            logits = predicted @ output_weights
            logits += logit_offsets - logits.max()
            target_logits = logits[np.arange(len(logits)), symbols[rows]]
            log_probs[rows] = target_logits - np.log(np.exp(logits, out=logits) @ ones)
        return log_probs

    def gradient(
        self, histories: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean NCE loss of each symbol against its column of ``noise``.

        With unigram noise, the odds that a sample is real are the exponential of its logit without
        the unigram term, divided by the number of noise samples. There are few symbols, so logits
        are read from, and errors accumulated into, one lookup table per position.
        """
        input_embeddings, position_weights, output_embeddings, biases = self.parts()
        projected = input_embeddings @ position_weights
        logit_tables = (projected @ output_embeddings.T).reshape(self.context, -1)
        samples = np.vstack((symbols, noise))
        flat_indices = [
            context_ids * len(biases) + samples for context_ids in histories
        ]
        logits = biases[samples] + sum(
            table[idx] for table, idx in zip(logit_tables, flat_indices)
        )
        errors = sigmoid(logits - np.float32(np.log(len(noise)))).astype(np.float64)
        errors[0] -= 1
        errors = errors.ravel() / len(symbols)

        error_sums = [
            np.bincount(idx.ravel(), errors, logit_tables.shape[1])
            for idx in flat_indices
        ]
        grad_tables = np.array(error_sums, np.float32).reshape(
            self.context, len(input_embeddings), len(biases)
        )
        grad_projected = grad_tables @ output_embeddings
        gradients = (
            (grad_projected @ position_weights.mT).sum(axis=0),
            input_embeddings.T @ grad_projected,
            (grad_tables.mT @ projected).sum(axis=0),
            grad_tables[0].sum(axis=0),
        )
        return np.concatenate([part.ravel() for part in gradients])


class Trainer:
    """Trains a private copy of a model with the Adam optimiser."""

    def __init__(
        self, model: LogBilinear, rate: float, noise_samples: int, seed: list[int]
    ):
        self.model = LogBilinear(
            model.shares, model.context, model.dimensions, model.flat.copy()
        )
        self._rate = rate
        self._noise_samples = noise_samples
        self._random = np.random.default_rng(seed)
        quantiles = (np.arange(NOISE_TABLE_SIZE) + 0.5) / NOISE_TABLE_SIZE
        self._noise = np.searchsorted(np.cumsum(model.shares), quantiles).astype(
            np.int16
        )
        self._mean, self._square = np.zeros((2, len(model.flat)), np.float32)
        self._steps = 0

    def learn(
        self, histories: np.ndarray, symbols: np.ndarray, batch_size: int
    ) -> None:
        """Train for one epoch over the examples, in shuffled mini-batches."""
        order = self._random.permutation(len(symbols))
        for rows in np.array_split(order, -(-len(order) // batch_size)):
            noise_idx = self._random.integers(
                NOISE_TABLE_SIZE, size=(self._noise_samples, len(rows))
            )
            self._step(
                self.model.gradient(
                    histories[:, rows], symbols[rows], self._noise[noise_idx]
                )
            )

    def _step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        m_hat = self._mean / (1 - 0.9**self._steps)
        v_hat = self._square / (1 - 0.99**self._steps)
        self.model.flat[:] -= self._rate * m_hat / (np.sqrt(v_hat) + 1e-5)
