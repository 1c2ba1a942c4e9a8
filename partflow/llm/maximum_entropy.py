"""NumPy implementation of a hashed maximum-entropy model with a class-factored softmax.

A word is predicted by a short sequence of decisions: successively smaller classes, then the word
itself (Goodman, "Classes for Fast Maximum Entropy Training", 2001). For each decision, every
context feature hashes to one row of a shared weight table (Mikolov et al., "Strategies for Training
Large Scale Neural Network Language Models", 2011), so a batch accesses only a few rows per token.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from partflow.llm.word_classes import WordClasses
from partflow.llm.words import mix_hash, stable_argsort

_BATCH_TOKENS = 2048
# Convert weights in chunks to avoid holding a second full copy of the table in memory.
_COPIED_ROWS = 4096
_ROW_ALIGNMENT_BYTES = 128
_START_TOKEN = -1
_PRIOR_VISITS = 16


class MaxEntConfig(NamedTuple):
    """Hyperparameters for :class:`MaxentModel`.

    ``width`` is the number of members (words or subclasses) per class and must be even. Each
    template lists the lags of its context words; the defaults are bigram, trigram and skip-gram
    features.
    """

    width: int = 32
    hash_bits: int = 19
    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    learning_rate: float = 0.6


class MaxentModel:
    """Feature weights on top of a unigram prior. With zero weights, the model predicts the prior.

    Words are identified by rank. See :class:`WordClasses` for ``masses`` and ``repeats``.
    """

    def __init__(
        self, architecture: MaxEntConfig, masses: np.ndarray, repeats: np.ndarray
    ) -> None:
        self.architecture = architecture
        self.weights = _aligned_zeros(2**architecture.hash_bits, architecture.width)
        self.visits = np.zeros(len(self.weights))
        self._classes = WordClasses(architecture.width, masses, repeats)

    def __getstate__(self) -> tuple:
        """Serialize only the visited rows, with weights in half precision like their updates."""
        visited = self.visits > 0
        rows = np.flatnonzero(visited)
        weights = np.empty((len(rows), self.architecture.width), np.float16)
        for start in range(0, len(rows), _COPIED_ROWS):
            chunk = slice(start, start + _COPIED_ROWS)
            weights[chunk] = self.weights[rows[chunk]]
        return (
            self.architecture,
            self._classes,
            visited,
            self.visits[visited].astype(np.float32),
            weights,
        )

    def __setstate__(self, state: tuple) -> None:
        self.architecture, self._classes, visited, visits, weights = state
        self.weights = _aligned_zeros(len(visited), self.architecture.width)
        self.visits = np.zeros(len(visited))
        self.visits[visited], self.weights[visited] = visits, weights

    def copy(self) -> "MaxentModel":
        """Return an independent copy of the model without rounding weights to half precision."""
        clone = object.__new__(MaxentModel)
        clone.architecture, clone._classes = self.architecture, self._classes
        clone.weights, clone.visits = (
            _aligned_zeros(*self.weights.shape),
            self.visits.copy(),
        )
        clone.weights[:] = self.weights
        return clone

    def log10_probabilities(self, ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's conditional log10 probability. ``offsets`` delimit the sequences."""
        log_probs = np.zeros(len(ranks))
        for tokens, rows, logits, targets in self._batches(
            ranks, offsets, np.arange(len(ranks))
        ):
            odds, totals = self._odds(logits, rows)
            np.add.at(
                log_probs,
                tokens,
                np.log10(odds.take(targets) / totals, dtype=np.float64),
            )
        return log_probs

    def learn(self, ranks: np.ndarray, offsets: np.ndarray) -> None:
        """Run one pass of shuffled mini-batch gradient ascent with per-row learning rate decay."""
        order = np.random.default_rng(len(ranks)).permutation(len(ranks))
        for _, rows, logits, targets in self._batches(ranks, offsets, order):
            odds, totals = self._odds(logits, rows)
            odds /= totals[:, None]
            odds.ravel()[targets] -= 1
            prev_visits = self.visits.take(rows)
            np.add.at(self.visits, rows.ravel(), 1.0)
            # Include a row's visits within this batch so that its summed update does not overshoot.
            inverse_rates = (
                np.sqrt(prev_visits + _PRIOR_VISITS) / self.architecture.learning_rate
            )
            rates = (
                -1 / (inverse_rates + self.visits.take(rows) - prev_visits)
            ).astype(np.float32)
            for feature_rows, feature_rates in zip(rows, rates):
                self._add_to_rows(feature_rows, odds, feature_rates)

    def _add_to_rows(
        self, rows: np.ndarray, gradients: np.ndarray, rates: np.ndarray
    ) -> None:
        """Add ``gradients`` scaled by ``rates`` to the given weight rows.

        Most rows get only one update, so each row's first update is applied as a whole-row write.
        """

        def compute_updates(indices: np.ndarray) -> np.ndarray:
            selected = gradients.take(indices, axis=0)
            return np.multiply(selected, rates.take(indices)[:, None], out=selected)

        order = stable_argsort(rows)
        rows = rows.take(order)
        is_first = np.concatenate([[True], rows[1:] != rows[:-1]])
        unique_rows = rows[is_first]
        new_weights = compute_updates(order[is_first])
        new_weights += self.weights.take(unique_rows, axis=0)
        row_dtype = np.dtype((np.void, self.weights.strides[0]))
        self.weights.view(row_dtype).put(unique_rows, new_weights.view(row_dtype))
        self._add_to_cells(rows[~is_first], compute_updates(order[~is_first]))

    def _add_to_cells(self, rows: np.ndarray, updates: np.ndarray) -> None:
        """Scatter-add ``updates`` to the given weight rows.

        Rows may repeat, so NumPy adds element by element. A complex view halves the element count.
        """
        pairs = self.weights.view(np.complex64)
        flat_indices = (rows * pairs.shape[1])[:, None] + np.arange(pairs.shape[1])
        np.add.at(
            pairs.ravel(), flat_indices.ravel(), updates.view(np.complex64).ravel()
        )

    def _batches(
        self, ranks: np.ndarray, offsets: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of decisions: token indices, weight rows, prior logits and flat targets."""
        contexts = self._contexts(ranks, offsets)
        for start in range(0, len(order), _BATCH_TOKENS):
            batch = order[start : start + _BATCH_TOKENS]
            words, classes, members, priors = self._classes.choices(ranks[batch])
            tokens = batch[words]
            hashes = mix_hash(classes, contexts.take(tokens, axis=1))
            rows = hashes.view(np.int64) & (len(self.weights) - 1)
            targets = np.arange(len(members)) * self.architecture.width + members
            yield tokens, rows, self._classes.prior_logits.take(priors, axis=0), targets

    def _odds(
        self, logits: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add the weight rows to the prior ``logits`` and exponentiate them in place.

        Returns the unnormalized probabilities and their sum for each decision.
        """
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        odds = np.exp(logits.clip(-60, 60, out=logits), out=logits)
        return odds, np.einsum("ij->i", odds)

    def _contexts(self, ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one context hash per template and token."""
        positions = np.arange(len(ranks)) - np.repeat(offsets[:-1], np.diff(offsets))
        contexts = []
        for hashes, template in enumerate(self.architecture.templates):
            for lag in template:
                hashes = mix_hash(
                    np.where(positions >= lag, np.roll(ranks, lag), _START_TOKEN),
                    hashes,
                )
            contexts.append(hashes)
        return np.array(contexts)


def _aligned_zeros(num_rows: int, width: int) -> np.ndarray:
    """Allocate an aligned zero matrix to minimize the cache lines touched by random row reads."""
    buffer = np.zeros(num_rows * width + _ROW_ALIGNMENT_BYTES, np.float32)
    offset = -buffer.ctypes.data % _ROW_ALIGNMENT_BYTES // buffer.itemsize
    return buffer[offset : offset + num_rows * width].reshape(num_rows, width)
