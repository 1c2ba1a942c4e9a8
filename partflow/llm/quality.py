"""Score document quality with supervised subword embeddings.

A document is represented by the mean of the learned embeddings of its hashed words, word bigrams
and character n-grams, from which a softmax layer predicts the label (Joulin et al., "Bag of Tricks
for Efficient Text Classification", 2017).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from partflow.conventions import MIB
from partflow.llm.classifying import sample_labelled_examples, logistic
from partflow.llm.words import (
    NOT_SPACE,
    SliceHasher,
    counts_to_offsets,
    bytes_and_offsets,
    mix_hash,
    concat_ranges,
    split_words,
    segment_sums,
    iter_text_slices,
)

_WORD_SALT = 100
_MIN_TRAINING_STEPS = 4000


class EmbeddingConfig(NamedTuple):
    """Model and training hyperparameters. N-gram lengths are measured in UTF-8 bytes."""

    hash_bits: int = 18
    dimensions: int = 8
    ngram_bytes: tuple[int, ...] = (2, 3, 4)
    epochs: int = 4
    learning_rate: float = 0.5
    seed: int = 0


class QualityModel(NamedTuple):
    """A trained model with its layers collapsed into one log-odds weight per feature."""

    embedding: EmbeddingConfig
    log_odds: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text. Empty texts use only the bias."""
        margins = np.empty(len(texts))
        for rows, batch in iter_text_slices(texts):
            margins[rows] = _HashedFeatures(batch, self.embedding).means(self.log_odds)
        return logistic(margins + self.bias)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 10_000,
    max_bytes: int = 12 * MIB,
    embedding: EmbeddingConfig = EmbeddingConfig(),
) -> QualityModel:
    """Train a quality model with SGD on full texts from ``sample_labelled_examples``.

    The sample is limited to ``max_examples`` rows and ``max_bytes`` of text. With no training
    examples, every text scores 0.5.
    """
    examples = _collect_up_to_bytes(
        sample_labelled_examples(docs, labels, label, max_examples), max_bytes
    )
    slices = iter_text_slices(examples["text"].combine_chunks())
    bags = [
        bag for _, texts in slices for bag in _HashedFeatures(texts, embedding).bags()
    ]
    return _train(bags, examples["label"].to_numpy(), embedding)


def _collect_up_to_bytes(examples: DataFrame, max_bytes: int) -> pa.Table:
    """Collect examples to the driver in hash order, up to ``max_bytes`` of text."""
    sized_df = examples.withColumns(
        {"hash": xxhash64("text"), "size": octet_length("text")}
    )
    sized_df = sized_df.where(col("size") <= max_bytes)
    sizes = sized_df.select("hash", "size").toArrow().sort_by("hash")
    cutoff = np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_bytes, "right")
    if cutoff < len(sizes):
        sized_df = sized_df.where(col("hash") < sizes["hash"][cutoff].as_py())
    return sized_df.toArrow().sort_by("hash")


def _train(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    embedding: EmbeddingConfig,
) -> QualityModel:
    """Run SGD on one document per step, decaying the learning rate linearly to zero.

    Small training sets get extra epochs. Embedding updates are normalised so that a document's
    mean embedding moves by the same amount regardless of document length.
    """
    rng = np.random.default_rng(embedding.seed)
    vectors = np.zeros((2**embedding.hash_bits, embedding.dimensions), np.float32)
    output_weights = rng.normal(
        0, embedding.dimensions**-0.5, (embedding.dimensions, 2)
    )
    bias = np.zeros(2)
    epochs = max(embedding.epochs, _MIN_TRAINING_STEPS // max(len(bags), 1))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for example_idx, lr in zip(
        order, np.linspace(embedding.learning_rate, 0, len(order))
    ):
        features, frequencies = bags[example_idx]
        feature_vectors = vectors.take(features, axis=0)
        hidden = frequencies @ feature_vectors
        logits = hidden @ output_weights + bias
        errors = -np.exp(logits - np.logaddexp.reduce(logits))
        errors[labels[example_idx]] += 1
        update = lr / (frequencies @ frequencies or 1) * (output_weights @ errors)
        vectors[features] = feature_vectors + frequencies[:, None] * update.astype(
            np.float32
        )
        output_weights += lr / (1 + hidden @ hidden) * np.outer(hidden, errors)
        bias += lr * errors
    log_odds = vectors @ (output_weights[:, 1] - output_weights[:, 0]).astype(
        np.float32
    )
    return QualityModel(embedding, log_odds, float(bias[1] - bias[0]))


class _HashedFeatures:
    """Hashed features for a batch of texts. Word features are computed once per distinct word.

    Case is preserved, and n-grams include the spaces around a word. A consecutive repeat of any
    word maps to a single shared feature, so repetition is also detected for unseen words.
    """

    def __init__(self, texts: pa.Array, embedding: EmbeddingConfig) -> None:
        self._words = split_words(texts, NOT_SPACE, lower=False)
        self._shift = np.uint64(64 - embedding.hash_bits)
        vocabulary, self._places = self._words.distinct()
        vocab_bytes, offsets = bytes_and_offsets(vocabulary)
        hasher = SliceHasher(np.insert(vocab_bytes, offsets, ord(" ")))
        starts = offsets[:-1] + np.arange(len(vocabulary))
        sizes = np.diff(offsets) + 2

        word_hashes = hasher(starts, starts + sizes, _WORD_SALT)
        self._of_words = [(self._buckets(word_hashes), np.arange(len(word_hashes) + 1))]
        for ngram_size in embedding.ngram_bytes:
            counts = np.maximum(sizes - ngram_size + 1, 0)
            ngram_starts = concat_ranges(starts, counts)
            ngram_ids = self._buckets(
                hasher(ngram_starts, ngram_starts + ngram_size, ngram_size)
            )
            self._of_words.append((ngram_ids, counts_to_offsets(counts)))

        # Build word bigrams. The first word of each text pairs with a start-of-text sentinel.
        current = word_hashes[self._places]
        previous = np.roll(current, 1)
        previous[self._words.bounds[:-1][self._words.counts > 0]] = 0
        self._is_new = previous != current
        self._pairs = self._buckets(mix_hash(previous, current) * self._is_new)

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean of ``weights`` over the features of each text."""
        sums = sum(
            segment_sums(weights[features], bounds)
            for features, bounds in self._of_words
        )
        counts = sum(np.diff(bounds) for _, bounds in self._of_words)
        bounds = self._words.bounds
        sums = segment_sums(
            sums[self._places] * self._is_new + weights[self._pairs], bounds
        )
        return sums / np.maximum(
            segment_sums(counts[self._places] * self._is_new + 1, bounds), 1
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct feature IDs of each text and their relative frequencies."""
        for start, end in zip(self._words.bounds, self._words.bounds[1:]):
            words = self._places[start:end][self._is_new[start:end]]
            id_arrays = [self._pairs[start:end]]
            for features, bounds in self._of_words:
                id_arrays.append(
                    features[
                        concat_ranges(bounds[words], bounds[words + 1] - bounds[words])
                    ]
                )
            features, counts = np.unique(np.concatenate(id_arrays), return_counts=True)
            yield features, (counts / max(counts.sum(), 1)).astype(np.float32)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).astype(np.int32)
