"""Train a hashed maximum-entropy language model on a corpus, and score texts with it.

The model predicts each token from the preceding tokens, over the full training vocabulary. All
out-of-vocabulary tokens map to one additional unknown token, so they also get a probability.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from partflow.llm.corpus import use_small_batches, text_or_empty
from partflow.llm.maximum_entropy import MaxEntConfig, MaxentModel
from partflow.llm.vocabulary import (
    SMOOTHING,
    Frequencies,
    Vocabulary,
    build_vocabulary,
    rank_tokens,
    read_ranks,
)
from partflow.llm.words import segment_sums
from partflow.operators.materialize import materialize
from partflow.settings import SHUFFLE_CLEANUP_CONF, using_defaults

_NUM_BLOCKS = 256
# Each task emits a full model update, so tasks should be large, but small enough to retry cheaply.
_MAX_SHARDS_PER_TASK = 25
_UPDATE_SCHEMA = "block INT, visits BINARY, change BINARY"
_SCORE_SCHEMA = (
    "doc_id LONG, n_tokens LONG, n_known LONG, log_counts DOUBLE, score DOUBLE"
)


class LanguageModel(NamedTuple):
    """The training token counts, learned weights, and training rows encoded as token ranks."""

    vocabulary: Vocabulary
    maxent: MaxentModel
    training: DataFrame


def fit_language_model(
    docs: DataFrame,
    *,
    architecture: MaxEntConfig = MaxEntConfig(),
    max_steps: int = 3,
    task_tokens: int = 2_000_000,
    max_common: int = 2**18,
) -> LanguageModel:
    """Train for one epoch over all rows. Null text is treated as empty: just an end token.

    Rows are split across up to ``max_steps`` steps. In each step, tasks start from the same weights
    and train independently on about ``task_tokens`` tokens or more; a shuffle then averages their
    updates. ``max_common`` limits the number of words held in task memory. The remaining words are
    looked up with a join, which gives the same result.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select("doc_id", xxhash64("doc_id").alias("lot"), text_or_empty())
    with using_defaults(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        vocabulary = build_vocabulary(texts.select("text"), max_common)
        ranked = materialize(rank_tokens(texts, vocabulary))
    frequencies = vocabulary.frequencies
    maxent = MaxentModel(
        architecture, frequencies.counts + SMOOTHING, frequencies.types
    )

    num_shards = max(1, vocabulary.tokens // task_tokens)
    num_steps = min(max_steps, math.isqrt(num_shards))
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(num_shards // num_steps, num_cores),
        num_shards // (num_steps * _MAX_SHARDS_PER_TASK),
    )
    for step in range(num_steps):
        step_df = ranked.where(pmod("lot", lit(num_steps)) == step).drop(
            "doc_id", "lot"
        )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(maxent)
        train_fn = partial(
            _train_partition, unknown=frequencies.unknown, shared=broadcast_model
        )
        updates = step_df.coalesce(num_tasks).mapInArrow(train_fn, _UPDATE_SCHEMA)
        updates = updates.repartition(min(num_tasks, _NUM_BLOCKS), "block")
        with using_defaults(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
            _apply_updates(
                updates.mapInArrow(_average_updates, _UPDATE_SCHEMA).toArrow(), maxent
            )
        broadcast_model.destroy()
        pa.default_memory_pool().release_unused()
    return LanguageModel(vocabulary, maxent, ranked.drop("lot"))


def score_texts(
    docs: DataFrame, model: LanguageModel, *, with_training: bool = False
) -> DataFrame:
    """Score the full text of every row, including duplicates, null ids and null or empty texts.

    Returns ``doc_id``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in
    training), ``train_tokens``, and two log10 probabilities of the text: ``base_score`` from the
    smoothed unigram counts, and ``score`` from the model.

    ``with_training`` also scores the training rows. This is cheaper than passing them in ``docs``
    because they are already encoded as token ranks.
    """
    use_small_batches(docs.sparkSession)
    vocabulary = model.vocabulary
    # A broadcast is deserialized once per worker, whereas a closure is deserialized for every task.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.maxent)
    score_fn = partial(
        _score_batches, frequencies=vocabulary.frequencies, shared=broadcast_model
    )
    doc_id = col("doc_id").cast("long").alias("doc_id")
    ranked = rank_tokens(docs.select(doc_id, text_or_empty()), vocabulary)
    if with_training:
        ranked = model.training.withColumn("doc_id", doc_id).union(ranked)
    scored = ranked.mapInArrow(score_fn, _SCORE_SCHEMA)
    log_total = math.log10(vocabulary.tokens + SMOOTHING * (vocabulary.types + 1))
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        "score",
    )


def _train_partition(
    batches: Iterator[pa.RecordBatch], unknown: int, shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Train a copy of the model on one partition and yield its updates block by block."""
    base_model = shared.value
    model = base_model.copy()
    for batch in batches:
        model.learn(*read_ranks(batch, unknown))
    for block in range(_NUM_BLOCKS):
        rows = slice(block, None, _NUM_BLOCKS)
        if (visits := model.visits[rows] - base_model.visits[rows]).any():
            yield _serialize_update(
                block, visits, model.weights[rows] - base_model.weights[rows]
            )


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the tasks' updates in one streaming pass, weighted by per-row visit counts."""
    totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for block, visits, change in _deserialize_updates(batch):
            total_visits, weighted_sum = totals.get(block, (0, 0))
            totals[block] = (
                total_visits + visits,
                weighted_sum + visits[:, None] * change,
            )
    for block, (visits, weighted_sum) in totals.items():
        yield _serialize_update(
            block, visits, weighted_sum / np.maximum(visits, 1)[:, None]
        )


def _apply_updates(updates: pa.Table, maxent: MaxentModel) -> None:
    """Apply the averaged updates to ``maxent`` in place.

    The updates are half the size of the model, so they must not stay in memory after their step.
    """
    for block, visits, change in _deserialize_updates(updates):
        maxent.visits[block::_NUM_BLOCKS] += visits
        maxent.weights[block::_NUM_BLOCKS] += change


def _serialize_update(
    block: int, visits: np.ndarray, change: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": pa.array([block], pa.int32()),
            "visits": [visits.astype(np.float32).tobytes()],
            "change": [change.astype(np.float16).tobytes()],
        }
    )


def _deserialize_updates(
    updates: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for block, visits, change in zip(*updates.columns):
        visits = np.frombuffer(visits.as_py(), np.float32)
        change = np.frombuffer(change.as_py(), np.float16).reshape(len(visits), -1)
        yield block.as_py(), visits, change


def _score_batches(
    batches: Iterator[pa.RecordBatch], frequencies: Frequencies, shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    maxent = shared.value
    for batch in batches:
        ranks, offsets = read_ranks(batch, frequencies.unknown)
        counts = frequencies.of(ranks)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(counts > 0, offsets).astype(np.int64),
                "log_counts": segment_sums(np.log10(counts + SMOOTHING), offsets),
                "score": segment_sums(
                    maxent.log10_probabilities(ranks, offsets), offsets
                ),
            }
        )
