"""Shared helpers for document classifiers: training data sampling, scoring and prediction."""

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from partflow.llm.corpus import is_held_out, use_small_batches, text_or_empty
from partflow.operators.materialize import materialize

LABEL_FOLDS = 3


class TextModel(Protocol):
    """A fitted text classifier of bounded size."""

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score in [0, 1] for each text. Higher means label 1 is more likely."""


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` documents by ID hash and return their ``text`` and ``label``.

    Held-out documents and labels other than 0 or 1 are excluded. Each ID contributes at most one
    text, examples are deduplicated by text, and conflicting labels resolve to 1.
    """
    train_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    train_labels = train_labels.where(
        col("label").isin(0, 1) & ~is_held_out(LABEL_FOLDS)
    )
    train_labels = train_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = train_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    examples = docs.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return materialize(examples.groupBy("text").agg(F.max("label").alias("label")))


def with_score(docs: DataFrame, model: TextModel, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and the model's ``score`` for the full text, treating null as empty."""
    use_small_batches(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    # Mark the UDF nondeterministic so Spark does not inline it into a filter and run it twice.
    return docs.select(
        *columns, score.asNondeterministic()(text_or_empty()).alias("score")
    )


def classify(docs: DataFrame, model: TextModel, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` per row, including duplicates.

    Documents with a null ID are not held out, although they cannot be joined to a label either.
    """
    scored = with_score(docs, model, "doc_id", is_held_out(LABEL_FOLDS))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2
