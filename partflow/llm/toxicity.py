"""Score toxicity with calibrated gradient-boosted trees over lexicon and style features."""

from collections.abc import Collection, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct

from partflow.llm.boosting import BoostingConfig, CalibratedTrees
from partflow.llm.classifying import sample_labelled_examples, with_score
from partflow.llm.corpus import use_small_batches
from partflow.llm.toxicity_features import (
    MONOTONE_CONSTRAINTS,
    TIERS,
    Lexicon,
    TokenizedTexts,
    smoothed_toxic_rate,
)
from partflow.llm.words import iter_text_slices

TOXICITY_THRESHOLD = 0.7
# Common English insults. All other terms, in any language, are learned from the labels.
INSULTS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "disgusting",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
    ),
    *("loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"),
)


class ToxicityModel(NamedTuple):
    """A lexicon for feature extraction and the calibrated trees that score the features."""

    lexicon: Lexicon
    trees: CalibratedTrees

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each full text is toxic. Empty texts have all-zero features."""
        features = [
            TokenizedTexts(chunk).features(self.lexicon)
            for _, chunk in iter_text_slices(texts)
        ]
        return self.trees.probabilities(
            np.vstack([np.empty((0, len(MONOTONE_CONSTRAINTS))), *features])
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 20_000,
    listed_words: Collection[str] = INSULTS,
    boosting: BoostingConfig = BoostingConfig(),
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents selected by ``sample_labelled_examples``.

    Term counts and features are computed on executors, so only a lexicon of up to ``max_terms`` and
    one small row per example are collected. With no examples, every text scores 0.
    """
    use_small_batches(docs.sparkSession)
    examples = sample_labelled_examples(docs, labels, label, max_examples)
    lexicon = _learn_lexicon(examples, max_terms, listed_words)
    featurize = partial(_extract_features, lexicon=lexicon)
    rows = examples.mapInArrow(featurize, "row ARRAY<DOUBLE>").toArrow()["row"]
    rows = (
        rows.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(MONOTONE_CONSTRAINTS) + 1)
    )
    # Sorting makes the folds, and so the model, independent of how the rows were partitioned.
    rows = rows[np.lexsort(rows.T)]
    return ToxicityModel(
        lexicon,
        CalibratedTrees(rows[:, :-1], rows[:, -1], MONOTONE_CONSTRAINTS, boosting),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows scoring below ``threshold``, preserving all columns. Null text is treated as empty."""
    scored = with_score(docs, model, struct("*").alias("row"))
    return scored.where(col("score") < threshold).select("row.*")


def _learn_lexicon(
    examples: DataFrame, max_terms: int, listed_words: Collection[str]
) -> Lexicon:
    """Build a lexicon from the terms most frequent in toxic examples.

    A term qualifies if its smoothed toxic rate can reach the lowest tier with one example left out.
    """
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    counts = examples.mapInArrow(
        _count_terms, "term LONG, toxic LONG, total LONG"
    ).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    toxic, total = col("toxic"), col("total")
    candidates = counts.where(
        (toxic > 1) & (smoothed_toxic_rate(toxic, total - 1, base_rate) >= TIERS[0])
    )
    terms = (
        candidates.orderBy(toxic.desc(), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    return Lexicon(
        *(column.to_numpy() for column in terms.columns), base_rate, listed_words
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokenized, labels in _read_examples(batches):
        yield tokenized.term_counts(labels)


def _extract_features(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per example: its features followed by its label."""
    for tokenized, labels in _read_examples(batches):
        rows = np.column_stack([tokenized.features(lexicon, labels), labels])
        yield pa.record_batch({"row": list(rows)})


def _read_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[TokenizedTexts, np.ndarray]]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            yield TokenizedTexts(texts), batch["label"][row_slice].to_numpy()
