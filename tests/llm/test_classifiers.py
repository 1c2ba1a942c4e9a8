"""Test the quality and toxicity classifiers on held-out documents. Toxic examples are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from partflow.llm.boosting import BoostingConfig, CalibratedTrees, fit_isotonic
from partflow.llm.classifying import classify, sample_labelled_examples
from partflow.llm.quality import fit_quality
from partflow.llm.queries import score_quality, score_toxicity
from partflow.llm.toxicity import drop_toxic, fit_toxicity
from partflow.llm.toxicity_features import Lexicon, TokenizedTexts
from tests.building import make_df
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
)


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def training(spark):
    """Return documents and labels; every fifth text has an insult and is toxic and low quality."""
    rows = [(n, random_text(30, n) + " grobnik" * (n % 5 == 0)) for n in range(400)]
    labels = [(n, int(n % 5 > 0), int(n % 5 == 0)) for n in range(400)]
    return make_documents_df(spark, [*rows, *EDGE_CASE_ROWS]), make_df(
        spark, LABELS_SCHEMA, labels
    )


@pytest.mark.parametrize(
    ("query", "label", "rare", "threshold"),
    [(score_toxicity, "toxic", 1, 0.7), (score_quality, "quality", 0, 0.5)],
)
def test_held_out_precision_and_recall(spark, data_root, query, label, rare, threshold):
    scores = query(spark, data_root / "sf0.1").toArrow().to_pandas()
    assert (
        len(scores) == pq.read_metadata(data_root / "sf0.1/documents.parquet").num_rows
    )
    assert scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= threshold)).all()
    assert (scores.held_out == scores.doc_id.map(held_out)).all()
    labels = pq.read_table(data_root / "sf0.1/labels.parquet").to_pandas()
    holdout = scores[scores.held_out].merge(labels)
    assert (holdout[holdout[label] == rare].predicted == rare).mean() > 0.9
    assert (holdout[holdout.predicted == rare][label] == rare).mean() > 0.95


def test_training_sample_is_capped_and_excludes_held_out_documents(spark):
    docs = make_documents_df(
        spark, [*((n, f"text {n}") for n in range(60)), *EDGE_CASE_ROWS]
    )
    labels = [
        *((n, 0, int(held_out(n))) for n in range(200)),
        (None, 0, 1),
        (904, 0, None),
    ]
    examples = sample_labelled_examples(
        docs, make_df(spark, LABELS_SCHEMA, labels * 2), "toxic", 25
    ).collect()
    assert [example.label for example in examples] == [0] * 25


@pytest.mark.parametrize(("fit", "insult_label"), [(fit_toxicity, 1), (fit_quality, 0)])
def test_scores_edge_case_rows(spark, training, fit, insult_label):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{random_text(30, 'new')} grobnik"),
        (2, random_text(30, "new")),
    ]
    predictions = classify(
        make_documents_df(spark, rows), fit(*training), 0.6
    ).collect()
    assert sort_rows(row[:2] for row in predictions) == sort_rows(
        (n, held_out(n)) for n, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    by_id = {row.doc_id: row for row in predictions}
    assert by_id[901].score == by_id[902].score
    assert (by_id[1].predicted, by_id[2].predicted) == (insult_label, 1 - insult_label)


@pytest.mark.parametrize(("fit", "score"), [(fit_toxicity, 0), (fit_quality, 0.5)])
def test_scores_are_constant_without_labels(spark, fit, score):
    model = fit(
        make_documents_df(spark, EDGE_CASE_ROWS), make_df(spark, LABELS_SCHEMA, [])
    )
    assert model.scores(pa.array(["you idiot", "", None])).tolist() == [score] * 3


def test_drops_rows_with_obfuscated_or_trailing_toxic_words(spark, training):
    toxic_texts = [
        f"{random_text(30)} {word}"
        for word in ("GROBNIK!!", "gr0bn1k", "g.r.o.b.n.i.k")
    ]
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *enumerate([*toxic_texts, random_text(20_000) + " grobnik" * 700]),
        ],
    )
    filtered_df = drop_toxic(docs, fit_toxicity(*training))
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        EDGE_CASE_ROWS
    )


def test_style_features():
    empty = np.empty(0, np.int64)
    texts = pa.array(["YOU big f00l!", "fool", "you"], pa.large_string())
    features = TokenizedTexts(texts).features(
        Lexicon(empty, empty, empty, 0.1, ["fool"])
    )
    # Word list hits, proximity, uppercase, punctuation, marks, pronouns, obfuscation and word count.
    assert features[:, -8:].tolist() == [
        [1 / 3, 1 / 2, 3 / 13, 1 / 13, 1 / 13, 1 / 3, 1 / 3, 3],
        [1, 0, 0, 0, 0, 0, 0, 1],
        [0, 0, 0, 0, 0, 1, 0, 1],
    ]


def test_isotonic_regression_pools_adjacent_violators():
    margins = np.array([1.0, 2, 3, 3, 4, 5])
    curve = fit_isotonic(margins, np.array([0, 1, 0, 1, 0, 1]))
    assert np.interp(margins, *curve).tolist() == [0, 0.5, 0.5, 0.5, 0.5, 1]


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.8, 0.1)
    labels = (rng.random(6000) < true_probs).astype(float)
    trees = CalibratedTrees(
        features[:4000], labels[:4000], np.zeros(3, bool), BoostingConfig()
    )
    assert (
        np.abs(trees.probabilities(features[4000:]) - true_probs[4000:]).mean() < 0.05
    )
