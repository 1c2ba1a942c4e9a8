"""Test token counts against reference SQL, and the model's invariants and held-out likelihood."""

import math
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from partflow.llm import language_model, vocabulary
from partflow.llm.language_model import fit_language_model, score_texts
from partflow.llm.maximum_entropy import MaxEntConfig, MaxentModel
from partflow.llm.queries import score_with_language_model
from partflow.llm.sql import UNIGRAM_SCORES_SQL
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    write_corpus,
)

SMALL_ARCHITECTURE = MaxEntConfig(width=4, hash_bits=10)


def test_context_improves_held_out_likelihood(spark, data_root):
    rows = score_with_language_model(spark, data_root / "sf0.01").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in rows
    )
    assert all(row.score < 0 for row in rows)
    holdout = [row for row in rows if row.held_out]
    assert sum(row.score > row.base_score for row in holdout) > 0.9 * len(holdout)


@pytest.mark.parametrize("max_common", [0, 60, 10_000])
def test_counts_are_exact_for_any_common_vocabulary_size(
    large_spark, tmp_path, max_common
):
    texts = [
        *(random_text(40, n, vocabulary=10 * n + 1) for n in range(80)),
        *(t for _, t in EDGE_CASE_ROWS),
    ]
    docs = make_documents_df(large_spark, enumerate(texts))
    training_df = docs.where("doc_id % 3 > 0")
    model = fit_language_model(
        training_df, architecture=SMALL_ARCHITECTURE, max_common=max_common
    )
    rows = [(n, text, n % 3 > 0) for n, text in enumerate(texts)]
    data_dir = write_corpus(
        tmp_path, f"{DOCUMENTS_SCHEMA}, is_training BOOLEAN", documents=rows
    )
    assert_same_rows(
        score_texts(docs, model).drop("score"), run_sql(UNIGRAM_SCORES_SQL, data_dir)
    )


def test_reuses_token_ranks_without_changing_scores(spark, tmp_path, monkeypatch):
    rows = [*((n, random_text(40, n)) for n in range(80)), *EDGE_CASE_ROWS]
    original_rank_tokens = language_model.rank_tokens
    row_counts = []

    def spy_rank_tokens(texts, words):
        row_counts.append(texts.count())
        return original_rank_tokens(texts, words)

    monkeypatch.setattr(language_model, "rank_tokens", spy_rank_tokens)
    scores = score_with_language_model(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert sort_rows(row[:1] for row in scores) == sort_rows(row[:1] for row in rows)
    assert sum(row_counts) == len(rows)

    model = fit_language_model(
        make_documents_df(spark, rows[20:]),
        architecture=SMALL_ARCHITECTURE,
        max_common=60,
    )
    reused = score_texts(
        make_documents_df(spark, rows[:20]), model, with_training=True
    ).collect()
    recomputed = score_texts(make_documents_df(spark, rows), model).collect()
    assert sort_rows(reused) == sort_rows(recomputed)


def test_rank_packing_and_frequency_lookup_support_large_ranks():
    ranks = np.array(
        [-1, *(2**bits + delta for bits in range(1, 40) for delta in (-2, -1, 0))]
    )
    offsets = np.array([0, 1, 50, len(ranks)])
    unpacked = vocabulary._unpack_ranks(vocabulary._pack_ranks(ranks, offsets))
    assert [part.tolist() for part in unpacked] == [ranks.tolist(), offsets.tolist()]
    counts = np.array([9, 3, 2, 1, 0])
    num_types = np.array([5, 65_531, 1, 70_000, 1])
    actual = vocabulary.Frequencies(counts, num_types).of(np.arange(num_types.sum()))
    assert (actual == np.repeat(counts, num_types)).all()


def test_averaged_updates_learn_word_order_and_skip_grams(spark):
    texts = (
        f"red {random_text(1, n)} fox and blue {random_text(1, -n)} jay"
        for n in range(1500)
    )
    model = fit_language_model(
        make_documents_df(spark, enumerate(texts)), task_tokens=1000
    )
    eval_texts = ["red new fox and blue new jay", "red new jay and blue new fox"]
    correct, swapped = sorted(
        score_texts(make_documents_df(spark, enumerate(eval_texts)), model).collect()
    )
    assert correct.base_score == pytest.approx(swapped.base_score)
    assert correct.score > correct.base_score + 3 and correct.score > swapped.score + 3
    assert model.maxent.visits.sum() == 2 * 3 * model.vocabulary.tokens


@pytest.mark.parametrize("max_common", [0, 10_000])
def test_distinguishes_similar_rare_words(spark, max_common):
    frequent_texts = [" ".join(f"w{n}" for n in range(1500))] * 40
    texts = [*frequent_texts, *["raax teax", "rabx tebx"] * 30]
    model = fit_language_model(
        make_documents_df(spark, enumerate(texts)), max_common=max_common
    )
    eval_df = make_documents_df(
        spark, enumerate(["raax teax", "raax tebx", "rabx teax"])
    )
    correct, *mismatched = sorted(score_texts(eval_df, model).collect())
    assert all(
        row.base_score == pytest.approx(correct.base_score) for row in mismatched
    )
    assert all(correct.score > row.score + 0.5 for row in mismatched)


def test_word_classes_cover_entire_vocabulary():
    smoothed_counts = np.array([900.5, 40.5, 2.5, 1.5, 0.5])
    num_types = np.array([1, 7, 301, 5003, 1])
    model = MaxentModel(SMALL_ARCHITECTURE, smoothed_counts, num_types)
    ranks = np.arange(num_types.sum())
    offsets = np.arange(num_types.sum() + 1)
    priors = np.repeat(smoothed_counts, num_types) / (smoothed_counts @ num_types)
    assert 10 ** model.log10_probabilities(ranks, offsets) == pytest.approx(
        priors, rel=1e-4
    )
    model.learn(np.full(len(ranks), 5000), offsets)
    learned_probs = 10 ** model.log10_probabilities(ranks, offsets)
    assert (
        learned_probs.sum() == pytest.approx(1, rel=1e-4)
        and (learned_probs / priors).argmax() == 5000
    )


def test_short_text_probabilities_sum_to_nearly_one(spark):
    """Out-of-vocabulary words share one token; longer texts have the remaining probability mass."""
    docs = make_documents_df(spark, enumerate(["", "a", "b", "c", "d", "a b"] * 300))
    model = fit_language_model(docs, architecture=MaxEntConfig(width=2, hash_bits=10))
    texts = longest_texts = [""]
    for _ in range(5):
        longest_texts = [
            f"{text} {word}"
            for text in longest_texts
            for word in ("a", "b", "c", "d", "unknown")
        ]
        texts = texts + longest_texts
    scores = score_texts(make_documents_df(spark, enumerate(texts)), model).collect()
    assert 0.98 < sum(10**row.score for row in scores) <= 1


def test_model_trained_on_empty_corpus_scores_edge_case_rows(spark):
    model = fit_language_model(
        make_documents_df(spark, []), architecture=SMALL_ARCHITECTURE
    )
    rows = score_texts(make_documents_df(spark, EDGE_CASE_ROWS), model).collect()
    expected = [
        (n, len((text or "").encode().split()) + 1, 0, 0) for n, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(row[:4] for row in rows) == sort_rows(expected)
    assert all(abs(row.base_score) < 1e-6 and math.isfinite(row.score) for row in rows)


def test_only_duplicate_row_indices_use_elementwise_updates(monkeypatch):
    rng = np.random.default_rng(0)
    model = MaxentModel(SMALL_ARCHITECTURE, np.array([1.5, 0.5]), np.array([9, 1]))
    model.weights[:] = rng.random(model.weights.shape)
    rows = rng.permutation([*range(1000), *[7] * 50, 0, 999])
    errors = rng.random((len(rows), 4), np.float32)
    rates = rng.random(len(rows), np.float32)
    expected = model.weights.copy()
    np.add.at(expected, rows, errors * rates[:, None])
    original_add_to_cells = model._add_to_cells
    duplicate_rows = []

    def spy_add_to_cells(rows, updates):
        duplicate_rows.extend(rows)
        original_add_to_cells(rows, updates)

    monkeypatch.setattr(model, "_add_to_cells", spy_add_to_cells)
    model._add_to_rows(rows, errors, rates)
    assert (model.weights == expected).all() and duplicate_rows == [0, *[7] * 50, 999]


def test_does_not_build_full_vocabulary_lookup_table_per_batch(monkeypatch):
    common_words = pa.table(
        {"word": ["", *(f"w{n}" for n in range(1, 5000))], "rank": range(5000)}
    )
    batch = pa.record_batch(
        {"doc_id": [1, 2, 3], "text": ["w7 new W7 w4999", None, "new"]}
    )
    original_index_in = vocabulary.pc.index_in
    value_set_sizes = []

    def spy_index_in(values, value_set):
        value_set_sizes.append(len(value_set))
        return original_index_in(values, value_set)

    monkeypatch.setattr(vocabulary.pc, "index_in", spy_index_in)
    (ranked_batch,) = vocabulary._rank_common_tokens([batch], common_words)
    assert vocabulary._unpack_ranks(ranked_batch["ranks"])[0].tolist() == [
        7,
        -1,
        7,
        4999,
        0,
        0,
        -1,
        0,
    ]
    assert ranked_batch["rare"].to_pylist() == [
        ["new"],
        [],
        ["new"],
    ] and value_set_sizes == [4]


def test_model_serialization_allocates_one_half_precision_copy():
    model = MaxentModel(MaxEntConfig(), np.array([1.5, 0.5]), np.array([9, 1]))
    model.visits[1:], model.weights[:, 0] = 1, np.arange(len(model.weights)) % 1000
    tracemalloc.start()
    *_, weights = model.__getstate__()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        peak_bytes < 0.75 * model.weights.nbytes
        and (weights == model.weights[1:]).all()
    )
