"""Test benchmark contamination detection against reference SQL and brute-force search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partflow.llm.decontamination import drop_contaminated, find_contamination
from partflow.llm.queries import find_benchmark_leaks
from partflow.llm.sql import BENCHMARK_LEAKS_SQL
from partflow.llm.wu_manber import WuManber
from tests.building import make_df
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    write_corpus,
)

LONG_ITEM_WORDS = random_text(30, "item").split()
BENCHMARK_ITEMS = [
    (9, " ".join(LONG_ITEM_WORDS)),
    (10, " ".join(LONG_ITEM_WORDS[5:16])),
    (10, " ".join(LONG_ITEM_WORDS[5:16])),
    (11, "Short, item!"),
    (12, "straße"),
    (13, "ha " * 12),
    (None, "nameless passage"),
    (14, None),
    (15, "?!"),
]
ROWS = [
    (1, f"before {' '.join(LONG_ITEM_WORDS)} after"),
    (2, " ".join(LONG_ITEM_WORDS[:9])),
    (3, " ".join(LONG_ITEM_WORDS[9:18])),
    (4, "-".join(LONG_ITEM_WORDS[6:16]).upper()),
    (5, "short item; a SHORT_item, short items"),
    (6, "ha " * 25),
    (7, "a nameless passage"),
    *EDGE_CASE_ROWS,
]


def test_stored_documents_match_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = run_sql(BENCHMARK_LEAKS_SQL, data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(find_benchmark_leaks(spark, data_dir), expected)


def test_edge_case_rows_match_sql(spark, tmp_path):
    rows = [(doc_id, text) for doc_id, text in ROWS if doc_id != 2**62]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=BENCHMARK_ITEMS)
    assert_same_rows(
        find_benchmark_leaks(spark, data_dir), run_sql(BENCHMARK_LEAKS_SQL, data_dir)
    )


def test_finds_contamination_at_end_of_long_document(spark):
    docs = make_documents_df(
        spark, [(1, "filler " * 500_000 + " ".join(LONG_ITEM_WORDS))]
    )
    actual = find_contamination(
        docs, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).collect()
    assert actual == [(1, 500_030, 30, [(500_000, 500_030)], ["10", "9"])]


def test_sharded_benchmark_matches_unsharded(spark):
    docs = make_documents_df(spark, ROWS)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    unsharded = find_contamination(docs, benchmark_df).drop("spans").collect()
    sharded = (
        find_contamination(docs, benchmark_df, shard_bytes=130).drop("spans").collect()
    )
    assert sort_rows(sharded) == sort_rows(unsharded)


@pytest.mark.parametrize(
    ("items", "dropped"), [(BENCHMARK_ITEMS, {1, 4, 5, 6, 7, -906}), ([], set())]
)
def test_drops_only_contaminated_rows(spark, items, dropped):
    docs = make_documents_df(spark, ROWS)
    filtered_df = drop_contaminated(docs, make_df(spark, BENCHMARK_SCHEMA, items))
    assert filtered_df.columns == docs.columns
    expected = (row for row in ROWS if row[0] not in dropped)
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


@settings(database=None, deadline=None)
@given(
    st.integers(1, 12), st.integers(2, 6), st.integers(0, 700), st.integers(0, 2**32)
)
def test_wu_manber_matches_brute_force(
    pattern_length, alphabet_size, max_symbols, seed
):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(alphabet_size, size=(8, pattern_length)), axis=0)
    prefixes = [
        rng.choice(patterns)[: rng.integers(1, pattern_length + 1)]
        for _ in range(max_symbols // 3 + 1)
    ]
    symbols = np.concatenate(prefixes)[:max_symbols]
    expected = [
        (start, pattern_id)
        for start in range(len(symbols))
        for pattern_id, pattern in enumerate(patterns.tolist())
        if symbols[start : start + pattern_length].tolist() == pattern
    ]
    assert sorted(zip(*WuManber(patterns).find(symbols))) == expected
