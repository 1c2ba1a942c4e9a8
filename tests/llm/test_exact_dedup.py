"""Test exact deduplication against reference SQL."""

import pytest
from pyspark.sql.functions import lit, struct

from partflow.llm import exact_dedup
from partflow.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from partflow.llm.queries import dedup_exact
from partflow.llm.sql import EXACT_DUPLICATES_SQL
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    write_corpus,
)

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n b",
    " a b",
    "\na b",
    "a b ",
    "A b",
    "a\u00a0b",
    "ab",
]
ROWS = [
    *enumerate(WHITESPACE_VARIANTS),
    *((500 - n, random_text(5, n % 40 if n % 3 else 0)) for n in range(300)),
    *EDGE_CASE_ROWS,
]


def test_stored_documents_match_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_same_rows(
        dedup_exact(spark, data_dir), run_sql(EXACT_DUPLICATES_SQL, data_dir)
    )


@pytest.mark.parametrize(("fan_in", "rounds"), [(2, 2), (3, 1)])
def test_duplicate_groups_are_independent_of_merge_tree_shape(
    large_spark, tmp_path, fan_in, rounds
):
    docs = make_documents_df(large_spark, ROWS)
    actual_df = find_exact_duplicates(
        docs, fan_in=fan_in, rounds=rounds, run_entries=40
    )
    expected = run_sql(EXACT_DUPLICATES_SQL, write_corpus(tmp_path, documents=ROWS))
    assert_same_rows(actual_df.drop("row_key"), expected)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (2, "a"),
        (2, "a"),
        (3, "a"),
        (3, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, "a"), (3, "b"), (None, "c")]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == expected


def test_raises_on_digest_collision(spark, monkeypatch):
    constant_digest = struct(lit(b"same").alias("digest"))
    monkeypatch.setattr(exact_dedup, "_identity", lambda _: constant_digest)
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(make_documents_df(spark, [(1, "a"), (2, "b")]), rounds=1)
