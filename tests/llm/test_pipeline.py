"""Test the pipeline end to end and all queries on empty tables. Toxic text is synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

import corpus_pipeline
from partflow.llm import queries
from partflow.operators.materialize import materialize
from tests.building import make_arrow_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    write_corpus,
)

QUERIES = (
    corpus_pipeline.run,
    queries.dedup_lines,
    queries.dedup_simhash,
    queries.dedup_exact,
    queries.score_toxicity,
    queries.score_quality,
    queries.score_with_language_model,
    queries.pack_documents,
    queries.find_benchmark_leaks,
    queries.filter_urls,
)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean_rows = [(n, random_text(60, n)) for n in range(120)]
    toxic_rows = [(n, f"{random_text(60, n)} you idiot") for n in range(120, 160)]
    removed_by_stage = {
        "toxicity": toxic_rows,
        "exact_dedup": [
            (200, random_text(60, 0).replace(" ", "\n")),
            (902, ""),
            (None, None),
            (904, "a repeated row"),
        ],
        "simhash_near_dedup": [(201, random_text(60, 1).upper()), EDGE_CASE_ROWS[2]],
        "benchmark_decontamination": [
            (202, f"{random_text(50, 'own')} {random_text(12, 'item')}")
        ],
    }
    injected_rows = (
        row
        for stage_rows in removed_by_stage.values()
        for row in stage_rows
        if row not in EDGE_CASE_ROWS
    )
    rows = [*clean_rows, *EDGE_CASE_ROWS, *injected_rows]
    labels = [(n, 1, int(n >= 120)) for n in range(160)]
    benchmark_items = [(1, random_text(12, "item"))]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=benchmark_items
    )

    docs_df = make_documents_df(spark, rows)
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for row in removed_by_stage[name]:
            rows.remove(row)
        assert docs_df.columns == columns
        assert sort_rows(docs_df.select("doc_id", "text").collect()) == sort_rows(rows)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).where(
        "piece = 0"
    )
    assert sort_rows(packed_df.select("doc_id").collect()) == sort_rows(
        row[:1] for row in rows
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    pq.write_table(
        make_arrow_table("page_id BIGINT, url STRING", []), tmp_path / "pages.parquet"
    )
    write_corpus(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda query: query(spark, tmp_path).collect(), QUERIES)
        )
