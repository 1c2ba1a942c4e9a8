"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_key",
        "score",
        "hits",
        "kept",
        "label",
        "fingerprint",
        "count",
        "line",
        "place",
    ),
    *("length", "item", "offset", "spans", "tokens", "word", "identity", "odd.name"),
)


def random_text(num_words: int, seed: object = 0, vocabulary: int = 400) -> str:
    """Generate a text of random words, deterministic for the given arguments."""
    rng = random.Random(f"{num_words}/{seed}")
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def _make_word(word_id: int) -> str:
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\v\f\r "),
    (None, "a text without an id"),
    (None, None),
    (904, "a repeated row"),
    (904, "a repeated row"),
    (905, "one id"),
    (905, "on two texts"),
    (
        -906,
        "ÉCOLE École \u00a0 straße İstanbul 😀 日本語 e\u0301 J\u030c \0 <|endoftext|>",
    ),
    (2**62, random_text(40_000)),
    (907, "x" * 30_000),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows plus ``CONFLICTING_COLUMNS``."""
    conflicting_cols = (lit("unrelated").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        make_df(spark, DOCUMENTS_SCHEMA, list(rows))
        .repartition(3)
        .select(*conflicting_cols, "doc_id", "text")
    )


def write_corpus(
    data_dir: Path, schema: str = DOCUMENTS_SCHEMA, **tables: list[tuple]
) -> Path:
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, table_schema in {
        "documents": schema,
        "labels": LABELS_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }.items():
        pq.write_table(
            make_arrow_table(table_schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return data_dir


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as sorted tuples for comparison, preserving nulls and duplicates."""
    return sorted(map(tuple, rows), key=repr)
