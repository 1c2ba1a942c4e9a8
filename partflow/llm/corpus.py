"""Shared helpers for reading corpus tables and filtering documents.

Operators read only ``doc_id`` and ``text``, so other columns may have any name.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    lit,
    struct,
    translate,
    xxhash64,
)

from partflow.llm.words import SLICE_BYTES
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize_and_measure
from partflow.sources.tables import table_path
from partflow.workspace import escape_glob

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from a data directory."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to one text slice, unless the session already sets a batch size.

    A default batch of texts is tens of MiB, and the JVM and Python each hold several copies. Plans
    are evaluated lazily, after the operator returns, so the setting must remain in place.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, SLICE_BYTES * 15 // 16)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Build a key from the ID and text hash to distinguish documents with null or reused IDs."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def is_held_out(num_folds: int) -> Column:
    """Check whether a document is in the holdout fold, which must be excluded from training."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def filter_and_deduplicate(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``filter_results``, deduplicated by ID and text.

    ``filter_results`` must have a ``row_key`` entry for every row of ``docs``. Only rejected or
    duplicate keys are joined to the texts, and hot keys are left to Spark's adaptive skew join.
    """
    key_stats = filter_results.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("repeats")
    )
    flagged_keys, metrics = materialize_and_measure(
        key_stats.where("NOT kept OR repeats > 1"), repeated=count_if("kept")
    )
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    result = join_lookup(
        keyed_docs, flagged_keys, ["row_key"], "left_anti", hot_keys=False
    )
    if metrics["repeated"]:
        duplicate_keys = flagged_keys.where("kept")
        duplicates = join_lookup(
            keyed_docs, duplicate_keys, ["row_key"], "left_semi", hot_keys=False
        )
        result = result.union(duplicates.dropDuplicates(["row_key"]))
    return result.select("row.*")
