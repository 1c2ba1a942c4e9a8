"""The chunk ledger: a persisted table with one row per chunk, used for commits and restarts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    flatten,
    lit,
    max_by,
    size,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from partflow.functions.digests import normalize_etag
from partflow.functions.times import DAY, period_index
from partflow.sources.stored_table import StoredTable
from partflow.sources.tables import read_table
from partflow.telemetry.receipts import CHUNK_KEY, is_ok
from partflow.workspace import (
    create_marker_file,
    list_names,
    resolve_output_folder,
    temporary_scratch,
)

LEDGER_SCHEMA = """run_id BIGINT, chunk_no BIGINT, attempts ARRAY<INT>, done BOOLEAN, attempt INT,
    status STRING, range_bytes BIGINT, etag STRING, last_logged_at TIMESTAMP"""

_REPORTED_COLUMNS = ("attempt", "status", "range_bytes", "etag")


def open_ledger(spark: SparkSession, folder: str) -> StoredTable:
    """Open the ledger in ``folder``. It is empty until the first batch is merged."""
    return StoredTable(spark, folder, LEDGER_SCHEMA, CHUNK_KEY)


def read_ledger(ledger: StoredTable) -> DataFrame:
    """Return each chunk's attempt count and winning attempt, or its latest if none succeeded."""
    return ledger.read().withColumn("attempts", size("attempts").cast("long"))


def merge_receipts_by_day(
    ledger: StoredTable, receipts: DataFrame, batches: int = 3
) -> None:
    """Upsert ``receipts`` into the ledger by UTC day, in up to ``batches`` commits.

    The ledger stores each chunk's set of attempts, so it tolerates arbitrary batching, late
    arrivals and duplicates. A day is skipped only if its checksum matches a previous merge. An
    interrupted merge therefore resumes where it stopped, and days with new receipts are reprocessed.
    """
    spark = receipts.sparkSession
    marker_dir = f"{ledger.folder}/merged"
    day = period_index(unix_micros("logged_at"), DAY)
    checksum = F.sum(xxhash64(*CHUNK_KEY, "attempt").cast("decimal(38)"))
    processed = set(list_names(spark, marker_dir))
    days = sorted(receipts.groupBy(day).agg(checksum).collect())
    days = [
        (idx, marker)
        for idx, digest in days
        if (marker := f"{idx}.{digest}") not in processed
    ]
    days_per_batch = max(1, math.ceil(len(days) / batches))
    for offset in range(0, len(days), days_per_batch):
        indices, markers = zip(*days[offset : offset + days_per_batch])
        # The timestamp range can be pushed down to the scan, unlike the filter on the derived day.
        start, end = (
            timestamp_micros(lit(n * DAY)) for n in (indices[0], indices[-1] + 1)
        )
        batch = receipts.where(
            col("logged_at").between(start, end) & day.isin(*indices)
        )
        with temporary_scratch(spark):
            ledger.commit(ledger.next_batch(), _merge_entries(ledger, batch))
        for marker in markers:
            create_marker_file(spark, f"{marker_dir}/{marker}")


def merge_receipt_ledger(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge all receipts into the ledger in ``folder``, or a new one, and return its contents."""
    ledger = open_ledger(spark, resolve_output_folder(spark, "ledger", folder))
    merge_receipts_by_day(ledger, read_table(spark, data_dir, "chunk_receipts"))
    return read_ledger(ledger)


def _merge_entries(ledger: StoredTable, batch: DataFrame) -> DataFrame:
    """Merge a batch of receipts with the matching ledger rows using idempotent aggregates."""
    entries = batch.withColumns(
        {
            "attempts": array("attempt"),
            "done": is_ok(),
            "etag": normalize_etag("etag"),
            "last_logged_at": col("logged_at"),
        }
    )
    # Keep each chunk's lowest 'ok' attempt, falling back to its highest attempt.
    attempt = col("attempt").cast("long")
    precedence = when(col("done"), 2**32 - attempt).otherwise(attempt)
    return (
        entries.select(ledger.columns)
        .unionByName(ledger.lookup(batch.select(CHUNK_KEY)))
        .groupBy(CHUNK_KEY)
        .agg(
            array_distinct(flatten(collect_set("attempts"))).alias("attempts"),
            bool_or("done").alias("done"),
            F.max("last_logged_at").alias("last_logged_at"),
            *(max_by(name, precedence).alias(name) for name in _REPORTED_COLUMNS),
        )
    )
