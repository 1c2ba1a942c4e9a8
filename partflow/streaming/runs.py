"""Monitor running transfers using the chunk receipts reported by workers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    equal_null,
    lead,
    lit,
    min_by,
    unix_micros,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from partflow.functions.times import SECOND, micros_between, period_index
from partflow.operators.materialize import materialize
from partflow.sources.stored_table import StoredTable
from partflow.sources.tables import read_table
from partflow.streaming.feeds import read_table_stream, skip_batch, start
from partflow.telemetry.receipts import ATTEMPT_KEY, CHUNK_KEY, is_failure, is_ok
from partflow.workspace import resolve_output_folder

STALL_SECONDS = 600
WINDOW_LENGTH = "10 minutes"
WINDOW_STEP = "5 minutes"

_COUNTERS = ("done_chunks", "done_bytes", "failed_attempts")


def open_progress_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table that :func:`track_progress` maintains in ``folder``."""
    schema = """run_id BIGINT, done_chunks BIGINT, done_bytes BIGINT, failed_attempts BIGINT,
        share_done DOUBLE, last_logged_at TIMESTAMP"""
    return StoredTable(spark, f"{folder}/runs", schema, ["run_id"])


def track_progress(
    receipts: DataFrame,
    runs: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track completed chunks, completed bytes and failed attempts for each run.

    A late receipt can replace a chunk's winner (its lowest-numbered successful attempt), so winners
    are stored too. Run totals are updated by the delta, without reaggregating the other chunks.
    """
    progress = open_progress_table(receipts.sparkSession, folder)
    schema = """run_id BIGINT, chunk_no BIGINT, attempt INT, range_bytes BIGINT,
        more_chunks BIGINT, more_bytes BIGINT"""
    winners = StoredTable(receipts.sparkSession, f"{folder}/winners", schema, CHUNK_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        winners.commit(batch_id, _get_winner_updates(winners, batch))
        progress.commit(
            batch_id,
            _get_progress_updates(progress, winners.changes(batch_id), batch, runs),
        )

    # Only failures are counted per attempt, so only they need stateful deduplication.
    attempts = receipts.select(*ATTEMPT_KEY, "status", "range_bytes", "logged_at")
    unique_failures = attempts.where(is_failure()).dropDuplicates(ATTEMPT_KEY)
    return start(
        unique_failures.union(attempts.where(~is_failure())),
        folder,
        process_batch,
        trigger_interval,
    )


def stream_run_progress(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process all available receipts and return the progress of each run."""
    folder = resolve_output_folder(spark, "run_progress", folder)
    receipts = read_table_stream(spark, data_dir, "chunk_receipts", folder)
    runs = read_table(spark, data_dir, "transfer_runs")
    track_progress(receipts, runs, folder).awaitTermination()
    return open_progress_table(spark, folder).read()


def open_throughput_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table that :func:`track_throughput` maintains in ``folder``."""
    schema = """window_start TIMESTAMP, node_type STRING, attempts BIGINT, failures BIGINT,
        ok_bytes BIGINT"""
    return StoredTable(
        spark, f"{folder}/windows", schema, ["window_start", "node_type"]
    )


def track_throughput(
    receipts: DataFrame,
    nodes: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate attempts, failures and bytes per node type in sliding windows on ``ended_at``."""
    table = open_throughput_table(receipts.sparkSession, folder)
    windows = (
        receipts.where("ended_at IS NOT NULL")
        .select(*ATTEMPT_KEY, "node_id", "status", "range_bytes", "ended_at")
        .dropDuplicates(ATTEMPT_KEY)
        .join(nodes.select("node_id", "node_type"), "node_id", "left")
        .fillna({"node_type": "unknown"})
        .withColumn(
            "window_start", window("ended_at", WINDOW_LENGTH, WINDOW_STEP)["start"]
        )
        .groupBy(table.keys)
        .agg(
            count("*").alias("attempts"),
            count_if(is_failure()).alias("failures"),
            F.sum(when(is_ok(), col("range_bytes")).otherwise(0)).alias("ok_bytes"),
        )
    )

    def process_batch(updated_windows: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            skip_batch(updated_windows)
        else:
            table.commit(batch_id, updated_windows)

    return start(windows, folder, process_batch, trigger_interval)


def stream_throughput_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process all available receipts and return the throughput metrics per sliding window."""
    folder = resolve_output_folder(spark, "throughput_windows", folder)
    receipts = read_table_stream(spark, data_dir, "chunk_receipts", folder)
    nodes = read_table(spark, data_dir, "cluster_nodes")
    track_throughput(receipts, nodes, folder).awaitTermination()
    return open_throughput_table(spark, folder).read()


def open_stall_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table that :func:`track_stalls` maintains in ``folder``."""
    schema = """run_id BIGINT, slot BIGINT, first_at TIMESTAMP, stalled_at TIMESTAMP,
        resumed_at TIMESTAMP, seconds DOUBLE, live BOOLEAN"""
    return StoredTable(
        spark, f"{folder}/stalls", schema, ["run_id", "slot"], located_by=["run_id"]
    )


def track_stalls(
    receipts: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    stall_seconds: int = STALL_SECONDS,
) -> StreamingQuery:
    """Track gaps longer than ``stall_seconds`` between a run's chunk completions.

    Completions are bucketed into time slots of that length. A stall cannot fit inside a slot, so
    only each slot's first and last timestamps are stored. This bounds a run's row count by its
    duration, regardless of chunk count. A slot's row is live while a stall follows it, and is
    retracted when a late receipt fills the gap.
    """
    table = open_stall_table(receipts.sparkSession, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, _get_slot_updates(table, batch, stall_seconds * SECOND))

    completions = receipts.where("status = 'ok' AND ended_at IS NOT NULL").select(
        "run_id", "ended_at"
    )
    return start(completions, folder, process_batch, trigger_interval)


def stream_run_stalls(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process all available receipts and return the stalls of each run."""
    folder = resolve_output_folder(spark, "run_stalls", folder)
    track_stalls(
        read_table_stream(spark, data_dir, "chunk_receipts", folder), folder
    ).awaitTermination()
    return (
        open_stall_table(spark, folder)
        .read()
        .select("run_id", "stalled_at", "resumed_at", "seconds")
    )


def _get_winner_updates(winners: StoredTable, batch: DataFrame) -> DataFrame:
    """Return the winning attempts of the batch's chunks, with their deltas to the run totals."""
    successes = batch.where(is_ok()).select(*ATTEMPT_KEY, "range_bytes")
    stored = winners.lookup(successes.select(CHUNK_KEY)).withColumn(
        "old_bytes", col("range_bytes")
    )
    winner_bytes = min_by("range_bytes", "attempt")
    return (
        stored.unionByName(successes, allowMissingColumns=True)
        .groupBy(CHUNK_KEY)
        .agg(
            F.min("attempt").alias("attempt"),
            winner_bytes.alias("range_bytes"),
            (1 - count("old_bytes")).alias("more_chunks"),
            (winner_bytes - zeroifnull(F.sum("old_bytes"))).alias("more_bytes"),
        )
    )


def _get_progress_updates(
    progress: StoredTable, winner_updates: DataFrame, batch: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return updated progress rows by adding the batch's deltas to the stored run totals."""
    chunk_deltas = winner_updates.selectExpr(
        "run_id", "more_chunks AS done_chunks", "more_bytes AS done_bytes"
    )
    attempt_metrics = batch.select(
        "run_id",
        is_failure().cast("int").alias("failed_attempts"),
        col("logged_at").alias("last_logged_at"),
    )
    totals = (
        progress.lookup(batch.select("run_id").distinct())
        .unionByName(chunk_deltas, allowMissingColumns=True)
        .unionByName(attempt_metrics, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in _COUNTERS),
            F.max("last_logged_at").alias("last_logged_at"),
        )
    )
    planned_counts = runs.where("planned_chunks > 0").select("run_id", "planned_chunks")
    completion_ratio = col("done_chunks") / col("planned_chunks")
    return totals.join(planned_counts, "run_id", "left").withColumn(
        "share_done", completion_ratio
    )


def _get_slot_updates(
    table: StoredTable, batch: DataFrame, slot_micros: int
) -> DataFrame:
    """Return updated rows for the batch's time slots and any whose ``resumed_at`` changed."""
    slot = period_index(unix_micros("ended_at"), slot_micros)
    batch_slots = materialize(
        batch.groupBy("run_id", slot.alias("slot")).agg(
            F.min("ended_at").alias("first_at"), F.max("ended_at").alias("stalled_at")
        )
    )
    merged_slots = (
        table.lookup(batch_slots.select("run_id"))
        .unionByName(
            batch_slots.withColumn("touched", lit(True)), allowMissingColumns=True
        )
        .groupBy(table.keys)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("stalled_at").alias("stalled_at"),
            F.max("resumed_at").alias("was_resumed_at"),
            bool_or("touched").alias("touched"),
        )
    )
    resumed_at = lead("first_at").over(Window.partitionBy("run_id").orderBy("slot"))
    gap = micros_between("stalled_at", "resumed_at")
    return (
        merged_slots.withColumn("resumed_at", resumed_at)
        .where(col("touched") | ~equal_null("resumed_at", "was_resumed_at"))
        .withColumns(
            {"seconds": gap / SECOND, "live": (gap > slot_micros).eqNullSafe(True)}
        )
    )
