"""Read input tables as streams and write streams to stored tables."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from partflow.operators.materialize import load_table
from partflow.settings import using_defaults
from partflow.sources.tables import SCHEMAS, read_table, table_path
from partflow.workspace import (
    create_marker_file,
    escape_glob,
    list_names,
    generate_token,
    temporary_scratch,
)

# The arrival timestamp column of each table.
_ARRIVAL_TIME_COLUMNS = {
    "transfer_requests": "submitted_at",
    "cluster_files": "modified_at",
    "store_events": "received_at",
    "chunk_receipts": "logged_at",
}
# Split a large backlog into more batches to limit the work lost on a restart.
_MAX_FILES_PER_BATCH = 20_000
# Without a watermark, state outgrows the heap. Use RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, folder: str, batch_count: int = 3
) -> DataFrame:
    """Read a table as a stream, splitting its existing data into about ``batch_count`` batches.

    A directory is monitored in place, so files added later are picked up too. The file source
    reads whole files, so a single-file table is first split, once, into files under ``folder``.
    """
    source_path = table_path(data_dir, name)
    table = read_table(spark, data_dir, name)
    files = table.inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        source_path = _write_batch_files(
            table, _ARRIVAL_TIME_COLUMNS[name], f"{folder}/feed", batch_count
        )
        files = load_table(spark, SCHEMAS[name], source_path).inputFiles()
    files_per_batch = min(
        max(1, math.ceil(len(files) / batch_count)), _MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(escape_glob(source_path))


def start(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and checkpoints to ``folder``.

    With a ``trigger_interval``, such as '1 minute', the query runs until stopped. Otherwise, it
    ends after processing all available data. Intermediate results are removed after each batch.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch.sparkSession):
            process_batch(batch, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(process_with_cleanup)
        .trigger(**trigger)
    )
    # A streaming query copies the session configuration at startup.
    with using_defaults(stream.sparkSession, _STATE_DEFAULTS):
        return writer.start()


def skip_batch(batch: DataFrame) -> None:
    """Write a replayed batch to the noop sink, as Spark only saves state for evaluated batches."""
    batch.write.format("noop").mode("append").save()


def _write_batch_files(
    table: DataFrame, arrival_column: str, folder: str, batch_count: int
) -> str:
    """Write a copy of the table, range-partitioned by arrival time, and return its path.

    A restart must see the same files, so a completed copy gets a marker in ``ready`` and is reused.
    """
    spark = table.sparkSession
    if ready_tokens := list_names(spark, f"{folder}/ready"):
        return f"{folder}/{ready_tokens[0]}"
    token = generate_token()
    file_count = batch_count * max(1, table.rdd.getNumPartitions())
    table.repartitionByRange(file_count, arrival_column).write.parquet(
        f"{folder}/{token}"
    )
    create_marker_file(spark, f"{folder}/ready/{token}")
    return f"{folder}/{token}"
