"""Load downloaded chunk files as a table of lines, reassembling lines that span chunks."""

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, md5

from partflow.functions.digests import byte_size
from partflow.operators.materialize import (
    materialize,
    materialize_and_measure,
    save_table,
)
from partflow.operators.running import with_running_aggregates
from partflow.operators.tasks import for_each_row, estimate_task_count
from partflow.plans.transfers import JobType
from partflow.sources.files import Files
from partflow.transfer.destinations import create_sandbox
from partflow.transfer.engine import execute_plan
from partflow.transfer.modes import plan_one_kind

_LINE_FEED = b"\n"
_FRAGMENT_SCHEMA = """request_id BIGINT, record_no BIGINT, record_start BIGINT, chunk_no BIGINT,
    is_whole BOOLEAN, content BINARY"""


def read_records(chunks: DataFrame) -> DataFrame:
    """Read each request's chunk files as one byte stream and split it after every line feed.

    ``chunks`` needs ``request_id``, ``chunk_no``, ``path``, ``size_bytes`` and ``range_start`` (the
    offset in the stream). Chunks are read in two parallel passes: one to count records and one to
    split them. Only boundary fragments are shuffled. Content is not decoded or trimmed.
    """
    chunks, metrics = materialize_and_measure(
        chunks.select("request_id", "chunk_no", "path", "size_bytes", "range_start"),
        files=count("*"),
        size_bytes=F.sum("size_bytes"),
    )
    task_count = estimate_task_count(chunks.sparkSession, **metrics)
    partitioned = chunks.repartition(task_count, "path")
    line_counts = materialize(
        for_each_row(
            partitioned, _count_line_feeds, ["path", "size_bytes"], "ends BIGINT"
        )
    )
    numbered = with_running_aggregates(
        line_counts, ["request_id"], ["chunk_no"], sums={"ends_before": "ends"}
    )
    fragments = materialize(
        numbered.repartition(task_count, "path").mapInArrow(
            _split_records, _FRAGMENT_SCHEMA
        )
    )

    keys = ["request_id", "record_no"]
    merged = (
        fragments.where("NOT is_whole")
        .groupBy(keys)
        .agg(
            F.min("record_start").alias("record_start"),
            F.min("chunk_no").alias("first_chunk"),
            F.max("chunk_no").alias("last_chunk"),
            expr("listagg(content) WITHIN GROUP (ORDER BY record_start)").alias(
                "content"
            ),
        )
    )
    complete = fragments.where("is_whole")
    return merged.union(
        complete.select(*keys, "record_start", "chunk_no", "chunk_no", "content")
    )


def load_chunked_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Download single objects as chunks and load their lines into the ``records`` table."""
    destination = create_sandbox(spark, "load_chunked_records", folder)
    plan, store = plan_one_kind(spark, data_dir, JobType.DOWNLOAD_OBJECT_TO_CHUNKS)
    transfer = execute_plan(plan, store, destination)
    records = save_table(
        read_records(transfer.done_receipts()), f"{destination.folder}/records"
    )
    return records.select(
        "request_id",
        "record_no",
        "record_start",
        byte_size("content").alias("record_bytes"),
        md5("content").alias("md5"),
        "first_chunk",
        "last_chunk",
    )


def _count_line_feeds(files: Files, chunk: Any) -> tuple[int]:
    return (
        sum(
            block.count(_LINE_FEED)
            for block in files.read(chunk.path, 0, chunk.size_bytes)
        ),
    )


def _split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split chunks into record fragments at line feeds.

    A fragment is marked ``is_whole`` only if line feeds delimit both ends within the same block.
    """
    files = Files()
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        block_start = chunk["range_start"]
        record_no = chunk["ends_before"]
        for block in files.read(chunk["path"], 0, chunk["size_bytes"]):
            line_ends = (
                np.flatnonzero(np.frombuffer(block, np.uint8) == ord(_LINE_FEED)) + 1
            )
            offsets = np.union1d(line_ends, [0, len(block)])
            indices = np.arange(len(offsets) - 1)
            buffers = [
                None,
                pa.py_buffer(offsets.astype(np.int32)),
                pa.py_buffer(block),
            ]
            yield pa.record_batch(
                {
                    "request_id": np.full_like(indices, chunk["request_id"]),
                    "record_no": record_no + indices,
                    "record_start": block_start + offsets[:-1],
                    "chunk_no": np.full_like(indices, chunk["chunk_no"]),
                    "is_whole": (indices > 0) & (indices < len(line_ends)),
                    "content": pa.Array.from_buffers(
                        pa.binary(), len(indices), buffers
                    ),
                }
            )
            block_start = block_start + len(block)
            record_no = record_no + len(line_ends)
