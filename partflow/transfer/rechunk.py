"""Rewrite a directory of variable-size objects as fixed-size chunks a download can concatenate."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from partflow.functions.names import part_name
from partflow.functions.sizes import int_div
from partflow.operators.ranges import Cut, split_into_spans
from partflow.plans.requests import read_downloads
from partflow.plans.transfers import JobType, plan_transfers
from partflow.sources.stores import Store, read_object_store
from partflow.transfer.destinations import Destination, create_sandbox
from partflow.transfer.writer import Writer


def rechunk(downloads: DataFrame, store: Store, destination: Destination) -> DataFrame:
    """Split each directory-to-file download's concatenated members into files of ``chunk_bytes``.

    A chunk contained in one member is written directly. A chunk that spans members is staged in
    pieces and then concatenated, so no task has to buffer a whole chunk.
    """
    plan = plan_transfers(downloads, store.listing).only(
        JobType.DOWNLOAD_DIRECTORY_TO_FILE
    )
    plan = replace(plan, jobs=plan.jobs.replace("uneven", "ready", subset="status"))
    members = plan.numbered_sources().where("size_bytes > 0")
    spans = split_into_spans(
        members, Cut.aligned(col("chunk_bytes"), col("bytes_before"))
    )

    with Writer(downloads.sparkSession, destination) as writer:
        receipts = writer.write(_to_pieces(store.distribute(spans)))
        files = writer.join(receipts)
        writer.finish(plan.ready, marked=True)
    writer.raise_on_failure()

    member_stats = receipts.groupBy("request_id", "target_url", "chunk_no").agg(
        count("*").alias("member_count"), F.min("url").alias("first_member")
    )
    chunks = files.join(
        member_stats.withColumnRenamed("target_url", "url"), ["request_id", "url"]
    )
    return chunks.select(
        "request_id", "chunk_no", "size_bytes", "md5", "member_count", "first_member"
    )


def rechunk_directory(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write block-aligned chunks for each directory-to-file request and return a row per chunk."""
    return rechunk(
        read_downloads(spark, data_dir).where("concat"),
        read_object_store(spark, data_dir),
        create_sandbox(spark, "rechunk_directory", folder),
    )


def _to_pieces(ranges: DataFrame) -> DataFrame:
    chunk_bytes = col("chunk_bytes")
    global_offset = col("bytes_before") + col("range_start")
    chunk_no = int_div(global_offset, chunk_bytes)
    dst_offset = global_offset % chunk_bytes
    file_bytes = least(chunk_bytes, col("source_bytes") - (global_offset - dst_offset))
    return ranges.withColumns(
        {
            "chunk_no": chunk_no,
            "name": part_name(chunk_no),
            "staged_name": when(
                col("range_bytes") < file_bytes, global_offset.cast("string")
            ),
            "dst_offset": dst_offset,
            "file_bytes": file_bytes,
        }
    )
