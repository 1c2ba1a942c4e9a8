"""Execute a transfer plan. Any mix of the six job types runs in the same few stages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from partflow.conventions import SUCCESS_MARKER
from partflow.functions.digests import EMPTY_MD5, chunked_etag
from partflow.functions.names import part_name, with_suffix
from partflow.functions.reuse import built_once
from partflow.operators.joins import join_lookup
from partflow.operators.tasks import estimate_task_count
from partflow.plans.transfers import JobType, TransferPlan, split_sources_into_spans
from partflow.sources.stores import Store
from partflow.transfer.destinations import Destination
from partflow.transfer.writer import Writer, flag_folders


@dataclass(frozen=True)
class Transfer:
    """The result of executing a transfer plan.

    ``receipts`` has one row per chunk written, ``files`` one per completed file or object
    (excluding markers), and ``finished`` one per job that was ready to run.
    """

    plan: TransferPlan
    receipts: DataFrame
    files: DataFrame
    finished: DataFrame

    def outcomes(self) -> DataFrame:
        """Return one row per request: its ``status``, ``reason`` if not done, and output totals.

        ``md5`` is the checksum of a concatenated file, set only if digests were requested.
        """
        output_stats = self.files.groupBy("request_id").agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("size_bytes"),
            F.min("md5").alias("md5"),
        )
        status = when(isnull("error"), "done").otherwise("failed")
        attempted = self.finished.withColumns(
            {"status": status, "reason": col("error")}
        )
        rejected = self.plan.jobs.where("status != 'ready'")
        rejected = rejected.withColumn("reason", coalesce("reason", "status"))
        requests = attempted.join(output_stats, "request_id", "left")
        is_done = col("status") == "done"
        return requests.unionByName(rejected, allowMissingColumns=True).select(
            "request_id",
            "src_url",
            "dst_url",
            "job",
            "status",
            "reason",
            "source_count",
            when(is_done, col("chunk_count")).alias("chunk_count"),
            zeroifnull(when(is_done, col("file_count"))).alias("file_count"),
            zeroifnull(when(is_done, col("size_bytes"))).alias("size_bytes"),
            when(is_done & col("concat"), col("md5")).alias("md5"),
            "dst_path",
        )

    def done_receipts(self) -> DataFrame:
        """Return the receipts of requests that did not fail."""
        failed = self.finished.where("error IS NOT NULL")
        return join_lookup(self.receipts, failed, ["request_id"], "left_anti")

    def files_and_markers(self) -> DataFrame:
        """Return :attr:`files` plus the success markers written after them."""
        markers = self.finished.where("marker_path IS NOT NULL").select(
            "request_id",
            with_suffix("dst_url", f"/{SUCCESS_MARKER}").alias("url"),
            col("marker_path").alias("path"),
            lit(0).alias("size_bytes"),
            lit(EMPTY_MD5).alias("md5"),
        )
        return self.files.drop("etag").unionByName(markers)

    def with_etags(self, outcomes: DataFrame) -> DataFrame:
        """Add the ``etag`` of each completed multipart upload to ``outcomes``.

        Uses the ETag reported by the store, or computes the equivalent if a folder emulates it.
        """
        computed = compute_etags(
            self.receipts.where(col("job") == JobType.UPLOAD_TO_OBJECT)
        )
        reported = self.files.where("etag IS NOT NULL").selectExpr(
            "request_id", "etag AS given"
        )
        joined = outcomes.join(computed, "request_id", "left").join(
            reported, "request_id", "left"
        )
        etag = when(col("status") == "done", coalesce("given", "etag"))
        return joined.withColumn("etag", etag).drop("given")


def execute_plan(
    plan: TransferPlan,
    store: Store,
    destination: Destination,
    digest: bool = False,
    *,
    since_ns: int | None = None,
    num_tasks: int | None = None,
) -> Transfer:
    """Copy the sources of the plan's ready jobs from ``store`` to ``destination``.

    Every chunk is checksummed as it is written. With ``digest``, concatenated files are also read
    back to compute their MD5, which takes one sequential pass per file. Files and staged chunks
    completed after ``since_ns`` are reused; see :func:`partflow.transfer.restarts.restartable`.
    """
    spark = plan.jobs.sparkSession
    num_tasks = num_tasks or estimate_task_count(
        spark, plan.ready_chunks, plan.ready_bytes
    )
    sources = plan.numbered_sources()
    if plan.keeps_subfolders:
        sources = flag_folders(
            sources, plan.only(JobType.DOWNLOAD_DIRECTORY).source_files()
        )
    with Writer(spark, destination, since_ns) as writer:
        ranges = store.distribute(
            split_sources_into_spans(sources), num_tasks, plan.ready_chunks
        )
        receipts = writer.write(to_pieces(ranges))
        files = writer.join(receipts, digest)
        return Transfer(
            plan, receipts, files, writer.finish(plan.ready, marked=~col("concat"))
        )


def to_pieces(ranges: DataFrame) -> DataFrame:
    """Add the output name and offset to each range of a plan's numbered sources.

    Upload chunks are numbered from 1. File N of a directory is staged as part-N, or as part-N.0,
    part-N.1, etc. if it is split into ranges.
    """
    return ranges.withColumns(_piece_columns())


@built_once
def _piece_columns() -> dict[str, Column]:
    is_upload = col("direction") == "upload"
    concat = col("concat")
    keeps_names = col("job") == JobType.DOWNLOAD_DIRECTORY
    is_split = col("range_count") > 1
    is_dir_job = keeps_names | (col("job") == JobType.DOWNLOAD_DIRECTORY_TO_FILE)
    chunk_no = is_upload.cast("int") + col("chunks_before") + col("range_no")
    name_parts = part_name(col("files_before")), when(is_split, col("range_no"))
    staged_name = when(is_dir_job, concat_ws(".", *name_parts)).otherwise(
        part_name(chunk_no)
    )
    return {
        "chunk_no": chunk_no,
        "name": when(keeps_names, col("name")).when(~concat, part_name(chunk_no)),
        "staged_name": when(concat | (keeps_names & is_split), staged_name),
        "resumable": concat & ~is_upload,
        "dst_offset": when(concat, col("bytes_before")).otherwise(0)
        + col("range_start"),
        "file_bytes": when(concat, col("source_bytes")).otherwise(col("size_bytes")),
    }


def compute_etags(receipts: DataFrame) -> DataFrame:
    """Compute each upload's ``etag`` from its receipts.

    The store's chunk limit bounds the size of the collected list.
    """
    chunks = sort_array(collect_list(struct("chunk_no", "md5")))
    manifests = receipts.groupBy("request_id").agg(chunks.alias("chunks"))
    return manifests.select("request_id", chunked_etag("chunks.md5").alias("etag"))
