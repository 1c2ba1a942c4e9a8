"""Resume, complete or abort open multipart uploads.

An upload is identified by ``(upload_id, dst_url)`` in the table of received chunks. Aborting an
upload omits its rows from the next version of that table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    max_by,
    md5,
    sha2,
    struct,
    unix_micros,
    when,
)

from partflow.conventions import ABANDONED_AFTER_HOURS, MAX_UPLOAD_CHUNKS
from partflow.functions.digests import byte_size
from partflow.functions.sizes import bigint
from partflow.functions.times import HOUR
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import (
    materialize,
    materialize_and_measure,
    save_table,
)
from partflow.plans.transfers import JobType, TransferPlan, split_sources_into_spans
from partflow.recovery.rebuild import (
    ChunkSource,
    files_to_chunks,
    reuse_existing_chunks,
    rebuild_files,
)
from partflow.sources.stores import Store, TableStore
from partflow.sources.tables import read_table
from partflow.transfer.destinations import Destination, create_sandbox
from partflow.transfer.engine import to_pieces, compute_etags
from partflow.transfer.modes import plan_one_kind
from partflow.workspace import resolve_output_folder

_UPLOAD_KEY = ["upload_id", "dst_url"]


def get_latest_chunks(received: DataFrame) -> DataFrame:
    """Return metadata for the latest version of each chunk in each upload."""
    latest = received.groupBy(
        *_UPLOAD_KEY, col("chunk_no").cast("long").alias("chunk_no")
    ).agg(
        max_by(byte_size("content"), "uploaded_at").alias("size_bytes"),
        max_by(sha2("content", 256), "uploaded_at").alias("sha256"),
        F.max("uploaded_at").alias("uploaded_at"),
    )
    return latest.withColumns(
        {"url": _chunk_url(), "src_path": lit(None).cast("string")}
    )


def build_chunk_store(received: DataFrame) -> Store:
    """Build a store of received chunk content, keyed by ``url`` as in :func:`get_latest_chunks`."""
    return TableStore(
        received.select(_chunk_url().alias("url"), "content"), has_repeats=True
    )


def resume_uploads(
    plan: TransferPlan,
    cluster: Store,
    received: DataFrame,
    destination: Destination,
    remaining_folder: str,
) -> DataFrame:
    """Resume and complete the latest open upload, if any, for each planned destination URL.

    An existing chunk is 'kept' if it matches the planned one, otherwise 'replaced' or 'dropped';
    missing chunks are 'sent'. All uploads to a completed URL are then closed: only chunks for other
    URLs are written to ``remaining_folder``.
    """
    latest_uploads = received.groupBy("dst_url").agg(
        F.max("upload_id").alias("upload_id")
    )
    plan = plan.joined_with(latest_uploads, "dst_url")
    resumed = plan.jobs.select("request_id", *_UPLOAD_KEY)
    resumed_chunks = join_lookup(received, resumed, _UPLOAD_KEY, "left_semi")
    existing = join_lookup(
        get_latest_chunks(resumed_chunks), resumed, _UPLOAD_KEY, keys_like=received
    ).select(
        "request_id",
        "upload_id",
        "chunk_no",
        struct("url", "src_path", "sha256").alias("held"),
    )
    planned = to_pieces(
        cluster.digest(split_sources_into_spans(plan.numbered_sources()), "sha256")
    )
    action = (
        when(isnull("held"), "sent")
        .when(isnull("sha256"), "dropped")
        .when(col("held.sha256") == col("sha256"), "kept")
        .otherwise("replaced")
    )
    chunks = planned.join(existing, ["request_id", "upload_id", "chunk_no"], "full")
    chunks = materialize(chunks.withColumn("action", action))
    objects = rebuild_files(
        destination,
        ChunkSource(
            build_chunk_store(resumed_chunks),
            reuse_existing_chunks(chunks.where("action = 'kept'")),
        ),
        ChunkSource(cluster, chunks.where("action IN ('sent', 'replaced')")),
    ).files

    remaining_chunks = join_lookup(received, resumed, ["dst_url"], "left_anti")
    save_table(remaining_chunks.select(received.columns), remaining_folder)
    report = chunks.selectExpr(
        "request_id", "chunk_no", "upload_id", "action", "range_bytes AS size_bytes"
    )
    digests = objects.selectExpr("request_id", "md5 AS object_md5")
    return join_lookup(report, digests, ["request_id"])


def resume_upload(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Resume all interrupted multipart uploads and report on each planned or existing chunk."""
    destination = create_sandbox(spark, "resume_upload", folder)
    return resume_uploads(
        *plan_one_kind(spark, data_dir, JobType.UPLOAD_TO_OBJECT),
        read_table(spark, data_dir, "upload_chunks"),
        destination,
        f"{destination.folder}/upload_chunks",
    )


def complete_uploads(
    received: DataFrame, destination: Destination, manifest_folder: str
) -> DataFrame:
    """Commit uploads with chunks numbered contiguously from 1 and within the limit; abort the rest.

    The chunk numbers and ETags of the committed objects are written to ``manifest_folder``.
    """
    latest_chunks = materialize(
        get_latest_chunks(received).drop("sha256", "uploaded_at")
    )
    chunk_count = count("*")
    is_contiguous = (F.min("chunk_no") == 1) & (F.max("chunk_no") == chunk_count)
    can_commit = is_contiguous & (chunk_count <= MAX_UPLOAD_CHUNKS)
    uploads = latest_chunks.groupBy(_UPLOAD_KEY).agg(
        chunk_count.alias("chunk_count"),
        F.sum("size_bytes").alias("size_bytes"),
        when(can_commit, "done").otherwise("aborted").alias("status"),
    )
    request_id = concat_ws("-", "upload_id", md5("dst_url"))
    uploads = materialize(uploads.withColumn("request_id", request_id))

    completed = uploads.where("status = 'done'").select(*_UPLOAD_KEY, "request_id")
    chunks = files_to_chunks(
        join_lookup(latest_chunks, completed, _UPLOAD_KEY)
    ).withColumn("block_bytes", bigint(None))
    write_results, objects = rebuild_files(
        destination, ChunkSource(build_chunk_store(received), chunks)
    )

    etags = write_results.selectExpr("request_id", "chunk_no", "md5 AS etag")
    manifests = join_lookup(etags, completed, ["request_id"])
    save_table(manifests.select(*_UPLOAD_KEY, "chunk_no", "etag"), manifest_folder)
    digests = objects.select("request_id", "md5").join(
        compute_etags(write_results), "request_id"
    )
    return uploads.join(digests, "request_id", "left").drop("request_id")


def complete_open_uploads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Commit or abort every open upload and report the outcome of each."""
    destination = create_sandbox(spark, "complete_open_uploads", folder)
    received = read_table(spark, data_dir, "upload_chunks")
    return complete_uploads(received, destination, f"{destination.folder}/manifests")


def abort_idle_uploads(
    received: DataFrame, remaining_folder: str, idle_hours: int = ABANDONED_AFTER_HOURS
) -> DataFrame:
    """Abort uploads idle for more than ``idle_hours`` as of the table's latest chunk timestamp.

    The chunks of all other uploads are written to ``remaining_folder``.
    """
    uploads = (
        get_latest_chunks(received)
        .groupBy(_UPLOAD_KEY)
        .agg(
            F.max("uploaded_at").alias("last_upload_at"),
            count("*").alias("chunk_count"),
            F.sum("size_bytes").alias("freed_bytes"),
        )
    )
    last_upload_micros = unix_micros("last_upload_at")
    uploads, metrics = materialize_and_measure(uploads, now=F.max(last_upload_micros))
    stale_uploads = uploads.where(
        last_upload_micros < metrics["now"] - idle_hours * HOUR
    )
    remaining_chunks = join_lookup(received, stale_uploads, _UPLOAD_KEY, "left_anti")
    save_table(remaining_chunks.select(received.columns), remaining_folder)
    return stale_uploads


def abort_stale_uploads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Abort uploads that failed jobs have left idle for over a week, and report the space freed."""
    received = read_table(spark, data_dir, "upload_chunks")
    return abort_idle_uploads(
        received, resolve_output_folder(spark, "upload_chunks", folder)
    )


def _chunk_url() -> Column:
    """Build a URL from the three columns that uniquely identify a received chunk's content."""
    return concat_ws("/", "upload_id", "chunk_no", unix_micros("uploaded_at"))
