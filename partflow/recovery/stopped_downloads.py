"""Recover downloads that were interrupted during chunk staging or just before concatenation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    isnotnull,
    isnull,
    md5,
    struct,
    when,
)

from partflow.conventions import SUCCESS_MARKER, STAGING_SUFFIX
from partflow.functions.names import (
    directory_of,
    basename,
    part_number,
    with_suffix,
    without_suffix,
)
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize
from partflow.operators.prefixes import find_files_below, flag_occupied
from partflow.plans.transfers import JobType, TransferPlan, split_sources_into_spans
from partflow.recovery.rebuild import (
    ChunkSource,
    files_to_chunks,
    reuse_existing_chunks,
    rebuild_files,
)
from partflow.sources.stores import Store, read_cluster
from partflow.transfer.destinations import Destination, create_sandbox
from partflow.transfer.engine import to_pieces
from partflow.transfer.modes import plan_one_kind


def resume_downloads(
    plan: TransferPlan, store: Store, cluster: Store, destination: Destination
) -> DataFrame:
    """Resume the plan's concatenated downloads that have a staging folder in ``cluster``.

    A staged chunk is 'kept' if it matches its source range. Other ranges are 'replaced' or
    'fetched' from ``store`` into the same folder, so the job is safe to interrupt and rerun. Once
    the file is committed, everything this run staged is deleted. Real (non-sandbox) files from the
    interrupted attempt are left in place.
    """
    folders = plan.ready.select(
        with_suffix("dst_url", STAGING_SUFFIX).alias("staging_url")
    )
    staged = materialize(find_files_below(cluster.listing, folders, "staging_url"))
    staged = materialize(
        cluster.with_checksums(staged, "sha256").select(
            without_suffix("staging_url", STAGING_SUFFIX).alias("dst_url"),
            col("name").alias("staged_name"),
            struct("url", "src_path", "sha256").alias("held"),
        )
    )
    plan = plan.joined_with(staged, "dst_url", "left_semi")
    expected = to_pieces(
        store.digest(split_sources_into_spans(plan.numbered_sources()), "sha256")
    )
    action = (
        when(isnull("held"), "fetched")
        .when(col("held.sha256") == col("sha256"), "kept")
        .otherwise("replaced")
    )
    chunks = expected.join(staged, ["dst_url", "staged_name"], "left")
    chunks = materialize(chunks.withColumn("action", action))
    files = rebuild_files(
        destination,
        ChunkSource(cluster, reuse_existing_chunks(chunks.where("action = 'kept'"))),
        ChunkSource(store, chunks.where("action != 'kept'")),
        resumable=True,
    ).files
    report = chunks.selectExpr(
        "request_id", "chunk_no", "range_bytes AS size_bytes", "action"
    )
    return join_lookup(
        report, files.selectExpr("request_id", "md5 AS file_md5"), ["request_id"]
    )


def resume_download(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Resume every interrupted object-to-file download and return a per-chunk report."""
    plan, store = plan_one_kind(spark, data_dir, JobType.DOWNLOAD_OBJECT_TO_FILE)
    destination = create_sandbox(spark, "resume_download", folder)
    return resume_downloads(plan, store, read_cluster(spark, data_dir), destination)


def commit_staging_folders(cluster: Store, destination: Destination) -> DataFrame:
    """Concatenate each staging folder that has a success marker and contiguous chunks from 0.

    Other folders are skipped with status 'exists', 'unfinished', 'gap' or 'unreadable'.
    A sandbox staging folder is deleted once its file is committed. A real one is only read,
    because this run did not create it.
    """
    suffix = f"{STAGING_SUFFIX}/"
    directory = directory_of("url")
    entries = materialize(
        cluster.listing.where(directory.endswith(suffix)).withColumns(
            {
                "dst_url": without_suffix(directory, suffix),
                "chunk_no": part_number(basename("url")),
            }
        )
    )
    folders = materialize(_classify_staging_folders(entries, cluster.listing))
    complete_folders = folders.where("status = 'done'").select(
        "dst_url", md5("dst_url").alias("request_id"), "block_bytes"
    )
    chunks = entries.where("chunk_no IS NOT NULL").drop("block_bytes")
    chunks = files_to_chunks(join_lookup(chunks, complete_folders, ["dst_url"]))
    files = rebuild_files(
        destination, ChunkSource(cluster, chunks), resumable=True
    ).files
    committed_files = files.selectExpr("url AS dst_url", "size_bytes", "md5")
    return folders.drop("block_bytes").join(committed_files, "dst_url", "left")


def commit_staged_chunks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Commit downloads that were interrupted after staging and return a per-folder report."""
    destination = create_sandbox(spark, "commit_staged_chunks", folder)
    return commit_staging_folders(read_cluster(spark, data_dir), destination)


def _classify_staging_folders(entries: DataFrame, listing: DataFrame) -> DataFrame:
    count = F.count("chunk_no")
    folders = entries.groupBy("dst_url").agg(
        count.alias("chunk_count"),
        ((count_distinct("chunk_no") == count) & (F.max("chunk_no") < count)).alias(
            "gapless"
        ),
        bool_or(basename("url") == SUCCESS_MARKER).alias("marked"),
        bool_or(isnotnull("chunk_no") & isnull("size_bytes")).alias("unreadable"),
        F.max("block_bytes").alias("block_bytes"),
    )
    status = (
        when(col("occupied"), "exists")
        .when(~col("marked"), "unfinished")
        .when(~col("gapless"), "gap")
        .when(col("unreadable"), "unreadable")
        .otherwise("done")
    )
    flagged = flag_occupied(folders.where("chunk_count > 0"), "dst_url", listing, "url")
    return flagged.select(
        "dst_url", "chunk_count", status.alias("status"), "block_bytes"
    )
