"""Incrementally sync a destination that already contains an older copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    when,
    zeroifnull,
)

from partflow.conventions import SUCCESS_MARKER, PART_PREFIX
from partflow.functions.digests import EMPTY_MD5
from partflow.functions.names import join_path, has_marker_suffix, part_name
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize
from partflow.operators.prefixes import find_files_below
from partflow.operators.ranges import RANGE_COLUMNS, pack_spans
from partflow.plans.requests import read_downloads
from partflow.plans.transfers import (
    JobType,
    TransferPlan,
    plan_transfers,
    split_sources_into_spans,
)
from partflow.sources.stores import Store, read_cluster, read_object_store
from partflow.transfer.destinations import (
    Destination,
    SandboxDestination,
    create_sandbox,
)
from partflow.transfer.engine import to_pieces
from partflow.transfer.modes import plan_one_kind
from partflow.transfer.writer import Writer, flag_folders

_ENTRY_KEY = ["request_id", "dst_url", "name"]


def sync_directories(
    downloads: DataFrame, store: Store, cluster: Store, destination: Destination
) -> DataFrame:
    """Copy the members of each directory download that are missing or differ at the destination.

    Destination files with no matching source member are kept and counted as ``surplus``.
    """
    plan = plan_transfers(downloads, store.listing).only(JobType.DOWNLOAD_DIRECTORY)
    existing = materialize(
        _list_existing_files(plan, cluster).where(~has_marker_suffix("name"))
    )
    dst_digests = existing.select(*_ENTRY_KEY, struct("sha256").alias("copy"))
    action = (
        when(isnull("copy"), "added")
        .when(col("copy.sha256") == col("sha256"), "unchanged")
        .otherwise("replaced")
    )
    members = materialize(plan.numbered_sources().join(dst_digests, _ENTRY_KEY, "left"))
    src_digests = store.checksums(
        members.where("copy IS NOT NULL").select("url"), "sha256"
    )
    members = join_lookup(members, src_digests.select("url", "sha256"), ["url"], "left")
    members = materialize(members.withColumn("action", action).drop("copy", "sha256"))

    writer = Writer(downloads.sparkSession, destination)
    entry_keys = members.select(_ENTRY_KEY).union(existing.select(_ENTRY_KEY))
    if not destination.is_live:
        writer.restore(flag_folders(existing, entry_keys), cluster)
    changed = flag_folders(members.where("action != 'unchanged'"), entry_keys)
    write_results = writer.write(
        to_pieces(store.distribute(split_sources_into_spans(changed)))
    )
    writer.join(write_results, digest=False)
    writer.finish(plan.ready, marked=True)
    writer.raise_on_failure()
    return _build_sync_report(members, existing)


def sync_directory(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sync every directory download and report what was copied for each."""
    return sync_directories(
        read_downloads(spark, data_dir).where("NOT concat"),
        read_object_store(spark, data_dir),
        read_cluster(spark, data_dir),
        create_sandbox(spark, "sync_directory", folder),
    )


def overwrite_chunk_uploads(
    plan: TransferPlan, cluster: Store, store: Store, destination: SandboxDestination
) -> DataFrame:
    """Run the planned chunk uploads whose destination prefix in ``store`` is not empty.

    The success marker is deleted first and rewritten last, so readers never treat a mix of old and
    new chunks as complete. In between, changed chunks are written and stale ones deleted.

    Existing objects are restored into ``destination`` and modified there. It cannot be a live
    store, because the library deletes only what it wrote in the same run.
    """
    existing = materialize(_list_existing_files(plan, store))
    plan = plan.joined_with(existing, "request_id", "left_semi")
    entries = materialize(
        flag_folders(_diff_chunk_objects(plan, cluster, existing), existing)
    )

    writer = Writer(entries.sparkSession, destination)
    restored = writer.restore(
        entries.select(*_ENTRY_KEY, "is_folder", "action", "old.*"), store
    )
    writer.remove(restored.where(col("name") == SUCCESS_MARKER))
    changed = entries.where("action IN ('added', 'replaced') AND chunk IS NOT NULL")
    spans = pack_spans(changed.select("request_id", "dst_url", "is_folder", "chunk.*"))
    chunk_name = part_name(col("range_no"))
    write_results = writer.write(
        cluster.distribute(spans).withColumn("name", chunk_name)
    )
    writer.remove(restored.where("action = 'deleted'"))
    writer.finish(plan.ready, marked=True)
    writer.raise_on_failure()

    final_md5 = when(col("name") == SUCCESS_MARKER, EMPTY_MD5).when(
        col("action") != "deleted", coalesce("new_md5", "old_md5")
    )
    url = join_path("dst_url", "name")
    return (
        entries.join(
            restored.selectExpr(*_ENTRY_KEY, "md5 AS old_md5"), _ENTRY_KEY, "left"
        )
        .join(
            write_results.selectExpr(*_ENTRY_KEY, "md5 AS new_md5"), _ENTRY_KEY, "left"
        )
        .select("request_id", url.alias("url"), "action", final_md5.alias("md5"))
    )


def replace_chunk_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite previous uploads, delete their stale chunks and report on each object."""
    return overwrite_chunk_uploads(
        *plan_one_kind(spark, data_dir, JobType.UPLOAD_TO_CHUNK_OBJECTS),
        read_object_store(spark, data_dir),
        create_sandbox(spark, "replace_chunk_objects"),
    )


def _list_existing_files(plan: TransferPlan, store: Store) -> DataFrame:
    """List the files in ``store`` under each ready job's destination, with their checksums."""
    files = materialize(find_files_below(store.listing, plan.ready, "dst_url"))
    files = store.with_checksums(files, "sha256")
    return join_lookup(files, plan.ready.select("request_id", "dst_url"), ["dst_url"])


def _build_sync_report(members: DataFrame, existing: DataFrame) -> DataFrame:
    action = col("action")
    copied_bytes = when(action != "unchanged", col("size_bytes")).otherwise(0)
    counts = members.groupBy("request_id").agg(
        *(
            count_if(action == name).alias(name)
            for name in ("added", "replaced", "unchanged")
        ),
        F.sum(copied_bytes).alias("copied_bytes"),
    )
    surplus = zeroifnull("count") - col("replaced") - col("unchanged")
    return counts.join(
        existing.groupBy("request_id").count(), "request_id", "left"
    ).select(
        "request_id",
        "added",
        "replaced",
        "unchanged",
        surplus.alias("surplus"),
        "copied_bytes",
    )


def _diff_chunk_objects(
    plan: TransferPlan, cluster: Store, existing: DataFrame
) -> DataFrame:
    """Return the ``old`` object, new ``chunk`` and ``action`` for each name under a destination."""
    chunks = to_pieces(
        cluster.digest(split_sources_into_spans(plan.numbered_sources()), "sha256")
    )
    chunks = chunks.withColumn("range_no", col("chunk_no")).select(
        *_ENTRY_KEY, "sha256", struct("url", "src_path", *RANGE_COLUMNS).alias("chunk")
    )
    markers = plan.ready.select(
        "request_id",
        "dst_url",
        lit(SUCCESS_MARKER).alias("name"),
        sha2(lit(""), 256).alias("sha256"),
    )
    planned = chunks.unionByName(markers, allowMissingColumns=True)
    existing = existing.select(
        *_ENTRY_KEY, struct("url", "src_path", "size_bytes", "sha256").alias("old")
    )
    action = (
        when(isnull("old"), "added")
        .when(col("old.sha256") == col("sha256"), "unchanged")
        .when(isnotnull("sha256"), "replaced")
        .when(col("name").rlike(rf"^{PART_PREFIX}[0-9]+\z"), "deleted")
        .otherwise("left")
    )
    return planned.join(existing, _ENTRY_KEY, "full").withColumn("action", action)
