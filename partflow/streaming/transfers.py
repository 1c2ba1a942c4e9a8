"""Streaming transfer jobs that process a request queue or upload new files as they arrive."""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, nullifzero, regexp_replace
from pyspark.sql.streaming import StreamingQuery

from partflow.conventions import STAGING_SUFFIX, STORE_SCHEME
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize
from partflow.plans.requests import check_requests
from partflow.plans.transfers import plan_per_file_transfers, plan_transfers
from partflow.sources.stored_table import StoredTable
from partflow.sources.stores import Store, TableStore, read_both_stores, read_cluster
from partflow.streaming.feeds import read_table_stream, start
from partflow.transfer.destinations import Destination, LiveDestination, create_sandbox
from partflow.transfer.engine import execute_plan
from partflow.transfer.queue import OUTCOME_SCHEMA
from partflow.transfer.restarts import restartable
from partflow.workspace import resolve_output_folder, temporary_scratch

_STAGED_OR_HIDDEN = f"{re.escape(STAGING_SUFFIX)}/|/[_.]"


def open_request_outcomes_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table that :func:`serve_requests` maintains in ``folder``."""
    schema = f"{OUTCOME_SCHEMA}, deliveries BIGINT"
    return StoredTable(spark, f"{folder}/outcomes", schema, ["request_id"])


def serve_requests(
    requests: DataFrame,
    store: Store,
    cluster_listing: DataFrame,
    destination: Destination,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Execute each request on first delivery. Duplicates only increment its delivery count.

    Both listings are materialized once at startup and are not refreshed between batches.
    """
    outcomes = open_request_outcomes_table(requests.sparkSession, folder)
    listing = materialize(store.listing)
    cluster_listing = materialize(cluster_listing.select("url"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if outcomes.has(batch_id):
            return
        stored = outcomes.lookup(batch.select("request_id"))
        new_requests = materialize(
            check_requests(batch).join(stored, "request_id", "left_anti")
        )
        plan = plan_transfers(new_requests, listing, cluster_listing)
        with restartable(batch.sparkSession, folder, batch_id) as since_ns:
            new_outcomes = execute_plan(
                plan, store, destination, since_ns=since_ns
            ).outcomes()
            new_outcomes = new_outcomes.withColumn("deliveries", lit(0)).select(
                outcomes.columns
            )
            batch_outcomes = stored.union(new_outcomes).join(
                batch.groupBy("request_id").count(), "request_id"
            )
            updates = batch_outcomes.withColumn(
                "deliveries", expr("deliveries + count")
            )
            outcomes.commit(batch_id, updates)

    return start(requests, folder, process_batch, trigger_interval)


def stream_transfer_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process all queued requests as a stream and return all outcomes."""
    destination = create_sandbox(spark, "served_requests", folder)
    serve_requests(
        read_table_stream(spark, data_dir, "transfer_requests", destination.folder),
        read_both_stores(spark, data_dir),
        read_cluster(spark, data_dir).listing,
        destination,
        destination.folder,
    ).awaitTermination()
    outcomes = open_request_outcomes_table(spark, destination.folder).read()
    return outcomes.select("request_id", "job", "status", "size_bytes", "deliveries")


def open_upload_outcomes_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table that :func:`upload_incoming_files` maintains in ``folder``."""
    schema = (
        "url STRING, status STRING, chunk_count BIGINT, size_bytes BIGINT, etag STRING"
    )
    return StoredTable(spark, f"{folder}/outcomes", schema, ["url"])


def upload_incoming_files(
    files: DataFrame,
    destination: Destination,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upload each file in the stream as one object, keyed by its URL without the scheme.

    Hidden files and files in staging directories are skipped. Failed uploads are queued, with their
    content, in the ``waiting`` table and retried at startup and with every batch.
    """
    spark = files.sparkSession
    outcomes = open_upload_outcomes_table(spark, folder)
    schema = "url STRING, block_bytes BIGINT, content BINARY, live BOOLEAN"
    retry_queue = StoredTable(spark, f"{folder}/waiting", schema, ["url"])
    object_url = regexp_replace("url", "^([A-Za-z0-9]+://)?", STORE_SCHEME)

    def upload_batch(
        batch: DataFrame,
        step_id: int | str,
        record_outcomes: Callable[[DataFrame], None],
    ) -> None:
        """Upload a batch of files and record their outcomes.

        A failed file is queued for retry before its outcome is recorded, and only dequeued after.
        """
        store = TableStore(batch)
        plan = plan_per_file_transfers(store.listing, "upload", object_url, concat=True)
        with restartable(spark, folder, step_id) as since_ns:
            transfer = execute_plan(plan, store, destination, since_ns=since_ns)
            failed_urls = transfer.finished.where("error IS NOT NULL").selectExpr(
                "src_url AS url"
            )
            if not failed_urls.isEmpty():
                failed_files = join_lookup(
                    batch, failed_urls, ["url"], "left_semi", hot_keys=False
                )
                retry_queue.commit(
                    retry_queue.next_batch(), failed_files.withColumn("live", lit(True))
                )
            results = transfer.with_etags(transfer.outcomes()).withColumnRenamed(
                "src_url", "url"
            )
            record_outcomes(results.withColumn("size_bytes", nullifzero("size_bytes")))

    def retry_failed_uploads() -> None:
        if (
            None in (outcomes.last_batch(), retry_queue.last_batch())
            or retry_queue.read().isEmpty()
        ):
            return
        pending_files = materialize(retry_queue.read())
        upload_batch(pending_files, f"retry-{outcomes.last_batch()}", outcomes.amend)
        resolved = outcomes.lookup(pending_files.select("url")).where(
            "status != 'failed'"
        )
        tombstone = {"block_bytes": lit(None), "content": lit(None), "live": lit(False)}
        retry_queue.commit(retry_queue.next_batch(), resolved.withColumns(tombstone))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if outcomes.has(batch_id):
            return
        retry_failed_uploads()
        upload_batch(batch, batch_id, partial(outcomes.commit, batch_id))

    with temporary_scratch(spark):
        retry_failed_uploads()
    return start(
        files.where(~col("url").rlike(_STAGED_OR_HIDDEN)),
        folder,
        process_batch,
        trigger_interval,
    )


def stream_upload_new_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upload cluster files to the ``objects`` directory as a stream and return all outcomes."""
    folder = resolve_output_folder(spark, "uploaded_files", folder)
    files = read_table_stream(spark, data_dir, "cluster_files", folder)
    destination = LiveDestination({STORE_SCHEME: f"{folder}/objects"})
    upload_incoming_files(files, destination, folder).awaitTermination()
    return open_upload_outcomes_table(spark, folder).read()
