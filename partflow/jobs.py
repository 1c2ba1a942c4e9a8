"""Job registry. Each job takes a SparkSession and a data directory, and returns a report."""

from partflow.audit import checksums, copies, inventory, listings, range_digests, trees
from partflow.plans import downloads, mirror, ordering, requests, sources, uploads
from partflow.recovery import open_uploads, refresh, repair, stopped_downloads
from partflow.streaming import catalog, runs, transfers
from partflow.telemetry import (
    changes,
    faults,
    forecasts,
    ledger,
    lineage,
    receipts,
    throughput,
)
from partflow.transfer import (
    chains,
    datasets,
    gathering,
    modes,
    publishing,
    queue,
    rechunk,
    records,
    round_trip,
)

JOBS_BY_TOPIC = {
    "Transfer": (
        queue.run_transfer_requests,
        queue.preview_transfer_requests,
        chains.run_chained_requests,
        modes.download_object_to_chunks,
        modes.download_object_to_file,
        modes.download_directory,
        modes.download_directory_to_file,
        modes.upload_to_object,
        modes.upload_to_chunk_objects,
        gathering.upload_matching_files,
        publishing.publish_table_as_object,
        records.load_chunked_records,
        rechunk.rechunk_directory,
        datasets.copy_dataset_files,
        round_trip.verify_round_trip,
    ),
    "Recover": (
        stopped_downloads.resume_download,
        stopped_downloads.commit_staged_chunks,
        open_uploads.resume_upload,
        open_uploads.complete_open_uploads,
        open_uploads.abort_stale_uploads,
        refresh.sync_directory,
        refresh.replace_chunk_objects,
        repair.repair_damaged_files,
    ),
    "Plan": (
        requests.validate_requests,
        requests.parse_transfer_urls,
        sources.classify_sources,
        sources.list_source_members,
        ordering.find_destination_conflicts,
        ordering.schedule_request_waves,
        downloads.plan_byte_ranges,
        downloads.plan_concat_layout,
        downloads.number_listing,
        downloads.check_concat_precondition,
        downloads.fit_chunk_size,
        downloads.compare_chunk_sizes,
        downloads.batch_small_objects,
        downloads.balance_ranges_over_workers,
        uploads.plan_upload_splits,
        uploads.check_upload_limits,
        mirror.plan_mirror_sync,
        mirror.plan_mirror_local_copies,
    ),
    "Audit": (
        checksums.read_object_ranges,
        checksums.digest_objects,
        checksums.find_duplicate_objects,
        copies.verify_directory_copies,
        copies.verify_chunked_copies,
        range_digests.verify_by_range_digests,
        trees.directory_tree_digests,
        trees.find_identical_directories,
        listings.audit_success_markers,
        listings.audit_chunk_sequences,
        listings.find_leftover_staging,
        inventory.directory_usage,
        inventory.sample_ranges_for_audit,
        inventory.approx_size_quantiles,
        inventory.approx_distinct_contents,
        inventory.approx_busy_directories,
    ),
    "Learn from past runs": (
        ledger.merge_receipt_ledger,
        receipts.plan_run_restart,
        receipts.build_upload_manifests,
        receipts.audit_range_coverage,
        receipts.find_conflicting_receipts,
        throughput.run_throughput,
        throughput.scaling_efficiency,
        throughput.peak_concurrency,
        throughput.bandwidth_timeline,
        faults.find_straggler_chunks,
        faults.node_failure_rates,
        faults.retry_outcomes,
        changes.find_sources_changed_in_flight,
        lineage.trace_copy_lineage,
        lineage.group_replica_sets,
        lineage.find_racing_runs,
        forecasts.fit_chunk_time_model,
        forecasts.predict_run_duration,
        forecasts.predict_attempt_failure,
    ),
    "Stream": (
        transfers.stream_transfer_requests,
        transfers.stream_upload_new_files,
        runs.stream_run_progress,
        runs.stream_throughput_windows,
        runs.stream_run_stalls,
        catalog.stream_object_catalog,
        catalog.stream_ready_directories,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
