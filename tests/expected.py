"""Reference SQL for the expected output of each job that can be expressed in SQL."""

from partflow.audit import sql as audit
from partflow.plans import sql as plans
from partflow.recovery import sql as recovery
from partflow.streaming import sql as streaming
from partflow.telemetry import sql as telemetry
from partflow.transfer import sql as transfer

EXPECTED_SQL = {
    "run_transfer_requests": transfer.REQUEST_OUTCOMES_SQL,
    "preview_transfer_requests": transfer.REQUEST_PREVIEW_SQL,
    "rechunk_directory": transfer.RECHUNKED_DIRECTORIES_SQL,
    "resume_download": recovery.RESUMED_DOWNLOAD_CHUNKS_SQL,
    "commit_staged_chunks": recovery.COMMITTED_STAGING_SQL,
    "resume_upload": recovery.RESUMED_UPLOAD_CHUNKS_SQL,
    "complete_open_uploads": recovery.COMPLETED_UPLOADS_SQL,
    "abort_stale_uploads": recovery.STALE_UPLOADS_SQL,
    "replace_chunk_objects": recovery.REPLACED_CHUNK_OBJECTS_SQL,
    "sync_directory": recovery.SYNCED_DIRECTORIES_SQL,
    "repair_damaged_files": recovery.REPAIRED_FILES_SQL,
    "validate_requests": plans.VALIDATED_REQUESTS_SQL,
    "parse_transfer_urls": plans.URL_PARTS_SQL,
    "classify_sources": plans.SOURCE_KINDS_SQL,
    "list_source_members": plans.MEMBER_TARGETS_SQL,
    "plan_byte_ranges": plans.BYTE_RANGES_SQL,
    "plan_concat_layout": plans.CONCAT_LAYOUT_SQL,
    "number_listing": plans.NUMBERED_OBJECTS_SQL,
    "check_concat_precondition": plans.CONCAT_ELIGIBILITY_SQL,
    "fit_chunk_size": plans.MIN_CHUNK_SIZES_SQL,
    "compare_chunk_sizes": plans.CHUNK_SIZE_COMPARISON_SQL,
    "batch_small_objects": plans.SMALL_OBJECT_BATCHES_SQL,
    "balance_ranges_over_workers": plans.WORKER_ASSIGNMENT_SQL,
    "plan_upload_splits": plans.UPLOAD_SPLITS_SQL,
    "check_upload_limits": plans.UPLOAD_VALIDATION_SQL,
    "plan_mirror_sync": plans.MIRROR_DIFFERENCES_SQL,
    "plan_mirror_local_copies": plans.LOCAL_COPIES_SQL,
    "read_object_ranges": audit.RANGE_DIGESTS_SQL,
    "digest_objects": audit.OBJECT_DIGESTS_SQL,
    "find_duplicate_objects": audit.DUPLICATES_SQL,
    "verify_directory_copies": audit.DIRECTORY_COPY_STATES_SQL,
    "verify_chunked_copies": audit.CHUNKED_COPY_STATES_SQL,
    "audit_success_markers": audit.MARKER_STATES_SQL,
    "audit_chunk_sequences": audit.CHUNK_SEQUENCES_SQL,
    "find_leftover_staging": audit.LEFTOVER_STAGING_SQL,
    "directory_usage": audit.PREFIX_USAGE_SQL,
    "sample_ranges_for_audit": audit.RANGE_SAMPLE_SQL,
    "approx_busy_directories": audit.BUSY_DIRECTORIES_SQL,
    "merge_receipt_ledger": telemetry.LEDGER_SQL,
    "plan_run_restart": telemetry.CHUNK_GAPS_SQL,
    "build_upload_manifests": telemetry.UPLOAD_MANIFESTS_SQL,
    "audit_range_coverage": telemetry.RANGE_COVERAGE_SQL,
    "find_conflicting_receipts": telemetry.CONFLICTING_CHUNKS_SQL,
    "run_throughput": telemetry.RUN_RATES_SQL,
    "scaling_efficiency": telemetry.SCALING_CURVES_SQL,
    "peak_concurrency": telemetry.CONCURRENCY_SQL,
    "bandwidth_timeline": telemetry.BANDWIDTH_BY_MINUTE_SQL,
    "find_straggler_chunks": telemetry.STRAGGLERS_SQL,
    "node_failure_rates": telemetry.FAILURE_RATES_SQL,
    "retry_outcomes": telemetry.RETRY_RESULTS_SQL,
    "find_sources_changed_in_flight": telemetry.CHANGES_IN_FLIGHT_SQL,
    "trace_copy_lineage": telemetry.COPY_LINEAGE_SQL,
    "group_replica_sets": telemetry.REPLICA_SETS_SQL,
    "find_racing_runs": telemetry.CONCURRENT_WRITES_SQL,
    "fit_chunk_time_model": telemetry.CHUNK_TIME_REGRESSIONS_SQL,
    "stream_transfer_requests": streaming.SERVED_REQUESTS_SQL,
    "stream_upload_new_files": streaming.UPLOADED_FILES_SQL,
    "stream_run_progress": streaming.RUN_PROGRESS_SQL,
    "stream_throughput_windows": streaming.THROUGHPUT_WINDOWS_SQL,
    "stream_run_stalls": streaming.RUN_STALLS_SQL,
    "stream_object_catalog": streaming.OBJECT_CATALOG_SQL,
    "stream_ready_directories": streaming.READY_DIRECTORIES_SQL,
}
