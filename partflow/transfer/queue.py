"""Process a queue of transfer requests of any job type and record each outcome."""

from pyspark.sql import DataFrame, SparkSession

from partflow.plans.requests import check_requests, read_requests
from partflow.plans.transfers import plan_transfers
from partflow.sources.stored_table import StoredTable
from partflow.sources.stores import Store, read_both_stores, read_cluster
from partflow.sources.tables import read_table
from partflow.transfer.destinations import Destination, create_sandbox
from partflow.transfer.engine import execute_plan
from partflow.transfer.restarts import restartable
from partflow.workspace import temporary_scratch

OUTCOME_SCHEMA = """request_id BIGINT, src_url STRING, dst_url STRING, job STRING, status STRING,
    reason STRING, file_count BIGINT, size_bytes BIGINT, dst_path STRING"""


def process_pending_requests(
    raw_requests: DataFrame,
    store: Store,
    cluster_listing: DataFrame,
    destination: Destination,
    outcomes: StoredTable,
) -> None:
    """Execute new and previously failed requests, and record their outcomes.

    All requests are planned against the same listings, so none sees another's output. A run
    interrupted at any point resumes without rewriting completed files or staged chunks.
    """
    spark = raw_requests.sparkSession
    batch_id = outcomes.next_batch()
    processed_ids = outcomes.read().where("status != 'failed'").select("request_id")
    pending = check_requests(raw_requests).join(
        processed_ids, "request_id", "left_anti"
    )
    with temporary_scratch(spark), restartable(
        spark, outcomes.folder, batch_id
    ) as since_ns:
        plan = plan_transfers(pending, store.listing, cluster_listing)
        outcomes.commit(
            batch_id,
            execute_plan(plan, store, destination, since_ns=since_ns).outcomes(),
        )


def run_transfer_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate and execute every request, and report its job type, status, file count and size.

    Rerunning with the same ``folder`` resumes the previous run.
    """
    destination = create_sandbox(spark, "transfers", folder)
    outcomes = StoredTable(
        spark, f"{destination.folder}/outcomes", OUTCOME_SCHEMA, ["request_id"]
    )
    process_pending_requests(
        read_table(spark, data_dir, "transfer_requests"),
        read_both_stores(spark, data_dir),
        read_cluster(spark, data_dir).listing,
        destination,
        outcomes,
    )
    return outcomes.read().select(
        "request_id", "job", "status", "file_count", "size_bytes"
    )


def preview_transfer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the queue: report each request's job type and planned work or rejection reason."""
    plan = plan_transfers(
        read_requests(spark, data_dir),
        read_both_stores(spark, data_dir).listing,
        read_cluster(spark, data_dir).listing,
    )
    return plan.preview()
