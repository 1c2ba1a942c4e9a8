"""Run a workflow of dependent transfers, where later requests read the output of earlier ones."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    substr,
    substring_index,
    unhex,
    when,
    zeroifnull,
)

from partflow.functions.digests import EMPTY_MD5
from partflow.operators.hashing import streamed_md5
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize, materialize_and_measure
from partflow.operators.prefixes import flag_occupied
from partflow.operators.running import with_running_aggregates
from partflow.plans.requests import check_requests
from partflow.plans.transfers import plan_transfers
from partflow.sources.stored_table import StoredTable
from partflow.sources.stores import FileStore, Store, read_both_stores, read_cluster
from partflow.sources.tables import read_table
from partflow.transfer.destinations import SandboxDestination, create_sandbox
from partflow.transfer.engine import execute_plan
from partflow.transfer.restarts import restartable
from partflow.workspace import temporary_scratch

_OUTCOME_SCHEMA = """request_id BIGINT, supplier_id BIGINT, hops INT, job STRING, status STRING,
    reason STRING, file_count BIGINT, size_bytes BIGINT, digest STRING"""
_OUTPUT_SCHEMA = "request_id BIGINT, url STRING, size_bytes BIGINT, block_bytes BIGINT, src_path STRING"


class Workflow:
    """Runs chained requests in a sandbox, tracking their ``outcomes`` and output files."""

    def __init__(self, spark: SparkSession, destination: SandboxDestination) -> None:
        self._spark = spark
        self._destination = destination
        keys = ["request_id"]
        self.outcomes = StoredTable(
            spark, f"{destination.folder}/outcomes", _OUTCOME_SCHEMA, keys
        )
        self._outputs = StoredTable(
            spark,
            f"{destination.folder}/outputs",
            _OUTPUT_SCHEMA,
            [*keys, "url"],
            located_by=keys,
        )

    def run(
        self, raw_requests: DataFrame, store: Store, cluster_listing: DataFrame
    ) -> None:
        """Run the requests that have no outcome yet, batching as many as dependencies allow.

        A request's upstream (``supplier_id``) is the latest earlier request that ends 'done' and
        writes to its ``src_url``. A request reads only its upstream's output, or ``store`` if it
        has no upstream. Destinations are checked only against ``cluster_listing``. Completed work
        is not repeated after a restart.
        """
        with temporary_scratch(self._spark):
            submit_times = raw_requests.select("request_id", "submitted_at").distinct()
            requests = check_requests(raw_requests).join(submit_times, "request_id")
            requests = materialize(
                flag_occupied(requests, "dst_url", cluster_listing, "url")
            )
            outcomes, waiting = self.outcomes.read(), True
            null_columns = {
                "status": lit(None).cast("string"),
                "hops": lit(None).cast("int"),
            }
            requests = requests.withColumns(null_columns)
            while waiting:
                requests, counts = materialize_and_measure(
                    _with_upstream_requests(_with_outcomes(requests, outcomes)),
                    waiting=count_if("waits"),
                    first=count_if(isnull("status") & isnull("supplier_id")),
                    supplied=count_if(isnotnull("supplier_id") & ~col("waits")),
                )
                ready = requests.where("status IS NULL AND NOT waits").drop(
                    "status", "submitted_at"
                )
                first_batch_id = self.outcomes.next_batch()
                if counts["first"]:
                    self._carry_out(ready.where("supplier_id IS NULL"), store)
                if counts["supplied"]:
                    self._carry_on(ready.where("supplier_id IS NOT NULL"))
                if waiting := counts["waiting"]:
                    batch_ids = range(first_batch_id, self.outcomes.next_batch())
                    outcomes = reduce(
                        DataFrame.union, map(self.outcomes.changes, batch_ids)
                    )
                    requests = _prune_requests(requests)

    def _carry_on(self, requests: DataFrame) -> None:
        upstream_files = self._outputs.lookup(
            requests.selectExpr("supplier_id AS request_id")
        )
        requests = requests.withColumn("src_url", _output_url("src_url", "supplier_id"))
        self._carry_out(requests, FileStore(upstream_files))

    def _carry_out(self, requests: DataFrame, store: Store) -> None:
        """Run a batch of requests and commit the results.

        Outputs are committed first, so they are available downstream once an outcome exists.
        """
        batch_id = self.outcomes.next_batch()
        with restartable(self._spark, self.outcomes.folder, batch_id) as since_ns:
            plan = plan_transfers(requests, store.listing)
            transfer = execute_plan(
                plan, store, self._destination, digest=True, since_ns=since_ns
            )
            files = join_lookup(transfer.files, plan.ready, ["request_id"])
            url_suffix = substr("url", length("dst_url") + 1)
            url = concat(_output_url("dst_url", "request_id"), url_suffix)
            outputs = files.withColumns({"url": url, "src_path": col("path")})
            self._outputs.commit(self._outputs.next_batch(), outputs)

            file_digests = transfer.files.withColumn("content", unhex("md5"))
            request_digests = streamed_md5(file_digests, ["request_id"], ["url"])
            digest = when(col("status") == "done", coalesce("md5", lit(EMPTY_MD5)))
            outcomes = (
                transfer.outcomes()
                .drop("md5")
                .join(request_digests, "request_id", "left")
            )
            outcomes = outcomes.join(
                requests.select("request_id", "supplier_id", "hops"), "request_id"
            )
            self.outcomes.commit(batch_id, outcomes.withColumn("digest", digest))


def run_chained_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run all requests, each reading its upstream request's output, and return their outcomes."""
    workflow = Workflow(spark, create_sandbox(spark, "run_chained_requests", folder))
    workflow.run(
        read_table(spark, data_dir, "transfer_requests"),
        read_both_stores(spark, data_dir),
        read_cluster(spark, data_dir).listing,
    )
    return workflow.outcomes.read().drop("reason")


def _with_outcomes(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Fill in ``status`` and ``hops`` for finished requests. Both stay null for pending ones."""
    finished = outcomes.select("request_id", struct("status", "hops").alias("ended"))
    existing = when(isnotnull("status"), struct("status", "hops"))
    outcome_columns = {
        name: coalesce(existing, "ended")[name] for name in ("status", "hops")
    }
    return (
        requests.join(finished, "request_id", "left")
        .withColumns(outcome_columns)
        .drop("ended")
    )


def _with_upstream_requests(requests: DataFrame) -> DataFrame:
    """As-of join each pending request to the latest earlier request that writes to its source.

    Only pending or successful writers count. ``waits`` is true while that upstream is pending.
    """
    valid = requests.where("reason IS NULL")
    order_by = ["submitted_at", "request_id"]
    producers = valid.where("status IS NULL OR status = 'done'").select(
        col("dst_url").alias("url"), *order_by, struct(*order_by, "hops").alias("offer")
    )
    consumers = valid.where("status IS NULL").select(
        col("src_url").alias("url"), *order_by
    )
    timeline = producers.unionByName(consumers, allowMissingColumns=True)
    matched = with_running_aggregates(
        timeline, ["url"], order_by, maxima={"supplier": "offer"}
    )
    upstreams = matched.where("offer IS NULL").select("request_id", "supplier")
    new_columns = {
        "supplier_id": col("supplier.request_id"),
        "hops": coalesce("hops", zeroifnull("supplier.hops") + 1),
        "waits": isnotnull("supplier") & isnull("supplier.hops"),
    }
    return (
        requests.join(upstreams, "request_id", "left")
        .withColumns(new_columns)
        .drop("supplier")
    )


def _prune_requests(requests: DataFrame) -> DataFrame:
    """Keep only waiting requests and their sources' producers, to make later batches cheaper."""
    waiting = requests.where("waits")
    required_urls = waiting.selectExpr("src_url AS dst_url")
    producers = join_lookup(
        requests.where("NOT waits"), required_urls, ["dst_url"], "left_semi"
    )
    return materialize(waiting.unionByName(producers).drop("supplier_id", "waits"))


def _output_url(url_col: str, id_col: str) -> Column:
    """Build a per-request output URL with the same scheme, since requests may share a URL."""
    return format_string(
        "%s://request-%d/output", substring_index(url_col, "://", 1), id_col
    )
