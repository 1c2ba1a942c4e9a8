"""Plan transfer jobs from requests and split them into numbered ranges, using only listings.

There are six job types. ``concat`` selects between the two output columns:

=========================  ==========================  ===========================
source                     multi-file output           single-file output
=========================  ==========================  ===========================
one object                 download_object_to_chunks   download_object_to_file
objects under a prefix     download_directory          download_directory_to_file
a cluster file or folder   upload_to_chunk_objects     upload_to_object
=========================  ==========================  ===========================
"""

from dataclasses import dataclass, replace
from enum import StrEnum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    try_mod,
    when,
)

from partflow.conventions import MAX_UPLOAD_CHUNKS
from partflow.functions.reuse import built_once
from partflow.functions.sizes import ceil_div, split_count, split_size
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import (
    materialize,
    materialize_and_measure,
    materialize_if_large,
)
from partflow.operators.prefixes import flag_occupied
from partflow.operators.ranges import Cut, split_into_spans
from partflow.operators.running import with_running_aggregates
from partflow.plans.sources import summarize_sources, match_sources
from partflow.settings import TASK_BYTES


class JobType(StrEnum):
    """The six transfer job types."""

    DOWNLOAD_OBJECT_TO_CHUNKS = auto()
    DOWNLOAD_OBJECT_TO_FILE = auto()
    DOWNLOAD_DIRECTORY = auto()
    DOWNLOAD_DIRECTORY_TO_FILE = auto()
    UPLOAD_TO_CHUNK_OBJECTS = auto()
    UPLOAD_TO_OBJECT = auto()

    @property
    def direction(self) -> str:
        """The transfer direction: 'download' or 'upload'."""
        return self.partition("_")[0]

    @property
    def concat(self) -> bool:
        """Whether the output is a single file or object."""
        return self.endswith(("_to_file", "_to_object"))


@dataclass(frozen=True)
class TransferPlan:
    """Requests with their ``job`` and ``status``, and their resolved source files."""

    jobs: DataFrame
    sources: DataFrame
    # Totals across ready jobs, and whether any job writes files into subfolders.
    ready_chunks: int
    ready_bytes: int
    keeps_subfolders: bool
    # Whether jobs and files are known to map one-to-one, ruling out duplicate or skewed keys.
    one_file_each: bool = False

    @property
    def ready(self) -> DataFrame:
        """The jobs that are ready to run."""
        return self.jobs.where("status = 'ready'")

    def preview(self) -> DataFrame:
        """Return each request's ``job`` and ``status``, with file/chunk/byte counts if ready."""
        is_ready = col("status") == "ready"
        metric_names = ("source_count", "chunk_count", "source_bytes")
        ready_metrics = (when(is_ready, col(name)).alias(name) for name in metric_names)
        return self.jobs.select("request_id", "job", "status", "reason", *ready_metrics)

    def where(self, condition: Column) -> "TransferPlan":
        """Filter the plan to jobs that match ``condition``."""
        return replace(self, jobs=self.jobs.where(condition))

    def only(self, job_type: JobType) -> "TransferPlan":
        """Filter the plan to one job type, also keeping invalid requests, which have no type."""
        plan = self.where((col("job") == job_type) | isnull("job"))
        return (
            plan
            if job_type == JobType.DOWNLOAD_DIRECTORY
            else replace(plan, keeps_subfolders=False)
        )

    def joined_with(
        self, lookup: DataFrame, join_key: str, how: str = "inner"
    ) -> "TransferPlan":
        """Return a plan of the ready jobs joined with ``lookup`` on ``join_key``."""
        return replace(
            self, jobs=materialize(join_lookup(self.ready, lookup, [join_key], how))
        )

    def source_files(self) -> DataFrame:
        """Return one row per ready job and source file."""
        files = self.sources.withColumnRenamed("block_bytes", "src_block_bytes")
        jobs = self.ready.drop("reason", "status")
        matched = join_lookup(files, jobs, ["src_url"], hot_keys=not self.one_file_each)
        return matched.where("member = has_members").drop("src_url", "has_members")

    def numbered_sources(self) -> DataFrame:
        """Return :meth:`source_files` with split parameters and file, chunk and byte offsets.

        A directory member is a single chunk unless it is too large for one task.
        """
        step_bytes, range_count = _source_split_columns(
            TASK_BYTES.of(self.jobs.sparkSession)
        )
        files = (
            self.source_files()
            .withColumn("step_bytes", step_bytes)
            .withColumn("range_count", range_count)
            .drop("src_block_bytes", "member")
        )
        running_sums = {
            "files_before": lit(1),
            "chunks_before": "range_count",
            "bytes_before": "size_bytes",
        }
        return with_running_aggregates(
            files, ["request_id"], ["url"], sums=running_sums, unique=self.one_file_each
        )


def split_sources_into_spans(numbered_sources: DataFrame) -> DataFrame:
    """Split rows of :meth:`TransferPlan.numbered_sources` into their planned spans."""
    return split_into_spans(
        numbered_sources, Cut(col("step_bytes"), col("range_count"))
    )


def plan_transfers(
    requests: DataFrame,
    source_listing: DataFrame,
    cluster_listing: DataFrame | None = None,
) -> TransferPlan:
    """Build a transfer plan by matching validated requests against ``source_listing``.

    Downloads that would overwrite a file in ``cluster_listing`` get the status 'exists'. Only a
    directory download that preserves file names may overwrite existing files.
    """
    requests = materialize_if_large(requests)
    sources = materialize(
        match_sources(source_listing, requests.where("reason IS NULL"))
    )
    if cluster_listing is not None:
        requests = flag_occupied(requests, "dst_url", cluster_listing, "url")
    return plan_matched_transfers(requests, sources)


def plan_matched_transfers(requests: DataFrame, sources: DataFrame) -> TransferPlan:
    """Build a plan from validated requests and matched sources, which must be cheap to re-read.

    Requests may include an ``occupied`` flag and a :func:`blocking_status` column.
    """
    status = _job_status("occupied" in requests.columns)
    reason = col("reason")
    if "hindrance" in requests.columns:
        status = coalesce(when(isnull(reason), col("hindrance.status")), status)
        reason = coalesce(reason, "hindrance.reason")
    enriched_requests = join_lookup(
        requests, summarize_sources(sources), ["src_url"], "left"
    )
    jobs = enriched_requests.withColumn("job", _job_type()).select(
        *(
            name
            for name in requests.columns
            if name not in ("occupied", "hindrance", "reason")
        ),
        "job",
        status.alias("status"),
        reason.alias("reason"),
        "has_members",
        "source_count",
        "source_bytes",
        _chunk_count().alias("chunk_count"),
        "nested",
        "largest",
    )
    is_ready = col("status") == "ready"
    jobs, metrics = materialize_and_measure(
        jobs,
        chunks=F.sum(when(is_ready, col("chunk_count"))),
        size=F.sum(when(is_ready, col("source_bytes"))),
        with_subfolders=count_if(
            (col("job") == JobType.DOWNLOAD_DIRECTORY) & col("nested")
        ),
        largest_member=F.max(when(col("direction") == "download", col("largest"))),
    )
    jobs = jobs.drop("nested", "largest")
    keeps_subfolders = metrics["with_subfolders"] > 0
    plan = TransferPlan(
        jobs, sources, metrics["chunks"], metrics["size"], keeps_subfolders
    )
    has_oversized_members = metrics["largest_member"] > TASK_BYTES.of(jobs.sparkSession)
    return _with_member_range_counts(plan) if has_oversized_members else plan


def plan_per_file_transfers(
    files: DataFrame, direction: str, dst_url: Column, concat: bool
) -> TransferPlan:
    """Plan one request per file, using its URL as the ID and its block size as the chunk size."""
    null_string = lit(None).cast("string")
    source_cols = {
        "src_url": col("url"),
        "name": null_string,
        "member": lit(direction == "upload"),
    }
    sources = materialize(files.withColumns(source_cols))
    requests = sources.select(
        col("url").alias("request_id"),
        "src_url",
        dst_url.alias("dst_url"),
        col("block_bytes").alias("chunk_bytes"),
        "block_bytes",
        lit(concat).alias("concat"),
        null_string.alias("reason"),
        lit(direction).alias("direction"),
    )
    plan = plan_matched_transfers(requests, sources)
    # The listing may contain duplicate URLs. The source count reveals them only for uploads.
    is_one_to_one = (
        direction == "upload" and plan.jobs.where("source_count > 1").isEmpty()
    )
    return replace(plan, one_file_each=is_one_to_one)


def blocking_status(status: str, reason: Column) -> Column:
    """Build a (status, reason) struct that blocks a valid request; null if ``reason`` is null."""
    status_struct = struct(lit(status).alias("status"), reason.alias("reason"))
    return when(isnotnull(reason), status_struct).alias("hindrance")


def _with_member_range_counts(plan: TransferPlan) -> TransferPlan:
    """Recompute chunk counts, counting each range of a member that is too large for one task."""
    members = plan.source_files().where("member AND direction = 'download'")
    step = _member_step_bytes(TASK_BYTES.of(members.sparkSession))
    total_ranges = F.sum(_range_count(col("size_bytes"), step))
    range_counts = members.groupBy("request_id").agg(total_ranges.alias("ranges"))
    jobs = plan.jobs.join(range_counts, "request_id", "left")
    jobs = jobs.withColumn("chunk_count", coalesce("ranges", "chunk_count")).drop(
        "ranges"
    )
    ready_chunks = F.sum(when(col("status") == "ready", col("chunk_count")))
    jobs, metrics = materialize_and_measure(jobs, chunks=ready_chunks)
    return replace(plan, jobs=jobs, ready_chunks=metrics["chunks"])


@built_once
def _source_split_columns(task_bytes: int) -> tuple[Column, Column]:
    """Return expressions for ``step_bytes`` and for ``range_count``, which reads that column."""
    size = col("size_bytes")
    step = col("step_bytes")
    is_upload = col("direction") == "upload"
    step_bytes = (
        when(is_upload, split_size(col("src_block_bytes"), col("source_bytes")))
        .when(col("member"), _member_step_bytes(task_bytes))
        .otherwise(col("chunk_bytes"))
    )
    range_count = when(is_upload, split_count(size, step)).otherwise(
        _range_count(size, step)
    )
    return step_bytes, range_count


def _member_step_bytes(task_bytes: int) -> Column:
    return col("chunk_bytes") * ceil_div(lit(task_bytes), col("chunk_bytes"))


@built_once
def _job_type() -> Column:
    def choose_by_concat(single_file: JobType, multi_file: JobType) -> Column:
        return when(col("concat"), single_file).otherwise(multi_file)

    upload_job = choose_by_concat(
        JobType.UPLOAD_TO_OBJECT, JobType.UPLOAD_TO_CHUNK_OBJECTS
    )
    directory_job = choose_by_concat(
        JobType.DOWNLOAD_DIRECTORY_TO_FILE, JobType.DOWNLOAD_DIRECTORY
    )
    object_job = choose_by_concat(
        JobType.DOWNLOAD_OBJECT_TO_FILE, JobType.DOWNLOAD_OBJECT_TO_CHUNKS
    )
    return (
        when(isnotnull("reason"), None)
        .when(col("direction") == "upload", upload_job)
        .when(col("has_members"), directory_job)
        .otherwise(object_job)
    )


@built_once
def _job_status(knows_occupied: bool) -> Column:
    """Return the status for a job's first failed check, or 'ready' if all checks pass."""
    job = col("job")
    num_splits = col("split_count")
    dst_exists = col("occupied") if knows_occupied else lit(False)
    is_upload = col("direction") == "upload"
    is_multipart = job == JobType.UPLOAD_TO_OBJECT
    is_block_aligned = try_mod("lead_bytes", "block_bytes").eqNullSafe(0)
    return (
        when(isnotnull("reason"), "invalid")
        .when(isnull("source_count"), "missing")
        .when(is_upload & col("nested"), "nested")
        .when(col("unreadable_count") > 0, "unreadable")
        .when(is_multipart & (num_splits == 0), "empty")
        .when(is_multipart & (num_splits > MAX_UPLOAD_CHUNKS), "too_many")
        .when((job == JobType.DOWNLOAD_DIRECTORY_TO_FILE) & ~is_block_aligned, "uneven")
        .when(dst_exists & ~is_upload & (job != JobType.DOWNLOAD_DIRECTORY), "exists")
        .otherwise("ready")
    )


@built_once
def _chunk_count() -> Column:
    return (
        when(isnotnull("reason") | isnull("source_count"), None)
        .when(col("direction") == "upload", col("split_count"))
        .when(col("has_members"), col("source_count"))
        .otherwise(_range_count(col("source_bytes"), col("chunk_bytes")))
    )


def _range_count(size_bytes: Column, step: Column) -> Column:
    """Count download ranges. An empty object gets one empty range so its file is still created."""
    return greatest(ceil_div(size_bytes, step), lit(1))
