"""Upload the files that match a glob pattern, across any number of folders, as one request."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from partflow.conventions import DEFAULT_BLOCK_BYTES, DEFAULT_CHUNK_BYTES
from partflow.functions.digests import EMPTY_MD5
from partflow.operators.hashing import md5_of_ranges
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize, save_table
from partflow.plans.requests import check_requests
from partflow.plans.transfers import plan_matched_transfers
from partflow.plans.wildcards import match_patterns
from partflow.sources.stores import Store, read_cluster
from partflow.sources.tables import create_dataframe
from partflow.transfer.destinations import Destination, create_sandbox
from partflow.transfer.engine import execute_plan


class GlobUpload(NamedTuple):
    """An upload whose ``src_url`` is a glob pattern; see :mod:`partflow.plans.wildcards`."""

    request_id: int
    src_url: str
    dst_url: str
    concat: bool


# Recurring uploads, as (glob pattern, whether to concatenate the files into one object).
_DEFAULT_GLOB_PATTERNS = (
    ("derived/tiles/part-*", False),
    ("*/*/*.[^lt]??", False),
    ("*/*.parts", False),
    ("{raw,exports}/*/2024-0[1-9]/*.{log,dat}", True),
    ("raw/vel*/*/*.tar", True),
    ("scans/*", True),
)
DEFAULT_GLOB_UPLOADS = tuple(
    GlobUpload(
        number,
        f"hdfs://nn1.example/{pattern}",
        f"s3://gathered.example/{number}",
        concat,
    )
    for number, (pattern, concat) in enumerate(_DEFAULT_GLOB_PATTERNS, 1)
)


def run_glob_uploads(
    gatherings: Sequence[GlobUpload],
    cluster: Store,
    destination: Destination,
    outcome_folder: str,
) -> DataFrame:
    """Run the glob uploads and save all outcomes, including rejections, to ``outcome_folder``.

    Returns each upload's source files with its ``status``. For successful uploads, also returns
    each file's chunks and the MD5 of its bytes as read back from the destination.
    """
    default_sizes = {
        "chunk_bytes": DEFAULT_CHUNK_BYTES,
        "block_bytes": DEFAULT_BLOCK_BYTES,
    }
    rows = [upload._asdict() | default_sizes for upload in gatherings]
    requests = check_requests(create_dataframe(cluster.listing.sparkSession, rows))
    sources = materialize(
        match_patterns(cluster.listing, {row["src_url"] for row in rows})
    )
    transfer = execute_plan(
        plan_matched_transfers(requests, sources), cluster, destination
    )
    outcomes = save_table(transfer.outcomes(), outcome_folder)

    offset = when(col("concat"), col("dst_offset")).otherwise(0)
    chunks = transfer.done_receipts().withColumns(
        {"path": col("target"), "start": offset}
    )
    source_key = ["request_id", "url"]
    chunk_aggs = count("*").alias("chunks"), F.min("chunk_no").alias("first")
    uploaded = chunks.groupBy(source_key).agg(*chunk_aggs)
    uploaded = uploaded.join(
        md5_of_ranges(chunks, source_key, ["chunk_no"]), source_key
    )

    statuses = outcomes.select("request_id", "src_url", "status")
    is_done = col("status") == "done"
    return (
        join_lookup(sources, statuses, ["src_url"])
        .join(uploaded, source_key, "left")
        .select(
            *source_key,
            "status",
            when(is_done, zeroifnull("chunks")).alias("chunk_count"),
            col("first").alias("first_chunk"),
            when(is_done, coalesce("md5", lit(EMPTY_MD5))).alias("md5"),
        )
    )


def upload_matching_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    gatherings: Sequence[GlobUpload] = DEFAULT_GLOB_UPLOADS,
) -> DataFrame:
    """Upload the cluster files that match the glob patterns, and report on each matching file."""
    destination = create_sandbox(spark, "upload_matching_files", folder)
    cluster = read_cluster(spark, data_dir)
    report = run_glob_uploads(
        gatherings, cluster, destination, f"{destination.folder}/outcomes"
    )
    return report.withColumnRenamed("request_id", "pattern_no")
