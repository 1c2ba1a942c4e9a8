"""Repair downloaded files by fetching only the byte ranges that differ from the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    greatest,
    lit,
    when,
)

from partflow.functions.digests import EMPTY_MD5
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize
from partflow.operators.ranges import RANGE_COLUMNS, Cut, split_into_spans
from partflow.plans.requests import read_downloads
from partflow.recovery.rebuild import ChunkSource, rebuild_files
from partflow.sources.stores import Store, read_cluster, read_object_store
from partflow.transfer.destinations import Destination, create_sandbox


def repair_files(
    downloads: DataFrame, store: Store, cluster: Store, destination: Destination
) -> DataFrame:
    """Repair the file at each ``dst_url`` by comparing its ranges with the object at ``src_url``.

    A file with corrupt ranges or extra trailing bytes is rebuilt from its valid ranges plus
    re-fetched ones, then renamed over the original. Intact files are not rewritten.
    """
    jobs = materialize(_join_source_and_destination(downloads, store, cluster))
    ranges = materialize(_compare_ranges(jobs, store, cluster))
    is_bad = col("bad")
    has_bytes = col("range_bytes") > 0
    range_stats = ranges.groupBy("request_id").agg(
        count_if(has_bytes).alias("chunk_count"),
        count_if(is_bad).alias("bad_chunks"),
        F.min(when(is_bad, col("range_no"))).alias("first_bad_chunk"),
        F.sum(when(is_bad, col("range_bytes")).otherwise(0)).alias("fetched_bytes"),
    )
    extra_bytes = greatest(col("old_bytes") - col("size_bytes"), lit(0))
    report = materialize(
        jobs.join(range_stats, "request_id").withColumn("trimmed_bytes", extra_bytes)
    )

    damaged_files = report.where("bad_chunks > 0 OR trimmed_bytes > 0")
    chunks = join_lookup(ranges, damaged_files, ["request_id"]).withColumns(
        {
            "chunk_no": col("range_no"),
            "dst_offset": col("range_start"),
            "file_bytes": col("size_bytes"),
            "file_pieces": greatest("chunk_count", lit(1)),
        }
    )
    is_reused = has_bytes & ~is_bad
    old_file_columns = {"url": col("dst_url"), "src_path": col("old_path")}
    files = rebuild_files(
        destination,
        ChunkSource(cluster, chunks.where(is_reused).withColumns(old_file_columns)),
        ChunkSource(store, chunks.where(~is_reused)),
    ).files
    return report.join(files.select("request_id", "md5"), "request_id", "left").select(
        *range_stats.columns, "trimmed_bytes", coalesce("md5", "old_md5").alias("md5")
    )


def repair_damaged_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Verify and repair every file that was downloaded from a single object."""
    return repair_files(
        read_downloads(spark, data_dir).where("concat"),
        read_object_store(spark, data_dir),
        read_cluster(spark, data_dir),
        create_sandbox(spark, "repair_damaged_files", folder),
    )


def _join_source_and_destination(
    downloads: DataFrame, store: Store, cluster: Store
) -> DataFrame:
    """Return downloads with a readable source object and an existing destination file.

    An unreadable destination file is treated as empty.
    """
    requests = downloads.selectExpr(
        "request_id", "src_url AS url", "dst_url", "chunk_bytes", "block_bytes"
    )
    objects = store.listing.where("size_bytes IS NOT NULL").drop("block_bytes")
    files = cluster.checksums(requests.selectExpr("dst_url AS url"), "md5")
    files = files.fillna({"size_bytes": 0, "md5": EMPTY_MD5}).selectExpr(
        "url AS dst_url",
        "src_path AS old_path",
        "size_bytes AS old_bytes",
        "md5 AS old_md5",
    )
    return join_lookup(
        join_lookup(requests, objects, ["url"]), files, ["dst_url"], keys_like=requests
    )


def _compare_ranges(jobs: DataFrame, store: Store, cluster: Store) -> DataFrame:
    """Flag each source range as ``bad`` if it differs in the file. Only digests are shuffled."""
    split_spec = Cut.even(col("chunk_bytes"))
    objects = jobs.select("request_id", "chunk_bytes", "url", "src_path", "size_bytes")
    files = jobs.selectExpr(
        "request_id",
        "chunk_bytes",
        "dst_url AS url",
        "old_path AS src_path",
        "least(old_bytes, size_bytes) AS size_bytes",
    )
    expected = store.digest(
        split_into_spans(objects, split_spec.keeping_empty()), "sha256"
    )
    actual = cluster.digest(split_into_spans(files, split_spec), "sha256")
    actual = actual.selectExpr("request_id", "range_no", "sha256 AS found")
    is_bad = (col("range_bytes") > 0) & ~equal_null("sha256", "found")
    compared = expected.join(actual, ["request_id", "range_no"], "left")
    return compared.select("request_id", *RANGE_COLUMNS, is_bad.alias("bad"))
