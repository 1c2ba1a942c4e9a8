"""Verify concatenated files with range digests, which parallelize unlike a whole-file digest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    struct,
    unhex,
    when,
    zeroifnull,
)

from partflow.functions.digests import EMPTY_MD5
from partflow.functions.sizes import int_div
from partflow.operators.hashing import streamed_md5
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize
from partflow.operators.ranges import (
    Cut,
    split_into_ranges,
    split_into_spans,
    pack_spans,
)
from partflow.operators.running import with_running_aggregates
from partflow.plans.requests import read_downloads
from partflow.plans.sources import summarize_sources, match_sources
from partflow.sources.stores import Store, read_cluster, read_object_store

_RANGE_KEYS = ["request_id", "chunk_no"]


def compare_by_ranges(downloads: DataFrame, store: Store, cluster: Store) -> DataFrame:
    """Compare the file at each ``dst_url`` with its source, in ranges of ``chunk_bytes``.

    A directory's files are treated as one byte stream. Each side's digest has the format
    ``<MD5 of range MD5s>-<range count>``. The status is 'missing', 'unreadable', 'corrupt' or 'ok'.
    """
    files = cluster.listing.selectExpr(
        "url AS dst_url", "src_path AS path", "size_bytes AS dst_bytes"
    )
    requests = downloads.select("request_id", "src_url", "dst_url", "chunk_bytes")
    requests = materialize(join_lookup(requests, files, ["dst_url"]))
    sources = materialize(match_sources(store.listing, requests))
    requests = materialize(
        join_lookup(requests, summarize_sources(sources), ["src_url"], "left")
    )

    readable = {"src": col("unreadable_count") == 0, "dst": isnotnull("dst_bytes")}
    expected = _digest_source_ranges(
        requests.where(readable["src"]), sources, store
    ).toDF(*_RANGE_KEYS, "src")
    actual = _digest_file_ranges(requests, cluster).toDF(*_RANGE_KEYS, "dst")
    ranges = materialize(expected.join(actual, _RANGE_KEYS, "full"))

    is_mismatch = ~equal_null("src", "dst")
    counts = ranges.groupBy("request_id").agg(
        *(count(side).alias(f"{side}_count") for side in readable),
        count_if(is_mismatch).alias("bad"),
        F.min(when(is_mismatch, col("chunk_no"))).alias("first_bad"),
    )
    range_md5s = ranges.unpivot(_RANGE_KEYS, list(readable), "side", "tag").dropna()
    range_md5s = range_md5s.withColumn("content", unhex("tag"))
    digests = streamed_md5(range_md5s, ["request_id", "side"], ["chunk_no"]).groupBy(
        "request_id"
    )
    digests = digests.agg(
        map_from_entries(collect_list(struct("side", "md5"))).alias("md5s")
    )

    def format_digest(side: str) -> Column:
        parts = coalesce(col("md5s")[side], lit(EMPTY_MD5)), zeroifnull(f"{side}_count")
        return when(readable[side], concat_ws("-", *parts)).alias(f"{side}_digest")

    both_readable = readable["src"] & readable["dst"]
    status = (
        when(isnull("source_count"), "missing")
        .when(~both_readable, "unreadable")
        .when(col("bad") > 0, "corrupt")
        .otherwise("ok")
    )
    return (
        requests.join(counts, "request_id", "left")
        .join(digests, "request_id", "left")
        .select(
            "request_id",
            status.alias("status"),
            *map(format_digest, readable),
            when(both_readable, zeroifnull("bad")).alias("bad_ranges"),
            when(both_readable, col("first_bad")).alias("first_bad_range"),
        )
    )


def verify_by_range_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every concatenated download against its source using only range digests."""
    downloads = read_downloads(spark, data_dir).where("concat")
    stores = read_object_store(spark, data_dir), read_cluster(spark, data_dir)
    return compare_by_ranges(downloads, *stores)


def _digest_file_ranges(requests: DataFrame, cluster: Store) -> DataFrame:
    files = requests.selectExpr(
        "request_id",
        "chunk_bytes",
        "dst_url AS url",
        "path AS src_path",
        "dst_bytes AS size_bytes",
    )
    spans = split_into_spans(files, Cut.even(col("chunk_bytes")))
    return cluster.digest(spans, "md5").select("request_id", "range_no", "md5")


def _digest_source_ranges(
    requests: DataFrame, sources: DataFrame, store: Store
) -> DataFrame:
    """Hash single-file ranges in place, fetching and shuffling only ranges that span files."""
    files = join_lookup(sources, requests, ["src_url"]).where("member = has_members")
    files = files.select(
        "request_id", "chunk_bytes", "source_bytes", "url", "src_path", "size_bytes"
    )
    files = with_running_aggregates(
        files, ["request_id"], ["url"], sums={"bytes_before": "size_bytes"}
    )
    chunk_bytes = col("chunk_bytes")
    offset = col("bytes_before") + col("range_start")
    split_spec = Cut.aligned(chunk_bytes, col("bytes_before"))
    segments = materialize(split_into_ranges(files.where("size_bytes > 0"), split_spec))

    chunk_no = int_div(offset, chunk_bytes).alias("chunk_no")
    remaining_bytes = col("source_bytes") - (offset - offset % chunk_bytes)
    is_full_range = col("range_bytes") == least(chunk_bytes, remaining_bytes)
    single_file_digests = store.digest(pack_spans(segments.where(is_full_range)), "md5")
    fragments = store.fetch(pack_spans(segments.where(~is_full_range)))
    fragments = fragments.select(
        "request_id", chunk_no, offset.alias("position"), "content"
    )
    cross_file_digests = streamed_md5(fragments, _RANGE_KEYS, ["position"])
    return single_file_digests.select("request_id", chunk_no, "md5").union(
        cross_file_digests
    )
