"""Verify previous downloads against their sources."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from partflow.conventions import SUCCESS_MARKER
from partflow.functions.digests import EMPTY_MD5
from partflow.functions.names import (
    directory_of,
    has_marker_suffix,
    basename,
    part_number,
    without_suffix,
)
from partflow.operators.hashing import streamed_md5
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize, materialize_if_large
from partflow.operators.prefixes import find_files_below
from partflow.operators.ranges import Cut, split_into_spans, pack_spans
from partflow.operators.running import with_running_aggregates
from partflow.operators.tasks import map_rows
from partflow.plans.requests import read_downloads
from partflow.plans.sources import match_sources
from partflow.sources.stores import Store, read_cluster, read_object_store

_URL_PAIR_KEYS = ["src_url", "dst_url"]


def get_directory_copy_states(
    downloads: DataFrame, store: Store, cluster: Store
) -> DataFrame:
    """Classify each file of a directory download as ok, corrupt, missing, extra or unreadable.

    Content is compared by SHA-256, computed where the data is stored and only for these files.
    """
    downloads = materialize_if_large(downloads.select("request_id", *_URL_PAIR_KEYS))
    members = materialize(
        match_sources(store.listing.select("url"), downloads).where("member")
    )
    files = materialize(
        find_files_below(cluster.listing.select("url"), downloads, "dst_url")
    )
    downloads = join_lookup(downloads, members, ["src_url"], "left_semi")
    downloads = materialize_if_large(
        join_lookup(downloads, files, ["dst_url"], "left_semi")
    )

    def get_checksums(
        df: DataFrame, storage: Store, join_key: str, alias: str
    ) -> DataFrame:
        matched = materialize(
            join_lookup(df, downloads, [join_key]).drop(*_URL_PAIR_KEYS)
        )
        digests = struct("md5", "sha256").alias(alias)
        checksums = storage.with_checksums(matched, "md5", "sha256")
        return checksums.select("request_id", "name", digests)

    copies = get_checksums(
        files.where(~has_marker_suffix("url")), cluster, "dst_url", "dst"
    )
    sources = get_checksums(members, store, "src_url", "src")
    pairs = sources.join(copies, ["request_id", "name"], "full")
    checksums_match = col("src.sha256") == col("dst.sha256")
    status = (
        when(isnull("dst"), "missing")
        .when(isnull("src"), "extra")
        .when(checksums_match.isNull(), "unreadable")
        .when(checksums_match, "ok")
        .otherwise("corrupt")
    )
    return pairs.withColumn("status", status).selectExpr(
        "request_id",
        "name AS relative_name",
        "status",
        "src.md5 AS src_md5",
        "dst.md5 AS dst_md5",
    )


def verify_directory_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify all previous directory downloads against their sources, file by file."""
    return get_directory_copy_states(*_read_folder_downloads(spark, data_dir))


def get_chunked_copy_states(
    downloads: DataFrame, store: Store, cluster: Store
) -> DataFrame:
    """Compare each chunked download with its source and report the first mismatch offset, if any.

    Each chunk is compared by digest with the source range at the same offset, and only the first
    mismatched chunk is fetched. The overall MD5 needs one shuffle and a single task per folder.
    """
    objects = store.listing.where("size_bytes IS NOT NULL").selectExpr(
        "url AS src_url", "src_path AS object_path", "size_bytes AS object_bytes"
    )
    downloads = downloads.select("request_id", *_URL_PAIR_KEYS)
    downloads = materialize(join_lookup(downloads, objects, ["src_url"]))
    files = find_files_below(cluster.listing, downloads, "dst_url").fillna(
        {"size_bytes": 0}
    )
    files = materialize(files.withColumn("number", part_number("name")))
    folders = files.groupBy("dst_url").agg(
        count("number").alias("chunk_count"),
        F.sum(when(isnotnull("number"), col("size_bytes"))).alias("joined_bytes"),
        bool_or(col("name") == SUCCESS_MARKER).alias("has_marker"),
    )

    chunks = with_running_aggregates(
        files.where("number IS NOT NULL AND size_bytes > 0"),
        ["dst_url"],
        ["number", "url"],
        sums={"position": lit(1), "dst_offset": "size_bytes"},
    ).select("dst_url", "position", "dst_offset", "url", "src_path", "size_bytes")
    chunks = materialize(chunks)
    contents = cluster.contents(chunks.select("url")).withColumns(
        {
            "dst_url": without_suffix(directory_of("url"), "/"),
            "number": part_number(basename("url")),
        }
    )
    digests = streamed_md5(
        contents.where("number IS NOT NULL"), ["dst_url"], ["number", "url"]
    )
    folders = folders.where("chunk_count > 0").join(digests, "dst_url", "left")
    url_pairs = downloads.drop("request_id").distinct()
    mismatches = _find_first_mismatches(url_pairs, chunks, store, cluster)

    report = join_lookup(
        join_lookup(downloads, folders, ["dst_url"]), mismatches, _URL_PAIR_KEYS, "left"
    )
    sizes_differ = col("joined_bytes") != col("object_bytes")
    size_mismatch_offset = when(sizes_differ, least("joined_bytes", "object_bytes"))
    return report.select(
        "request_id",
        "chunk_count",
        "joined_bytes",
        coalesce("md5", lit(EMPTY_MD5)).alias("joined_md5"),
        coalesce("difference", size_mismatch_offset).alias("first_difference"),
        "has_marker",
    )


def verify_chunked_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify all previous single-object downloads stored as folders of chunks."""
    return get_chunked_copy_states(*_read_folder_downloads(spark, data_dir))


def _read_folder_downloads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Store, Store]:
    """Return the valid downloads that write a folder rather than one file, plus both stores."""
    downloads = read_downloads(spark, data_dir).where("NOT concat")
    return downloads, read_object_store(spark, data_dir), read_cluster(spark, data_dir)


def _find_first_mismatches(
    url_pairs: DataFrame, chunks: DataFrame, store: Store, cluster: Store
) -> DataFrame:
    """Find the first offset at which each source and its copy differ within their common length."""
    overlap_bytes = least("size_bytes", col("object_bytes") - col("dst_offset"))
    overlaps = join_lookup(chunks, url_pairs, ["dst_url"]).withColumn(
        "size_bytes", overlap_bytes
    )
    overlaps = materialize(overlaps.where("size_bytes > 0"))
    join_keys = [*_URL_PAIR_KEYS, "dst_offset"]

    def to_src_spans(df: DataFrame) -> DataFrame:
        source_exprs = ("src_url AS url", "object_path AS src_path")
        span_exprs = (
            "position AS range_no",
            "dst_offset AS range_start",
            "size_bytes AS range_bytes",
        )
        return pack_spans(df.selectExpr(*_URL_PAIR_KEYS, *source_exprs, *span_exprs))

    def to_dst_spans(df: DataFrame) -> DataFrame:
        return split_into_spans(
            df.select(*join_keys, "url", "src_path", "size_bytes"), Cut.whole()
        )

    def join_sides(expected: DataFrame, actual: DataFrame, column: str) -> DataFrame:
        expected = expected.selectExpr(
            *_URL_PAIR_KEYS, "range_start AS dst_offset", f"{column} AS expected"
        )
        return expected.join(
            actual.selectExpr(*join_keys, f"{column} AS found").hint("merge"), join_keys
        )

    sides = (store, to_src_spans(overlaps)), (cluster, to_dst_spans(overlaps))
    digests = (storage.digest(spans, "sha256") for storage, spans in sides)
    mismatches = join_sides(*digests, "sha256").where("expected != found")
    first_bad = mismatches.groupBy(_URL_PAIR_KEYS).agg(
        F.min("dst_offset").alias("dst_offset")
    )
    first_bad = materialize(overlaps.join(first_bad, join_keys))
    contents = join_sides(
        store.fetch(to_src_spans(first_bad)),
        cluster.fetch(to_dst_spans(first_bad)),
        "content",
    )
    return map_rows(
        contents,
        _find_mismatch_offsets,
        "src_url STRING, dst_url STRING, difference BIGINT",
    )


def _find_mismatch_offsets(
    wrong_chunks: Iterator[dict],
) -> Iterator[tuple[str, str, int]]:
    for chunk in wrong_chunks:
        expected, actual = (
            np.frombuffer(chunk[side], np.uint8) for side in ("expected", "found")
        )
        mismatch_index = int(np.argmax(expected != actual))
        yield chunk["src_url"], chunk["dst_url"], chunk["dst_offset"] + mismatch_index
