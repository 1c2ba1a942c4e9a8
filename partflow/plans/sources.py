"""Resolve each request's source URL to the objects or files it refers to."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    contains,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    try_multiply,
    when,
    zeroifnull,
)

from partflow.conventions import STAGING_SUFFIX
from partflow.functions.names import (
    join_path,
    is_store_url,
    is_data_key,
    is_hidden,
    part_name,
    with_suffix,
)
from partflow.functions.reuse import built_once
from partflow.functions.sizes import split_count, split_size
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize_if_large
from partflow.operators.prefixes import find_files_at_or_below
from partflow.operators.running import with_running_aggregates
from partflow.plans.requests import read_downloads
from partflow.sources.stores import read_object_store


def match_sources(listing: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the files eligible for transfer from each ``src_url``; see :func:`select_sources`."""
    return select_sources(find_files_at_or_below(listing, requests, "src_url"))


def select_sources(files: DataFrame) -> DataFrame:
    """Filter the files at a ``src_url``, or below it by ``name``, to those eligible for transfer.

    A download reads the *members* below the URL, which exclude markers and placeholders, and falls
    back to the object at the URL only if there are none. For an upload, the members are the file
    at the URL and all non-hidden files below it.
    """
    is_exact_match = isnull("name")
    from_store = is_store_url("url")
    is_eligible = when(from_store, is_data_key("url")).otherwise(~is_hidden("name"))
    return files.where(is_exact_match | is_eligible).withColumn(
        "member", ~(is_exact_match & from_store)
    )


def summarize_sources(sources: DataFrame) -> DataFrame:
    """Compute the stats needed to validate a transfer from each ``src_url``, in one aggregation.

    ``lead_bytes`` is the common size of all members except the last, or null if they differ.
    ``split_count`` is the number of chunks needed to upload the members.
    """
    is_member = col("member")
    size = col("size_bytes")
    with_sizes = sources.withColumns(
        {"member_bytes": when(is_member, size), "object_bytes": when(~is_member, size)}
    )
    return (
        with_sizes.groupBy("src_url")
        .agg(*_source_aggregates())
        .select(*_source_summary_columns())
    )


def source_kinds(downloads: DataFrame, listing: DataFrame) -> DataFrame:
    """Classify each download's source as directory, object or missing, and report its size."""
    downloads = materialize_if_large(downloads.select("request_id", "src_url"))
    sources = summarize_sources(match_sources(listing, downloads)).select(
        "src_url",
        when(col("has_members"), "directory").otherwise("object").alias("kind"),
        col("source_count").alias("object_count"),
        col("source_bytes").alias("size_bytes"),
        "unreadable_count",
        "shadowed",
    )
    classified = join_lookup(downloads, sources, ["src_url"], "left").drop("src_url")
    return classified.fillna({"kind": "missing", "shadowed": False}).fillna(0)


def classify_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source type and transfer size of every valid download."""
    return source_kinds(
        read_downloads(spark, data_dir), read_object_store(spark, data_dir).listing
    )


def plan_member_targets(downloads: DataFrame, listing: DataFrame) -> DataFrame:
    """Number the members of each directory download in key order and compute their target URLs.

    Each directory is numbered once, even if several requests read it.
    """
    downloads = materialize_if_large(
        downloads.select("request_id", "src_url", "dst_url", "concat")
    )
    members = match_sources(listing, downloads).where("member")
    members = materialize_if_large(members.select("src_url", "name", "size_bytes"))
    numbered = with_running_aggregates(
        members, ["src_url"], ["name"], sums={"member_no": lit(1)}
    )
    staging_url = join_path(
        with_suffix("dst_url", STAGING_SUFFIX), part_name(col("member_no"))
    )
    return join_lookup(numbered, downloads, ["src_url"]).select(
        "request_id",
        "member_no",
        col("name").alias("relative_name"),
        "size_bytes",
        when(col("concat"), staging_url)
        .otherwise(join_path("dst_url", "name"))
        .alias("target_url"),
    )


def list_source_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all directory downloads, listing their source objects and target URLs."""
    listing = read_object_store(spark, data_dir).listing
    return plan_member_targets(read_downloads(spark, data_dir), listing)


@built_once
def _source_aggregates() -> tuple[Column, ...]:
    return (
        count_if("member").alias("members"),
        count("member_bytes").alias("readable"),
        zeroifnull(F.sum("member_bytes")).alias("total"),
        F.min("member_bytes").alias("smallest"),
        F.max("member_bytes").alias("largest"),
        max_by("block_bytes", "member_bytes").alias("block_of_largest"),
        max_by("size_bytes", "url").alias("last"),
        F.sum(split_count(col("member_bytes"), col("block_bytes"))).alias(
            "block_splits"
        ),
        bool_or(contains("name", lit("/"))).alias("nested"),
        bool_or(~col("member")).alias("has_object"),
        F.max("object_bytes").alias("object_bytes"),
    )


@built_once
def _source_summary_columns() -> tuple[Column, ...]:
    member_count = col("members")
    has_members = member_count > 0

    def choose_by_source_kind(
        directory_value: Column, object_value: Column | int
    ) -> Column:
        return when(has_members, directory_value).otherwise(object_value)

    unreadable_counts = member_count - col("readable"), isnull("object_bytes").cast(
        "long"
    )
    return (
        *map(col, ("src_url", "nested", "largest")),
        has_members.alias("has_members"),
        (has_members & col("has_object")).alias("shadowed"),
        choose_by_source_kind(member_count, 1).alias("source_count"),
        choose_by_source_kind(col("total"), zeroifnull("object_bytes")).alias(
            "source_bytes"
        ),
        choose_by_source_kind(*unreadable_counts).alias("unreadable_count"),
        _lead_bytes().alias("lead_bytes"),
        _upload_split_count().alias("split_count"),
    )


def _lead_bytes() -> Column:
    """Return the common size of all members except the last, or null if they differ.

    The sizes are equal if and only if their sum is their count times the minimum or maximum size.
    """
    leading_count = col("members") - 1
    leading_total_bytes = col("total") - col("last")
    return (
        when(leading_count == 0, 0)
        .when(
            leading_total_bytes == try_multiply(leading_count, "smallest"),
            col("smallest"),
        )
        .when(
            leading_total_bytes == try_multiply(leading_count, "largest"),
            col("largest"),
        )
    )


def _upload_split_count() -> Column:
    """Return the total number of upload splits.

    Only the largest file can exceed half the total, so only its split size can be under a block.
    """
    largest = col("largest")
    block_bytes = col("block_of_largest")
    other_file_splits = col("block_splits") - split_count(largest, block_bytes)
    return other_file_splits + split_count(
        largest, split_size(block_bytes, col("total"))
    )
