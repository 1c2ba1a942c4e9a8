"""Checksum manifests and duplicate content detection for the object store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    md5,
    posexplode,
    sequence,
    sha2,
    struct,
    transform,
    when,
)

from partflow.functions.digests import byte_size, byte_slice, chunked_etag, bind_binary
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize, save_table
from partflow.sources.tables import read_table
from partflow.workspace import resolve_output_folder

MANIFEST_RANGE_BYTES = 4096


def compute_range_digests(
    objects: DataFrame, range_bytes: int = MANIFEST_RANGE_BYTES
) -> DataFrame:
    """Compute the MD5 of each byte range of each object's ``content`` during the scan."""
    ranges = objects.select(
        "url",
        byte_size("content").alias("size_bytes"),
        _range_md5s(range_bytes).alias("tags"),
    ).select("url", "size_bytes", posexplode("tags").alias("position", "md5"))
    chunk_no = col("position").cast("long")
    first_byte = chunk_no * range_bytes
    return ranges.select(
        "url",
        chunk_no.alias("chunk_no"),
        first_byte.alias("first_byte"),
        (least(first_byte + range_bytes, "size_bytes") - 1).alias("last_byte"),
        "md5",
    )


def read_object_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of per-range object digests used to verify chunks."""
    return compute_range_digests(read_table(spark, data_dir, "store_objects"))


def compute_object_digests(
    objects: DataFrame, range_bytes: int = MANIFEST_RANGE_BYTES
) -> DataFrame:
    """Compute each object's size, digests, and multipart ETag for parts of ``range_bytes``."""
    return objects.withColumn("tags", _range_md5s(range_bytes)).select(
        "url",
        byte_size("content").alias("size_bytes"),
        md5("content").alias("md5"),
        sha2("content", 256).alias("sha256"),
        chunked_etag("tags").alias("chunked_etag"),
    )


def digest_objects(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a checksum manifest of the whole store as a table, and return it."""
    manifest = compute_object_digests(read_table(spark, data_dir, "store_objects"))
    return save_table(manifest, resolve_output_folder(spark, "manifest", folder))


def find_duplicates_by_content(objects: DataFrame) -> DataFrame:
    """Find objects that duplicate an older object, shuffling SHA-256 digests instead of content."""
    digests = materialize(
        objects.select(
            "url",
            "modified_at",
            byte_size("content").alias("size_bytes"),
            sha2("content", 256).alias("sha256"),
        ).where("size_bytes > 0")
    )
    digest_groups = digests.groupBy("sha256").agg(
        F.min(struct("modified_at", "url"))["url"].alias("original_url"),
        count("*").alias("set_size"),
    )
    duplicates = join_lookup(digests, digest_groups.where("set_size > 1"), ["sha256"])
    return duplicates.where("url != original_url").select(
        "url", "original_url", "size_bytes", "set_size"
    )


def find_duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects with duplicate content, which a transfer can skip."""
    return find_duplicates_by_content(read_table(spark, data_dir, "store_objects"))


def _range_md5s(range_bytes: int) -> Column:
    """Return the MD5 of each byte range of ``content`` in order, or null if it is empty."""

    def hash_ranges(payload: Column) -> Column:
        size = byte_size(payload)
        length = lit(range_bytes)
        offsets = when(size > 0, sequence(lit(0), size - 1, length))
        return transform(
            offsets, lambda offset: md5(byte_slice(payload, offset, length))
        )

    return bind_binary("content", hash_ranges)
