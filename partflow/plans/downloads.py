"""Plan and size downloads from the object store listing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    when,
)

from partflow.conventions import (
    DEFAULT_BLOCK_BYTES,
    DEFAULT_CHUNK_BYTES,
    MAX_UPLOAD_CHUNKS,
    MIB,
    MIN_UPLOAD_CHUNK_BYTES,
)
from partflow.functions.names import part_name
from partflow.functions.sizes import ceil_div, int_div
from partflow.operators.materialize import materialize_if_large
from partflow.operators.ranges import Cut, split_into_ranges
from partflow.operators.running import with_running_aggregates
from partflow.sources.tables import read_objects

CANDIDATE_CHUNK_MB = (8, 64, 128, 512, 2048, 4096)

_OBJECT_COLUMNS = ["bucket", "object_key", "size_bytes"]
_DIRECTORY_KEY = ["bucket", "directory"]


def byte_ranges(
    objects: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Split each object into fixed-size ranges plus a remainder. Empty objects produce no rows."""
    return split_into_ranges(objects, Cut.even(chunk_bytes)).selectExpr(
        "bucket", "object_key", "range_no AS chunk_no", "range_start", "range_bytes"
    )


def plan_byte_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every listed object into byte ranges for a distributed download."""
    return byte_ranges(read_objects(spark, data_dir))


def concat_layout(
    objects: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Compute each range's number, staged name and offset in its directory's concatenated file.

    Objects are numbered before they are split, so ranges are never sorted or shuffled.
    """
    split_spec = Cut.even(chunk_bytes)
    with_offsets = with_running_aggregates(
        objects.where("size_bytes > 0").select(*_OBJECT_COLUMNS, "directory"),
        _DIRECTORY_KEY,
        ["object_key"],
        sums={"chunks_before": split_spec.count, "bytes_before": "size_bytes"},
        mostly_small=True,
    )
    chunk_no = col("chunks_before") + col("range_no")
    return split_into_ranges(with_offsets, split_spec).select(
        *_DIRECTORY_KEY,
        chunk_no.alias("chunk_no"),
        "object_key",
        "range_start",
        "range_bytes",
        (col("bytes_before") + col("range_start")).alias("dst_offset"),
        part_name(chunk_no).alias("staged_name"),
    )


def plan_concat_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the layout of every listed directory as one concatenated file."""
    return concat_layout(read_objects(spark, data_dir))


def enumerate_objects(objects: DataFrame) -> DataFrame:
    """Compute each object's index and cumulative byte offset, ordered by bucket and key."""
    running_sums = {"object_no": lit(1), "bytes_before": "size_bytes"}
    return with_running_aggregates(
        objects.select(_OBJECT_COLUMNS), [], ["bucket", "object_key"], sums=running_sums
    )


def number_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a gapless sequence number and byte offset to every object in the store."""
    return enumerate_objects(read_objects(spark, data_dir))


def check_concat_eligibility(
    objects: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES
) -> DataFrame:
    """Check whether each directory can be concatenated, and report the objects that prevent it.

    Every object except the last must match the first object's size and be block-aligned. If the
    first size is not aligned, all of them violate the rule. Otherwise only those of other sizes
    do, and the first violation is the first object with the directory's second distinct size.
    """
    size_groups = materialize_if_large(
        objects.groupBy(*_DIRECTORY_KEY, "size_bytes").agg(
            count("*").alias("objects"),
            F.min("object_key").alias("first_key"),
            F.max("object_key").alias("last_key"),
        )
    )
    directories = size_groups.groupBy(_DIRECTORY_KEY).agg(
        F.sum("objects").alias("object_count"),
        F.min("first_key").alias("first_key"),
        min_by("size_bytes", "first_key").alias("first_size"),
        min_by("objects", "first_key").alias("like_first"),
        max_by("size_bytes", "last_key").alias("last_size"),
    )
    # Spark pushes down the rank filter, so each task shuffles at most two rows per directory.
    row_number = F.row_number().over(
        Window.partitionBy(_DIRECTORY_KEY).orderBy("first_key")
    )
    second_sizes = size_groups.withColumn("appearance", row_number).where(
        "appearance = 2"
    )
    second_sizes = second_sizes.select(
        *_DIRECTORY_KEY, col("first_key").alias("first_other_key")
    )

    object_count = col("object_count")
    first_size = col("first_size")
    is_aligned = first_size % block_bytes == 0
    last_differs = (col("last_size") != first_size).cast("int")
    mismatch_count = object_count - col("like_first") - last_differs
    violation_count = when(is_aligned, mismatch_count).otherwise(object_count - 1)
    first_violation = when(is_aligned, col("first_other_key")).otherwise(
        col("first_key")
    )
    return directories.join(second_sizes, _DIRECTORY_KEY, "left").select(
        *_DIRECTORY_KEY,
        "object_count",
        "first_size",
        violation_count.alias("offender_count"),
        when(violation_count > 0, first_violation).alias("first_offender"),
        (violation_count == 0).alias("joinable"),
    )


def check_concat_precondition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a download can concatenate the objects of each listed directory."""
    return check_concat_eligibility(read_objects(spark, data_dir))


def compute_min_chunk_sizes(
    objects: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES
) -> DataFrame:
    """Compute the smallest chunk size within the chunk limit, both in MiB and block-aligned."""
    size = col("size_bytes")
    default_chunks = ceil_div(size, DEFAULT_CHUNK_BYTES)
    min_mib = ceil_div(size, MAX_UPLOAD_CHUNKS * MIB)
    min_blocks = ceil_div(size, MAX_UPLOAD_CHUNKS * block_bytes)
    return objects.select(
        "bucket",
        "object_key",
        default_chunks.alias("default_chunks"),
        (default_chunks <= MAX_UPLOAD_CHUNKS).alias("fits"),
        greatest(min_mib, lit(MIN_UPLOAD_CHUNK_BYTES // MIB)).alias("min_chunk_mb"),
        (greatest(min_blocks, lit(1)) * block_bytes).alias("aligned_chunk_bytes"),
    )


def fit_chunk_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a chunk size at which each listed object can be re-uploaded as a single object."""
    return compute_min_chunk_sizes(read_objects(spark, data_dir))


def chunk_size_effects(
    objects: DataFrame, sizes_mb: Sequence[int] = CANDIDATE_CHUNK_MB
) -> DataFrame:
    """Count chunks, partial chunks and objects over the chunk limit, per bucket and chunk size."""
    size = col("size_bytes")
    chunk_bytes = col("chunk_mb").cast("long") * MIB
    return (
        objects.withColumn("chunk_mb", explode(lit(list(sizes_mb))))
        .withColumn("chunks", ceil_div(size, chunk_bytes))
        .groupBy("bucket", "chunk_mb")
        .agg(
            F.sum("chunks").alias("chunk_count"),
            count_if(size % chunk_bytes > 0).alias("short_chunks"),
            F.max("chunks").alias("most_chunks"),
            count_if(col("chunks") > MAX_UPLOAD_CHUNKS).alias("over_limit"),
        )
    )


def compare_chunk_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the choice of chunk size affects each bucket's download."""
    return chunk_size_effects(read_objects(spark, data_dir))


def small_object_batches(
    objects: DataFrame, batch_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Group each bucket's small objects, in key order, into batches of about ``batch_bytes``."""
    small_objects = objects.where(col("size_bytes") < batch_bytes).select(
        _OBJECT_COLUMNS
    )
    with_offsets = with_running_aggregates(
        small_objects, ["bucket"], ["object_key"], sums={"bytes_before": "size_bytes"}
    )
    batch_no = int_div(col("bytes_before"), batch_bytes)
    return with_offsets.groupBy("bucket", batch_no.alias("batch_no")).agg(
        count("*").alias("object_count"),
        F.sum("size_bytes").alias("size_bytes"),
        F.min("object_key").alias("first_key"),
        F.max("object_key").alias("last_key"),
    )


def batch_small_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch objects smaller than one chunk, so that their download tasks are evenly sized."""
    return small_object_batches(read_objects(spark, data_dir))


def assign_ranges_to_workers(
    objects: DataFrame, num_workers: int = 100, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Assign ranges to workers so that none exceeds an equal share by more than one chunk.

    A bucket's objects are treated as one byte stream divided into equal shares, and each range is
    assigned by its start offset. Each worker therefore reads a contiguous key range.
    """
    with_offsets = with_running_aggregates(
        objects.where("size_bytes > 0").select(_OBJECT_COLUMNS),
        ["bucket"],
        ["object_key"],
        sums={"bytes_before": "size_bytes"},
        totals={"bucket_bytes": "size_bytes"},
    )
    bytes_per_worker = ceil_div(col("bucket_bytes"), num_workers)
    worker_no = int_div(col("bytes_before") + col("range_start"), bytes_per_worker)
    return split_into_ranges(with_offsets, Cut.even(chunk_bytes)).select(
        "bucket",
        "object_key",
        col("range_no").alias("chunk_no"),
        "range_bytes",
        worker_no.cast("int").alias("worker_no"),
    )


def balance_ranges_over_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance each bucket's download across 100 workers, even if one object dominates."""
    return assign_ranges_to_workers(read_objects(spark, data_dir))
