"""Plan and validate uploads from the cluster file listing, with one upload per directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, when, zeroifnull

from partflow.conventions import MAX_UPLOAD_CHUNKS, MIN_UPLOAD_CHUNK_BYTES
from partflow.functions.names import part_name
from partflow.operators.joins import with_group_totals
from partflow.operators.ranges import Cut, split_into_ranges
from partflow.operators.running import with_running_aggregates
from partflow.sources.tables import read_visible_files


def upload_splits(files: DataFrame) -> DataFrame:
    """Return each directory's file splits, numbered from 1, with their target object names."""
    files_with_offsets = with_running_aggregates(
        _with_splits(files.where("size_bytes > 0")),
        ["directory"],
        ["file_path"],
        sums={"chunks_before": "split_count"},
    )
    chunk_no = col("chunks_before") + col("range_no") + 1
    return split_into_ranges(
        files_with_offsets, Cut(col("step_bytes"), col("split_count"))
    ).select(
        "directory",
        chunk_no.alias("chunk_no"),
        "file_path",
        col("range_start").alias("split_start"),
        col("range_bytes").alias("split_bytes"),
        part_name(chunk_no).alias("object_name"),
    )


def plan_upload_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the upload of every directory on the cluster."""
    return upload_splits(read_visible_files(spark, data_dir))


def validate_uploads(files: DataFrame) -> DataFrame:
    """Validate each directory against the multipart upload limits on chunk count and size.

    Split counts are computed arithmetically, without generating rows, since all of a file's splits
    except the last have the same size.
    """
    step = col("step_bytes")
    has_splits = col("split_count") > 0
    full_splits = greatest(col("split_count") - 1, lit(0))
    last_split_bytes = col("size_bytes") - full_splits * step
    small_full_count = when(step < MIN_UPLOAD_CHUNK_BYTES, full_splits).otherwise(0)
    small_last_count = (has_splits & (last_split_bytes < MIN_UPLOAD_CHUNK_BYTES)).cast(
        "int"
    )
    exempt_count = zeroifnull(
        max_by(small_last_count, when(has_splits, col("file_path")))
    )
    uploads = (
        _with_splits(files)
        .groupBy("directory")
        .agg(
            F.sum("size_bytes").alias("size_bytes"),
            F.sum("split_count").alias("chunk_count"),
            (F.sum(small_full_count + small_last_count) - exempt_count).alias(
                "small_chunks"
            ),
        )
    )
    validation_status = (
        when(col("chunk_count") == 0, "empty")
        .when(col("chunk_count") > MAX_UPLOAD_CHUNKS, "too_many")
        .when(col("small_chunks") > 0, "too_small")
        .otherwise("ok")
    )
    return uploads.withColumn("verdict", validation_status)


def check_upload_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each directory on the cluster can be uploaded as a single object."""
    return validate_uploads(read_visible_files(spark, data_dir))


def _with_splits(files: DataFrame) -> DataFrame:
    split_spec = Cut.splits(col("block_bytes"), col("total_bytes"))
    return with_group_totals(
        files, ["directory"], total_bytes=F.sum("size_bytes")
    ).select(
        "directory",
        "file_path",
        "size_bytes",
        split_spec.step.alias("step_bytes"),
        split_spec.count.alias("split_count"),
    )
