"""Compare the object store listing with its mirror on the cluster."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, struct, when

from partflow.functions.names import join_path, has_marker_suffix
from partflow.operators.joins import with_group_totals
from partflow.operators.materialize import materialize_if_large
from partflow.sources.tables import read_objects, read_table

MIRROR_ROOT = "/mirror/"

_CONTENT_KEY = ["object_bytes", "etag"]


def diff_mirror(
    objects: DataFrame, files: DataFrame, root: str = MIRROR_ROOT
) -> DataFrame:
    """Return the actions that make ``root`` an exact mirror of the objects, as ``BUCKET/KEY``."""
    changes = _compare_with_mirror(objects, files, root).where("action IS NOT NULL")
    return changes.select("file_path", "action", "object_bytes", "file_bytes")


def plan_mirror_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mirror files that must be copied, recopied or removed."""
    files = read_table(spark, data_dir, "file_listing")
    return diff_mirror(read_objects(spark, data_dir), files)


def plan_local_copies(
    objects: DataFrame, files: DataFrame, root: str = MIRROR_ROOT
) -> DataFrame:
    """Find local sources for missing or stale mirror files, to avoid duplicate downloads.

    Objects with the same size and ETag have identical content. If one is already in sync, the
    others are copied from it immediately (``at_once``). Otherwise the first is downloaded, and the
    others are copied from it afterwards.
    """
    candidates = materialize_if_large(
        _compare_with_mirror(objects, files, root)
        .where("object_bytes > 0 AND etag IS NOT NULL")
        .select("file_path", *_CONTENT_KEY, isnotnull("action").alias("needed"))
    )
    matched = with_group_totals(
        candidates, _CONTENT_KEY, best=F.min(struct("needed", "file_path"))
    )
    return matched.where("needed AND file_path != best.file_path").selectExpr(
        "file_path",
        "best.file_path AS copy_from",
        "object_bytes AS size_bytes",
        "NOT best.needed AS at_once",
    )


def plan_mirror_local_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing or stale mirror files that can be copied locally instead of downloaded."""
    return plan_local_copies(
        read_objects(spark, data_dir), read_table(spark, data_dir, "file_listing")
    )


def _compare_with_mirror(objects: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Full outer join objects to mirror files and add the required ``action`` (null if in sync)."""
    mirror_path = concat(lit(root), join_path("bucket", "object_key"))
    expected_files = objects.withColumn("file_path", mirror_path).selectExpr(
        "file_path", "etag", "size_bytes AS object_bytes", "modified_at AS object_at"
    )
    in_mirror = col("file_path").startswith(root) & ~has_marker_suffix("file_path")
    existing_files = files.where(in_mirror).selectExpr(
        "file_path", "size_bytes AS file_bytes", "modified_at AS file_at"
    )
    return expected_files.join(existing_files, "file_path", "full").withColumn(
        "action", _sync_action()
    )


def _sync_action() -> Column:
    return (
        when(isnull("file_bytes"), "copy")
        .when(isnull("object_bytes"), "remove")
        .when(col("object_bytes") != col("file_bytes"), "resized")
        .when(col("object_at") > col("file_at"), "outdated")
    )
