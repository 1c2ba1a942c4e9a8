"""Detect incomplete or corrupt transfers from listings, without reading file contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    substring_index,
    when,
)

from partflow.conventions import ABANDONED_AFTER_HOURS, STAGING_SUFFIX
from partflow.functions.names import (
    directory_of,
    is_data_key,
    is_marker,
    basename,
    part_number,
)
from partflow.functions.times import HOUR, micros_between
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize_if_large
from partflow.operators.prefixes import flag_occupied
from partflow.operators.running import with_running_aggregates
from partflow.sources.tables import deduplicate_listing, read_table

_DIRECTORY_KEYS = ["bucket", "directory"]


def get_marker_states(object_listing: DataFrame) -> DataFrame:
    """Classify each directory as complete, unmarked, marker-only, or changed since its marker."""
    deduplicated = deduplicate_listing(object_listing)
    is_marker_key = is_marker("object_key")
    markers = deduplicated.where(is_marker_key).selectExpr(
        *_DIRECTORY_KEYS, "modified_at AS marked_at"
    )
    entries = deduplicated.select(*_DIRECTORY_KEYS, "object_key", "modified_at")
    entries = entries.where(is_marker_key | is_data_key("object_key"))
    raw_listing = object_listing.withColumn("directory", directory_of("object_key"))
    directories = (
        join_lookup(entries, markers, _DIRECTORY_KEYS, "left", keys_like=raw_listing)
        .groupBy(_DIRECTORY_KEYS)
        .agg(
            count_if(~is_marker_key).alias("object_count"),
            F.max("marked_at").alias("marked_at"),
            count_if(col("modified_at") > col("marked_at")).alias("newer_count"),
        )
    )
    state = (
        when(isnull("marked_at"), "unmarked")
        .when(col("object_count") == 0, "marker_only")
        .when(col("newer_count") > 0, "changed")
        .otherwise("complete")
    )
    return directories.withColumn("state", state)


def audit_success_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each directory in the store has a valid success marker."""
    return get_marker_states(read_table(spark, data_dir, "object_listing"))


def summarize_chunk_sequences(object_listing: DataFrame) -> DataFrame:
    """Count missing and duplicate chunk numbers per directory; check if names sort numerically."""
    chunks = (
        deduplicate_listing(object_listing)
        .select(*_DIRECTORY_KEYS, basename("object_key").alias("name"))
        .withColumn("number", part_number("name"))
        .where("number IS NOT NULL")
    )
    first_no = F.min("number")
    last_no = F.max("number")
    distinct_count = count_distinct("number")
    return (
        with_running_aggregates(
            chunks, _DIRECTORY_KEYS, ["name"], maxima={"highest_before": "number"}
        )
        .groupBy(_DIRECTORY_KEYS)
        .agg(
            count("*").alias("chunk_count"),
            first_no.alias("first_no"),
            last_no.alias("last_no"),
            (last_no - first_no + 1 - distinct_count).alias("missing_count"),
            (count("*") - distinct_count).alias("repeated_count"),
            (count_if(col("number") < col("highest_before")) == 0).alias(
                "name_order_ok"
            ),
        )
    )


def audit_chunk_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store directories whose numbered chunks would concatenate incorrectly."""
    return summarize_chunk_sequences(read_table(spark, data_dir, "object_listing"))


def summarize_staging_folders(
    files: DataFrame, idle_hours: int = ABANDONED_AFTER_HOURS
) -> DataFrame:
    """Return each staging folder's size and download state: committed, abandoned or recent.

    The latest modification time in the listing is used as the current time.
    """
    staging_delimiter = f"{STAGING_SUFFIX}/"
    folders = materialize_if_large(
        files.where(col("file_path").contains(staging_delimiter))
        .groupBy(substring_index("file_path", staging_delimiter, 1).alias("dst_path"))
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("size_bytes"),
            F.max("modified_at").alias("newest_at"),
        )
    )
    now = files.select(F.max("modified_at")).scalar()
    state = (
        when(col("occupied"), "committed")
        .when(micros_between("newest_at", now) > idle_hours * HOUR, "abandoned")
        .otherwise("recent")
    )
    flagged = flag_occupied(folders, "dst_path", files, "file_path")
    return flagged.select(*folders.columns, state.alias("state"))


def find_leftover_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staging folders that downloads left on the cluster. Nothing is deleted."""
    return summarize_staging_folders(read_table(spark, data_dir, "file_listing"))
