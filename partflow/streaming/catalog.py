"""Maintain an object catalog from change events to avoid relisting the object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from partflow.functions.names import directory_of, is_data_key, is_marker
from partflow.sources.stored_table import StoredTable
from partflow.sources.tables import deduplicate_listing, read_table
from partflow.streaming.feeds import read_table_stream, start
from partflow.workspace import resolve_output_folder

_CATALOG_KEY = ["bucket", "object_key"]
_DIRECTORY_KEY = ["bucket", "directory"]
# Streaming batch IDs start at 0, so the initial listing precedes them.
_LISTING_BATCH_ID = -1


def open_catalog_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the object catalog table in ``folder``.

    Deleted keys are kept as tombstones so that an older put cannot restore them. ``more_objects``
    and ``more_bytes`` hold the deltas that a row's latest change applied to its directory totals.
    """
    schema = """bucket STRING, object_key STRING, size_bytes BIGINT, modified_at TIMESTAMP,
        listed BOOLEAN, known_at TIMESTAMP, event_id BIGINT, live BOOLEAN,
        more_objects BIGINT, more_bytes BIGINT"""
    return StoredTable(spark, f"{folder}/catalog", schema, _CATALOG_KEY)


def track_catalog(
    object_listing: DataFrame,
    events: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Bootstrap the catalog from the listing once, then upsert each batch of change events."""
    catalog = open_catalog_table(events.sparkSession, folder)
    initial_entries = deduplicate_listing(object_listing).withColumns(
        {
            "listed": lit(True),
            "known_at": col("listed_at"),
            "event_id": lit(None),
            "live": lit(True),
            "more_objects": lit(1),
            "more_bytes": col("size_bytes"),
        }
    )
    catalog.commit(_LISTING_BATCH_ID, initial_entries)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        catalog.commit(batch_id, _get_catalog_updates(catalog, batch))

    return start(_events_to_entries(events), folder, process_batch, trigger_interval)


def stream_object_catalog(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process all available change events and return the objects that currently exist."""
    folder = resolve_output_folder(spark, "object_catalog", folder)
    events = read_table_stream(spark, data_dir, "store_events", folder)
    track_catalog(
        read_table(spark, data_dir, "object_listing"), events, folder
    ).awaitTermination()
    origin = when(col("listed"), "listing").otherwise("event").alias("origin")
    return (
        open_catalog_table(spark, folder)
        .read()
        .select(*_CATALOG_KEY, "size_bytes", "modified_at", origin)
    )


def open_ready_directories_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table that :func:`track_ready_directories` maintains in ``folder``."""
    schema = """bucket STRING, directory STRING, marked_at TIMESTAMP, object_count BIGINT,
        size_bytes BIGINT, changed_at TIMESTAMP, live BOOLEAN"""
    return StoredTable(spark, f"{folder}/ready", schema, _DIRECTORY_KEY)


def track_ready_directories(
    events: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track directories that have data, a success marker and no data changes after the marker.

    Totals are updated from per-key deltas, so large directories are never recounted.
    """
    catalog = open_catalog_table(events.sparkSession, folder)
    ready_table = open_ready_directories_table(events.sparkSession, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        catalog.commit(batch_id, _get_catalog_updates(catalog, batch))
        ready_table.commit(
            batch_id, _get_directory_updates(ready_table, catalog.changes(batch_id))
        )

    relevant_events = events.where(is_marker("object_key") | is_data_key("object_key"))
    return start(
        _events_to_entries(relevant_events), folder, process_batch, trigger_interval
    )


def stream_ready_directories(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process all available change events and return the directories ready for download."""
    folder = resolve_output_folder(spark, "ready_directories", folder)
    events = read_table_stream(spark, data_dir, "store_events", folder)
    track_ready_directories(events, folder).awaitTermination()
    return open_ready_directories_table(spark, folder).read().drop("changed_at")


def _events_to_entries(events: DataFrame) -> DataFrame:
    return events.where("event_type IN ('put', 'delete')").selectExpr(
        *_CATALOG_KEY,
        "size_bytes",
        "event_at AS modified_at",
        "false AS listed",
        "event_at AS known_at",
        "event_id",
        "event_type = 'put' AS live",
    )


def _get_catalog_updates(catalog: StoredTable, entries: DataFrame) -> DataFrame:
    """Return each key's latest entry if newer than the stored one. Listings win timestamp ties."""
    stored = catalog.lookup(entries.select(_CATALOG_KEY)).select(entries.columns)
    by_precedence = struct(
        "known_at", "listed", "event_id", "stored", "size_bytes", "modified_at", "live"
    )
    is_stored = col("stored")
    live_count = col("live").cast("int")
    live_bytes = live_count * zeroifnull("size_bytes")
    return (
        stored.withColumn("stored", lit(True))
        .unionByName(entries.withColumn("stored", lit(False)))
        .groupBy(_CATALOG_KEY)
        .agg(
            F.max(by_precedence).alias("latest"),
            F.sum(when(is_stored, live_count).otherwise(0)).alias("old_objects"),
            F.sum(when(is_stored, live_bytes).otherwise(0)).alias("old_bytes"),
        )
        .select(*_CATALOG_KEY, "latest.*", "old_objects", "old_bytes")
        .where(~is_stored)
        .withColumn("more_objects", live_count - col("old_objects"))
        .withColumn("more_bytes", live_bytes - col("old_bytes"))
    )


def _get_directory_updates(ready_table: StoredTable, changes: DataFrame) -> DataFrame:
    """Return updated rows for the directories affected by a batch's catalog changes."""
    is_marker_key = is_marker("object_key")
    deltas = changes.groupBy(
        "bucket", directory_of("object_key").alias("directory")
    ).agg(
        bool_or(is_marker_key).alias("marker_moved"),
        F.max(when(is_marker_key & col("live"), col("known_at"))).alias("new_mark"),
        F.sum(when(~is_marker_key, col("more_objects")).otherwise(0)).alias(
            "more_objects"
        ),
        F.sum(when(~is_marker_key, col("more_bytes")).otherwise(0)).alias("more_bytes"),
        F.max(when(~is_marker_key, col("known_at"))).alias("new_change"),
    )
    marked_at = when(col("marker_moved"), col("new_mark")).otherwise(col("marked_at"))
    stored = ready_table.lookup(deltas.select(_DIRECTORY_KEY))
    directories = deltas.join(stored, _DIRECTORY_KEY, "left").withColumns(
        {
            "marked_at": marked_at,
            "object_count": zeroifnull("object_count") + col("more_objects"),
            "size_bytes": zeroifnull("size_bytes") + col("more_bytes"),
            "changed_at": greatest("changed_at", "new_change"),
        }
    )
    is_ready = (col("object_count") > 0) & (col("changed_at") <= col("marked_at"))
    return directories.withColumn("live", is_ready.eqNullSafe(True))
