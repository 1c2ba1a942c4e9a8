"""Publish a table as a single JSON Lines object and read it back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    md5,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from partflow.conventions import CLUSTER_SCHEME, MAX_UPLOAD_CHUNKS, STORE_SCHEME
from partflow.functions.names import join_path
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize
from partflow.operators.running import with_running_aggregates
from partflow.plans.requests import check_requests
from partflow.plans.transfers import plan_transfers
from partflow.sources.stores import FileStore
from partflow.sources.tables import create_dataframe, table_path
from partflow.sources.trees import list_folder
from partflow.transfer.destinations import Destination, create_sandbox
from partflow.transfer.engine import execute_plan
from partflow.transfer.writer import TransferError
from partflow.workspace import get_default_block_bytes, escape_glob

_EXPORT_URL = f"{CLUSTER_SCHEME}export/table"
# Leave headroom under the chunk limit: each file needs at least one chunk, and most need several.
_MAX_FILES = MAX_UPLOAD_CHUNKS // 10


def publish_table(
    df: DataFrame,
    sort_col: str,
    export_folder: str,
    dst_url: str,
    destination: Destination,
) -> str | None:
    """Sort ``df`` by ``sort_col``, write part files to a new folder, and upload them as one object.

    Returns the object's path, or None for an empty table. A rejected or failed upload raises
    :class:`TransferError` and leaves no object or chunks behind.
    """
    spark = df.sparkSession
    file_count = min(max(2, df.rdd.getNumPartitions()), _MAX_FILES)
    sorted_df = df.repartitionByRange(file_count, sort_col).sortWithinPartitions(
        sort_col
    )
    sorted_df.write.json(export_folder, compression="none", ignoreNullFields=False)

    block_bytes = get_default_block_bytes(spark, export_folder)
    listing = list_folder(spark, export_folder).fillna({"block_bytes": block_bytes})
    store = FileStore(listing.withColumn("url", join_path(lit(_EXPORT_URL), "url")))
    request = {
        "request_id": 0,
        "src_url": _EXPORT_URL,
        "dst_url": dst_url,
        "concat": True,
    }
    request |= {"chunk_bytes": block_bytes, "block_bytes": block_bytes}
    plan = plan_transfers(
        check_requests(create_dataframe(spark, [request])), store.listing
    )
    outcome = execute_plan(plan, store, destination).outcomes().first()
    if outcome.status not in ("done", "empty", "missing"):
        raise TransferError(
            f"the table was not published at {dst_url}: {outcome.reason}"
        )
    return outcome.dst_path


def read_published(
    spark: SparkSession, path: str | None, schema: StructType, *columns: Column | str
) -> DataFrame:
    """Read a JSON Lines object in parallel splits and add a ``line_no`` column.

    The object is parsed once. If ``columns`` are given, only those and ``line_no`` are returned.
    Only the per-split line counts are sorted, so the rows themselves need no sort or shuffle.
    """
    paths = [escape_glob(path)] if path else []
    lines = (
        spark.read.schema("value STRING")
        .text(paths, lineSep="\n")
        .select(
            col("_metadata.file_block_start").alias("_split"),
            monotonically_increasing_id().alias("_place"),
            from_json("value", schema, {"mode": "FAILFAST"}).alias("row"),
        )
    )
    rows = lines.select("_split", "_place", "row.*")
    # A rescan could produce different splits. Materialize so both uses below see the same ones.
    rows = materialize(rows.select("_split", "_place", *columns) if columns else rows)

    # Row IDs are consecutive within a split, so one offset per split converts them to line numbers.
    splits = rows.groupBy("_split").agg(
        count("*").alias("lines"), F.min("_place").alias("first")
    )
    splits = with_running_aggregates(splits, [], ["_split"], sums={"before": "lines"})
    offsets = splits.selectExpr("_split", "before - first AS _shift")
    with_offsets = join_lookup(rows, offsets, ["_split"], hot_keys=False, grows=True)
    line_no = col("_place") + col("_shift")
    return with_offsets.select(line_no.alias("line_no"), "*").drop(
        "_split", "_place", "_shift"
    )


def publish_table_as_object(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the documents table as a single object and return the rows read back from it."""
    destination = create_sandbox(spark, "publish_table_as_object", folder)
    documents = spark.read.parquet(escape_glob(table_path(data_dir, "documents")))
    dst_url = f"{STORE_SCHEME}published/documents.jsonl"
    path = publish_table(
        documents, "doc_id", f"{destination.folder}/export", dst_url, destination
    )
    columns = "doc_id", "lang", "source", "n_chars", md5("text").alias("text_md5")
    return read_published(spark, path, documents.schema, *columns)
