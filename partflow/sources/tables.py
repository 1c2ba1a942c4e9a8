"""Input table schemas and shared readers."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from partflow.functions.names import directory_of, is_data_key, is_hidden, basename
from partflow.operators.materialize import load_table

SCHEMAS = {
    "transfer_requests": """request_id BIGINT, submitted_at TIMESTAMP, src_url STRING,
        dst_url STRING, chunk_bytes BIGINT, block_bytes BIGINT, concat BOOLEAN""",
    "store_objects": "url STRING, modified_at TIMESTAMP, content BINARY",
    "cluster_files": "url STRING, block_bytes BIGINT, modified_at TIMESTAMP, content BINARY",
    "upload_chunks": """upload_id BIGINT, dst_url STRING, chunk_no INT, uploaded_at TIMESTAMP,
        content BINARY""",
    "object_listing": """bucket STRING, object_key STRING, size_bytes BIGINT,
        modified_at TIMESTAMP, etag STRING, listed_at TIMESTAMP""",
    "file_listing": """file_path STRING, size_bytes BIGINT, block_bytes BIGINT,
        modified_at TIMESTAMP""",
    "store_events": """event_id BIGINT, bucket STRING, object_key STRING, event_type STRING,
        size_bytes BIGINT, event_at TIMESTAMP, received_at TIMESTAMP""",
    "transfer_runs": """run_id BIGINT, src_url STRING, dst_url STRING, concat BOOLEAN,
        chunk_mb INT, node_type STRING, node_count INT, source_bytes BIGINT,
        planned_chunks BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, outcome STRING""",
    "chunk_receipts": """run_id BIGINT, chunk_no BIGINT, attempt INT, node_id BIGINT,
        range_start BIGINT, range_bytes BIGINT, status STRING, etag STRING, error_text STRING,
        started_at TIMESTAMP, ended_at TIMESTAMP, logged_at TIMESTAMP""",
    "cluster_nodes": "node_id BIGINT, host STRING, rack STRING, node_type STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return load_table(spark, SCHEMAS[name], table_path(data_dir, name))


def create_dataframe(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that Spark knows its size."""
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def deduplicate_listing(object_listing: DataFrame) -> DataFrame:
    """Return the latest listing record for each object, with its ``directory``."""
    metadata_columns = ("size_bytes", "modified_at", "etag")
    latest = object_listing.groupBy("bucket", "object_key").agg(
        *(max_by(name, "listed_at").alias(name) for name in metadata_columns),
        F.max("listed_at").alias("listed_at"),
    )
    return latest.withColumn("directory", directory_of("object_key"))


def read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated listing of downloadable objects, excluding markers and placeholders."""
    return deduplicate_listing(
        read_table(spark, data_dir, "object_listing").where(is_data_key("object_key"))
    )


def read_visible_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-hidden cluster files eligible for upload, each with its ``directory``."""
    files = read_table(spark, data_dir, "file_listing").drop("modified_at")
    visible = files.where(~is_hidden(basename("file_path")))
    return visible.withColumn("directory", directory_of("file_path"))
