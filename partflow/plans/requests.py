"""Validate transfer requests and parse their URLs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    try_mod,
    when,
)

from partflow.conventions import (
    DEFAULT_BLOCK_BYTES,
    DEFAULT_CHUNK_BYTES,
    STAGING_SUFFIX,
)
from partflow.functions.names import (
    transfer_direction,
    has_host_and_path,
    is_store_url,
    is_cluster_url,
    percent_decoded,
    with_suffix,
)
from partflow.functions.reuse import built_once
from partflow.operators.materialize import save_table
from partflow.sources.tables import read_table
from partflow.workspace import resolve_output_folder

_DEFAULTS = {
    "chunk_bytes": DEFAULT_CHUNK_BYTES,
    "block_bytes": DEFAULT_BLOCK_BYTES,
    "concat": False,
}
_PORT_PATTERN = r":([0-9]{1,5})\z"


def check_requests(raw_requests: DataFrame) -> DataFrame:
    """Fill in defaults, deduplicate requests, and give each a ``reason`` or a ``direction``.

    ``reason`` says why a request is rejected. Whether its source exists is not checked here.
    """
    requests = raw_requests.select("request_id", "src_url", "dst_url", *_DEFAULTS)
    return with_validation_results(requests.fillna(_DEFAULTS).distinct())


def with_validation_results(requests: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` or a ``direction``. Defaults must already be filled in."""
    validated = requests.withColumn("reason", _rejection_reason())
    return validated.withColumn(
        "direction", when(isnull("reason"), transfer_direction("src_url"))
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the ``transfer_requests`` table."""
    return check_requests(read_table(spark, data_dir, "transfer_requests"))


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted requests that read from the object store."""
    return read_requests(spark, data_dir).where("direction = 'download'")


def validate_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check all requests and store them under ``verdict=accepted`` or ``verdict=quarantine``."""
    verdict = when(isnull("reason"), "accepted").otherwise("quarantine")
    validated = read_requests(spark, data_dir).withColumn("verdict", verdict)
    stored = save_table(
        validated,
        resolve_output_folder(spark, "requests", folder),
        partition_by="verdict",
    )
    return stored.select("request_id", *_DEFAULTS, "reason", "direction")


def parse_request_urls(raw_requests: DataFrame) -> DataFrame:
    """Parse both URLs of each request into scheme, host, port and decoded key.

    ``write_url`` is the initial write location, which is a staging folder for a concat download.
    Spark's ``parse_url`` cannot be used because keys may contain spaces, '#' and '?'.
    """
    urls = (
        raw_requests.selectExpr(
            "request_id", "concat", "src_url AS src", "dst_url AS dst"
        )
        .distinct()
        .unpivot(["request_id", "concat"], ["src", "dst"], "side", "url")
        .withColumn(
            "scheme", _null_if_empty(regexp_extract("url", "^([A-Za-z0-9]+)://", 1))
        )
        .withColumn(
            "halves", split(substr("url", length("scheme") + len("://") + 1), "/", 2)
        )
        .withColumns({"authority": get("halves", 0), "raw_key": get("halves", 1)})
    )
    is_write_target = (col("side") == "dst") & isnotnull("scheme")
    staging_url = when(
        col("concat") & is_cluster_url("url"), with_suffix("url", STAGING_SUFFIX)
    )
    return urls.select(
        "request_id",
        "side",
        "scheme",
        _null_if_empty(regexp_replace("authority", _PORT_PATTERN, "")).alias("host"),
        regexp_extract("authority", _PORT_PATTERN, 1).try_cast("int").alias("port"),
        percent_decoded("raw_key").alias("path_key"),
        when(is_write_target, coalesce(staging_url, "url")).alias("write_url"),
    )


def parse_transfer_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source and destination URLs of every request."""
    return parse_request_urls(read_table(spark, data_dir, "transfer_requests"))


@built_once
def _rejection_reason() -> Column:
    is_url_missing = isnull(_null_if_empty("src_url")) | isnull(
        _null_if_empty("dst_url")
    )
    is_download = is_store_url("src_url") & is_cluster_url("dst_url")
    is_upload = is_cluster_url("src_url") & is_store_url("dst_url")
    return (
        when(is_url_missing, "no_url")
        .when(least("chunk_bytes", "block_bytes") <= 0, "bad_size")
        .when(try_mod("chunk_bytes", "block_bytes") != 0, "not_multiple")
        .when(~(is_download | is_upload), "bad_schemes")
        .when(
            ~(has_host_and_path("src_url") & has_host_and_path("dst_url")), "bad_path"
        )
    )


def _null_if_empty(column: Column | str) -> Column:
    return nullif(column, lit(""))
