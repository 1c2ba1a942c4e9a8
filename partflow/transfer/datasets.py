"""Copy stored tables as raw bytes, and verify the copies against their sources."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    md5,
    when,
)

from partflow.functions.names import basename, part_name
from partflow.operators.materialize import materialize
from partflow.operators.ranges import Cut, split_into_spans
from partflow.operators.tasks import for_each_row, estimate_task_count
from partflow.sources.files import Files
from partflow.sources.stores import FileStore
from partflow.sources.tables import table_path
from partflow.sources.trees import list_trees
from partflow.transfer.destinations import Destination, create_sandbox
from partflow.transfer.writer import TransferError, Writer
from partflow.workspace import escape_glob, qualify_path

# Readers skip names that start with '.' or '_', except for partition directories starting with '_'.
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|\z))"


def copy_tables(
    spark: SparkSession,
    tables: Mapping[str, str],
    destination: Destination,
    range_bytes: int,
) -> DataFrame:
    """Copy the data files of Parquet tables, given as ``{name: path}``, in byte ranges.

    Every copied range is checksummed against its source. A table gets its success marker only if
    all ranges match. Returns copy statistics plus row and distinct ID counts for each copy.
    """
    files = _list_data_files(
        spark, {name: qualify_path(spark, path) for name, path in tables.items()}
    )
    summary = files.agg(
        collect_set("request_id").alias("tables"),
        count_if(isnull("size_bytes")).alias("unreadable"),
        F.sum("size_bytes").alias("size_bytes"),
    ).first()
    if missing_tables := sorted(tables.keys() - summary.tables):
        raise FileNotFoundError(f"no data files for {', '.join(missing_tables)}")
    if summary.unreadable:
        raise TransferError(
            f"{summary.unreadable} paths of the tables cannot be listed"
        )

    writer = Writer(spark, destination)
    receipts = writer.write(_to_pieces(files, range_bytes))
    writer.join(receipts, digest=False)
    num_tasks = estimate_task_count(
        spark, summary.size_bytes // range_bytes, summary.size_bytes
    )
    copy_stats = materialize(
        _compare_with_sources(receipts.repartition(num_tasks, "path"))
    )
    writer.finish(copy_stats, marked=col("files_differing") == 0)
    writer.raise_on_failure()

    row_counts = (
        _count_rows(spark, name, destination.path(name, name)) for name in tables
    )
    report = reduce(DataFrame.union, row_counts).join(
        copy_stats.drop("dst_url"), "request_id"
    )
    return report.withColumnRenamed("request_id", "table_name")


def copy_dataset_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    names: Sequence[str] = ("lineitem", "orders", "documents"),
    range_bytes: int = 65_536,
) -> DataFrame:
    """Copy tables from ``data_dir`` to a new folder and verify each copy."""
    tables = {name: table_path(data_dir, name) for name in names}
    return copy_tables(
        spark, tables, create_sandbox(spark, "copy_dataset_files", folder), range_bytes
    )


def _list_data_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """List data files, one request per table. A single-file table is copied into a folder."""
    roots = spark.range(1).select(explode(lit(list(paths))).alias("root"))
    files = list_trees(roots, paths.get).select(
        col("root").alias("request_id"),
        col("root").alias("dst_url"),
        coalesce("name", basename("src_path")).alias("name"),
        col("src_path").alias("url"),
        "src_path",
        "size_bytes",
    )
    return files.where(~col("name").rlike(_HIDDEN_PATH_PATTERN))


def _to_pieces(files: DataFrame, range_bytes: int) -> DataFrame:
    split_spec = Cut.even(range_bytes).keeping_empty()
    return (
        FileStore(files)
        .distribute(split_into_spans(files, split_spec))
        .withColumns(
            {
                "staged_name": concat_ws("-", md5("name"), part_name(col("range_no"))),
                "dst_offset": col("range_start"),
                "file_bytes": col("size_bytes"),
            }
        )
    )


def _compare_with_sources(receipts: DataFrame) -> DataFrame:
    input_columns = ["src_path", "target", "range_start", "range_bytes"]
    compared = for_each_row(receipts, _chunk_differs, input_columns, "differs BOOLEAN")
    return compared.groupBy("request_id", "dst_url").agg(
        count_distinct(when(col("differs"), col("name"))).alias("files_differing"),
        count_if(col("range_no") == 0).alias("file_count"),
        count("*").alias("chunk_count"),
        F.sum("range_bytes").alias("size_bytes"),
    )


def _chunk_differs(files: Files, chunk: Any) -> tuple[bool]:
    if not chunk.target or not files.info(chunk.target).is_file:
        return (True,)
    source_digest, target_digest = (
        files.digest(path, chunk.range_start, chunk.range_bytes, "sha256")
        for path in (chunk.src_path, chunk.target)
    )
    return (source_digest != target_digest,)


def _count_rows(spark: SparkSession, name: str, path: str) -> DataFrame:
    table = spark.read.parquet(escape_glob(path))
    return table.agg(
        lit(name).alias("request_id"),
        count("*").alias("row_count"),
        count_distinct(table[0]).alias("distinct_ids"),
    )
