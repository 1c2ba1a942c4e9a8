"""HDFS NameNode calls that Arrow lacks (concat and block size), made via Spark's Hadoop client.

Only paths pass through the driver, one partition at a time; the NameNode is a single server anyway.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import attrgetter

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partflow.operators.materialize import load_table
from partflow.workspace import get_hadoop_fs_and_path, new_scratch_path

_PATHS_PER_CALL = 1000
_ROWS_PER_WRITE = 100_000


class NameNode:
    """A NameNode client that uses the session's connections. Errors are raised as ``OSError``."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def concat(self, target: str, sources: list[str]) -> None:
        """Move the blocks of ``sources`` to the end of ``target``. All must be in one folder."""
        jvm = self._spark.sparkContext._jvm
        # Send all paths as one string, because each array element would cost a Py4J round trip.
        paths = jvm.java.util.regex.Pattern.compile("\0").split("\0".join(sources))
        self._call(
            "concat", target, jvm.org.apache.hadoop.util.StringUtils.stringToPath(paths)
        )

    def block_bytes(self, path: str) -> int:
        """Return the block size of a file."""
        return self._call("getFileStatus", path).getBlockSize()

    def _call(self, operation: str, location: str, *args: object):
        try:
            fs, path = get_hadoop_fs_and_path(self._spark, location)
            return getattr(fs, operation)(path, *args)
        except (Py4JJavaError, PySparkException) as error:
            cause = getattr(error, "java_exception", error)
            raise OSError(f"{operation} of {location} failed: {cause}") from error


def concat_hdfs_files(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces of each ``target`` onto its first piece without copying data.

    ``pieces`` must also have ``path``, ``dst_offset`` and ``size_bytes`` columns. Returns the
    ``target`` and ``error`` of each file that could not be concatenated.
    """
    name_node = NameNode(pieces.sparkSession)
    sorted_pieces = pieces.where("size_bytes > 0").orderBy("target", "dst_offset")

    def concat_and_yield_errors() -> Iterator[tuple[str, str]]:
        rows = sorted_pieces.select("target", "path").toLocalIterator()
        for target, group in groupby(rows, attrgetter("target")):
            paths = (piece.path for piece in group)
            first_path = next(paths)
            try:
                while batch := list(islice(paths, _PATHS_PER_CALL)):
                    name_node.concat(first_path, batch)
            except OSError as error:
                yield target, str(error)

    return _write_rows_to_table(
        pieces.sparkSession, concat_and_yield_errors(), "target STRING, error STRING"
    )


def block_sizes(files: DataFrame) -> DataFrame:
    """Return ``src_path`` and ``block_bytes`` for each file that still exists."""
    name_node = NameNode(files.sparkSession)

    def fetch_block_sizes() -> Iterator[tuple[str, int]]:
        for (path,) in files.select("src_path").toLocalIterator():
            try:
                yield path, name_node.block_bytes(path)
            except OSError:
                continue

    return _write_rows_to_table(
        files.sparkSession, fetch_block_sizes(), "src_path STRING, block_bytes BIGINT"
    )


def _write_rows_to_table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Write rows to scratch Parquet files in bounded batches and load them as a DataFrame."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    folders = []
    while batch := list(islice(rows, _ROWS_PER_WRITE)):
        folders.append(new_scratch_path(spark))
        spark.createDataFrame(pa.table(list(zip(*batch)), schema=schema)).write.parquet(
            folders[-1]
        )
    if not folders:
        return spark.createDataFrame(schema.empty_table())
    return load_table(spark, ddl, *folders)
