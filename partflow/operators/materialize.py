"""Materialize intermediate results as Parquet tables in the shared folder.

A materialized table survives executor loss, truncates the lineage, allows column pruning in later
steps, and gives Spark accurate size statistics.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import zeroifnull
from pyspark.sql.types import StructType

from partflow.settings import BROADCAST_BYTES
from partflow.workspace import escape_glob, new_scratch_path


def load_table(spark: SparkSession, schema: StructType | str, *paths: str) -> DataFrame:
    """Read Parquet files or folders with an explicit schema."""
    return spark.read.schema(schema).parquet(
        *(escape_glob(str(path)) for path in paths)
    )


def save_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(str(path), partitionBy=partition_by)
    return load_table(rows.sparkSession, rows.schema, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back, to avoid recomputation."""
    return save_table(rows, new_scratch_path(rows.sparkSession))


def materialize_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect numeric metrics in the same pass. Null metrics become 0."""
    observation = Observation()
    metrics = (zeroifnull(expr).alias(name) for name, expr in aggregates.items())
    return materialize(rows.observe(observation, *metrics)), observation.get


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless it is small enough that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)


def is_small(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the broadcast threshold.

    Uses file size statistics and does not trigger a job. Inputs of unknown size count as large.
    """
    spark = rows.sparkSession
    threshold = min(
        spark._jconf.autoBroadcastJoinThreshold(), BROADCAST_BYTES.of(spark)
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
        <= threshold
    )
