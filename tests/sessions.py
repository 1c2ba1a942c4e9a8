"""Spark sessions with isolated configuration, so tests do not interfere with each other."""

from pyspark.sql import SparkSession

from partflow.settings import (
    BROADCAST_BYTES,
    GRAPH_BYTES,
    RANGE_ROWS,
    TASK_BYTES,
    TASK_FILES,
    TASK_ROWS,
)


def with_settings(spark: SparkSession, settings: dict[str, object]) -> SparkSession:
    """Return a new session on the same SparkContext with ``settings`` applied."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def with_large_data_settings(spark: SparkSession) -> SparkSession:
    """Return a session with broadcasts disabled and very low hot-key and large-table thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        BROADCAST_BYTES.key: 0,
        TASK_ROWS.key: 4,
        TASK_BYTES.key: 50_000,
        TASK_FILES.key: 50,
        RANGE_ROWS.key: 40,
        GRAPH_BYTES.key: 1,
    }
    return with_settings(spark, settings)
