"""Tuning settings read from the Spark session config. They affect query plans, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from partflow.conventions import MIB


class Setting(NamedTuple):
    """An integer config option that can be set with ``--conf`` or ``spark.conf.set``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size at which one side of a join is broadcast.
BROADCAST_BYTES = Setting("spark.partflow.broadcastBytes", 32 * MIB)
# Skew threshold: a key with more rows than this is a hot key and is split across tasks.
TASK_ROWS = Setting("spark.partflow.taskRows", 50_000)
# Without this, a finished query's shuffle files remain until garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Target payload size and file count per file I/O task.
TASK_BYTES = Setting("spark.partflow.taskBytes", 256 * MIB)
TASK_FILES = Setting("spark.partflow.taskFiles", 10_000)
# Target rows per hash-range partition of a stored table, the smallest unit a lookup reads.
RANGE_ROWS = Setting("spark.partflow.rangeRows", 1_000_000)
# Bytes of graph edges a task holds in memory at once for path compression between shuffles.
GRAPH_BYTES = Setting("spark.partflow.graphBytes", 16 * MIB)


@contextmanager
def using_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` to Spark config keys that are unset in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
