"""Spark session configuration tuned for these jobs. Any other session works, with more overhead."""

from pyspark.sql import SparkSession

_SETTINGS = {
    # A single transfer generates more classes than fit in the default 100-entry codegen cache, so
    # a queue or stream would recompile all of them for every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The library adds no JARs, so its sessions can share one class loader and codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of a column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str) -> SparkSession.Builder:
    """Return a preconfigured session builder. The caller sets the master and cluster resources."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS)
