"""Copy lineage, replica sets and concurrent write detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from partflow.functions.names import is_store_url
from partflow.functions.sizes import bigint
from partflow.operators.graphs import connected_components, find_roots
from partflow.operators.joins import join_lookup, with_group_totals
from partflow.operators.materialize import materialize, materialize_if_large
from partflow.operators.running import with_running_aggregates
from partflow.sources.tables import read_table


def copy_lineage(runs: DataFrame) -> DataFrame:
    """Trace each successful run's lineage back to the run that first read the data.

    A run's parent is the latest run to have written its source by the time it started. It is found
    by ordering each URL's reads and writes on one timeline, which avoids a self-join.
    """
    accesses = runs.where("outcome = 'ok' AND ended_at > started_at").selectExpr(
        "run_id",
        "source_bytes",
        "stack(2, dst_url, ended_at, false, src_url, started_at, true) AS (url, instant, reads)",
    )
    writer = when(~col("reads"), struct("instant", "run_id", "source_bytes"))
    writes_first = ["instant", "reads", "run_id"]
    timeline = with_running_aggregates(
        accesses, ["url"], writes_first, maxima={"writer": writer}
    )
    size_changed = isnotnull("writer") & ~equal_null(
        "source_bytes", "writer.source_bytes"
    )
    edges = materialize(
        timeline.where("reads").select(
            col("run_id").alias("node"),
            col("writer.run_id").alias("parent"),
            "url",
            bigint(1).alias("hops"),
            (isnull("source_bytes") | size_changed).cast("long").alias("size_changes"),
        )
    )
    root_paths = find_roots(edges, ["hops", "size_changes"])
    origins = edges.where("parent IS NULL").selectExpr(
        "node AS root", "url AS origin_url"
    )
    return (
        join_lookup(root_paths, origins, ["root"])
        .join(edges.select("node", "parent"), "node")
        .selectExpr(
            "node AS run_id",
            "parent AS parent_run_id",
            "origin_url",
            "int(hops) AS hops",
            "size_changes = 0 AS size_kept",
        )
    )


def trace_copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every successful copy to its origin and flag size changes along its lineage."""
    return copy_lineage(read_table(spark, data_dir, "transfer_runs"))


def find_replica_sets(runs: DataFrame) -> DataFrame:
    """Assign each URL to a replica set: its connected component in the graph of successful runs."""
    edges = runs.where("outcome = 'ok'").selectExpr("src_url AS a", "dst_url AS b")
    urls = edges.select(explode(array("a", "b")).alias("node"))
    members = materialize_if_large(
        urls.withColumn("smallest", col("node"))
        .unionByName(connected_components(edges))
        .groupBy(col("node").alias("url"))
        .agg(F.min("smallest").alias("set_url"))
    )
    return with_group_totals(
        members,
        ["set_url"],
        set_size=count("*"),
        store_copies=count_if(is_store_url("url")),
    )


def group_replica_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replicas of each dataset across both storage systems."""
    return find_replica_sets(read_table(spark, data_dir, "transfer_runs"))


def find_concurrent_writes(runs: DataFrame) -> DataFrame:
    """Return runs that overlap other runs writing to the same URL, with the overlap count.

    A run overlaps the runs that start before it ends, minus those that have ended by its start.
    Both are running counts on the URL's timeline, which avoids a self-join. A run with a null end
    time is treated as still running.
    """
    run_events = runs.where("ended_at IS NULL OR ended_at > started_at").selectExpr(
        "run_id", "dst_url", "stack(2, started_at, 1, ended_at, 0) AS (instant, starts)"
    )
    is_start = col("starts")
    timeline = with_running_aggregates(
        run_events.withColumn("never", isnull("instant")),
        ["dst_url"],
        ["never", "instant", "starts", "run_id"],
        sums={"started": is_start, "ended": 1 - is_start},
    )
    signed_count = when(is_start == 1, -col("ended")).otherwise(col("started"))
    overlap_count = (F.sum(signed_count) - 1).alias("rival_count")
    return (
        timeline.groupBy("run_id", "dst_url")
        .agg(overlap_count)
        .where("rival_count > 0")
    )


def find_racing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs whose destination may contain chunks from multiple transfers."""
    return find_concurrent_writes(read_table(spark, data_dir, "transfer_runs"))
