"""Throughput and concurrency metrics for transfer runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from partflow.conventions import MIB
from partflow.functions.names import transfer_direction
from partflow.functions.times import MINUTE, SECOND, period_index, seconds_between
from partflow.operators.joins import join_lookup
from partflow.operators.running import with_running_aggregates
from partflow.sources.tables import read_table
from partflow.telemetry.receipts import (
    CHUNK_KEY,
    deduplicate_attempts,
    is_ok,
    read_runs_and_receipts,
    get_run_directions,
)


def compute_run_rates(runs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute each run's total and per-node throughput, and its wasted attempts and bytes."""
    chunks = (
        deduplicate_attempts(receipts, "range_bytes", is_ok().alias("ok"))
        .groupBy(CHUNK_KEY)
        .agg(
            count("*").alias("attempts"),
            F.sum("range_bytes").alias("all_bytes"),
            min_by("range_bytes", when(col("ok"), col("attempt"))).alias("won_bytes"),
        )
    )
    run_totals = chunks.groupBy("run_id").agg(
        F.sum("won_bytes").alias("copied_bytes"),
        (F.sum("attempts") - count("won_bytes")).alias("spare_attempts"),
        F.sum(col("all_bytes") - zeroifnull("won_bytes")).alias("spare_bytes"),
    )
    duration = seconds_between("started_at", "ended_at")
    node_count = col("node_count")
    seconds = when(duration > 0, duration)
    rate = col("copied_bytes") / MIB / seconds
    return (
        runs.join(run_totals, "run_id", "left")
        .fillna(0, run_totals.columns)
        .select(
            *run_totals.columns,
            seconds.alias("seconds"),
            rate.alias("mib_per_s"),
            (rate / when(node_count > 0, node_count)).alias("mib_per_s_per_node"),
        )
    )


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's throughput and retry overhead."""
    return compute_run_rates(*read_runs_and_receipts(spark, data_dir))


def compute_scaling_curves(runs: DataFrame) -> DataFrame:
    """Compute the pooled throughput of successful runs by cluster size.

    Speedup and efficiency are relative to the smallest cluster per direction and node type.
    """
    rate = F.sum(col("source_bytes") / MIB) / F.sum(
        seconds_between("started_at", "ended_at")
    )
    rates_by_size = (
        runs.where("outcome = 'ok' AND ended_at > started_at")
        .where("node_type IS NOT NULL AND node_count > 0 AND source_bytes > 0")
        .groupBy(
            transfer_direction("src_url").alias("direction"), "node_type", "node_count"
        )
        .agg(count("*").alias("run_count"), rate.alias("mib_per_s"))
    )
    window = Window.partitionBy("direction", "node_type").orderBy("node_count")
    speedup = col("mib_per_s") / F.first("mib_per_s").over(window)
    efficiency = speedup * F.first("node_count").over(window) / col("node_count")
    return rates_by_size.withColumns({"speedup": speedup, "efficiency": efficiency})


def scaling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how throughput scales with the number of nodes."""
    return compute_scaling_curves(read_table(spark, data_dir, "transfer_runs"))


def compute_concurrency(receipts: DataFrame) -> DataFrame:
    """Compute each run's peak number of concurrent attempts, and its busy and idle time.

    Uses a sweep line: each start is +1 and each end is -1, so the running sum is the concurrency.
    """
    attempts = deduplicate_attempts(
        receipts.where("ended_at > started_at"), "started_at", "ended_at"
    )
    deltas = (
        attempts.selectExpr(
            "run_id", "stack(2, started_at, 1, ended_at, -1) AS (time, step)"
        )
        .groupBy("run_id", unix_micros("time").alias("instant"))
        .agg(F.sum("step").alias("step"))
    )
    running_totals = with_running_aggregates(
        deltas,
        ["run_id"],
        ["instant"],
        sums={"in_flight": "step"},
        maxima={"since": "instant"},
    )
    concurrency = col("in_flight") + col("step")
    first_peak_micros = F.min(struct(-concurrency, "instant"))["instant"]
    busy = F.sum(when(col("in_flight") > 0, col("instant") - col("since")).otherwise(0))
    return running_totals.groupBy("run_id").agg(
        F.max(concurrency).alias("peak"),
        timestamp_micros(first_peak_micros).alias("peak_at"),
        busy.alias("busy_micros"),
        (F.max("instant") - F.min("instant") - busy).alias("idle_micros"),
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concurrency that each run actually achieved."""
    return compute_concurrency(read_table(spark, data_dir, "chunk_receipts"))


def compute_bandwidth_by_minute(runs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute the bandwidth of successful copies per direction and minute.

    Assumes a constant rate within each copy. Copies that span the same minutes are pre-aggregated
    before being exploded into one row per minute.
    """
    copies = deduplicate_attempts(
        receipts.where("status = 'ok' AND range_bytes > 0 AND ended_at > started_at"),
        "range_bytes",
        unix_micros("started_at").alias("low"),
        unix_micros("ended_at").alias("high"),
    )
    start, end, first, last = map(col, ("low", "high", "first_minute", "last_minute"))
    rate = col("range_bytes") / (end - start)
    intervals = (
        join_lookup(copies, get_run_directions(runs), ["run_id"], keys_like=receipts)
        .withColumn("first_minute", period_index(start, MINUTE))
        .withColumn("last_minute", period_index(end - 1, MINUTE))
        .groupBy("direction", first, last)
        .agg(
            count("*").alias("copies"),
            F.sum(rate * (least(end, (first + 1) * MINUTE) - start)).alias(
                "first_bytes"
            ),
            F.sum(rate * (end - last * MINUTE)).alias("last_bytes"),
            F.sum(rate * MINUTE).alias("full_bytes"),
        )
    )
    minute = col("minute")
    bytes_in_minute = (
        when(minute == first, col("first_bytes"))
        .when(minute == last, col("last_bytes"))
        .otherwise(col("full_bytes"))
    )
    return (
        intervals.withColumn("minute", explode(sequence(first, last)))
        .groupBy("direction", timestamp_micros(minute * MINUTE).alias("minute_start"))
        .agg(
            F.sum("copies").alias("active_attempts"),
            (F.sum(bytes_in_minute) / MIB / (MINUTE / SECOND)).alias("mib_per_s"),
        )
    )


def bandwidth_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total bandwidth per minute across all runs."""
    return compute_bandwidth_by_minute(*read_runs_and_receipts(spark, data_dir))
