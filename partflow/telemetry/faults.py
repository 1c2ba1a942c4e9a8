"""Straggler detection, worker failure rates and retry outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
)

from partflow.functions.sizes import int_div
from partflow.functions.times import SECOND, micros_between
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize_if_large
from partflow.operators.running import with_running_aggregates
from partflow.sources.tables import read_table
from partflow.telemetry.receipts import (
    ATTEMPT_KEY,
    CHUNK_KEY,
    deduplicate_attempts,
    is_failure,
    is_ok,
)


def find_stragglers(
    receipts: DataFrame, factor: int = 3, min_copies: int = 10
) -> DataFrame:
    """Return successful copies that took over ``factor`` times their run's exact median duration.

    The median comes from a distributed ranking, so no task holds all durations of a run. It is
    stored doubled so that it remains an integer number of microseconds.
    """
    successes = receipts.where("status = 'ok' AND ended_at > started_at")
    micros = micros_between("started_at", "ended_at")
    copies = materialize_if_large(
        deduplicate_attempts(successes, "node_id", micros.alias("micros"))
    )
    ranked = with_running_aggregates(
        copies.drop("node_id"),
        ["run_id"],
        ["micros", "chunk_no", "attempt"],
        sums={"rank": lit(1)},
        totals={"copies": lit(1)},
    )
    copy_count = col("copies")
    is_median_row = col("rank").between(
        int_div(copy_count - 1, 2), int_div(copy_count, 2)
    )
    medians = (
        ranked.where(is_median_row & (copy_count >= min_copies))
        .groupBy("run_id")
        .agg((F.min("micros") + F.max("micros")).alias("twice_median"))
    )
    with_medians = join_lookup(copies, medians, ["run_id"])
    return with_medians.where(2 * col("micros") > factor * col("twice_median")).select(
        *ATTEMPT_KEY,
        "node_id",
        (col("micros") / SECOND).alias("seconds"),
        (col("twice_median") / (2 * SECOND)).alias("median_seconds"),
    )


def find_straggler_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chunk copies that took far longer than their run's median, and the nodes they ran on."""
    return find_stragglers(read_table(spark, data_dir, "chunk_receipts"))


def compute_failure_rates(receipts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each node's failure rate, rack failure rate and most frequent error."""
    attempts = deduplicate_attempts(
        receipts.where("node_id IS NOT NULL"),
        "node_id",
        is_failure().alias("failed"),
        when(is_failure(), _error_kind()).alias("error"),
    )
    error_counts = attempts.groupBy("node_id", "error").agg(
        count("*").alias("attempts"), count_if("failed").alias("failures")
    )
    most_frequent_first = when(isnotnull("error"), struct(-col("failures"), "error"))
    node_stats = error_counts.groupBy("node_id").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        F.min(most_frequent_first)["error"].alias("top_error"),
    )
    by_rack = Window.partitionBy("rack")
    rack_rate = try_divide(
        F.sum("failures").over(by_rack), F.sum("attempts").over(by_rack)
    )
    return (
        nodes.join(node_stats, "node_id", "left")
        .fillna(0, ["attempts", "failures"])
        .select(
            "node_id",
            "rack",
            "attempts",
            "failures",
            try_divide("failures", "attempts").alias("failure_rate"),
            when(isnotnull("rack"), rack_rate).alias("rack_failure_rate"),
            "top_error",
        )
    )


def node_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each worker's failure rate with that of its rack."""
    receipts = read_table(spark, data_dir, "chunk_receipts")
    return compute_failure_rates(receipts, read_table(spark, data_dir, "cluster_nodes"))


def summarize_retries(receipts: DataFrame) -> DataFrame:
    """Aggregate failures, recoveries by a later attempt and time lost per error type."""
    lost_micros = greatest(micros_between("started_at", "ended_at"), lit(0))
    failures = deduplicate_attempts(
        receipts.where(is_failure()),
        coalesce(_error_kind(), lit("unknown")).alias("error"),
        lost_micros.alias("lost_micros"),
    )
    successes = (
        receipts.where(is_ok())
        .groupBy(CHUNK_KEY)
        .agg(F.max("attempt").alias("last_success"))
    )
    successes = join_lookup(successes, failures, CHUNK_KEY, "left_semi", hot_keys=False)
    return (
        failures.join(successes, CHUNK_KEY, "left")
        .groupBy("error")
        .agg(
            count("*").alias("failures"),
            count_if(col("last_success") > col("attempt")).alias("recovered"),
            count_distinct("run_id").alias("run_count"),
            F.sum(col("lost_micros") / SECOND).alias("lost_seconds"),
        )
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often retries succeed and how much time is lost for each error type."""
    return summarize_retries(read_table(spark, data_dir, "chunk_receipts"))


def _error_kind() -> Column:
    """Return the first line of a receipt's error, lowercased and trimmed, or null if empty."""
    first_line = substring_index("error_text", "\n", 1)
    return nullif(trim(lower(first_line)), lit(""))
