"""Detect downloads whose source was modified while they were running.

A busy source can have many runs and many change events, so a range join between them is avoided.
They are unioned into one timeline per source, and metrics are derived from running totals: the
count during a run is the count after its start minus the count after its end.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    getbit,
    isnotnull,
    length,
    lit,
    sequence,
    stack,
    timestamp_micros,
    unix_micros,
    when,
)

from partflow.conventions import STORE_SCHEME
from partflow.functions.names import join_path, is_data_key
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize
from partflow.operators.prefixes import explode_prefixes
from partflow.operators.running import with_running_aggregates
from partflow.sources.tables import read_table

# Timeline entry kinds, in tie-break order for the reverse chronological sort. A change therefore
# counts for a run that starts at the same timestamp, but not for one that ends at it.
_CHANGE, _START, _END = 0, 1, 2
_MAX_TIMESTAMP = 2**63 - 1


def find_changes_in_flight(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize changes to objects at or under each run's source URL while the run was active."""
    intervals = runs.where("ended_at IS NULL OR ended_at > started_at").select(
        "run_id",
        "src_url",
        unix_micros("started_at").alias("started"),
        coalesce(unix_micros("ended_at"), lit(_MAX_TIMESTAMP)).alias("ended"),
    )
    changes = materialize(_match_changes_to_sources(intervals, events))
    candidate_runs = join_lookup(intervals, changes, ["src_url"], "left_semi")
    timeline = materialize(_build_timeline(candidate_runs, changes))

    sign = when(_is_kind(_START), 1).otherwise(-1)
    affected_runs = (
        timeline.where(~_is_kind(_CHANGE))
        .groupBy("id")
        .agg(
            F.sum(sign * col("later_changes")).alias("event_count"),
            F.sum(sign * col("later_deletes")).alias("delete_count"),
            timestamp_micros(-F.max("age_of_next_change")).alias("first_change_at"),
        )
        .where("event_count > 0")
    )
    return affected_runs.join(_count_repeated_changes(timeline), "id").selectExpr(
        "id AS run_id",
        "event_count",
        "event_count - repeats AS object_count",
        "delete_count",
        "first_change_at",
    )


def find_sources_changed_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the downloads that may have mixed two versions of their source."""
    runs = read_table(spark, data_dir, "transfer_runs")
    return find_changes_in_flight(runs, read_table(spark, data_dir, "store_events"))


def _is_kind(kind: int) -> Column:
    return col("kind") == kind


def _match_changes_to_sources(intervals: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per change and matching source prefix, within the time range of its runs."""
    sources = intervals.groupBy("src_url").agg(
        count("*").alias("run_count"),
        F.min("started").alias("low"),
        F.max("ended").alias("high"),
    )
    changes = events.where(is_data_key("object_key")).select(
        col("event_id").alias("id"),
        concat(lit(STORE_SCHEME), join_path("bucket", "object_key")).alias("url"),
        unix_micros("event_at").alias("instant"),
        (col("event_type") == "delete").cast("int").alias("deletes"),
    )
    matched = join_lookup(
        explode_prefixes(changes, "url", "src_url"), sources, ["src_url"]
    )
    return (
        matched.where("instant >= low AND instant < high")
        .drop("low", "high")
        .distinct()
    )


def _build_timeline(intervals: DataFrame, changes: DataFrame) -> DataFrame:
    """Union run starts, run ends and changes, with running totals per source, latest first.

    ``age`` is the negated timestamp and ``id`` is the run or event ID. ``until`` is the end time
    for a run, or the time of the same object's next change for a change event.
    """
    changes = with_running_aggregates(
        changes.withColumn("age", -col("instant")),
        ["src_url", "url"],
        ["age", "id"],
        maxima={"age_of_next": "age"},
    ).selectExpr(
        "src_url", "age", "id", "deletes", "run_count", "-age_of_next AS until"
    )
    endpoints = stack(lit(2), lit(_START), -col("started"), lit(_END), -col("ended"))
    run_events = intervals.select(
        "src_url",
        col("run_id").alias("id"),
        col("ended").alias("until"),
        endpoints.alias("kind", "age"),
    )
    return with_running_aggregates(
        changes.withColumn("kind", lit(_CHANGE)).unionByName(
            run_events, allowMissingColumns=True
        ),
        ["src_url"],
        ["age", "kind", "id"],
        sums={
            "later_changes": _is_kind(_CHANGE).cast("int"),
            "later_deletes": "deletes",
            "later_starts": _is_kind(_START).cast("int"),
        },
        maxima={"age_of_next_change": when(_is_kind(_CHANGE), col("age"))},
    )


def _count_repeated_changes(timeline: DataFrame) -> DataFrame:
    """Count the changes during each run whose object changes again before the run ends.

    This is a 2D dominance count over start and end times. Number a source's runs from 1, latest
    start first. A change with ``later_starts`` = k follows the start of run r if and only if
    k < r, that is, k has 0 and r has 1 in their highest differing bit. That bit and the bits above
    it identify the single bucket the two share, as in a Fenwick tree. Within a bucket, only the
    end times need comparing, which is done with a running count.
    """
    is_run = col("is_run")
    rank = col("number")
    bit = col("bit")
    bit_length = length(F.bin(coalesce("run_count", rank)))
    bucketed = (
        timeline.where(~_is_kind(_END) & isnotnull("until"))
        .withColumn("is_run", _is_kind(_START).cast("int"))
        .withColumn("number", col("later_starts") + is_run)
        .withColumn("bit", explode(sequence(lit(0), bit_length - 1)))
        .where(getbit(rank, bit) == is_run)
        .select(
            "src_url",
            "bit",
            call_function("shiftright", rank, bit + 1).alias("bits_above"),
            "until",
            (1 - is_run).alias("is_change"),
            "id",
        )
    )
    counts = with_running_aggregates(
        bucketed,
        ["src_url", "bit", "bits_above"],
        ["until", "is_change", "id"],
        sums={"repeats": "is_change"},
    )
    return (
        counts.where("is_change = 0")
        .groupBy("id")
        .agg(F.sum("repeats").alias("repeats"))
    )
