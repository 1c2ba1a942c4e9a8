"""Use worker receipts to determine whether a run can be committed or must be resumed.

A chunk may be attempted several times. Its *winning attempt* is the 'ok' receipt with the lowest
attempt number.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    nullif,
    sort_array,
    struct,
    transform,
    try_add,
    when,
    zeroifnull,
)

from partflow.conventions import DEFAULT_CHUNK_BYTES, MAX_UPLOAD_CHUNKS, MIB
from partflow.functions.digests import chunked_etag, normalize_etag, is_valid_etag
from partflow.functions.names import transfer_direction, is_cluster_url
from partflow.operators.joins import join_lookup, with_group_totals
from partflow.operators.materialize import materialize_if_large
from partflow.operators.running import with_running_aggregates
from partflow.sources.tables import read_table

CHUNK_KEY = ["run_id", "chunk_no"]
ATTEMPT_KEY = [*CHUNK_KEY, "attempt"]


def is_ok() -> Column:
    """Return whether a receipt reports a successful chunk copy."""
    return col("status") == "ok"


def is_failure() -> Column:
    """Return whether a receipt reports a failure. 'killed' attempts were redundant, not failed."""
    return col("status").isin("failed", "lost")


def deduplicate_attempts(receipts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the attempt key and the given columns, dropping duplicate deliveries."""
    return receipts.select(*ATTEMPT_KEY, *columns).distinct()


def get_winning_attempts(receipts: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each chunk's lowest-numbered successful attempt."""
    aggregates = (min_by(name, "attempt").alias(name) for name in columns)
    return receipts.where(is_ok()).groupBy(CHUNK_KEY).agg(*aggregates)


def get_run_directions(runs: DataFrame) -> DataFrame:
    """Return each ``run_id`` with its transfer ``direction``."""
    return runs.select("run_id", transfer_direction("src_url").alias("direction"))


def read_runs_and_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``transfer_runs`` and ``chunk_receipts`` tables."""
    runs = read_table(spark, data_dir, "transfer_runs")
    return runs, read_table(spark, data_dir, "chunk_receipts")


def find_chunk_gaps(runs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the ranges of planned chunks with no 'ok' receipt in failed or unfinished runs.

    Ranges are derived from the gaps between completed chunks, so planned chunks are never
    enumerated. A sentinel just past the last planned chunk closes the final range.
    """
    unfinished = runs.where(
        ~col("outcome").eqNullSafe("ok") & (col("planned_chunks") > 0)
    )
    sentinels = unfinished.selectExpr(
        "run_id", "planned_chunks AS chunk_no", "1 AS is_end"
    )
    completed = (
        receipts.where(is_ok() & (col("chunk_no") >= 0)).select(CHUNK_KEY).distinct()
    )
    completed = join_lookup(
        completed, unfinished, ["run_id"], "left_semi", keys_like=receipts
    )
    boundaries = with_running_aggregates(
        completed.withColumn("is_end", lit(0)).unionByName(sentinels),
        ["run_id"],
        ["chunk_no", "is_end"],
        sums={"ends_before": "is_end"},
        maxima={"previous": "chunk_no"},
    )
    gap_start = zeroifnull(col("previous") + 1)
    gap_end = col("chunk_no")
    return boundaries.where((col("ends_before") == 0) & (gap_start < gap_end)).select(
        "run_id",
        gap_start.alias("first_chunk"),
        (gap_end - 1).alias("last_chunk"),
        (gap_end - gap_start).alias("chunk_count"),
    )


def plan_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunk ranges that each failed or unfinished run still has to copy."""
    return find_chunk_gaps(*read_runs_and_receipts(spark, data_dir))


def upload_manifests(runs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Build the ordered list of part numbers and ETags needed to commit each multipart upload.

    Only chunks within the object store's part limit are collected, which bounds the manifest size.
    """
    uploads = runs.where(col("concat") & is_cluster_url("src_url")).select(
        "run_id", "planned_chunks"
    )
    winners = get_winning_attempts(receipts, "etag")
    winners = join_lookup(winners, uploads, ["run_id"], "left_semi", keys_like=receipts)
    count = F.count("*")
    entry = when(
        col("chunk_no").between(0, MAX_UPLOAD_CHUNKS - 1), struct("chunk_no", "tag")
    )
    run_parts = (
        winners.withColumn("tag", normalize_etag("etag"))
        .groupBy("run_id")
        .agg(
            count.alias("chunk_count"),
            ((F.min("chunk_no") == 0) & (F.max("chunk_no") == count - 1)).alias(
                "gapless"
            ),
            bool_and(is_valid_etag("tag")).alias("tags_valid"),
            sort_array(collect_list(entry)).alias("parts"),
        )
    )
    planned_chunks = col("planned_chunks")
    is_complete = col("gapless") & (col("chunk_count") == planned_chunks)
    status = (
        when(zeroifnull(planned_chunks) <= 0, "unplanned")
        .when(planned_chunks > MAX_UPLOAD_CHUNKS, "too_many")
        .when(~is_complete.eqNullSafe(True), "incomplete")
        .when(~col("tags_valid"), "bad_tag")
        .otherwise("ready")
    )
    is_ready = col("status") == "ready"
    entries = transform(
        "parts", lambda part: concat_ws(":", part.chunk_no + 1, part.tag)
    )
    # Force a sort-merge join: Spark cannot estimate the array sizes, so broadcasting is unsafe.
    with_status = uploads.join(run_parts.hint("merge"), "run_id", "left").withColumn(
        "status", status
    )
    return with_status.select(
        "run_id",
        zeroifnull("chunk_count").alias("chunk_count"),
        "status",
        when(is_ready, array_join(entries, ",")).alias("manifest"),
        when(is_ready, chunked_etag("parts.tag")).alias("etag"),
    )


def build_upload_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each multipart upload is ready to commit, with its manifest if so."""
    return upload_manifests(*read_runs_and_receipts(spark, data_dir))


def compute_range_coverage(runs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute each run's covered, missing and surplus bytes from its winning attempts.

    Surplus bytes were either copied more than once or lie outside the bounds of the source.
    """
    chunk_bytes = coalesce(col("chunk_mb").cast("long") * MIB, lit(DEFAULT_CHUNK_BYTES))
    sources = runs.where("source_bytes >= 0").select(
        "run_id", "source_bytes", chunk_bytes.alias("chunk_bytes")
    )
    winners = get_winning_attempts(receipts, "range_start", "range_bytes")
    copied_bytes = greatest("range_bytes", lit(0))
    ranges = join_lookup(winners, sources, ["run_id"], keys_like=receipts).select(
        *CHUNK_KEY,
        greatest("range_start", lit(0)).alias("low"),
        least(try_add("range_start", copied_bytes), "source_bytes").alias("high"),
        copied_bytes.alias("copied"),
        (~col("range_bytes").between(1, col("chunk_bytes"))).alias("bad"),
    )
    # Ordered by start offset, each range adds only the bytes past the highest preceding end offset.
    added_bytes = greatest("high", "low", "reached") - greatest("low", "reached")
    totals = (
        with_running_aggregates(
            ranges, ["run_id"], ["low", "chunk_no"], maxima={"reached": "high"}
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("chunk_count"),
            F.sum(added_bytes).alias("covered_bytes"),
            F.sum("copied").alias("copied"),
            count_if("bad").alias("bad_ranges"),
        )
    )
    return (
        sources.join(totals, "run_id", "left")
        .fillna(0)
        .selectExpr(
            "run_id",
            "chunk_count",
            "covered_bytes",
            "source_bytes - covered_bytes AS gap_bytes",
            "copied - covered_bytes AS surplus_bytes",
            "bad_ranges",
        )
    )


def audit_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every run copied its source exactly once, in byte ranges of a valid size."""
    return compute_range_coverage(*read_runs_and_receipts(spark, data_dir))


def find_conflicting_chunks(receipts: DataFrame) -> DataFrame:
    """Return chunks whose successful attempts report different valid ETags.

    Few chunks succeed more than once, so candidates are found by aggregating attempt numbers first
    and only their ETags are compared.
    """
    successes = receipts.where(is_ok()).select(*ATTEMPT_KEY, "etag")
    chunks = successes.groupBy(CHUNK_KEY).agg(
        (F.min("attempt") < F.max("attempt")).alias("twice")
    )
    candidates = join_lookup(successes, chunks.where("twice"), CHUNK_KEY, "left_semi")
    versions = materialize_if_large(
        candidates.groupBy(*CHUNK_KEY, normalize_etag("etag").alias("tag")).agg(
            count_distinct("attempt").alias("attempts"),
            F.min("attempt").alias("attempt"),
        )
    )
    valid = with_group_totals(
        versions.where(is_valid_etag("tag")), CHUNK_KEY, lowest=F.min("attempt")
    )
    chunk_stats = valid.groupBy(CHUNK_KEY).agg(
        F.sum("attempts").alias("ok_attempts"),
        F.count("*").alias("tag_count"),
        min_by("tag", "attempt").alias("first_tag"),
        F.min(nullif("attempt", "lowest")).alias("first_conflict_attempt"),
    )
    return chunk_stats.where("tag_count > 1")


def find_conflicting_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chunks whose copies differ in content, indicating corruption or a modified source."""
    return find_conflicting_chunks(read_table(spark, data_dir, "chunk_receipts"))
