"""Profile the store before a transfer: usage, size distribution, duplicates and churn."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    md5,
    percentile_approx,
    row_number,
    sequence,
    when,
    xxhash64,
)

from partflow.conventions import DEFAULT_CHUNK_BYTES
from partflow.functions.names import (
    join_path,
    directory_of,
    leading_segments,
    slash_count,
    with_suffix,
)
from partflow.functions.sizes import bigint, ceil_div
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import is_small, materialize_and_measure
from partflow.operators.ranges import Cut, split_into_ranges
from partflow.sources.tables import read_objects, read_table

PERCENTILES = (50, 90, 99)

# Quantile rank error is at most 1/2000; distinct count error is about 0.8% (one sigma).
_QUANTILE_ACCURACY = 2000
_SKETCH_LOG_SIZE = 14
_INITIAL_SAMPLE_FRACTION = 0.02


def aggregate_prefix_usage(
    objects: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Count objects, bytes and chunks under every prefix, pre-aggregating by directory."""
    directories = objects.groupBy("bucket", "directory").agg(
        F.count("*").alias("object_count"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("size_bytes").alias("largest_bytes"),
        F.sum(ceil_div(col("size_bytes"), chunk_bytes)).alias("chunk_count"),
    )
    prefix = with_suffix(leading_segments("directory", "depth"), "/")
    return (
        directories.withColumn(
            "depth", explode(sequence(lit(0), slash_count("directory")))
        )
        .withColumn("prefix", when(col("depth") > 0, prefix).otherwise(""))
        .groupBy("bucket", "prefix", "depth")
        .agg(
            F.sum("object_count").alias("object_count"),
            F.sum("size_bytes").alias("size_bytes"),
            F.max("largest_bytes").alias("largest_bytes"),
            F.sum("chunk_count").alias("chunk_count"),
        )
    )


def directory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage usage for every prefix that could be the source of a download."""
    return aggregate_prefix_usage(read_objects(spark, data_dir))


def sample_ranges_by_hash(objects: DataFrame, draws: int = 100) -> DataFrame:
    """Deterministically sample the ranges whose identifiers have the lowest MD5 in each bucket.

    Spark keeps only the top ``draws`` rows per task before the shuffle, but sorts all rows to find
    them. Large listings are therefore pre-sampled: the highest hash in a full-size sample from a
    subset of the objects is an upper bound for the final sample, which prunes nearly all ranges.
    """
    objects = objects.select("bucket", "object_key", "size_bytes")
    if is_small(objects):
        return _take_sample_per_bucket(_get_hashed_ranges(objects), draws).drop(
            "ticket"
        )
    initial_sample = _take_sample_per_bucket(
        _get_hashed_ranges(objects.sample(_INITIAL_SAMPLE_FRACTION, seed=0)), draws
    )
    thresholds = initial_sample.where(col("draw_no") == draws).selectExpr(
        "bucket", "ticket AS worst"
    )
    candidates = _get_hashed_ranges(
        join_lookup(objects, thresholds, ["bucket"], "left")
    )
    return _take_sample_per_bucket(
        candidates.where("worst IS NULL OR ticket <= worst"), draws
    ).drop("ticket")


def sample_ranges_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 ranges per bucket to spot-check copies without a full scan."""
    return sample_ranges_by_hash(read_objects(spark, data_dir))


def compute_size_quantiles(objects: DataFrame) -> DataFrame:
    """Compute approximate :data:`PERCENTILES` of object size for each bucket."""
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = percentile_approx("size_bytes", fractions, _QUANTILE_ACCURACY)
    return objects.groupBy("bucket").agg(
        F.count("*").alias("object_count"),
        F.max("size_bytes").alias("max_bytes"),
        *(
            quantiles[index].alias(f"p{percent}_bytes")
            for index, percent in enumerate(PERCENTILES)
        ),
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bucket's object size distribution, for tuning chunk sizes and batching."""
    return compute_size_quantiles(read_objects(spark, data_dir))


def distinct_contents(objects: DataFrame) -> DataFrame:
    """Estimate the number of distinct (size, ETag) pairs per bucket with a HyperLogLog sketch."""
    sketch = hll_sketch_agg(xxhash64("size_bytes", "etag"), _SKETCH_LOG_SIZE)
    count = F.count("*")
    return (
        objects.where("size_bytes > 0 AND etag IS NOT NULL")
        .groupBy("bucket")
        .agg(
            count.alias("object_count"),
            least(count, hll_sketch_estimate(sketch)).alias("distinct_contents"),
        )
    )


def approx_distinct_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate from the listing how much duplicate content each bucket would transfer."""
    return distinct_contents(read_objects(spark, data_dir))


def get_busy_directories(events: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return directories that account for at least ``min_percent`` of all change events.

    Deduplicating events is the only large shuffle, and a sketch would not avoid it. Counting
    afterwards is cheap, so the counts are exact.
    """
    changes = events.select(
        "event_id", "bucket", directory_of("object_key").alias("directory")
    )
    counts, metrics = materialize_and_measure(
        changes.distinct()
        .groupBy("bucket", "directory")
        .agg(F.count("*").alias("approx_events")),
        total=F.sum("approx_events"),
    )
    busy_directories = counts.where(
        col("approx_events") * 100 >= metrics["total"] * min_percent
    )
    return busy_directories.withColumn("total_events", bigint(metrics["total"]))


def approx_busy_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the directories that change too often to be copied in one pass."""
    return get_busy_directories(read_table(spark, data_dir, "store_events"))


def _get_hashed_ranges(objects: DataFrame) -> DataFrame:
    range_hash = md5(concat_ws(":", join_path("bucket", "object_key"), "range_no"))
    return split_into_ranges(objects, Cut.even(DEFAULT_CHUNK_BYTES)).withColumn(
        "ticket", range_hash
    )


def _take_sample_per_bucket(ranges: DataFrame, draws: int) -> DataFrame:
    hash_window = Window.partitionBy("bucket").orderBy(
        "ticket", "object_key", "range_no"
    )
    ranked = ranges.withColumn("draw_no", row_number().over(hash_window))
    return ranked.where(col("draw_no") <= draws).select(
        "bucket", "draw_no", "object_key", "range_start", "range_bytes", "ticket"
    )
