"""Skew-aware joins that broadcast inputs measured to be small and otherwise salt hot keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from partflow.functions.reuse import built_once
from partflow.operators.materialize import is_small, materialize_and_measure
from partflow.settings import BROADCAST_BYTES, TASK_ROWS

# Salt only the hottest keys to bound the size of the salt table. Any other key accounts for under
# 1/10,000 of the load and is joined in a single task.
_MAX_SALTED_KEYS = 10_000
# Approximate number of rows sampled per task's worth of input when detecting hot keys.
_SAMPLES_PER_TASK = 100
# Divides the broadcast threshold for lookups that grow with the input.
_TINY_LOOKUP_DIVISOR = 32
_BYTES_PER_FIELD = 16
_MIN_BLOOM_WORDS = 1024
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, StructType)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    hot_keys: bool = True,
    grows: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` of any size (inner or left joins).

    A lookup read from small files is left to Spark's planner. Any other lookup is measured and
    broadcast if it fits, which avoids shuffling ``df``. If it does not fit, hot keys are salted.

    Detecting hot keys takes an extra pass. If ``df`` is expensive to compute, pass a cheaper
    DataFrame with similar key frequencies as ``keys_like``. Set ``hot_keys=False`` if the join keys
    cannot be skewed.

    Set ``grows=True`` if the lookup is derived from ``df`` and scales with it. Sending such a
    lookup through the driver costs about as much as shuffling ``df``, so it is always measured and
    has a much lower broadcast threshold.
    """
    if not grows and is_small(lookup):
        return df.join(lookup, on, how)
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*on).distinct()
    lookup, metrics = materialize_and_measure(lookup, size=estimate_total_bytes(lookup))
    threshold = BROADCAST_BYTES.of(df.sparkSession)
    if metrics["size"] <= (threshold // _TINY_LOOKUP_DIVISOR if grows else threshold):
        return df.join(broadcast(lookup), on, how)
    if not hot_keys:
        return df.join(lookup.hint("merge"), on, how)

    rows_per_task = TASK_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sample = (
        (df if keys_like is None else keys_like).select(*on).sample(fraction, seed=0)
    )
    key_loads = sample.groupBy(*on).agg(
        (count("*") / (fraction * rows_per_task)).alias("load")
    )
    return join_salted(df, lookup, on, how, key_loads)


def join_salted(
    df: DataFrame, other: DataFrame, on: list[str], how: str, key_loads: DataFrame
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``df`` in proportion to its load.

    ``key_loads`` holds the join keys and their ``load``, measured in tasks. Only rows of ``other``
    that match a hot key are replicated; the rest are shuffled once, as in a regular join. The salt
    is a deterministic hash of the row, so task retries send it to the same partition.
    """
    salts, metrics = materialize_and_measure(
        compute_salt_counts(key_loads, on), keys=count("*")
    )
    if not metrics["keys"]:
        return df.join(other.hint("merge"), on, how)

    salts = broadcast(salts)
    salt_count = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*df.columns), salt_count)
    all_salts = explode(sequence(lit(0), salt_count - 1))
    salted = df.join(salts, on, "left").withColumn("_salt", row_salt).drop("_salts")
    replicated = (
        other.join(salts, on, "left").withColumn("_salt", all_salts).drop("_salts")
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def compute_salt_counts(key_loads: DataFrame, on: list[str]) -> DataFrame:
    """Return the hottest keys in ``key_loads`` with their number of salt buckets as ``_salts``."""
    max_salts = 4 * int(key_loads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_keys = key_loads.where("load > 1").orderBy(desc("load")).limit(_MAX_SALTED_KEYS)
    return top_keys.select(*on, least(ceil("load"), lit(max_salts)).alias("_salts"))


def apply_bloom_filter(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Drop most rows with no match on the columns of ``keys``, without shuffling ``df``.

    Uses a Bloom filter with one 64-bit word per key, capped by the broadcast threshold.
    """
    max_words = BROADCAST_BYTES.of(df.sparkSession) // (2 * _BYTES_PER_FIELD)
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, max(_MIN_BLOOM_WORDS, min(key_count, max_words))).alias(
        "_word"
    )
    # shiftleft uses only the low six bits of the shift amount.
    shifts = (F.hash(key_hash, lit(salt)) for salt in range(2))
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom = broadcast(keys.groupBy(word_index).agg(bit_or(mask).alias("_bits")))
    might_contain = (word_index == bloom["_word"]) & (
        bloom["_bits"].bitwiseAND(mask) == mask
    )
    return df.join(bloom, might_contain, "left_semi")


def with_group_totals(
    df: DataFrame, by: list[str], /, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a large group into one task."""
    if is_small(df):
        window = Window.partitionBy(*by)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    totals = df.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_lookup(df, totals, by, grows=True).select(*df.columns, *aggregates)


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed in-memory size of ``df``."""
    return F.sum(_estimate_row_bytes(df.schema))


@built_once
def _estimate_row_bytes(schema: StructType) -> Column:
    return _estimate_fields_bytes(col, schema)


def _estimate_fields_bytes(
    get_field: Callable[[str], Column], schema: StructType
) -> Column:
    varlen_fields = (
        field for field in schema if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    )
    fixed_bytes = lit(_BYTES_PER_FIELD * len(schema))
    return sum(
        (
            _estimate_value_bytes(get_field(field.name), field.dataType)
            for field in varlen_fields
        ),
        fixed_bytes,
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes. Array sizes are extrapolated from the first element."""
    if isinstance(data_type, StructType):
        return _estimate_fields_bytes(value.getField, data_type)
    if isinstance(data_type, ArrayType):
        return zeroifnull(array_size(value)) * _estimate_value_bytes(
            get(value, 0), data_type.elementType
        )
    if isinstance(data_type, StringType | BinaryType):
        return zeroifnull(octet_length(value))
    return lit(_BYTES_PER_FIELD)
