"""Running aggregates over ordered groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from partflow.operators.joins import estimate_total_bytes
from partflow.operators.materialize import (
    is_small,
    materialize,
    materialize_and_measure,
)
from partflow.settings import BROADCAST_BYTES

_Values = Mapping[str, Column | str]

# A group is small if this many groups of its size fit in one shuffle partition. Hash partitioning
# distributes such groups evenly.
_GROUPS_PER_PARTITION = 50
# Large groups are detected by sampling. A group at the size threshold yields about this many rows.
_SAMPLES_PER_GROUP = 20


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    sums: _Values | None = None,
    maxima: _Values | None = None,
    totals: _Values | None = None,
    unique: bool = False,
    mostly_small: bool = False,
) -> DataFrame:
    """Add ``sums`` and ``maxima`` over a group's preceding rows, and ``totals`` over all its rows.

    The first row of a group gets a sum of 0 and a null maximum. Summing ``lit(1)`` numbers the
    rows, and the maximum of an ordering column is its previous value. ``group_cols`` must not be
    null, and ``order_cols`` should uniquely identify rows within a group.

    A plain window sorts a whole group in one task, so it is only suitable for small inputs. Larger
    inputs are range-partitioned into equal-sized partitions. Windows then run within each
    partition, and groups that cross a boundary are adjusted from a small table of carry-in values.

    Set ``unique`` if ``group_cols`` is a unique key: no row has a predecessor, so no shuffle is
    needed. Range partitioning costs two shuffles. Set ``mostly_small`` if few groups are large:
    those are detected first and range-partitioned, while the rest need only one shuffle.
    """
    sums = sums or {}
    maxima = maxima or {}
    totals = totals or {}
    if unique:
        schema = rows.withColumns(
            _build_window_columns(group_cols, order_cols, sums, maxima, totals)
        ).schema
        single_row_values = (
            dict.fromkeys(sums, lit(0))
            | dict.fromkeys(maxima, lit(None))
            | dict(totals)
        )
        exprs = {
            name: col(v) if isinstance(v, str) else v
            for name, v in single_row_values.items()
        }
        return rows.withColumns(
            {name: v.cast(schema[name].dataType) for name, v in exprs.items()}
        )
    if group_cols and is_small(rows):
        return rows.withColumns(
            _build_window_columns(group_cols, order_cols, sums, maxima, totals)
        )
    if group_cols and mostly_small:
        return _aggregate_with_skew_handling(
            rows, group_cols, order_cols, sums, maxima, totals
        )
    return _aggregate_by_range_partition(
        rows, group_cols, order_cols, sums, maxima, totals
    )


def _aggregate_with_skew_handling(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: _Values,
) -> DataFrame:
    rows, metrics = materialize_and_measure(rows, count=count("*"))
    skewed_keys = _find_large_groups(rows, group_cols, metrics["count"])
    skewed_keys, metrics = materialize_and_measure(
        skewed_keys, size=estimate_total_bytes(skewed_keys)
    )
    if metrics["size"] > BROADCAST_BYTES.of(rows.sparkSession):
        return _aggregate_by_range_partition(rows, group_cols, order_cols, *aggregates)

    window_cols = _build_window_columns(group_cols, order_cols, *aggregates)
    if not metrics["size"]:
        return rows.withColumns(window_cols)
    unskewed_rows = rows.join(
        broadcast(skewed_keys), list(group_cols), "left_anti"
    ).select(rows.columns)
    skewed_rows = materialize(
        rows.join(broadcast(skewed_keys), list(group_cols), "left_semi")
    )
    return unskewed_rows.withColumns(window_cols).unionByName(
        _aggregate_by_range_partition(skewed_rows, group_cols, order_cols, *aggregates)
    )


def _find_large_groups(
    rows: DataFrame, group_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Find the keys of large groups by sampling. Their number scales with the partition count."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_threshold = max(
        row_count / (num_partitions * _GROUPS_PER_PARTITION), _SAMPLES_PER_GROUP
    )
    fraction = _SAMPLES_PER_GROUP / row_threshold
    sample = rows.select(*group_cols).sample(fraction, seed=0)
    group_sizes = sample.groupBy(*group_cols).agg(
        (count("*") / fraction).alias("_rows")
    )
    return group_sizes.where(col("_rows") > row_threshold).select(*group_cols)


def _aggregate_by_range_partition(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: _Values,
    maxima: _Values,
    totals: _Values,
) -> DataFrame:
    # Range boundaries are sampled. Materialize so that both reads below see the same partitions.
    partitioned, metrics = materialize_and_measure(
        rows.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", spark_partition_id()
        ),
        last_slice=F.max("_slice"),
    )
    windowed = partitioned.repartitionById(
        metrics["last_slice"] + 1, "_slice"
    ).withColumns(
        _build_window_columns(["_slice", *group_cols], order_cols, sums, maxima, totals)
    )
    if not metrics["last_slice"]:
        return windowed.drop("_slice")

    carry_ins = broadcast(
        _compute_carry_ins(partitioned, group_cols, sums, maxima, totals)
    )
    carry_in = col("_carried")
    return windowed.join(carry_ins, ["_slice", *group_cols], "left").select(
        *rows.columns,
        *((col(name) + zeroifnull(carry_in[name])).alias(name) for name in sums),
        *(greatest(name, carry_in[name]).alias(name) for name in maxima),
        *(coalesce(carry_in[name], name).alias(name) for name in totals),
    )


def _compute_carry_ins(
    partitioned: DataFrame,
    group_cols: Sequence[str],
    sums: _Values,
    maxima: _Values,
    totals: _Values,
) -> DataFrame:
    """Apply the same windows to per-partition subtotals, for groups that span several partitions.

    Only a partition's first and last groups can do so, giving at most two rows per partition.
    """
    subtotals = partitioned.groupBy("_slice", *group_cols).agg(
        *(F.sum(expr).alias(name) for name, expr in {**sums, **totals}.items()),
        *(F.max(expr).alias(name) for name, expr in maxima.items()),
    )
    subtotal_aggs = ({name: name for name in aggs} for aggs in (sums, maxima, totals))
    carry_in_cols = (
        expr.alias(name)
        for name, expr in _build_window_columns(
            group_cols, ["_slice"], *subtotal_aggs
        ).items()
    )
    partition_count = count("*").over(Window.partitionBy(*group_cols)).alias("_slices")
    carry_ins = subtotals.select(
        "_slice", *group_cols, struct(*carry_in_cols).alias("_carried"), partition_count
    )
    return carry_ins.where("_slices > 1")


def _build_window_columns(
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: _Values,
    maxima: _Values,
    totals: _Values,
) -> dict[str, Column]:
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        {
            name: zeroifnull(F.sum(expr).over(preceding_frame))
            for name, expr in sums.items()
        }
        | {name: F.max(expr).over(preceding_frame) for name, expr in maxima.items()}
        | {name: F.sum(expr).over(full_frame) for name, expr in totals.items()}
    )
