"""Split file rows into byte-range rows.

A range is ``(range_no, range_start, range_bytes)``. Ranges are requested from stores in *spans*:
rows whose ``ranges`` array holds a bounded number of ranges of one file. This way, a payload is
joined to the plan once per span instead of once per range.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from partflow.functions.reuse import built_once
from partflow.functions.sizes import ceil_div, int_div, split_count, split_size

RANGE_COLUMNS = ("range_no", "range_start", "range_bytes")
RANGES_PER_SPAN = 1024

_SPLIT_COLUMNS = ("_step", "_count", "_phase")


@dataclass(frozen=True, eq=False)
class Cut:
    """Specification for splitting a row's ``size_bytes`` into ``count`` consecutive ranges.

    Each range is ``step`` bytes long, except that the first is ``phase`` bytes shorter and the
    last holds the remainder.
    """

    step: Column | int
    count: Column | int
    phase: Column | int = 0

    @classmethod
    def even(cls, step: Column | int) -> "Cut":
        """Split into fixed-size ranges followed by the remainder, as used for downloads."""
        return cls(step, ceil_div(col("size_bytes"), step))

    @classmethod
    def aligned(cls, step: Column, offset: Column) -> "Cut":
        """Split at multiples of ``step`` in a stream where the file starts at byte ``offset``."""
        phase = offset % step
        return cls(step, ceil_div(phase + col("size_bytes"), step), phase)

    @classmethod
    def splits(cls, block_bytes: Column, total_bytes: Column) -> "Cut":
        """Use block-sized input splits for a file that is part of an upload of ``total_bytes``."""
        step = split_size(block_bytes, total_bytes)
        return cls(step, split_count(col("size_bytes"), step))

    @classmethod
    def whole(cls) -> "Cut":
        """Cover the whole file with a single range."""
        return cls(col("size_bytes"), 1)

    def keeping_empty(self) -> "Cut":
        """Return a copy that produces one empty range for an empty file instead of none."""
        return replace(self, count=greatest(lit(self.count), lit(1)))

    def range_at(self, range_no: Column) -> list[Column]:
        """Return the ``RANGE_COLUMNS`` expressions for the range at index ``range_no``."""
        start = greatest(range_no * self.step - self.phase, lit(0))
        next_range_no = range_no + 1
        end = when(next_range_no < self.count, next_range_no * self.step - self.phase)
        length = coalesce(end, "size_bytes") - start
        return [
            expr.alias(name)
            for expr, name in zip((range_no, start, length), RANGE_COLUMNS)
        ]


def split_into_ranges(files: DataFrame, split_spec: Cut) -> DataFrame:
    """Return one row per byte range of each file."""
    numbered = _enumerate_spans(files, split_spec).withColumn(
        "_number", explode("_numbers")
    )
    return numbered.select(
        *files.columns, *_split_spec_from_columns().range_at(col("_number"))
    )


def split_into_spans(files: DataFrame, split_spec: Cut) -> DataFrame:
    """Return all byte ranges of each file, packed into spans."""
    return _enumerate_spans(files, split_spec).select(
        *files.columns, _span_ranges().alias("ranges")
    )


def pack_spans(ranges: DataFrame) -> DataFrame:
    """Pack the given ranges into spans, grouping by all non-range columns."""
    group_cols = [name for name in ranges.columns if name not in RANGE_COLUMNS]
    return (
        ranges.groupBy(*group_cols, int_div(col("range_no"), RANGES_PER_SPAN))
        .agg(sort_array(collect_list(struct(*RANGE_COLUMNS))).alias("ranges"))
        .select(*group_cols, "ranges")
    )


def _enumerate_spans(files: DataFrame, split_spec: Cut) -> DataFrame:
    """Return one row per span, with its range numbers in the bounded-size ``_numbers`` array.

    The split spec is evaluated into columns once per file. Unreadable files produce no spans.
    """
    spec_exprs = (
        lit(value).cast("long")
        for value in (split_spec.step, split_spec.count, split_spec.phase)
    )
    first = col("_first")
    last = _split_spec_from_columns().count - 1
    return (
        files.withColumns(dict(zip(_SPLIT_COLUMNS, spec_exprs)))
        .where("size_bytes IS NOT NULL AND _count > 0")
        .withColumn("_first", explode(sequence(lit(0), last, lit(RANGES_PER_SPAN))))
        .withColumn(
            "_numbers", sequence(first, least(first + (RANGES_PER_SPAN - 1), last))
        )
    )


@built_once
def _split_spec_from_columns() -> Cut:
    return Cut(*map(col, _SPLIT_COLUMNS))


@built_once
def _span_ranges() -> Column:
    return transform(
        "_numbers",
        lambda range_no: struct(_split_spec_from_columns().range_at(range_no)),
    )
