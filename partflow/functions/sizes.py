"""Size calculations. All use integer arithmetic, so they are exact for any 64-bit size."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, least, lit


def bigint(value: int | None) -> Column:
    """Create a 64-bit integer literal."""
    return lit(value).cast("long")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return ``dividend / divisor``, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Return ``dividend / divisor``, rounded up. Assumes a non-negative dividend."""
    return int_div(dividend, divisor) + least(dividend % divisor, lit(1))


def split_size(block_bytes: Column, total_bytes: Column) -> Column:
    """Return the upload split size: the file's block size, capped at half the total upload size."""
    return greatest(lit(1), least(block_bytes, int_div(total_bytes, 2)))


def split_count(size_bytes: Column, split_bytes: Column) -> Column:
    """Count a file's splits. A remainder of up to 10% of a split is merged into the last one."""
    needs_extra_split = size_bytes % split_bytes > int_div(split_bytes, 10)
    num_splits = int_div(size_bytes, split_bytes) + needs_extra_split.cast("long")
    return greatest(num_splits, least(size_bytes, lit(1)))
