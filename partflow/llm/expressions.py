"""Array expression helpers that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; in a lambda, Spark would recompute it on every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 up to, but excluding, ``count``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)


def powers_of_two(limit: Column) -> Column:
    """Return an array of the powers of two from 1 up to and including ``limit``."""
    return transform(
        indices(length(F.bin(limit))), lambda bit: F.pow(2.0, bit).cast("int")
    )


def running_sums(values: Column) -> Column:
    """Return inclusive prefix sums, doubling the stride each pass to stay fast on long arrays."""

    def scan_step(sums: Column, stride: Column) -> Column:
        return transform(
            sums, lambda value, i: value + zeroifnull(get(sums, i - stride))
        )

    return aggregate(powers_of_two(size(values)), values, scan_step)
