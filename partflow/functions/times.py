"""Timestamp arithmetic in integer microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import pmod, unix_micros

from partflow.functions.sizes import int_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / SECOND


def period_index(epoch_micros: Column, period_micros: int) -> Column:
    """Return the index of the period containing a timestamp, counted from the Unix epoch."""
    return int_div(epoch_micros - pmod(epoch_micros, period_micros), period_micros)
