"""Track in-progress steps with marker files so that a retry can reuse completed work."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from partflow.workspace import (
    create_marker_file,
    list_names,
    get_mtime_ns,
    generate_token,
    remove_own,
)


@contextmanager
def restartable(
    spark: SparkSession, folder: str, step: int | str
) -> Iterator[int | None]:
    """Create an in-progress marker for ``step`` in ``folder``, and remove it only on success.

    Yields the start time of the step's earliest interrupted attempt, by the file system's clock,
    or None if there is none. Writes are atomic, so files written since that time are complete.
    """
    marker_dir = f"{folder}/begun"
    token = generate_token()
    markers = (
        name for name in list_names(spark, marker_dir) if name.startswith(f"{step}.")
    )
    since_ns = min(
        (get_mtime_ns(spark, f"{marker_dir}/{name}") for name in markers), default=None
    )
    create_marker_file(spark, f"{marker_dir}/{step}.{token}")
    yield since_ns
    remove_own(spark, f"{marker_dir}/{step}.{token}", token)
