"""Run file operations inside Spark tasks, one operation per row of a plan."""

import math
import re
import time
from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partflow.conventions import MIB
from partflow.settings import TASK_BYTES, TASK_FILES
from partflow.sources.files import FILE_ERRORS, Files, is_transient

# Takes the task's connections and a named tuple of input columns; returns the output columns.
Action = Callable[[Files, Any], tuple | None]

_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 * MIB
_RETRY_DELAYS = (0.1, 1.0)
# Tasks stream their files, so beyond this limit longer tasks are cheaper than additional ones.
_MAX_TASKS_PER_CORE = 32


def estimate_task_count(spark: SparkSession, files: int, size_bytes: int = 0) -> int:
    """Estimate the task count for a file workload: one per core, or more for a large job."""
    required_tasks = math.ceil(
        size_bytes / TASK_BYTES.of(spark) + files / TASK_FILES.of(spark)
    )
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = min(math.ceil(required_tasks / cores), _MAX_TASKS_PER_CORE)
    return max(1, min(files, cores * tasks_per_core))


def for_each_row(
    df: DataFrame,
    action: Action,
    input_cols: Sequence[str],
    output_ddl: str,
    output_bytes: str | None = None,
) -> DataFrame:
    """Call ``action`` on each row's ``input_cols`` and append the results as ``output_ddl``.

    An input ``content`` column is dropped. For large results, set ``output_bytes`` to the name of a
    column holding their size, to limit how many are in memory at once. Spark may rerun a task, so
    actions must be idempotent.
    """
    result_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = StructType(
        [f for f in df.schema if f.name not in ("content", *result_schema.names)]
    )
    result_arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        files = Files()
        row_type = namedtuple("Inputs", input_cols)
        for batch in _split_batches(batches, output_bytes) if output_bytes else batches:
            input_rows = zip(*(batch.column(name).to_pylist() for name in input_cols))
            results = [action(files, row_type(*row)) for row in input_rows]
            output = batch.select(passthrough_schema.names)
            for index, field in enumerate(result_arrow_schema):
                column = pa.array([result[index] for result in results], field.type)
                output = output.append_column(field, column)
            yield output

    return df.mapInArrow(
        process_partition, StructType(passthrough_schema.fields + result_schema.fields)
    )


def try_each_row(
    df: DataFrame,
    action: Action,
    input_cols: Sequence[str],
    output_ddl: str | None = None,
) -> DataFrame:
    """Like :func:`for_each_row`, but capture file errors per row in an ``error`` column.

    Transient errors are retried with backoff and then fail the task, so that Spark reruns it on
    another node. The final task attempt records the error instead, and fails fast on its remaining
    rows with the same first input value, so an unreachable store costs only one round of retries.
    """
    output_ddl = f"{output_ddl}, error STRING" if output_ddl else "error STRING"
    null_outputs = (None,) * (len(StructType.fromDDL(output_ddl)) - 1)
    last_attempt = _get_max_task_attempts(df.sparkSession) - 1
    # Serialized with the closure, so each task gets its own copy.
    errors_by_key: dict[Any, str] = {}

    def try_action(files: Files, row: tuple) -> tuple:
        if row[0] in errors_by_key:
            return *null_outputs, errors_by_key[row[0]]
        try:
            return *(_call_with_retries(action, files, row) or null_outputs), None
        except FILE_ERRORS as error:
            if is_transient(error):
                if TaskContext.get().attemptNumber() < last_attempt:
                    raise
                errors_by_key[row[0]] = format_error(error)
            return *null_outputs, format_error(error)

    return for_each_row(df, try_action, input_cols, output_ddl)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition's rows through a generator, in Arrow batches of bounded size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while batch_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*batch_rows)], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def delete_paths_in_parallel(paths: DataFrame, token: str) -> None:
    """Delete the files or folders in a one-column DataFrame that this run named with ``token``."""
    num_tasks = paths.sparkSession.sparkContext.defaultParallelism
    distinct_paths = paths.toDF("path").repartitionByRange(num_tasks, "path").distinct()
    results = try_each_row(
        distinct_paths, lambda files, row: files.remove_own(row.path, token), ["path"]
    )
    results.write.save(format="noop", mode="overwrite")


def format_error(error: Exception) -> str:
    """Format an exception as ``Type: message``."""
    return f"{type(error).__name__}: {error}"


def _get_max_task_attempts(spark: SparkSession) -> int:
    """Return the maximum number of attempts per task.

    Local mode reads it from the master URL, e.g. local[8,3], and ignores spark.task.maxFailures.
    """
    sc = spark.sparkContext
    if local_match := re.fullmatch(r"local(?:\[[^,]*(?:,(.*))?\])?", sc.master):
        return int(local_match[1] or 1)
    return int(sc.getConf().get("spark.task.maxFailures", "4"))


def _split_batches(
    batches: Iterator[pa.RecordBatch], size_col: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_ids = np.cumsum(batch.column(size_col).to_numpy()) // _BATCH_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _call_with_retries(action: Action, files: Files, row: tuple) -> tuple | None:
    for delay in _RETRY_DELAYS:
        try:
            return action(files, row)
        except FILE_ERRORS as error:
            if not is_transient(error):
                raise
            time.sleep(delay)
    return action(files, row)
