"""File stores that support byte-range reads.

Jobs plan against a store's ``listing`` alone and defer reading content, so the same job runs on
a table with a payload column or on a filesystem.
"""

from abc import ABC, abstractmethod
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    sha2,
    transform,
)

from partflow.functions.digests import byte_size, byte_slice, bind_binary
from partflow.functions.names import is_store_url, is_cluster_url
from partflow.functions.reuse import built_once
from partflow.functions.sizes import bigint, int_div
from partflow.operators.joins import (
    join_lookup,
    join_salted,
    apply_bloom_filter,
    estimate_total_bytes,
)
from partflow.operators.materialize import materialize, materialize_and_measure
from partflow.operators.ranges import RANGE_COLUMNS, Cut, split_into_spans
from partflow.operators.tasks import for_each_row, estimate_task_count
from partflow.settings import BROADCAST_BYTES, TASK_BYTES, TASK_ROWS
from partflow.sources.tables import read_table

_DIGESTS = {"md5": md5, "sha256": partial(sha2, numBits=256)}
_FILE_RANGE_COLUMNS = ["src_path", "range_start", "range_bytes"]
_ROUNDS_PER_TASK = 64
_RUNS_PER_FULL_TASK = 256


class Store(ABC):
    """A collection of files, listed as ``(url, size_bytes, block_bytes, src_path)``.

    ``size_bytes`` is null for unreadable files. Methods that take ``spans`` (see
    :mod:`partflow.operators.ranges`) require the listing's ``url`` and ``src_path`` columns,
    return one row per range and preserve all other columns.
    """

    listing: DataFrame

    @abstractmethod
    def checksums(self, urls: DataFrame | None, *algorithms: str) -> DataFrame:
        """Return the listing with each file's ``md5`` or ``sha256``.

        If given, the single-column ``urls`` filters which files are hashed and returned. The
        filter may let through a few false positives.
        """

    @abstractmethod
    def contents(self, urls: DataFrame) -> DataFrame:
        """Return the ``url`` and full ``content`` of the readable files in ``urls``.

        The result may include a few files that were not requested.
        """

    def with_checksums(self, files: DataFrame, *algorithms: str) -> DataFrame:
        """Add checksum columns by joining on ``url``. Evaluates ``files`` more than once."""
        digests = self.checksums(files.select("url"), *algorithms).select(
            "url", *algorithms
        )
        return join_lookup(files, digests, ["url"], "left")

    @abstractmethod
    def distribute(
        self, spans: DataFrame, tasks: int | None = None, range_count: int = 0
    ) -> DataFrame:
        """Partition ranges evenly across tasks, each with its ``content`` or a ``src_path``.

        Callers that set ``tasks`` may also pass an estimated ``range_count``.
        """

    @abstractmethod
    def fetch(self, spans: DataFrame) -> DataFrame:
        """Return each range with its bytes in ``content``."""

    @abstractmethod
    def digest(self, spans: DataFrame, *algorithms: str) -> DataFrame:
        """Return each range with one checksum column per algorithm (``md5`` or ``sha256``)."""


class _ReadWorkload(NamedTuple):
    """Materialized spans and their size statistics."""

    spans: DataFrame
    span_count: int
    range_count: int
    plan_bytes: int
    payload_bytes: int

    @property
    def tasks(self) -> int:
        """Estimated number of tasks needed to process the ranges."""
        return estimate_task_count(
            self.spans.sparkSession, self.range_count, self.payload_bytes
        )


class TableStore(Store):
    """A store backed by a table of ``url``, ``content`` and, optionally, ``block_bytes``.

    The payload is never broadcast. Rows are filtered at the scan, and the remaining content is
    shuffled at most once. If ``has_repeats`` is set, that shuffle also deduplicates by ``url``.
    """

    def __init__(self, table: DataFrame, has_repeats: bool = False) -> None:
        self._has_repeats = has_repeats
        self._table = table.select(
            "url",
            byte_size("content").alias("size_bytes"),
            _block_bytes(table),
            lit(None).cast("string").alias("src_path"),
            "content",
        )
        self.listing = self._table.drop("content")

    def checksums(self, urls: DataFrame | None, *algorithms: str) -> DataFrame:
        files = self._table if urls is None else self._wanted(urls, urls.count())
        return _digest_content(files, *algorithms)

    def contents(self, urls: DataFrame) -> DataFrame:
        return self._wanted(urls, urls.count()).select("url", "content").dropna()

    def distribute(
        self, spans: DataFrame, tasks: int | None = None, range_count: int = 0
    ) -> DataFrame:
        workload = _measure_workload(spans)
        if self._is_sliced_at_scan(workload):
            return _distribute_round_robin(
                self._slice_at_scan(workload),
                tasks or workload.tasks,
                workload.range_count,
            )
        return self._slice_after_shuffle(workload)

    def fetch(self, spans: DataFrame) -> DataFrame:
        workload = _measure_workload(spans)
        if self._is_sliced_at_scan(workload):
            return self._slice_at_scan(workload).drop("_first_task")
        return self._slice_after_shuffle(workload)

    def digest(self, spans: DataFrame, *algorithms: str) -> DataFrame:
        return _digest_content(self.fetch(spans), *algorithms)

    def _is_sliced_at_scan(self, workload: _ReadWorkload) -> bool:
        """Return whether the plan can be broadcast and no file needs multiple tasks to slice."""
        spark = workload.spans.sparkSession
        if self._has_repeats or workload.plan_bytes > BROADCAST_BYTES.of(spark):
            return False
        fits_one_task = workload.payload_bytes <= TASK_BYTES.of(spark)
        return (
            fits_one_task
            or _loads(workload.spans).where("load > 1 AND spans > 1").isEmpty()
        )

    def _slice_at_scan(self, workload: _ReadWorkload) -> DataFrame:
        return _slice(
            self._table.select("url", "content").join(broadcast(workload.spans), "url")
        )

    def _slice_after_shuffle(self, workload: _ReadWorkload) -> DataFrame:
        """Slice content after a shuffle join, salting skewed files to balance the tasks.

        Rows already shuffled for deduplication are joined on their existing partitioning.
        """
        spans = workload.spans.drop("_first_task")
        payload = self._wanted(spans.select("url"), workload.span_count).select(
            "url", "content"
        )
        if self._has_repeats:
            return _slice(spans.join(payload.hint("merge"), "url"))
        return _slice(join_salted(spans, payload, ["url"], "inner", _loads(spans)))

    def _wanted(self, urls: DataFrame, url_count: int) -> DataFrame:
        files = apply_bloom_filter(self._table, urls, url_count)
        return (
            files.repartition("url").dropDuplicates(["url"])
            if self._has_repeats
            else files
        )


class FileStore(Store):
    """A filesystem-backed store. Tasks read files by offset, so only plan rows are shuffled."""

    def __init__(self, listing: DataFrame) -> None:
        self.listing = listing.select(
            "url", "size_bytes", _block_bytes(listing), "src_path"
        )

    def checksums(self, urls: DataFrame | None, *algorithms: str) -> DataFrame:
        files = self.listing if urls is None else self._wanted(urls)
        digests = materialize(
            self.digest(split_into_spans(files, Cut.whole()), *algorithms)
        )
        unreadable = files.where("size_bytes IS NULL")
        return digests.drop(*RANGE_COLUMNS).unionByName(
            unreadable, allowMissingColumns=True
        )

    def contents(self, urls: DataFrame) -> DataFrame:
        return self.fetch(split_into_spans(self._wanted(urls), Cut.whole())).select(
            "url", "content"
        )

    def distribute(
        self, spans: DataFrame, tasks: int | None = None, range_count: int = 0
    ) -> DataFrame:
        if tasks:
            spans = _with_first_task(spans)
        else:
            workload = _measure_workload(spans)
            spans = workload.spans
            tasks = workload.tasks
            range_count = workload.range_count
        null_content = lit(None).cast("binary").alias("content")
        ranges = spans.select("*", inline("ranges"), null_content).drop("ranges")
        return _distribute_round_robin(ranges, tasks, range_count)

    def fetch(self, spans: DataFrame) -> DataFrame:
        return for_each_row(
            self.distribute(spans),
            lambda files, file_range: (b"".join(files.read(*file_range)),),
            _FILE_RANGE_COLUMNS,
            "content BINARY",
            output_bytes="range_bytes",
        )

    def digest(self, spans: DataFrame, *algorithms: str) -> DataFrame:
        return for_each_row(
            self.distribute(spans),
            lambda files, file_range: files.digest(*file_range, *algorithms),
            _FILE_RANGE_COLUMNS,
            ", ".join(f"{name} STRING" for name in algorithms),
        )

    def _wanted(self, urls: DataFrame) -> DataFrame:
        return join_lookup(self.listing, urls, ["url"], "left_semi", hot_keys=False)


def read_object_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Read the ``store_objects`` table as a store."""
    return TableStore(read_table(spark, data_dir, "store_objects"))


def read_cluster(spark: SparkSession, data_dir: str) -> TableStore:
    """Read the ``cluster_files`` table as a store."""
    return TableStore(read_table(spark, data_dir, "cluster_files"))


def read_both_stores(spark: SparkSession, data_dir: str) -> TableStore:
    """Read objects and cluster files as a single store, distinguished by URL scheme."""
    objects = read_table(spark, data_dir, "store_objects").where(is_store_url("url"))
    files = read_table(spark, data_dir, "cluster_files").where(is_cluster_url("url"))
    return TableStore(files.unionByName(objects, allowMissingColumns=True))


def _block_bytes(files: DataFrame) -> Column | str:
    return (
        "block_bytes"
        if "block_bytes" in files.columns
        else bigint(None).alias("block_bytes")
    )


def _digest_content(df: DataFrame, *algorithms: str) -> DataFrame:
    digests = {name: _DIGESTS[name]("content") for name in algorithms}
    return df.withColumns(digests).drop("content")


def _slice(spans: DataFrame) -> DataFrame:
    """Explode spans into one row per range, each with its slice of the file's ``content``."""
    other_columns = [
        name for name in spans.columns if name not in ("ranges", "content")
    ]
    return spans.select(*other_columns, inline(_ranges_with_content()))


@built_once
def _ranges_with_content() -> Column:
    def slice_payload(payload: Column) -> Column:
        return transform(
            "ranges",
            lambda byte_range: byte_range.withField(
                "content",
                byte_slice(payload, byte_range.range_start, byte_range.range_bytes),
            ),
        )

    return bind_binary("content", slice_payload)


def _loads(spans: DataFrame) -> DataFrame:
    """Return each file's estimated load, measured in tasks, and its span count."""
    spark = spans.sparkSession
    load = F.sum(
        _span_bytes() / TASK_BYTES.of(spark) + F.size("ranges") / TASK_ROWS.of(spark)
    )
    return spans.groupBy("url").agg(load.alias("load"), count("*").alias("spans"))


@built_once
def _span_bytes() -> Column:
    return aggregate("ranges.range_bytes", bigint(0), lambda total, size: total + size)


def _with_first_task(spans: DataFrame) -> DataFrame:
    span_hash = F.hash(*(name for name in spans.columns if name != "ranges"))
    return spans.withColumn("_first_task", span_hash)


def _measure_workload(spans: DataFrame) -> _ReadWorkload:
    spans, metrics = materialize_and_measure(
        _with_first_task(spans),
        span_count=count("*"),
        range_count=F.sum(F.size("ranges")),
        plan_bytes=estimate_total_bytes(spans),
        payload_bytes=F.sum(_span_bytes()),
    )
    return _ReadWorkload(spans, **metrics)


def _distribute_round_robin(
    ranges: DataFrame, tasks: int, range_count: int
) -> DataFrame:
    """Assign each file's ranges to tasks round-robin, starting at a per-file offset.

    When ``range_count`` is large relative to ``tasks``, small consecutive ranges are grouped into
    runs. Otherwise, all tasks would open and contend for every small file and its directories.
    """
    ranges_per_run = max(1, range_count // (tasks * _ROUNDS_PER_TASK))
    bytes_per_run = max(1, TASK_BYTES.of(ranges.sparkSession) // _RUNS_PER_FULL_TASK)
    range_no = col("range_no")
    run_by_offset = least(range_no, int_div(col("range_start"), bytes_per_run))
    task_index = col("_first_task") + greatest(
        int_div(range_no, ranges_per_run), run_by_offset
    )
    return ranges.repartitionById(tasks, pmod(task_index, tasks).cast("int")).drop(
        "_first_task"
    )
