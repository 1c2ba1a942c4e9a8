"""The three output steps shared by all jobs: write pieces, concatenate them, and finalize."""

import logging
from collections import Counter
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    every,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from partflow.functions.names import part_number
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize_and_measure
from partflow.operators.prefixes import explode_prefixes
from partflow.operators.ranges import Cut, split_into_spans
from partflow.operators.tasks import estimate_task_count, try_each_row
from partflow.settings import TASK_FILES
from partflow.sources.stores import Store
from partflow.transfer.destinations import Destination
from partflow.transfer.joining import CommitProtocol, commit_files
from partflow.transfer.placing import RECEIPT_SCHEMA, PieceWriter

_LOG = logging.getLogger(__name__)

_FILE_COLUMNS = (
    "request_id",
    "target_url AS url",
    "target AS path",
    "size_bytes",
    "md5",
)
_DESTINATION_COLUMNS = ["request_id", "dst_url", "name", "is_folder"]
_SOURCE_COLUMNS = ["content", "src_path", "range_start", "size_bytes"]
# Default SQL expressions for optional piece columns.
_PIECE_DEFAULTS = {
    "name": "string(NULL)",
    "is_folder": "false",
    "block_bytes": "bigint(NULL)",
    "staged_name": "string(NULL)",
    "dst_offset": "0L",
    "file_bytes": "0L",
    "resumable": "false",
    "held": "false",
    "upload": "CAST(NULL AS STRUCT<id: STRING, part_no: INT>)",
}


class TransferError(OSError):
    """Raised when some requests fail with an I/O error. All other requests have completed."""


class Writer:
    """Writes files for many requests in parallel, isolating failures per request.

    Every step runs idempotent tasks and materializes its receipts. Losing an executor therefore
    recomputes at most part of the current step, never an earlier one whose staged files may be
    gone. As a context manager, the writer aborts its open uploads if a step raises. To resume an
    interrupted attempt, pass its start time as ``since_ns``.
    """

    def __init__(
        self, spark: SparkSession, destination: Destination, since_ns: int | None = None
    ) -> None:
        self._spark = spark
        self._destination = destination
        self._placer = PieceWriter(destination, since_ns)
        self._counts: Counter[str] = Counter()
        self._staged_chunks: list[DataFrame] = []
        self._uploads: list[DataFrame] = []
        self._errors: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._close_uploads()

    def write(self, pieces: DataFrame) -> DataFrame:
        """Write each byte range from :meth:`Store.distribute` and return the receipts.

        Besides ``request_id`` and ``dst_url``, a piece may have these columns:

        - ``name``: the target file name relative to ``dst_url``; null for ``dst_url`` itself.
        - ``staged_name``: if set, the piece is staged for concatenation. The name must be unique
          per request, and the piece needs its ``dst_offset`` and the target's ``file_bytes``.
        - ``resumable``: whether it is stored under that name in the staging folder, where a later
          run can reuse it.
        - ``held``: whether its source is an existing copy on the destination side.
        - ``block_bytes``: the block size of the target file.
        - ``is_folder``: see :func:`flag_folders`.

        A receipt adds the fields of :class:`partflow.transfer.placing.Receipt`, the piece's
        ``size_bytes`` and ``error``, and its file's ``target_url``.
        """
        missing_columns = [
            name for name in _PIECE_DEFAULTS if name not in pieces.columns
        ]
        defaults = {name: expr(_PIECE_DEFAULTS[name]) for name in missing_columns}
        pieces = pieces.withColumns(defaults | {"size_bytes": col("range_bytes")})
        if self._destination.reaches_object_store:
            pieces = self._open_uploads(pieces)
        input_columns = ["request_id", "dst_url", *_PIECE_DEFAULTS, *_SOURCE_COLUMNS]
        receipts = try_each_row(
            pieces, self._placer.write, input_columns, RECEIPT_SCHEMA
        )
        is_in_staging = col("resumable") & (col("protocol") != CommitProtocol.PARTS)
        is_unnumbered = is_in_staging & isnull(part_number("staged_name"))
        receipts = self._settle(
            receipts.withColumn("target_url", concat_ws("/", "dst_url", "name")),
            staged=count("staged_name"),
            staged_bytes=F.sum(when(isnotnull("staged_name"), col("size_bytes"))),
            in_staging=count_if(is_in_staging & col("written")),
            unnumbered=count_if(is_unnumbered),
            on_hdfs=count_if(col("protocol") == CommitProtocol.BLOCKS),
        )
        if self._counts["in_staging"]:
            self._staged_chunks.append(receipts.where(is_in_staging & col("written")))
            self._mark_staging(
                receipts.where(is_in_staging), receipts.where(is_unnumbered)
            )
        return receipts

    def restore(self, files: DataFrame, store: Store) -> DataFrame:
        """Copy a destination's existing ``files`` into its sandbox, by ``name``."""
        return self.write(store.distribute(split_into_spans(files, Cut.whole())))

    def join(self, receipts: DataFrame, digest: bool = True) -> DataFrame:
        """Concatenate staged pieces, skipping failed requests, and return all completed files.

        The columns are ``request_id``, ``url``, ``path``, ``size_bytes``, ``md5`` and the ``etag``
        that a real object store assigned to a multipart object. Checksumming a concatenated file
        takes one sequential read; if ``digest`` is false, its ``md5`` is null.
        """
        receipts = self._without_failed(receipts)
        direct_files = receipts.where("staged_name IS NULL")
        direct_files = direct_files.selectExpr(*_FILE_COLUMNS, "string(NULL) AS etag")
        if not self._counts["staged"]:
            return direct_files
        bytes_to_hash = self._counts["staged_bytes"] if digest else 0
        task_count = estimate_task_count(
            self._spark, self._counts["staged"], bytes_to_hash
        )
        staged = receipts.where("staged_name IS NOT NULL")
        committed = commit_files(
            staged, self._destination, task_count, digest, self._counts["on_hdfs"] > 0
        )
        committed = self._settle(committed.selectExpr(*_FILE_COLUMNS, "etag", "error"))
        return self._without_failed(direct_files.union(committed.drop("error")))

    def remove(self, receipts: DataFrame) -> None:
        """Remove files created by this writer."""
        files = receipts.select("request_id", "path", "written").repartition(
            self._tasks(), "path"
        )
        self._settle(try_each_row(files, self._placer.remove, files.columns))

    def finish(self, requests: DataFrame, marked: Column | bool = False) -> DataFrame:
        """Delete each request's staging folder, then write a success marker if ``marked`` is true.

        If an earlier run created the staging folder, only this run's chunks are removed. A request
        that failed in any step gets no marker and has its uploads aborted, but keeps its staging
        folder so it can be resumed. Returns the requests with ``dst_path``, ``marker_path`` and
        ``error``.
        """
        self._close_uploads()
        exceeds_task_limit = self._counts["in_staging"] > TASK_FILES.of(self._spark)
        if exceeds_task_limit or self._counts["foreign_staging"]:
            self.remove(
                self._without_failed(reduce(DataFrame.union, self._staged_chunks))
            )
        if self._errors:
            requests = join_lookup(requests, self._failures(), ["request_id"], "left")
        else:
            requests = requests.withColumn("cause", lit(None).cast("string"))
        finalized = try_each_row(
            requests.withColumn("marked", lit(marked)).repartition(
                self._tasks(), "request_id"
            ),
            self._placer.seal,
            ["request_id", "dst_url", "marked", "cause"],
            "dst_path STRING, marker_path STRING",
        )
        first_error = coalesce("cause", "error")
        return self._settle(
            finalized.withColumn("error", first_error).drop("cause", "marked")
        )

    def raise_on_failure(self) -> None:
        """Raise if any request failed. Intended for jobs whose output cannot report failures."""
        if self._errors:
            failure_count, sample_error = (
                self._failures().agg(count("*"), F.min("cause")).first()
            )
            raise TransferError(
                f"{failure_count} request(s) failed, for example with {sample_error}"
            )

    def _open_uploads(self, pieces: DataFrame) -> DataFrame:
        """Start a multipart upload per staged object, and add upload IDs and part numbers to pieces.

        If an upload is rejected, its request's pieces are dropped before any data is transferred.
        """
        size = col("size_bytes")
        piece_keys = ["request_id", "staged_name"]
        window = Window.partitionBy(_DESTINATION_COLUMNS).orderBy(
            "dst_offset", "size_bytes"
        )
        parts = pieces.where("staged_name IS NOT NULL").select(
            *_DESTINATION_COLUMNS,
            "staged_name",
            size,
            row_number().over(window).alias("part_no"),
            when(isnotnull(lead(size).over(window)), size).alias("lead_bytes"),
        )
        parts, metrics = materialize_and_measure(parts, count=count("*"))
        if not metrics["count"]:
            return pieces
        files = parts.groupBy(_DESTINATION_COLUMNS).agg(
            count("*").alias("parts"),
            F.min("lead_bytes").alias("least_lead"),
            F.max(size).alias("largest"),
        )
        files = files.repartition(
            estimate_task_count(self._spark, metrics["count"]), *_DESTINATION_COLUMNS
        )
        upload_schema = "target STRING, id STRING"
        open_results = try_each_row(
            files, self._placer.open_upload, files.columns, upload_schema
        )
        uploads = self._settle(open_results).where("id IS NOT NULL")
        self._uploads.append(uploads.select("request_id", "target", "id"))

        file_key = struct(_DESTINATION_COLUMNS).alias("file")
        parts = parts.select(*piece_keys, "part_no", file_key).join(
            uploads.select(file_key, "id"), "file"
        )
        parts = parts.select(*piece_keys, struct("id", "part_no").alias("upload"))
        pieces = self._without_failed(pieces.drop("upload"))
        return join_lookup(pieces, parts, piece_keys, "left", hot_keys=False)

    def _close_uploads(self) -> None:
        while self._uploads:
            uploads = self._uploads.pop()
            self._settle(
                try_each_row(uploads, self._placer.close_upload, uploads.columns)
            )

    def _mark_staging(self, chunks: DataFrame, unnumbered: DataFrame) -> None:
        """Mark a staging folder complete only if its numbered chunks make up the entire file."""
        folders = self._without_failed(chunks).where("dst_offset = 0")
        folders = folders.select(
            "request_id", "dst_url", lit(True).alias("is_complete")
        )
        if self._counts["unnumbered"]:
            folders = folders.union(
                unnumbered.select("request_id", "dst_url", lit(False))
            )
            is_complete = every("is_complete").alias("is_complete")
            folders = folders.groupBy("request_id", "dst_url").agg(is_complete)
        results = try_each_row(
            folders, self._placer.mark_staging, folders.columns, "older BOOLEAN"
        )
        self._settle(results, foreign_staging=count_if("older"))

    def _settle(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Materialize a step's results, update the counters, and record any failed requests."""
        df, metrics = materialize_and_measure(
            df, operations=count("*"), errors=count("error"), **aggregates
        )
        self._counts.update(metrics)
        if metrics["errors"]:
            _LOG.warning("%(errors)d of %(operations)d file operations failed", metrics)
            self._errors.append(
                df.where("error IS NOT NULL").select("request_id", "error")
            )
        return df

    def _tasks(self) -> int:
        return estimate_task_count(self._spark, self._counts["operations"])

    def _failures(self) -> DataFrame:
        errors = reduce(DataFrame.union, self._errors)
        return errors.groupBy("request_id").agg(F.min("error").alias("cause"))

    def _without_failed(self, df: DataFrame) -> DataFrame:
        if not self._errors:
            return df
        return join_lookup(df, self._failures(), ["request_id"], "left_anti")


def flag_folders(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Add ``is_folder``: whether the same request has a ``listing`` entry under a file's ``name``.

    An object store allows both 'a' and 'a/b'. A file system does not, so object 'a' is written
    inside the folder of the same name.
    """
    nested = listing.select("request_id", "name").where(col("name").contains("/"))
    ancestors = explode_prefixes(nested, "name", "folder").where("folder != name")
    folders = ancestors.selectExpr(
        "request_id", "folder AS name", "true AS is_folder"
    ).distinct()
    return join_lookup(files, folders, ["request_id", "name"], "left", hot_keys=False)
