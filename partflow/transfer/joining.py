"""Commit files written by many tasks. Each file system uses one protocol, regardless of file size.

=============  ===========  ===================================================================
POSIX          ``offsets``  Tasks write into one hidden file, which is then linked into place.
HDFS           ``blocks``   Tasks write one file each, and the NameNode concatenates them.
object store   ``parts``    Tasks send parts to a multipart upload, completed with their ETags.
=============  ===========  ===================================================================

In all three, the commit copies no data and the file appears atomically.
"""

import errno
import hashlib
from enum import StrEnum, auto
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from partflow.operators.tasks import try_each_row
from partflow.sources.files import (
    Files,
    IncompleteFileError,
    is_in_store,
    split_location,
)
from partflow.sources.name_node import concat_hdfs_files
from partflow.transfer.destinations import Destination

_FILE_COLUMNS = ["request_id", "target_url", "target", "file_bytes", "protocol"]


class CommitProtocol(StrEnum):
    """How a file is committed. ``present`` means an interrupted run already completed it."""

    OFFSETS = auto()
    BLOCKS = auto()
    PARTS = auto()
    PRESENT = auto()


def get_commit_protocol(path: str) -> CommitProtocol:
    """Return the commit protocol for a path's file system, or raise ``OSError`` if unsupported."""
    scheme = split_location(path)[0]
    if is_in_store(path):
        return CommitProtocol.PARTS
    if scheme not in ("file", "hdfs"):
        raise OSError(errno.ENOTSUP, f"files cannot be joined on {scheme}://")
    return CommitProtocol.OFFSETS if scheme == "file" else CommitProtocol.BLOCKS


def commit_files(
    receipts: DataFrame,
    destination: Destination,
    num_tasks: int,
    digest: bool,
    on_hdfs: bool,
) -> DataFrame:
    """Commit each file from its pieces' ``receipts``. Set ``on_hdfs`` if any may be on HDFS.

    Returns each file with its verified ``size_bytes``, its ``md5`` (read back only if ``digest``
    is set), the ``etag`` reported by an object store, and an ``error`` if the commit failed.
    """
    is_first = col("dst_offset") == 0
    is_part = isnotnull("part_tag")
    temp_path = F.max(when(is_first, struct("size_bytes", "grown")))["grown"]
    # The store's part limit bounds the size of this list.
    manifest = collect_list(
        when(is_part, struct("upload.part_no", "upload.id", "part_tag"))
    )
    files = (
        receipts.where(is_first | is_part)
        .repartition(num_tasks, "target")
        .groupBy(_FILE_COLUMNS)
    )
    files = files.agg(temp_path.alias("grown"), sort_array(manifest).alias("manifest"))
    if on_hdfs:
        failures = concat_hdfs_files(
            receipts.where(col("protocol") == CommitProtocol.BLOCKS)
        )
        files = files.join(failures, "target", "left")
    else:
        files = files.withColumn("error", lit(None).cast("string"))
    commit = partial(_commit_file, destination=destination, digest=digest)
    result_schema = "size_bytes BIGINT, md5 STRING, etag STRING"
    return try_each_row(files, commit, files.columns, result_schema)


def _commit_file(
    files: Files, file: Any, destination: Destination, digest: bool
) -> tuple:
    """Commit one file idempotently. A retried task only verifies an already committed file."""
    if file.error:
        raise IncompleteFileError(file.error)
    etag = None
    if file.protocol == CommitProtocol.PARTS:
        etag = _complete_multipart_upload(file, destination)
    else:
        if file.protocol != CommitProtocol.PRESENT and files.info(file.grown).is_file:
            _require_size(file.grown, files.info(file.grown).size, file.file_bytes)
            # On POSIX, keep the temp path so a late writer cannot recreate it as a sparse file.
            publish = (
                files.link if file.protocol == CommitProtocol.OFFSETS else files.move
            )
            publish(file.grown, file.target)
        _require_size(file.target, files.info(file.target).size, file.file_bytes)
    md5 = files.digest(file.target, 0, file.file_bytes, "md5")[0] if digest else None
    return file.file_bytes, md5, etag


def _complete_multipart_upload(file: Any, destination: Destination) -> str:
    store = destination.object_store
    part_etags = [part["part_tag"] for part in file.manifest]
    try:
        store.complete(file.target, file.manifest[0]["id"], part_etags)
    except FileNotFoundError:
        digests = bytes.fromhex("".join(part_etags).replace('"', ""))
        expected = f"{hashlib.md5(digests, usedforsecurity=False).hexdigest()}-{len(part_etags)}"
        if store.size_and_tag(file.target)[1] != expected:
            raise
    size_bytes, etag = store.size_and_tag(file.target)
    _require_size(file.target, size_bytes, file.file_bytes)
    return etag


def _require_size(path: str, actual_bytes: int | None, expected_bytes: int) -> None:
    if actual_bytes != expected_bytes:
        raise IncompleteFileError(
            f"{path} holds {actual_bytes} bytes instead of {expected_bytes}"
        )
