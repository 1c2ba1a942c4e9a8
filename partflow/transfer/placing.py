"""Executor-side writer operations on one piece, upload or request. All are safe to retry."""

import errno
import hashlib
from collections.abc import Iterable
from typing import Any, NamedTuple

from pyarrow.fs import FileType

from partflow.conventions import (
    SUCCESS_MARKER,
    MAX_UPLOAD_CHUNK_BYTES,
    MAX_UPLOAD_CHUNKS,
    MIN_UPLOAD_CHUNK_BYTES,
)
from partflow.sources.files import Files, exactly, is_in_store
from partflow.sources.mounts import SELF_NAME
from partflow.transfer.destinations import Destination, to_safe_filename
from partflow.transfer.joining import CommitProtocol, get_commit_protocol

RECEIPT_SCHEMA = """target STRING, path STRING, md5 STRING, written BOOLEAN, protocol STRING,
    grown STRING, part_tag STRING"""

# Ownership marker in a request's scratch folder: this run created the staging folder.
_STAGING_CLAIM = "made-staging"


class Receipt(NamedTuple):
    """The location of a piece's bytes, and whether they were ``written`` by this run.

    A piece of a concatenated file also records its commit ``protocol``. For the first piece,
    ``grown`` is the temp file that will hold the full contents. Multipart uploads record the
    part's ETag in ``part_tag`` instead.
    """

    target: str
    path: str
    md5: str
    written: bool
    protocol: str | None = None
    grown: str | None = None
    part_tag: str | None = None


class PieceWriter:
    """File operations for one task. Reuses files completed by a run started at ``since_ns``."""

    def __init__(self, destination: Destination, since_ns: int | None) -> None:
        self._destination = destination
        self._since_ns = since_ns
        self._staging_folders: set[str] = set()

    def open_upload(self, _: Files, file: Any) -> tuple[str, str | None]:
        """Start a multipart upload after validating the store's part size and count limits."""
        target = self._destination.target(
            file.request_id, file.dst_url, file.name, file.is_folder
        )
        if not is_in_store(target):
            return target, None
        too_small = (
            file.least_lead is not None and file.least_lead < MIN_UPLOAD_CHUNK_BYTES
        )
        if (
            too_small
            or file.largest > MAX_UPLOAD_CHUNK_BYTES
            or file.parts > MAX_UPLOAD_CHUNKS
        ):
            limits = f"{MIN_UPLOAD_CHUNK_BYTES} to {MAX_UPLOAD_CHUNK_BYTES} bytes"
            raise OSError(
                errno.EINVAL, f"an upload takes {MAX_UPLOAD_CHUNKS} chunks of {limits}"
            )
        return target, self._destination.object_store.open_upload(target)

    def close_upload(self, _: Files, upload: Any) -> None:
        """Abort a multipart upload that this run started but did not complete."""
        self._destination.object_store.abort(upload.target, upload.id)

    def write(self, files: Files, piece: Any) -> Receipt:
        """Write a piece as a standalone file, or stage it using its target's commit protocol."""
        dst_key = piece.request_id, piece.dst_url
        target = self._destination.target(*dst_key, piece.name, piece.is_folder)
        is_whole_file = piece.staged_name is None
        offset = 0 if is_whole_file else piece.dst_offset
        file_bytes = piece.size_bytes if is_whole_file else piece.file_bytes
        if self._is_finished(files, piece, target, file_bytes):
            (md5,) = files.digest(target, offset, piece.size_bytes, "md5")
            return Receipt(target, target, md5, False, CommitProtocol.PRESENT)
        if is_whole_file:
            return Receipt(target, target, self._put(files, piece, target), True)
        writers_by_protocol = {
            CommitProtocol.OFFSETS: self._write_at_offset,
            CommitProtocol.BLOCKS: self._write_blocks,
            CommitProtocol.PARTS: self._send_part,
        }
        return writers_by_protocol[get_commit_protocol(target)](files, piece, target)

    def mark_staging(self, files: Files, request: Any) -> tuple[bool]:
        """Mark a staging folder complete if this run owns it; return whether another run does."""
        dst_key = request.request_id, request.dst_url
        is_owner = files.info(
            f"{self._destination.scratch(*dst_key)}/{_STAGING_CLAIM}"
        ).is_file
        if is_owner and request.is_complete:
            files.touch(f"{self._destination.staging(*dst_key)}/{SUCCESS_MARKER}")
        return (not is_owner,)

    def remove(self, files: Files, receipt: Any) -> None:
        """Delete a file, provided its receipt shows that this run wrote it."""
        if not receipt.written:
            raise ValueError(
                f"refusing to remove {receipt.path}: this run did not write it"
            )
        files.remove(receipt.path)

    def seal(self, files: Files, request: Any) -> tuple[str, str | None]:
        """Clean up and write the success marker. A failed request keeps its staging folder."""
        dst_key = request.request_id, request.dst_url
        dst_path = self._destination.path(*dst_key)
        scratch = self._destination.scratch(*dst_key)
        marker = (
            f"{dst_path}/{SUCCESS_MARKER}"
            if request.marked and not request.cause
            else None
        )
        if is_in_store(dst_path):
            if marker:
                self._destination.object_store.put(marker, [], 0)
            return dst_path, marker

        if not request.cause and files.info(f"{scratch}/{_STAGING_CLAIM}").is_file:
            files.remove(self._destination.staging(*dst_key))
        files.remove_own(scratch, self._destination.token)
        if marker and files.is_folder(marker):
            marker = f"{marker}/{SELF_NAME}"
        if marker and not self._was_written(files, marker, 0):
            files.touch(marker)
        return dst_path, marker

    def _write_at_offset(self, files: Files, piece: Any, target: str) -> Receipt:
        scratch = self._destination.scratch(piece.request_id, piece.dst_url)
        temp_path = f"{scratch}/{to_safe_filename(target)}"
        if piece.held and piece.content is None:
            path, md5, written = piece.src_path, None, False
            offset = piece.range_start
        elif piece.resumable:
            path, md5, written = self._stage_chunk(files, piece, piece.staged_name)
            offset = 0
        else:
            md5 = files.write_at(
                temp_path,
                piece.dst_offset,
                _read_blocks(files, piece),
                piece.block_bytes,
            )
            return Receipt(
                target, temp_path, md5, True, CommitProtocol.OFFSETS, temp_path
            )
        files.copy_at(
            temp_path,
            piece.dst_offset,
            path,
            offset,
            piece.size_bytes,
            piece.block_bytes,
        )
        return Receipt(target, path, md5, written, CommitProtocol.OFFSETS, temp_path)

    def _write_blocks(self, files: Files, piece: Any, target: str) -> Receipt:
        """Write a piece as a separate file for HDFS concat.

        Concat consumes its inputs and needs them in one folder, so pre-staged pieces are copied.
        """
        if piece.resumable:
            is_prestaged = piece.held and piece.content is None
            name = f"_{self._destination.token}." * is_prestaged + piece.staged_name
            path = f"{self._staging_folder(files, piece)}/{name}"
        else:
            scratch = self._destination.scratch(piece.request_id, piece.dst_url)
            path = f"{scratch}/{to_safe_filename(target)}/{piece.staged_name}"
        return Receipt(
            target,
            path,
            self._put(files, piece, path),
            True,
            CommitProtocol.BLOCKS,
            path,
        )

    def _send_part(self, files: Files, piece: Any, target: str) -> Receipt:
        content = b"".join(_read_blocks(files, piece))
        upload = piece.upload
        store = self._destination.object_store
        etag = store.send_part(target, upload["id"], upload["part_no"], content)
        md5 = hashlib.md5(content, usedforsecurity=False).hexdigest()
        return Receipt(target, target, md5, True, CommitProtocol.PARTS, part_tag=etag)

    def _stage_chunk(
        self, files: Files, piece: Any, name: str
    ) -> tuple[str, str | None, bool]:
        path = f"{self._staging_folder(files, piece)}/{name}"
        if self._is_finished(files, piece, path, piece.size_bytes):
            return path, None, False
        return path, self._put(files, piece, path), True

    def _staging_folder(self, files: Files, piece: Any) -> str:
        """Return the staging folder's path, claiming ownership if it does not exist yet.

        The marker is written first, so whichever task creates the folder has already claimed it.
        """
        dst_key = piece.request_id, piece.dst_url
        staging = self._destination.staging(*dst_key)
        if (
            staging not in self._staging_folders
            and files.info(staging).type == FileType.NotFound
        ):
            files.touch(f"{self._destination.scratch(*dst_key)}/{_STAGING_CLAIM}")
        self._staging_folders.add(staging)
        return staging

    def _put(self, files: Files, piece: Any, path: str) -> str:
        blocks = _read_blocks(files, piece)
        if is_in_store(path):
            return self._destination.object_store.put(path, blocks, piece.size_bytes)
        scratch = self._destination.scratch(piece.request_id, piece.dst_url)
        return files.put(path, blocks, piece.size_bytes, scratch, piece.block_bytes)

    def _is_finished(
        self, files: Files, piece: Any, path: str, size_bytes: int
    ) -> bool:
        """Return whether the interrupted run wrote this file and its source is unchanged."""
        if not self._was_written(files, path, size_bytes):
            return False
        if piece.content is not None:
            return True
        source_info = files.info(piece.src_path)
        return source_info.is_file and source_info.mtime_ns < self._since_ns

    def _was_written(self, files: Files, path: str, size_bytes: int) -> bool:
        if self._since_ns is None:
            return False
        info = files.info(path)
        return (
            info.is_file and info.size == size_bytes and info.mtime_ns >= self._since_ns
        )


def _read_blocks(files: Files, piece: Any) -> Iterable[bytes]:
    if piece.content is None:
        return files.read(piece.src_path, piece.range_start, piece.size_bytes)
    return exactly(piece.size_bytes, [piece.content], piece.dst_url)
