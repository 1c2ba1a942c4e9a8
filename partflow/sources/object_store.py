"""Object store operations that Arrow lacks: distributed multipart uploads and paginated listing."""

import errno
import hashlib
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from importlib.util import find_spec
from typing import Any, NamedTuple

from partflow.conventions import DEFAULT_CHUNK_BYTES, MAX_UPLOAD_CHUNKS
from partflow.sources.files import split_location

# Credential environment variables read by the store's clients, mapped to their legacy names.
_CREDENTIAL_ENV_VARS = {
    "AWS_ACCESS_KEY_ID": "AWS_ACCESS_KEY",
    "AWS_SECRET_ACCESS_KEY": "AWS_SECRET_KEY",
    "AWS_SESSION_TOKEN": "AWS_SECURITY_TOKEN",
}
# Non-retryable HTTP status codes, mapped to errno values.
_NON_RETRYABLE_STATUSES = {400: errno.EINVAL, 403: errno.EACCES, 404: errno.ENOENT}


class ListingPage(NamedTuple):
    """One page of a directory listing, in key order. Folders end in a slash and have no size."""

    entries: list[tuple[str, int | None]]
    is_last: bool


class ObjectStore:
    """A per-task wrapper around a boto3-compatible ``client``. Errors are raised as ``OSError``."""

    def __init__(self, client: Any = None) -> None:
        self._client = client or _create_client()

    def open_upload(self, path: str) -> str:
        """Start a multipart upload and return its ID. Any task can then upload parts to it."""
        return self._call("create_multipart_upload", **_parse_s3_path(path))["UploadId"]

    def send_part(
        self, path: str, upload_id: str, part_number: int, content: bytes
    ) -> str:
        """Upload or overwrite the part with this 1-based number and return its ETag."""
        part = {"UploadId": upload_id, "PartNumber": part_number, "Body": content}
        return self._call("upload_part", **_parse_s3_path(path), **part)["ETag"]

    def complete(self, path: str, upload_id: str, etags: Sequence[str]) -> None:
        """Complete a multipart upload from the parts with the given ETags."""
        parts = [
            {"PartNumber": number, "ETag": etag} for number, etag in enumerate(etags, 1)
        ]
        manifest = {"UploadId": upload_id, "MultipartUpload": {"Parts": parts}}
        self._call("complete_multipart_upload", **_parse_s3_path(path), **manifest)

    def abort(self, path: str, upload_id: str) -> None:
        """Abort a multipart upload and discard its parts, if it is still in progress."""
        with suppress(FileNotFoundError):
            self._call(
                "abort_multipart_upload", **_parse_s3_path(path), UploadId=upload_id
            )

    def put(self, path: str, blocks: Iterable[bytes], size_bytes: int) -> str:
        """Atomically upload an object of any size from a single task and return its MD5."""
        md5 = hashlib.md5(usedforsecurity=False)
        etags = []
        upload_id = self.open_upload(path)
        try:
            for part in _buffer_into_parts(
                blocks, max(DEFAULT_CHUNK_BYTES, size_bytes // MAX_UPLOAD_CHUNKS)
            ):
                md5.update(part)
                etags.append(self.send_part(path, upload_id, len(etags) + 1, part))
            self.complete(path, upload_id, etags)
        except BaseException:
            self.abort(path, upload_id)
            raise
        return md5.hexdigest()

    def size_and_tag(self, path: str) -> tuple[int, str]:
        """Return an object's size in bytes and its ETag."""
        response = self._call("head_object", **_parse_s3_path(path))
        return response["ContentLength"], response["ETag"].strip('"')

    def page(self, folder: str, start_after: str) -> ListingPage:
        """List the page of entries after ``start_after``, or the first page if it is empty.

        The store may truncate a response at any point, so this follows continuation tokens until
        it finds a new name or the listing ends.
        """
        bucket, prefix = _parse_s3_path(f"{folder}/").values()
        cursor, entries = (
            {"StartAfter": prefix + start_after} if start_after else {}
        ), []
        while True:
            params = {"Bucket": bucket, "Prefix": prefix, "Delimiter": "/", **cursor}
            response = self._call("list_objects_v2", **params)
            keys = [
                (entry["Key"], entry["Size"]) for entry in response.get("Contents", [])
            ]
            keys += [
                (entry["Prefix"], None) for entry in response.get("CommonPrefixes", [])
            ]
            names = sorted((key.removeprefix(prefix), size) for key, size in keys)
            entries += [
                entry for entry in names if not start_after or entry[0] > start_after
            ]
            if not response["IsTruncated"] or any(name for name, _ in entries):
                return ListingPage(entries, not response["IsTruncated"])
            cursor = {"ContinuationToken": response["NextContinuationToken"]}

    def _call(self, operation: str, **kwargs: Any) -> dict:
        try:
            return getattr(self._client, operation)(**kwargs)
        except Exception as error:
            metadata = (getattr(error, "response", None) or {}).get(
                "ResponseMetadata", {}
            )
            code = _NON_RETRYABLE_STATUSES.get(
                metadata.get("HTTPStatusCode"), errno.EIO
            )
            raise OSError(code, f"{operation} failed: {error}") from error


def get_caller_credentials(env: Mapping[str, str] = os.environ) -> dict[str, str]:
    """Return credentials from the caller's environment or profile as executor env variables.

    The environment takes precedence. If the caller has no credentials, each executor uses its
    own, such as those of its instance role.
    """
    values = [
        env.get(name) or env.get(legacy)
        for name, legacy in _CREDENTIAL_ENV_VARS.items()
    ]
    if not any(values) and find_spec("boto3"):
        import boto3

        credentials = boto3.Session().get_credentials()
        if credentials and credentials.method in (
            "shared-credentials-file",
            "config-file",
        ):
            values = [credentials.access_key, credentials.secret_key, credentials.token]
    return {name: value for name, value in zip(_CREDENTIAL_ENV_VARS, values) if value}


def _create_client() -> Any:
    try:
        import boto3
    except ImportError as error:
        raise OSError(
            errno.ENOTSUP, "executors need boto3 to reach an object store"
        ) from error
    return boto3.client("s3")


def _parse_s3_path(path: str) -> dict[str, str]:
    _, bucket, key = split_location(path)
    return {"Bucket": bucket, "Key": key.removeprefix("/")}


def _buffer_into_parts(blocks: Iterable[bytes], min_bytes: int) -> Iterator[bytes]:
    """Buffer blocks into parts larger than ``min_bytes``. The last part may be smaller or empty."""
    buffer, buffered_bytes = [], 0
    for block in blocks:
        if buffered_bytes > min_bytes:
            yield b"".join(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(block)
        buffered_bytes += len(block)
    yield b"".join(buffer)
