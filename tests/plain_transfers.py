"""Pure-Python reference implementation of the transfer rules, using URL-to-content dictionaries."""

import re
from pathlib import Path

import pyarrow.parquet as pq

from partflow.conventions import DEFAULT_BLOCK_BYTES, MAX_UPLOAD_CHUNKS


class InputTables:
    """Deduplicated requests in submission order, plus the store objects and cluster files."""

    def __init__(self, data_dir: Path):
        raw_requests, objects, files = (
            pq.read_table(data_dir / f"{name}.parquet").to_pylist()
            for name in ("transfer_requests", "store_objects", "cluster_files")
        )
        self.objects = {row["url"]: row["content"] for row in objects}
        self.files = {row["url"]: row["content"] for row in files}
        self.block_sizes = {row["url"]: row["block_bytes"] for row in files}
        unique_requests = {
            (row["submitted_at"], row["request_id"]): row for row in raw_requests
        }
        self.requests = [unique_requests[key] for key in sorted(unique_requests)]
        for request in self.requests:
            for column in ("chunk_bytes", "block_bytes"):
                request[column] = (
                    DEFAULT_BLOCK_BYTES if request[column] is None else request[column]
                )


def get_direction(request):
    """Return 'download' or 'upload', or None if the request is invalid."""
    urls = (request["src_url"] or "", request["dst_url"] or "")
    schemes = [
        match[1] for url in urls if (match := re.match(r"(?s)(s3|hdfs)://[^/]+/.", url))
    ]
    chunk_bytes = request["chunk_bytes"]
    block_bytes = request["block_bytes"]
    if (
        len(set(schemes)) < 2
        or min(chunk_bytes, block_bytes) <= 0
        or chunk_bytes % block_bytes
    ):
        return None
    return "download" if schemes[0] == "s3" else "upload"


def split_into_chunks(content, size):
    return [content[start : start + size] for start in range(0, len(content), size)]


def list_under_url(contents, url):
    """Return the contents at or under ``url``, keyed and sorted by the remaining URL suffix."""
    matching_urls = sorted(
        entry_url for entry_url in contents if f"{entry_url}/".startswith(f"{url}/")
    )
    return {
        entry_url.removeprefix(url): contents[entry_url] for entry_url in matching_urls
    }


def list_directory_members(objects, url):
    entries = list_under_url(objects, url).items()
    return {
        suffix: body
        for suffix, body in entries
        if suffix and not suffix.endswith(("_SUCCESS", "/"))
    }


def split_upload(sources, concat):
    """Return the upload status and the chunks of each (URL suffix, content, block size) source."""
    if not sources or any(suffix.count("/") > 1 for suffix, _, _ in sources):
        return "nested" if sources else "missing", None
    if any(content is None for _, content, _ in sources):
        return "unreadable", None
    total_bytes = sum(len(content) for _, content, _ in sources)
    chunks_per_source = []
    for _, content, block_bytes in sources:
        split_bytes = max(1, min(block_bytes, total_bytes // 2))
        chunks = []
        while 10 * (len(content) - split_bytes * len(chunks)) > 11 * split_bytes:
            chunks.append(
                content[split_bytes * len(chunks) : split_bytes * (len(chunks) + 1)]
            )
        chunks_per_source.append(
            [*chunks, content[split_bytes * len(chunks) :]] if content else []
        )
    chunk_count = sum(map(len, chunks_per_source))
    if concat and not 0 < chunk_count <= MAX_UPLOAD_CHUNKS:
        return "too_many" if chunk_count else "empty", None
    return "done", chunks_per_source
