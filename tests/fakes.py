"""Local filesystem fakes for the object store and HDFS, which are unavailable in tests."""

import hashlib
import uuid
from functools import cached_property
from pathlib import Path
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark import TaskContext

from partflow.sources.object_store import ObjectStore
from partflow.transfer.destinations import LiveDestination
from tests.building import md5, write_tree

KEYS_PER_PAGE = 7


class FakeClientError(Exception):
    """An error with the same response structure as the object store client's errors."""

    def __init__(self, status):
        super().__init__(f"status {status}")
        self.response = {"ResponseMetadata": {"HTTPStatusCode": status}}


class FakeClient:
    """Fake client that persists objects, open uploads and call logs to files shared by all tasks."""

    def __init__(self, root: Path, refused_part=None):
        self.root, self.refused_part = root, refused_part

    def store(self, key, content, etag=None):
        write_tree(
            self.root / "objects" / quote(key, ""), {etag or md5(content): content}
        )

    def objects(self):
        paths = self.root.glob("objects/*/*")
        return {unquote(path.parent.name): path.read_bytes() for path in paths}

    def open_uploads(self):
        return list(self.root.glob("uploads/*/open"))

    def log(self, kind):
        """Return the task attempt ID and size of each logged call of the given kind."""
        return [
            tuple(map(int, path.read_text().split()))
            for path in self.root.glob(f"{kind}/*")
        ]

    def create_multipart_upload(self, **_):
        upload_id = uuid.uuid4().hex
        write_tree(self.root / "uploads" / upload_id, {"open": b""})
        return {"UploadId": upload_id}

    def upload_part(self, **request):
        if request["PartNumber"] == self.refused_part:
            raise FakeClientError(403)
        (self._upload(request) / str(request["PartNumber"])).write_bytes(
            request["Body"]
        )
        self._note("parts", len(request["Body"]))
        return {"ETag": f'"{md5(request["Body"])}"'}

    def complete_multipart_upload(self, **request):
        manifest = request["MultipartUpload"]["Parts"]
        upload_dir = self._upload(request)
        parts = [
            (upload_dir / str(part["PartNumber"])).read_bytes() for part in manifest
        ]
        assert [part["ETag"].strip('"') for part in manifest] == [
            md5(part) for part in parts
        ]
        digest = md5(b"".join(hashlib.md5(part).digest() for part in parts))
        self.store(request["Key"], b"".join(parts), f"{digest}-{len(parts)}")
        self.abort_multipart_upload(**request)

    def abort_multipart_upload(self, **request):
        (self._upload(request) / "open").unlink()

    def head_object(self, **request):
        for path in (self.root / "objects" / quote(request["Key"], "")).glob("*"):
            return {"ContentLength": path.stat().st_size, "ETag": f'"{path.name}"'}
        raise FakeClientError(404)

    def list_objects_v2(self, **request):
        prefix, entries = request["Prefix"], {}
        for key, content in sorted(self.objects().items()):
            if key.startswith(prefix) and key > request.get("StartAfter", ""):
                name, delimiter, _ = key.removeprefix(prefix).partition("/")
                entries[prefix + name + delimiter] = None if delimiter else len(content)
        page = list(entries.items())[:KEYS_PER_PAGE]
        self._note("pages", len(page))
        return {
            "Contents": [
                {"Key": key, "Size": size} for key, size in page if size is not None
            ],
            "CommonPrefixes": [{"Prefix": key} for key, size in page if size is None],
            "IsTruncated": len(entries) > KEYS_PER_PAGE,
        }

    def _upload(self, request):
        if not (self.root / "uploads" / request["UploadId"] / "open").exists():
            raise FakeClientError(404)
        return self.root / "uploads" / request["UploadId"]

    def _note(self, kind, size):
        task_id = TaskContext.get().taskAttemptId() if TaskContext.get() else 0
        write_tree(self.root / kind, {uuid.uuid4().hex: b"%d %d" % (task_id, size)})


class FakeStores(LiveDestination):
    """Destination that mounts HDFS on a local directory and uses a fake object store client."""

    def __init__(self, root: Path, refused_part=None):
        super().__init__({"hdfs://": root / "cluster"})
        self.client = FakeClient(root / "store", refused_part)

    @cached_property
    def object_store(self):
        return ObjectStore(self.client)


def make_hdfs_connector(root: Path):
    """Return a connector that maps hdfs://HOST/PATH to HOST/PATH under ``root``."""
    return lambda scheme, host, _: (
        fs.LocalFileSystem(),
        f"{root}/{host}" * (scheme == "hdfs"),
    )


class FakeNameNode:
    """Fake NameNode with HDFS concat semantics and a fixed block size for files under ``root``."""

    def __init__(self, root: Path):
        self.root = root

    def concat(self, target, sources):
        target, *sources = (
            self.root / url.removeprefix("hdfs://") for url in (target, *sources)
        )
        assert all(
            path.parent == target.parent and path.stat().st_size for path in sources
        )
        target.write_bytes(b"".join(path.read_bytes() for path in (target, *sources)))
        for path in sources:
            path.unlink()

    def block_bytes(self, _):
        return 2**20
