"""Resolve a request's destination URL to target, staging and scratch paths on a file system."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import SparkSession

from partflow.conventions import STAGING_SUFFIX, STORE_SCHEME
from partflow.sources.files import is_in_store
from partflow.sources.mounts import (
    MAX_NAME_BYTES,
    SELF_NAME,
    resolve_mounted_path,
    key_to_path,
)
from partflow.sources.object_store import ObjectStore
from partflow.workspace import generate_token, resolve_output_folder


class Destination(ABC):
    """Resolves URLs to paths. Instances are serialized to Spark tasks and called for each row."""

    # A random token that identifies the files this run is allowed to delete.
    token: str
    # Whether data already stored at a URL is also visible at its resolved path.
    is_live: bool
    # Whether any path can resolve to a real object store.
    reaches_object_store: bool

    @abstractmethod
    def path(self, request_id: int | str, url: str) -> str:
        """Return the path of a request's destination."""

    @cached_property
    def object_store(self) -> ObjectStore:
        """The task's connection to the object store."""
        return ObjectStore()

    def target(
        self, request_id: int | str, url: str, name: str | None, is_folder: bool
    ) -> str:
        """Return the path of file ``name`` under a destination, or of the destination itself."""
        path = self.path(request_id, url)
        if name is not None:
            path = key_to_path(path, name)
        return f"{path}/{SELF_NAME}" if is_folder else path

    def staging(self, request_id: int | str, url: str) -> str:
        """Return the staging folder for a concatenated download's chunks, stable across runs."""
        folder, _, name = self.path(request_id, url).rpartition("/")
        within_limit = len(f"{name}{STAGING_SUFFIX}".encode()) <= MAX_NAME_BYTES
        return f"{folder}/{name if within_limit else to_safe_filename(name)}{STAGING_SUFFIX}"

    def scratch(self, request_id: int | str, url: str) -> str:
        """Return this run's hidden folder for in-progress files, next to the destination."""
        folder, _, name = self.path(request_id, url).rpartition("/")
        return f"{folder}/_{to_safe_filename(name)}.{self.token}.tmp"


class SandboxDestination(Destination):
    """A destination that replaces each URL's parent folder with a per-request folder.

    ``hdfs://host/a/b`` of request 7 becomes ``FOLDER/7/b``, so requests are isolated.
    """

    is_live = False

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.token = generate_token()
        self.reaches_object_store = is_in_store(folder)

    def path(self, request_id: int | str, url: str) -> str:
        return key_to_path(f"{self.folder}/{request_id}", url.rpartition("/")[2])


def create_sandbox(
    spark: SparkSession, label: str, folder: str | None = None
) -> SandboxDestination:
    """Create a sandbox destination in ``folder``, defaulting to a new shared folder."""
    return SandboxDestination(resolve_output_folder(spark, label, folder))


class LiveDestination(Destination):
    """A destination that uses the real URLs. ``mounts`` redirects URL prefixes to folders."""

    is_live = True

    def __init__(self, mounts: Mapping[str, str] | None = None) -> None:
        self.mounts = {prefix: str(folder) for prefix, folder in (mounts or {}).items()}
        self.token = generate_token()
        roots = (self.locate(STORE_SCHEME), *self.mounts.values())
        self.reaches_object_store = any(map(is_in_store, roots))

    def locate(self, url: str) -> str:
        """Resolve a URL to its path, which is the same for all requests."""
        return resolve_mounted_path(url, self.mounts)

    def path(self, request_id: int | str, url: str) -> str:
        return self.locate(url)


def to_safe_filename(text: str) -> str:
    """Hash arbitrary text into a valid file name."""
    return hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()
