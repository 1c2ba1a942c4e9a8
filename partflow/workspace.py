"""Manage the shared folder where jobs store intermediate results, sandboxes and their tables."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="partflow-"))
    return sc.getCheckpointDir()


def generate_token() -> str:
    """Return a random token that is unique across runs."""
    return uuid.uuid4().hex[:16]


def new_folder_path(spark: SparkSession, prefix: str, token: str | None = None) -> str:
    """Return a unique path under the shared folder, without creating it."""
    return qualify_path(
        spark, f"{get_shared_folder(spark)}/{prefix}-{token or generate_token()}"
    )


def resolve_output_folder(spark: SparkSession, prefix: str, folder: str | None) -> str:
    """Return the qualified ``folder`` if given, otherwise a new path under the shared folder."""
    return qualify_path(spark, folder) if folder else new_folder_path(spark, prefix)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new path for an intermediate result, removed when its scope or application ends."""
    parent = _scratch_scope.get() or _get_application_scratch_folder(spark)
    return f"{parent}/{generate_token()}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Open a scratch scope whose intermediate results are removed on exit.

    DataFrames built in the block may read those results, so they must not outlive it.
    """
    token = generate_token()
    folder = new_folder_path(spark, "scratch", token)
    reset_token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(reset_token)
        remove_own(spark, folder, token)


def require_owned_path(location: str, token: str) -> None:
    """Raise unless ``location`` contains the run's ``token``, so runs delete only their own paths."""
    if not token or token not in location:
        raise ValueError(f"refusing to remove {location}: this run did not make it")


def remove_own(spark: SparkSession, location: str, token: str) -> None:
    """Remove a file or folder created by this run. Its path must contain ``token``."""
    require_owned_path(location, token)
    fs, path = get_hadoop_fs_and_path(spark, location)
    fs.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so Spark and Python tasks resolve the same location."""
    fs, path = get_hadoop_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so Hadoop treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Return a small folder's entry names, a file's own name, or ``[]`` if the path is missing."""
    fs, path = get_hadoop_fs_and_path(spark, location)
    if not fs.exists(path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(path)]


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty marker file to record a step's progress."""
    fs, path = get_hadoop_fs_and_path(spark, location)
    fs.create(path, False).close()


def get_mtime_ns(spark: SparkSession, location: str) -> int:
    """Return a file's modification time in nanoseconds, by its file system's clock."""
    fs, path = get_hadoop_fs_and_path(spark, location)
    return fs.getFileStatus(path).getModificationTime() * 1_000_000


def get_default_block_bytes(spark: SparkSession, location: str) -> int:
    """Return the default block size for files that Spark writes to ``location``."""
    fs, path = get_hadoop_fs_and_path(spark, location)
    return fs.getDefaultBlockSize(path)


def get_hadoop_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def _get_application_scratch_folder(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if cache_key not in _application_folders:
        _application_folders[cache_key] = folder = new_folder_path(spark, "scratch")
        fs, path = get_hadoop_fs_and_path(spark, folder)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return _application_folders[cache_key]
