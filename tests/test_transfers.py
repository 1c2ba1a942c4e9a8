"""Test the on-disk output of transfers on success, task failure and path conflicts."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from partflow import cli
from partflow.operators.ranges import Cut, split_into_spans
from partflow.sources.object_store import get_caller_credentials
from partflow.sources.stores import TableStore
from partflow.transfer.destinations import LiveDestination
from partflow.transfer.queue import run_transfer_requests
from tests.building import (
    timestamp_at,
    make_df,
    md5,
    random_bytes,
    read_tree,
    write_tables,
    write_tree,
)

LARGE_CONTENT = random_bytes(1000)
SOURCES = {
    "store/b/big": LARGE_CONTENT,
    "store/b/dir/0 a": random_bytes(128),
    "store/b/dir/1/nested": LARGE_CONTENT,
    "store/b/dir/_SUCCESS": b"",
    "cluster/c/dir/a": random_bytes(100),
    "cluster/c/dir/b": random_bytes(30),
    "cluster/c/dir/_logs": random_bytes(5),
    "cluster/c/taken": b"keep me",
}


class FailOnceTasks(LiveDestination):
    """A destination that fails each task's first attempt after it has written some files."""

    calls = 0

    def path(self, request_id, url):
        self.calls += 1
        if self.calls == 3 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made to fail")
        return super().path(request_id, url)


def mounts(root: Path) -> dict[str, Path]:
    return {"s3://": root / "store", "hdfs://": root / "cluster"}


def requests(spark, *specs):
    rows = [
        (n, timestamp_at(0), src, dst, 128, 64, concat)
        for n, (src, dst, concat) in enumerate(specs)
    ]
    return make_df(spark, "transfer_requests", rows)


def collect_statuses(outcomes):
    return [row.status for row in outcomes.orderBy("request_id").collect()]


def check_and_read_new_files(
    root: Path, *expected_staging_dirs: str
) -> dict[str, bytes]:
    """Return new files, asserting that sources are unchanged and only expected staging remains."""
    files = read_tree(root)
    assert SOURCES.items() <= files.items()
    assert (
        tuple(folder.name for folder in root.rglob("*.parts")) == expected_staging_dirs
    )
    assert not list(root.rglob("*.tmp"))
    return {name: content for name, content in files.items() if name not in SOURCES}


ALL_JOB_REQUESTS = [
    ("s3://b/big", "hdfs://c/chunks", False),
    ("s3://b/big", "hdfs://c/file", True),
    ("s3://b/dir", "hdfs://c/copy", False),
    ("s3://b/dir", "hdfs://c/joined", True),
    ("hdfs://c/dir", "s3://b/chunks", False),
    ("hdfs://c/dir", "s3://b/object", True),
]
LARGE_CONTENT_CHUNKS = {
    f"cluster/c/chunks/part-{n:05d}": LARGE_CONTENT[128 * n : 128 * (n + 1)]
    for n in range(8)
}
ALL_JOB_EXPECTED_FILES = {
    **LARGE_CONTENT_CHUNKS,
    "cluster/c/chunks/_SUCCESS": b"",
    "cluster/c/file": LARGE_CONTENT,
    "cluster/c/copy/0 a": random_bytes(128),
    "cluster/c/copy/1/nested": LARGE_CONTENT,
    "cluster/c/copy/_SUCCESS": b"",
    "cluster/c/joined": random_bytes(128) + LARGE_CONTENT,
    "store/b/chunks/part-00001": random_bytes(100)[:64],
    "store/b/chunks/part-00002": random_bytes(100)[64:],
    "store/b/chunks/part-00003": random_bytes(30),
    "store/b/chunks/_SUCCESS": b"",
    "store/b/object": random_bytes(100) + random_bytes(30),
}


@pytest.fixture
def root(tmp_path) -> Path:
    return write_tree(tmp_path, SOURCES)


def test_single_object_ranges_are_spread_across_all_partitions(spark):
    store = TableStore(
        make_df(spark, "url STRING, content BINARY", [("only", LARGE_CONTENT)])
    )
    ranges = store.distribute(split_into_spans(store.listing, Cut.even(100)), tasks=5)
    assert [
        row[1] for row in ranges.groupBy(spark_partition_id()).count().collect()
    ] == [2] * 5


def test_short_ranges_of_many_objects_are_colocated_by_object(spark):
    objects = [(str(n), LARGE_CONTENT) for n in range(500)]
    store = TableStore(make_df(spark, "url STRING, content BINARY", objects))
    ranges = store.distribute(split_into_spans(store.listing, Cut.even(100)), tasks=5)
    range_counts = (
        ranges.groupBy("url", spark_partition_id().alias("task")).count().collect()
    )
    assert [row["count"] for row in range_counts] == [10] * 500
    assert all(
        60 < sum(row.task == task for row in range_counts) < 140 for task in range(5)
    )


def test_rerun_retries_failed_requests_and_skips_completed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        store_objects=[("s3://b/big", timestamp_at(0), LARGE_CONTENT)],
        transfer_requests=[
            (n, timestamp_at(0), "s3://b/big", "hdfs://c/f", 512, 512, True)
            for n in (1, 2)
        ],
    )
    # Block the second request with a file at the path of its output directory.
    output_dir = write_tree(tmp_path / "out", {"2": b""})
    assert collect_statuses(run_transfer_requests(spark, data_dir, output_dir)) == [
        "done",
        "failed",
    ]

    (output_dir / "2").unlink()
    original_mtime = (output_dir / "1/f").stat().st_mtime_ns
    assert collect_statuses(run_transfer_requests(spark, data_dir, output_dir)) == [
        "done",
        "done",
    ]
    assert (output_dir / "2/f").read_bytes() == LARGE_CONTENT
    assert (output_dir / "1/f").stat().st_mtime_ns == original_mtime


@pytest.mark.parametrize(
    ("options", "exit_code", "status", "written"),
    [
        (["--concat"], 0, "done", {"cluster/c/new": LARGE_CONTENT}),
        (["--dry-run"], 0, "ready", {}),
        (["-p", "3", "-b", "2"], 1, "invalid", {}),
    ],
)
def test_cli_transfer(spark, root, capsys, options, exit_code, status, written):
    mount_args = [
        str(arg) for mount in mounts(root).items() for arg in ("--mount", *mount)
    ]
    assert (
        cli.main(["transfer", "s3://b/big", "hdfs://c/new", *mount_args, *options])
        == exit_code
    )
    assert json.loads(capsys.readouterr().out)["status"] == status
    assert check_and_read_new_files(root) == written


def test_cli_runs_and_lists_jobs(spark, odd_dir, tmp_path, capsys):
    output_args = ["--folder", f"{tmp_path}/checked", "--report", f"{tmp_path}/report"]
    assert cli.main(["run", "validate_requests", str(odd_dir), *output_args]) == 0
    quarantined_df = spark.read.parquet(f"{tmp_path}/checked/verdict=quarantine")
    rejected_df = spark.read.parquet(f"{tmp_path}/report").where("reason IS NOT NULL")
    assert quarantined_df.count() == rejected_df.count() > 0
    assert cli.main(["jobs"]) == 0
    assert "validate_requests" in capsys.readouterr().out


def test_executor_credentials_use_current_env_var_names():
    # These are dummy credentials.
    environment = {
        "AWS_ACCESS_KEY": "old",
        "AWS_ACCESS_KEY_ID": "id",
        "AWS_SECRET_KEY": "secret",
    }
    expected = {"AWS_ACCESS_KEY_ID": "id", "AWS_SECRET_ACCESS_KEY": "secret"}
    assert get_caller_credentials(environment) == expected
