"""Test that streaming and ledger results are independent of arrival order and restarts."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from partflow.jobs import JOBS
from partflow.sources.stored_table import StoredTable
from partflow.sources.tables import read_table
from partflow.telemetry.ledger import merge_receipts_by_day, open_ledger, read_ledger
from partflow.telemetry.sql import LEDGER_SQL
from tests.building import timestamp_at, append_table_file, read_tree, write_tree
from tests.comparing import assert_same_rows, run_sql
from tests.expected import EXPECTED_SQL

STREAM_SOURCE_TABLES = {
    "stream_transfer_requests": "transfer_requests",
    "stream_upload_new_files": "cluster_files",
    "stream_run_progress": "chunk_receipts",
    "stream_throughput_windows": "chunk_receipts",
    "stream_run_stalls": "chunk_receipts",
    "stream_object_catalog": "store_events",
    "stream_ready_directories": "store_events",
}


def run_with_a_crash(spark, job, odd_dir, place):
    """Process half the rows, simulate a crash before the checkpoint commit, then process the rest.

    Returns the final result and the files that were rewritten after the restart.
    """
    source_table = STREAM_SOURCE_TABLES[job]
    data_dir = place / "in"
    output_dir = place / "out"
    rows = [
        tuple(row.values())
        for row in pq.read_table(odd_dir / f"{source_table}.parquet").to_pylist()
    ]
    random.Random(job).shuffle(rows)
    append_table_file(data_dir, source_table, rows[::2])
    for table_path in odd_dir.iterdir():
        if table_path.stem != source_table:
            (data_dir / table_path.name).symlink_to(table_path)

    JOBS[job](spark, str(data_dir), output_dir)
    for commit_file in (output_dir / "progress/commits").iterdir():
        commit_file.unlink()
    outputs = [
        output_dir / name
        for name in read_tree(output_dir)
        if not name.startswith("progress")
    ]
    mtimes = {path: path.stat().st_mtime_ns for path in outputs}
    append_table_file(data_dir, source_table, rows[1::2])
    result = JOBS[job](spark, str(data_dir), output_dir).toArrow()
    return result, [path for path in outputs if path.stat().st_mtime_ns != mtimes[path]]


@pytest.fixture(scope="module")
def restarted(spark, odd_dir, tmp_path_factory):
    work_dirs = {job: tmp_path_factory.mktemp(job) for job in STREAM_SOURCE_TABLES}
    with ThreadPoolExecutor(len(STREAM_SOURCE_TABLES)) as pool:
        return {
            job: pool.submit(
                run_with_a_crash, spark.newSession(), job, odd_dir, work_dir
            )
            for job, work_dir in work_dirs.items()
        }


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_restart_preserves_exactly_once_output(job, restarted, odd_dir):
    result, rewritten_files = restarted[job].result()
    assert_same_rows(result, run_sql(EXPECTED_SQL[job], odd_dir))
    assert not rewritten_files


def test_late_receipts_split_then_remove_stall(spark, tmp_path):
    def get_stalls_after(*end_times):
        rows = [
            (
                1,
                end,
                0,
                1,
                0,
                1,
                "ok",
                None,
                None,
                timestamp_at(0),
                timestamp_at(end),
                timestamp_at(9999),
            )
            for end in end_times
        ]
        append_table_file(tmp_path, "chunk_receipts", rows)
        stalls = JOBS["stream_run_stalls"](spark, tmp_path, tmp_path / "out")
        return sorted(row.seconds for row in stalls.collect())

    assert get_stalls_after(0, 2000) == [2000]
    assert get_stalls_after(900) == [900, 1100]
    assert get_stalls_after(300, 1400) == []


def test_changed_directory_is_not_ready_until_new_success_marker(spark, tmp_path):
    def get_ready_dirs_after(*events):
        rows = [
            (second, "b", key, kind, 5, timestamp_at(second), timestamp_at(99))
            for second, kind, key in events
        ]
        append_table_file(tmp_path, "store_events", rows)
        ready_df = JOBS["stream_ready_directories"](spark, tmp_path, tmp_path / "out")
        return [(row.directory, row.object_count) for row in ready_df.collect()]

    marker = "d/_SUCCESS"
    assert get_ready_dirs_after(
        (1, "put", "d/a"), (2, "put", "d/b"), (4, "put", marker)
    ) == [("d/", 2)]
    assert get_ready_dirs_after((5, "delete", "d/a")) == []
    assert get_ready_dirs_after((3, "put", "d/a"), (6, "put", marker)) == [("d/", 1)]


@pytest.mark.parametrize(
    "job",
    ["run_transfer_requests", "stream_transfer_requests", "stream_upload_new_files"],
)
def test_crash_before_outcome_commit_does_not_rewrite_files(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    def fail_commit(*_):
        raise RuntimeError("made to stop")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to stop"):
        patch.setattr(StoredTable, "commit", fail_commit)
        JOBS[job](spark, str(odd_dir), tmp_path)
    names = [
        name for name in read_tree(tmp_path) if re.match(r"(-?[0-9]+|objects)/", name)
    ]
    mtimes = [(tmp_path / name).stat().st_mtime_ns for name in names]

    assert_same_rows(
        JOBS[job](spark, str(odd_dir), tmp_path), run_sql(EXPECTED_SQL[job], odd_dir)
    )
    assert names and [(tmp_path / name).stat().st_mtime_ns for name in names] == mtimes


def test_failed_upload_succeeds_on_retry_after_conflict_is_removed(spark, tmp_path):
    def run_and_get_statuses():
        outcomes = JOBS["stream_upload_new_files"](spark, tmp_path, tmp_path / "out")
        return [row.status for row in outcomes.collect()]

    append_table_file(
        tmp_path, "cluster_files", [("hdfs://c/f", 4, timestamp_at(0), b"some bytes")]
    )
    # Block the upload with a file at the path of the object's parent directory.
    write_tree(tmp_path, {"out/objects/c": b""})
    assert run_and_get_statuses() == ["failed"]
    (tmp_path / "out/objects/c").unlink()
    assert run_and_get_statuses() == ["done"]
    assert read_tree(tmp_path / "out/objects") == {"c/f": b"some bytes"}


def test_ledger_is_independent_of_receipt_batching(spark, odd_dir, tmp_path):
    receipts = read_table(spark, odd_dir, "chunk_receipts")
    ledger = open_ledger(spark, tmp_path)
    hash_bucket = pmod(F.hash("run_id", "chunk_no", "attempt"), lit(3))
    merge_receipts_by_day(ledger, receipts.where(hash_bucket < 2), batches=2)
    merge_receipts_by_day(ledger, receipts.where(hash_bucket > 0), batches=1)
    assert_same_rows(read_ledger(ledger), run_sql(LEDGER_SQL, odd_dir))

    last_batch = ledger.last_batch()
    merge_receipts_by_day(ledger, receipts.where(hash_bucket > 0))
    assert ledger.last_batch() == last_batch
