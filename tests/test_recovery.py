"""Test what the recovery jobs write and what they leave unchanged. All corruption is synthetic."""

from pathlib import Path

import pytest

from partflow.plans.requests import check_requests
from partflow.recovery.open_uploads import (
    abort_idle_uploads,
    abort_stale_uploads,
    complete_open_uploads,
    resume_upload,
)
from partflow.recovery.stopped_downloads import (
    commit_staged_chunks,
    resume_download,
)
from tests.building import timestamp_at, make_df, md5, random_bytes, read_tree

BODY = random_bytes(250)


def make_download_requests(spark, source: str, targets: list[str], concat: bool):
    rows = [
        (n, timestamp_at(0), source, f"hdfs://c/{target}", 100, 50, concat)
        for n, target in enumerate(targets)
    ]
    return check_requests(make_df(spark, "transfer_requests", rows))


def get_mtimes(folder: Path) -> dict[str, int]:
    return {name: (folder / name).stat().st_mtime_ns for name in read_tree(folder)}


@pytest.mark.parametrize("job", [resume_download, commit_staged_chunks])
def test_simulated_destination_has_final_files_and_no_staging_dirs(
    spark, odd_dir, tmp_path, job
):
    digests = {row[-1] for row in job(spark, odd_dir, tmp_path).collect()} - {None}
    assert digests and set(map(md5, read_tree(tmp_path).values())) == digests
    assert not [path for path in tmp_path.glob("*/*") if path.is_dir()]


def test_resume_upload_closes_all_uploads_to_same_url(spark, odd_dir, tmp_path):
    report = resume_upload(spark, odd_dir, tmp_path).first()
    assert (
        md5((tmp_path / str(report.request_id) / "open").read_bytes())
        == report.object_md5
    )
    open_urls = {
        row.dst_url for row in spark.read.parquet(f"{tmp_path}/upload_chunks").collect()
    }
    assert open_urls == {"s3://b/elsewhere", "s3://b/from-zero", "s3://b/whole"}


def test_completing_uploads_writes_objects_and_manifests(spark, odd_dir, tmp_path):
    complete_open_uploads(spark, odd_dir, tmp_path)
    files = {
        k: v for k, v in read_tree(tmp_path).items() if not k.startswith("manifests")
    }
    chunks = [random_bytes(size) for size in range(1, 12)]
    objects = {Path(name).name: content for name, content in files.items()}
    assert objects == {"whole": b"".join(chunks), "elsewhere": b""}
    manifest = spark.read.parquet(f"{tmp_path}/manifests").where("upload_id = 4")
    assert sorted(row[2:] for row in manifest.collect()) == list(
        enumerate(map(md5, chunks), 1)
    )


def test_aborting_stale_uploads_is_idempotent(spark, odd_dir, tmp_path):
    aborted = abort_stale_uploads(spark, odd_dir, tmp_path / "1")
    assert {row.upload_id for row in aborted.collect()} == {1, 3}
    remaining = spark.read.parquet(f"{tmp_path}/1")
    assert {row.upload_id for row in remaining.collect()} == {2, 4}
    assert abort_idle_uploads(remaining, tmp_path / "2").isEmpty()
