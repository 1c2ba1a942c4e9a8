"""Test the jobs built on transfers against plain Python reference implementations."""

import hashlib
import json
import re
from fnmatch import fnmatchcase
from itertools import accumulate, zip_longest

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from partflow.audit.range_digests import verify_by_range_digests
from partflow.transfer.chains import run_chained_requests
from partflow.transfer.gathering import (
    DEFAULT_GLOB_UPLOADS,
    GlobUpload,
    upload_matching_files,
)
from partflow.transfer.publishing import publish_table_as_object, read_published
from partflow.transfer.records import load_chunked_records
from tests import plain_transfers as plain
from tests.building import make_arrow_table, timestamp_at, md5, read_tree
from tests.sessions import with_large_data_settings, with_settings


@pytest.fixture(params=["stored", "odd"])
def case(request, spark, data_root, odd_dir):
    """Return a session and a data directory. The edge-case dataset uses large-data settings."""
    if request.param == "stored":
        return spark, data_root / "sf0.01"
    return with_large_data_settings(spark), odd_dir


def compute_multipart_digest(parts):
    return md5(b"".join(hashlib.md5(part).digest() for part in parts))


def test_concatenated_files_are_verified_by_range_digests(case):
    tables, expected = plain.InputTables(case[1]), []
    for request in tables.requests:
        src_url, dst_url = request["src_url"], request["dst_url"]
        is_concat_download = (
            plain.get_direction(request) == "download" and request["concat"]
        )
        if not is_concat_download or dst_url not in tables.files:
            continue
        members = list(plain.list_directory_members(tables.objects, src_url).values())
        chunk_lists = [
            (
                None
                if None in contents
                else plain.split_into_chunks(b"".join(contents), request["chunk_bytes"])
            )
            for contents in (
                members or [tables.objects.get(src_url)],
                [tables.files[dst_url]],
            )
        ]
        digests = [
            (
                None
                if chunks is None
                else f"{compute_multipart_digest(chunks)}-{len(chunks)}"
            )
            for chunks in chunk_lists
        ]
        if None in chunk_lists:
            status = "unreadable" if members or src_url in tables.objects else "missing"
            expected.append((request["request_id"], status, *digests, None, None))
        else:
            mismatches = [
                index
                for index, (a, b) in enumerate(zip_longest(*chunk_lists))
                if a != b
            ]
            mismatch_stats = len(mismatches), min(mismatches, default=None)
            status = "corrupt" if mismatches else "ok"
            expected.append((request["request_id"], status, *digests, *mismatch_stats))
    assert expected and sorted(verify_by_range_digests(*case).collect()) == sorted(
        expected
    )


def expand_alternatives(pattern):
    braces = re.search(r"\{(.*?)\}", pattern)
    if not braces:
        return [pattern.replace("[^", "[!")]
    choices = (pattern.replace(braces[0], choice, 1) for choice in braces[1].split(","))
    return [expanded for choice in choices for expanded in expand_alternatives(choice)]


def expected_gather_rows(tables, upload):
    depth, sources = upload.src_url.count("/") + 1, {}
    for url in sorted(tables.files):
        segments = url.split("/")
        prefix = "/".join(segments[:depth])
        is_hidden = any(
            segment.startswith(("_", "."))
            for segment in segments[depth - 1 : depth + 1]
        )
        patterns = (
            pattern.split("/") for pattern in expand_alternatives(upload.src_url)
        )
        if len(segments) >= depth and not is_hidden:
            if any(all(map(fnmatchcase, segments, pattern)) for pattern in patterns):
                sources[url] = (
                    url.removeprefix(prefix),
                    tables.files[url],
                    tables.block_sizes[url],
                )
    status, chunks_per_file = plain.split_upload(list(sources.values()), upload.concat)
    if status != "done":
        return [(upload.request_id, url, status, None, None, None) for url in sources]
    return [
        (
            upload.request_id,
            url,
            status,
            len(chunks),
            first_chunk_no if chunks else None,
            md5(b"".join(chunks)),
        )
        for url, chunks, first_chunk_no in zip(
            sources, chunks_per_file, accumulate(map(len, chunks_per_file), initial=1)
        )
    ]


def test_glob_uploads_match_files_across_directories(case, tmp_path):
    patterns = [
        "hdfs://*/*",
        "hdfs://*/*/part-0000[0-2]",
        "hdfs://*/*/?",
        "hdfs://nothing/*",
    ]
    extra_uploads = (
        GlobUpload(n, src, "s3://b/k", n % 2 == 0) for n, src in enumerate(patterns, 7)
    )
    uploads = [*DEFAULT_GLOB_UPLOADS, *extra_uploads]
    tables = plain.InputTables(case[1])
    expected = [
        row for upload in uploads for row in expected_gather_rows(tables, upload)
    ]
    assert any(row[2] == "done" for row in expected)
    assert sorted(upload_matching_files(*case, tmp_path, uploads).collect()) == expected
    assert len(pq.read_table(tmp_path / "outcomes")) == len(uploads)


@pytest.mark.parametrize("count", [0, 500])
def test_published_table_round_trips(spark, tmp_path, count):
    texts = [None, "", "two\nlines\r\n", 'é e\u0301 "😀" \\ \0 \u2028', "long " * 900]
    rows = [
        (3 * n, texts[n % 5], None if n % 7 else "en", "web", n) for n in range(count)
    ]
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    table = make_arrow_table(schema, rows)
    pq.write_table(table.sort_by("text"), tmp_path / "documents.parquet")
    session = with_settings(spark, {"spark.sql.files.maxPartitionBytes": 100_000})

    actual = sorted(
        publish_table_as_object(session, tmp_path, tmp_path / "out").collect()
    )
    digests = (None if row[1] is None else md5(row[1].encode()) for row in rows)
    assert actual == [
        (n, row[0], *row[2:], next(digests)) for n, row in enumerate(rows)
    ]
    objects = [
        content.split(b"\n")[:-1] for content in read_tree(tmp_path / "out/0").values()
    ]
    assert [list(map(json.loads, lines)) for lines in objects] == [
        table.to_pylist()
    ] * bool(count)


@pytest.mark.parametrize("tasks", [2, 1000])
def test_published_lines_are_numbered_without_shuffle(spark, tmp_path, capsys, tasks):
    """Cover duplicate and unordered IDs, splits with no lines, and tasks reading several splits."""
    texts = [None, "", "short", "longer than two splits " * 50]
    rows = [(None if n % 9 == 0 else -n % 5, texts[n % 4]) for n in range(40)]
    lines = (json.dumps({"id": key, "text": text}) + "\n" for key, text in rows)
    (tmp_path / "object").write_text("".join(lines))
    settings = {
        "spark.sql.files.maxPartitionBytes": 500,
        "spark.sql.files.maxPartitionNum": tasks,
    }
    session = with_settings(spark, settings)

    schema = StructType.fromDDL("id BIGINT, text STRING")
    published_df = read_published(session, str(tmp_path / "object"), schema)
    published_df.explain()
    assert not re.search(r"\bExchange|Window|FileScan text", capsys.readouterr().out)
    assert published_df.columns == ["line_no", "id", "text"]
    assert sorted(published_df.collect()) == [(n, *row) for n, row in enumerate(rows)]
