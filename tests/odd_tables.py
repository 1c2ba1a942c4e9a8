"""Small edge-case input tables that cover every status and tie-breaking case.

All data is synthetic, including the corrupted copies and error messages. Tables with binary
content are handwritten. The others are sampled from small sets of values to force collisions.
"""

import random
from pathlib import Path

from partflow.conventions import MIB
from tests.building import timestamp_at, md5, random_bytes, write_tables

# Composed and decomposed accents, and two characters that sort differently in UTF-8 and UTF-16.
_UNICODE_NAMES = ["\u00e9", "e\u0301", "\uff5e", "\U0001f600"]
EDGE_CASE_NAMES = ["A", "a", "a b", "a-2", "x%20y", "p+q#r?*[1]", *_UNICODE_NAMES]
EDGE_CASE_KEYS = [
    *EDGE_CASE_NAMES,
    "_hidden",
    "_success",
    "a/deep/er",
    "gap//key",
    "../up",
    "n" * 300,
    "l\nf",
]

_ONE = random_bytes(1000, "one")
_FILE = random_bytes(1000, "file")
_CHUNK_BYTES = 64 * MIB
_SECONDS_PER_HOUR = 3600


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> Path:
    """Write all input tables to ``output_dir``."""
    rng = random.Random(seed)
    keys = _make_listing_keys(rng)
    return write_tables(
        output_dir,
        store_objects=[
            (url, timestamp_at(len(url) % 3), body)
            for url, body in _make_objects().items()
        ],
        cluster_files=[
            (url, block_bytes, timestamp_at(0), body)
            for url, (block_bytes, body) in _make_files().items()
        ],
        transfer_requests=_add_duplicates(rng, _make_requests(rng)),
        upload_chunks=_add_duplicates(rng, _make_upload_chunks()),
        object_listing=_add_duplicates(rng, _make_object_listing(rng, keys)),
        file_listing=_make_file_listing(rng, keys),
        store_events=_add_duplicates(rng, _make_events(rng, keys)),
        transfer_runs=_make_runs(rng),
        chunk_receipts=_add_duplicates(rng, _make_receipts(rng)),
        cluster_nodes=[
            (n, f"w{n}", ["r1", "r2", None][n % 3], "ab"[n % 2]) for n in range(7)
        ],
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def _make_objects() -> dict[str, bytes | None]:
    objects = {
        "one": _ONE,
        "one-twin": _ONE,
        "exact": random_bytes(512),
        "tiny": b"\0",
        "empty": b"",
        "broken": None,
        "even": b"shadowed by the directory",
        "even/": b"",
        "even/_SUCCESS": b"",
        "even/load_SUCCESS": b"skipped",
        "even/10": random_bytes(256, 10),
        "even/9": random_bytes(256, 9),
        "even/z": random_bytes(700),
        "uneven/0": random_bytes(320),
        "uneven/1": random_bytes(384),
        "uneven/2": b"",
        "uneven/3": random_bytes(448),
        "zeros/0": b"",
        "zeros/1": b"",
        "zeros/2": random_bytes(10),
        "all-empty/0": b"",
        "spoiled/a": random_bytes(5),
        "spoiled/b": None,
        "only-marker/_SUCCESS": b"",
        "odd/_SUCCESS/inside": random_bytes(3),
        "old/part-00001": _FILE[:256],
        "old/part-00002": _flip_bit(_FILE[256:512], 0),
        "old/part-00003": None,
        "old/part-00009": random_bytes(9),
        "old/part-7": None,
        "old/part-00001/below": random_bytes(4),
        "old/notes": random_bytes(8),
        "old/lost": None,
        "old/": b"",
        "old/_SUCCESS": b"",
    }
    objects |= {
        f"odd/{key}": random_bytes(20 + index, key)
        for index, key in enumerate(EDGE_CASE_KEYS)
    }
    return {f"s3://b/{key}": content for key, content in objects.items()}


def _make_files() -> dict[str, tuple[int, bytes | None]]:
    chunks = [_ONE[start : start + 256] for start in range(0, len(_ONE), 256)]
    files = {
        "file": _FILE,
        "with-slop": random_bytes(537),
        "past-slop": random_bytes(538),
        "byte": b"x",
        "void": b"",
        "bad": None,
        "dir/a": random_bytes(30),
        "dir/b": random_bytes(400),
        "dir/empty": b"",
        "dir/_hidden": None,
        "dir/.tmp/nested": random_bytes(3),
        "deep/a": random_bytes(3),
        "deep/sub/b": random_bytes(3),
        "deep-twin/a": random_bytes(3),
        "deep-twin/sub/b": random_bytes(3),
        "deep-twin/_SUCCESS": b"",
        "intact": _ONE,
        "altered": _flip_bit(_ONE, 600),
        "short": _ONE[:300],
        "long": _ONE + b"surplus",
        "copy/10": random_bytes(256, 10),
        "copy/9": _flip_bit(random_bytes(256, 9), 255),
        "copy/extra": None,
        "copy/_SUCCESS": b"",
        "marked/_SUCCESS": b"",
        "chunks-cut/part-00000": chunks[0],
        "chunks-cut/part-00001": None,
        "chunks-bad/part-0": chunks[0],
        "chunks-bad/part-01": _flip_bit(chunks[1], 17),
        "chunks-bad/part-1": chunks[2],
        "chunks-empty/part-0": b"",
        "stopped.parts/part-00000": chunks[0],
        "stopped.parts/part-00001": chunks[1][:100],
        "stopped.parts/part-00002": None,
        "stopped.parts/part-3": chunks[3],
        "gap.parts/part-00000": random_bytes(4),
        "gap.parts/part-0": random_bytes(4),
        "gap.parts/_SUCCESS": b"",
        "null.parts/part-0": None,
        "null.parts/_SUCCESS": b"",
        "dir.parts/part-0": random_bytes(4),
        "whole.parts/_SUCCESS": b"",
        "whole.parts/part-x": random_bytes(4),
        "chunks/_SUCCESS": b"",
    }
    files |= {
        f"whole.parts/part-{part_no}": random_bytes(part_no, "whole")
        for part_no in range(12)
    }
    files |= {
        f"chunks/part-{part_no:05d}": chunk for part_no, chunk in enumerate(chunks)
    }
    files |= {f"names/{name}": random_bytes(7, name) for name in EDGE_CASE_NAMES}
    files_by_url = {
        f"hdfs://c:8020/{path}": (256, content) for path, content in files.items()
    }
    return files_by_url | {"hdfs://other/many": (1, random_bytes(10_001))}


def _make_requests(rng: random.Random) -> list[tuple]:
    store, cluster = "s3://b/", "hdfs://c:8020/"
    objects = "one exact tiny empty broken even uneven zeros all-empty spoiled only-marker odd none"
    files = "file with-slop past-slop byte void bad dir deep names none"
    existing_copies = {
        ("one", True): "intact altered short long bad void stopped chunks",
        ("one", False): "chunks chunks-cut chunks-bad chunks-empty",
        ("empty", True): "byte void",
        ("tiny", False): "chunks",
        ("even", False): "copy copy marked",
        ("even", True): "dir",
        ("spoiled", False): "copy",
    }
    requests = []
    for concat, dst_prefix in ((True, "new/"), (False, "apart/")):
        requests += [
            (store + key, cluster + dst_prefix + key, 256, 64, concat)
            for key in objects.split()
        ]
        requests += [
            (cluster + key, store + dst_prefix + key, None, None, concat)
            for key in files.split()
        ]
    for (key, concat), paths in existing_copies.items():
        requests += [
            (store + key, cluster + path, 256, 128, concat) for path in paths.split()
        ]
    for chunk_bytes, block_bytes in ((256, 256), (256, 128), (128, 128), (192, 96)):
        requests.append(
            (
                f"{store}one",
                f"{cluster}sized/{chunk_bytes}-{block_bytes}",
                chunk_bytes,
                block_bytes,
                True,
            )
        )
    requests += [
        (f"{cluster}file", f"{store}old", None, None, None),
        (f"{cluster}void", f"{store}old", None, None, False),
        (f"{cluster}file", f"{store}open", None, None, True),
        ("hdfs://other/many", f"{store}many", None, None, True),
        (f"{store}one", f"{cluster}x", 2**62, 2**33, True),
        (f"{store}one", f"{cluster}x", None, None, False),
        (f"{store}one", f"{cluster}x.parts/y/z", None, None, None),
        (f"{store}one", f"{cluster}{'long' * 63}", 512, 512, True),
        (f"{store}one", f"{cluster}slash/", 512, 512, False),
        (None, f"{cluster}x", 1, 1, True),
        (f"{store}one", "", 0, 1, True),
        (f"{store}one", f"{cluster}x", 256, 0, True),
        (f"{store}one", f"{cluster}x", -256, 64, True),
        (f"{store}one", f"{cluster}x/y", 100, None, True),
        ("S3://b/%zz", f" {cluster}%ff", None, None, True),
        ("s3://:80/%C3%A9+%2F", "s3://b_c:123456", None, None, None),
        ("s3://b/", "hdfs:///x", None, None, True),
    ]
    edges = [
        (f"x://{rng.randrange(12)}", f"x://{rng.randrange(12)}") for _ in range(40)
    ]
    requests += [(*edge, None, None, None) for edge in edges]
    return [
        (request_id, timestamp_at(rng.randrange(20)), *request)
        for request_id, request in enumerate(requests, -3)
    ]


def _make_upload_chunks() -> list[tuple]:
    seconds_per_week = 168 * _SECONDS_PER_HOUR
    return [
        (1, "s3://b/open", 1, timestamp_at(0), _FILE[:256]),
        (1, "s3://b/open", 3, timestamp_at(0), _FILE[512:768]),
        (2, "s3://b/open", 1, timestamp_at(0), random_bytes(5)),
        (2, "s3://b/open", 1, timestamp_at(1), _FILE[:256]),
        (2, "s3://b/open", 2, timestamp_at(0), _FILE[256:512]),
        (2, "s3://b/open", 2, timestamp_at(1), random_bytes(256)),
        (2, "s3://b/open", 7, timestamp_at(1), random_bytes(7)),
        (2, "s3://b/elsewhere", 1, timestamp_at(seconds_per_week + 1), b""),
        (3, "s3://b/from-zero", 0, timestamp_at(0.999999), random_bytes(2)),
        *(
            (
                4,
                "s3://b/whole",
                chunk_no,
                timestamp_at(20 - chunk_no),
                random_bytes(chunk_no),
            )
            for chunk_no in range(1, 12)
        ),
    ]


def _make_listing_keys(rng: random.Random) -> list[tuple[str, str]]:
    directories = ["", "d/", "d-2/", "d/e/", "D/", "d//", "\u00e9/", "p/", "q/", "r/"]
    part_names = [
        "part-9",
        "part-10",
        "part-010",
        "part-99999",
        "part-100000",
        "part-1x",
    ]
    names = ["", "_SUCCESS", "_SUCCESS", "x_SUCCESS", *part_names, *_UNICODE_NAMES]
    keys = {
        (rng.choice("bB"), rng.choice(directories) + rng.choice(names))
        for _ in range(90)
    }
    return sorted(keys | {("b", f"wide/part-{part_no:05d}") for part_no in range(40)})


def _random_size(rng: random.Random) -> int:
    return rng.choice(
        [
            0,
            1,
            5 * MIB - 1,
            40 * MIB,
            _CHUNK_BYTES,
            _CHUNK_BYTES,
            _CHUNK_BYTES + 1,
            2**32 + 5,
        ]
    )


def _make_object_listing(
    rng: random.Random, keys: list[tuple[str, str]]
) -> list[tuple]:
    random_rows = [
        (
            *key,
            _random_size(rng),
            timestamp_at(rng.randrange(3)),
            rng.choice(["t", "T", None]),
            timestamp_at(listing_time),
        )
        for key in keys
        for listing_time in rng.sample(range(6), rng.randint(1, 2))
    ]
    sizes = {"fits": 10_000 * _CHUNK_BYTES, "over": 10_000 * _CHUNK_BYTES + 1}
    sizes |= {"joinable/1": _CHUNK_BYTES, "joinable/2": _CHUNK_BYTES, "joinable/3": 9}
    return random_rows + [
        ("huge", key, size, timestamp_at(0), None, timestamp_at(0))
        for key, size in sizes.items()
    ]


def _make_file_listing(rng: random.Random, keys: list[tuple[str, str]]) -> list[tuple]:
    mirrored_paths = [
        f"/mirror/{bucket}/{key}"
        for bucket, key in keys[::2]
        if key[-1:] not in ("", "/")
    ]
    staging_paths = "a a.parts/part-0 b/c b.parts/_x c.parts/n.parts/y c-2/z d.parts/y e.parts/y".split()
    mtime_by_path = {
        "/t/d.parts/y": 1,
        "/t/e.parts/y": 0.999999,
        "/t/c-2/z": 168 * _SECONDS_PER_HOUR + 1,
    }
    return [
        (
            path,
            _random_size(rng),
            rng.choice([4 * MIB, _CHUNK_BYTES]),
            timestamp_at(mtime_by_path.get(path, rng.randrange(3))),
        )
        for path in [
            *mirrored_paths,
            "/mirror/b/surplus",
            *(f"/t/{name}" for name in staging_paths),
        ]
    ] + [
        ("/t/many/f", 10_001, 1, timestamp_at(0)),
        ("/t/none/f", 0, 1, timestamp_at(0)),
    ]


def _make_events(rng: random.Random, keys: list[tuple[str, str]]) -> list[tuple]:
    keys = [*keys, ("b", "new"), *[("b", "d/busy")] * 30]
    event_types = ["put", "put", "put", "delete", "restore"]
    random_rows = [
        (
            event_id,
            *rng.choice(keys),
            rng.choice(event_types),
            rng.choice([None, 3, 2**33]),
        )
        + (timestamp_at(rng.randrange(8)), timestamp_at(rng.randrange(100)))
        for event_id in range(300)
    ]
    return random_rows + [
        (300, "b", "done/_SUCCESS", "put", 0, timestamp_at(5), timestamp_at(1)),
        (301, "b", "done/data", "put", 9, timestamp_at(5), timestamp_at(99)),
    ]


def _make_runs(rng: random.Random) -> list[tuple]:
    urls = ["s3://b", "s3://b/d", "s3://b/d/busy", "s3://B/d-2"]
    urls += [f"hdfs://c/{index}" for index in range(9)]

    def make_random_run(run_id: int) -> tuple:
        start = rng.randrange(8)
        return (
            *(run_id, rng.choice(urls), rng.choice(urls), rng.random() < 0.8),
            *(
                rng.choice([None, 0, 4096]),
                rng.choice(["a", "b", None]),
                rng.choice([0, 1, 4]),
            ),
            *(
                rng.choice([None, -1, 0, 50, 50, 50]),
                rng.choice([None, 0, 1, 2, 9, 10_001]),
            ),
            *(
                timestamp_at(start),
                rng.choice(
                    [
                        None,
                        *(
                            timestamp_at(start + duration)
                            for duration in (0, 1, 1, 2.5)
                        ),
                    ]
                ),
            ),
            rng.choice(["ok", "ok", "ok", "failed", None]),
        )

    def make_chained_run(index: int) -> tuple:
        endpoints = (
            f"hdfs://chain/{index * 7 % 31}",
            f"hdfs://chain/{(index + 1) * 7 % 31}",
        )
        return (
            100 + index,
            *endpoints,
            True,
            None,
            "a",
            2,
            50,
            2,
            timestamp_at(index),
            timestamp_at(index + 1),
            "ok",
        )

    return [*map(make_random_run, range(60)), *map(make_chained_run, range(25))]


def _make_receipts(rng: random.Random) -> list[tuple]:
    etag = md5(b"chunk")
    etags = [etag, etag, etag.upper(), f'"{etag}"', md5(b"other"), md5(b"third")]
    etags += [etag[:20], f"{etag}\n", None]
    errors = [
        None,
        "",
        " Timeout \nat line 1",
        "timeout",
        "Disk full",
        "\nno first line",
    ]
    attempts = {
        (rng.randrange(63), rng.randrange(-1, 3), rng.randrange(3)) for _ in range(250)
    }
    attempts |= {(7, rng.randrange(14), rng.randrange(12)) for _ in range(150)}

    def make_receipt(attempt: tuple) -> tuple:
        start = rng.randrange(12) * 300
        durations = [-1, 0, 0.000001, 1, 1, 1.5, 3, 60, 300, 601]
        return (
            *(*attempt, rng.choice([None, 99, *range(6)])),
            *(
                rng.randrange(-10, 60),
                rng.choice([-5, 0, 10, 10, 25, _CHUNK_BYTES + 1]),
            ),
            *(
                rng.choice(["ok", "ok", "ok", "ok", "failed", "killed", "lost"]),
                rng.choice(etags),
            ),
            *(rng.choice(errors), timestamp_at(start)),
            timestamp_at(start + rng.choice(durations)) if rng.random() < 0.9 else None,
            timestamp_at(rng.randrange(5) * 24 * _SECONDS_PER_HOUR - rng.randrange(2)),
        )

    timestamps = timestamp_at(0), timestamp_at(1), timestamp_at(1)
    complete_run_receipts = [
        (100, n, 0, 1, 25 * n, 25, "ok", etags[2 + n], None, *timestamps)
        for n in (0, 1)
    ]
    return [*map(make_receipt, sorted(attempts)), *complete_run_receipts]
