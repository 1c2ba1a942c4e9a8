"""Test column functions and byte-range splitting against pure-Python reference results."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from partflow.conventions import MIB
from partflow.functions.digests import chunked_etag
from partflow.functions.names import (
    directory_of,
    part_name,
    part_number,
    percent_decoded,
)
from partflow.functions.sizes import ceil_div
from partflow.functions.times import period_index
from partflow.operators.ranges import (
    RANGES_PER_SPAN,
    Cut,
    split_into_ranges,
    split_into_spans,
    pack_spans,
)
from tests.building import make_df, md5

CHUNK_BYTES = 64 * MIB


def apply_column_function(spark, data_type, function, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function(col("value"))).collect())


def ranges_by_file(files_df, split_strategy):
    ranges = defaultdict(list)
    for row in (
        split_into_ranges(files_df, split_strategy).orderBy("range_no").collect()
    ):
        ranges[row[: len(files_df.columns)]].append((row.range_start, row.range_bytes))
    return ranges


@pytest.mark.parametrize(
    ("kind", "function", "expected"),
    [
        (
            "BIGINT",
            part_name,
            {0: "part-00000", 99_999: "part-99999", 123_456: "part-123456"},
        ),
        (
            "STRING",
            part_number,
            {"part-007": 7, "part-": None, "part-1\n": None, "part-١": None},
        ),
        (
            "STRING",
            part_number,
            {"part-" + "9" * 18: 10**18 - 1, "part-" + "1" * 19: None},
        ),
        (
            "STRING",
            directory_of,
            {"a": "", "a/": "a/", "é/\U0001f600": "é/", "a//b": "a//"},
        ),
        (
            "STRING",
            percent_decoded,
            {"a+b%20%2B": "a+b +", "%c3%A9": "é", "%EF%BF%BD": "�"},
        ),
        (
            "STRING",
            percent_decoded,
            {"%": None, "%-1": None, "%C3": None, "%C3x%A9": None},
        ),
        ("BIGINT", lambda n: ceil_div(n, 2), {0: 0, 1: 1, 2: 1, 2**63 - 1: 2**62}),
        ("BIGINT", lambda n: period_index(n, 10), {-11: -2, -1: -1, 0: 0, 19: 1}),
    ],
)
def test_column_functions_return_expected_values(spark, kind, function, expected):
    assert apply_column_function(spark, kind, function, expected) == expected


def test_chunked_etag_hashes_binary_chunk_etags(spark):
    chunk_etags = [md5(b"a"), md5(b"b")]
    (etag,) = spark.range(1).select(chunked_etag(lit(chunk_etags))).first()
    assert etag == f"{md5(bytes.fromhex(''.join(chunk_etags)))}-2"


def test_objects_are_split_into_full_ranges_and_a_remainder(spark):
    expected = {
        1: [(0, 1)],
        CHUNK_BYTES - 1: [(0, CHUNK_BYTES - 1)],
        CHUNK_BYTES: [(0, CHUNK_BYTES)],
        CHUNK_BYTES + 1: [(0, CHUNK_BYTES), (CHUNK_BYTES, 1)],
        5
        * CHUNK_BYTES
        // 2: [
            (0, CHUNK_BYTES),
            (CHUNK_BYTES, CHUNK_BYTES),
            (2 * CHUNK_BYTES, CHUNK_BYTES // 2),
        ],
    }
    files_df = make_df(
        spark, "size_bytes BIGINT", [(size,) for size in [*expected, 0, None]]
    )
    assert ranges_by_file(files_df, Cut.even(CHUNK_BYTES)) == {
        (k,): v for k, v in expected.items()
    }
    assert ranges_by_file(files_df, Cut.even(CHUNK_BYTES).keeping_empty())[0,] == [
        (0, 0)
    ]


def test_splits_match_iterative_reference(spark):
    def split_iteratively(size, split_bytes):
        start = 0
        while 10 * (size - start) > 11 * split_bytes:
            yield start, split_bytes
            start += split_bytes
        yield start, size - start

    cases = [
        (size, split_bytes)
        for size in range(1, 130)
        for split_bytes in (1, 9, 10, 11, 19, 20, 50, 200)
    ]
    files_df = make_df(spark, "size_bytes BIGINT, block_bytes BIGINT", cases)
    actual = ranges_by_file(files_df, Cut.splits(col("block_bytes"), lit(1000)))
    assert actual == {case: list(split_iteratively(*case)) for case in cases}


def test_span_size_is_bounded_for_large_files(spark):
    size = 2 * RANGES_PER_SPAN + 5
    file_df = make_df(spark, "size_bytes BIGINT", [(size,)])
    spans = sorted(
        row.ranges for row in split_into_spans(file_df, Cut.even(1)).collect()
    )
    assert [len(span) for span in spans] == [RANGES_PER_SPAN, RANGES_PER_SPAN, 5]
    assert [tuple(byte_range) for span in spans for byte_range in span] == [
        (n, n, 1) for n in range(size)
    ]
    packed_df = pack_spans(split_into_ranges(file_df, Cut.even(1)))
    assert sorted(row.ranges for row in packed_df.collect()) == spans
