"""Test how payload data flows through the physical plans for large inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from partflow.operators.joins import apply_bloom_filter
from partflow.operators.ranges import Cut, split_into_spans
from partflow.plans.downloads import plan_concat_layout
from partflow.plans.transfers import plan_per_file_transfers
from partflow.settings import TASK_BYTES
from partflow.sources.stores import TableStore, read_object_store
from partflow.sources.tables import read_table
from tests.building import timestamp_at, make_df, write_tables
from tests.sessions import with_large_data_settings, with_settings


def get_plan_nodes_with_content(df, capsys):
    """Return the names of plan nodes with a ``content`` input column, from the scan upwards."""
    df.explain("formatted")
    nodes = re.findall(
        r"^\(\d+\) (\w+).*\n((?:.+\n)*)", capsys.readouterr().out, re.MULTILINE
    )
    return [
        name for name, details in nodes if re.search(r"(?m)^Input.*content#", details)
    ]


@pytest.mark.parametrize("has_repeats", [False, True])
@pytest.mark.parametrize("plan_fits", [False, True])
def test_payload_is_shuffled_once(spark, odd_dir, capsys, plan_fits, has_repeats):
    session = (
        with_settings(spark, {TASK_BYTES.key: 100})
        if plan_fits
        else with_large_data_settings(spark)
    )
    store = TableStore(read_table(session, odd_dir, "store_objects"), has_repeats)
    nodes = get_plan_nodes_with_content(
        store.distribute(split_into_spans(store.listing, Cut.even(64))), capsys
    )
    assert nodes.count("Exchange") == 1 and "BroadcastExchange" not in nodes
    assert ("Sort" in nodes) == (has_repeats or not plan_fits)


def test_digests_are_computed_after_url_join(large_spark, odd_dir, capsys):
    store = read_object_store(large_spark, odd_dir)
    requested_urls = store.listing.select("url").where("hash(url) % 4 = 0")
    digests = store.checksums(requested_urls, "sha256")
    assert "Exchange" not in get_plan_nodes_with_content(digests, capsys)
    digests.explain()
    assert re.search(r"sha2(?s:.*)BroadcastHashJoin", capsys.readouterr().out)
    assert 0 < digests.count() == requested_urls.count()


def test_bounded_bloom_filter_keeps_all_matches_with_few_false_positives(large_spark):
    df = large_spark.range(100_000)
    keys = large_spark.range(5000)
    filtered_df = apply_bloom_filter(df, keys, 5000)
    assert filtered_df.where("id < 5000").count() == 5000
    assert filtered_df.count() < 10_000


def plan_numbered_uploads(spark, files):
    rows = [(url, 4, timestamp_at(0), content) for url, content in files]
    listing = TableStore(make_df(spark, "cluster_files", rows)).listing
    return plan_per_file_transfers(
        listing, "upload", col("url"), concat=True
    ).numbered_sources()


def test_single_file_transfers_are_numbered_without_shuffle(spark, capsys):
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    files = [
        ("a", b"12345678"),
        ("b", b"1"),
        ("empty", b""),
        ("unreadable", None),
        (None, b"1"),
    ]
    numbered_df = plan_numbered_uploads(session, files)
    numbered_df.explain()
    assert not re.search(r"\bExchange|Window", capsys.readouterr().out)
    offsets = numbered_df.select(
        "url", "range_count", "files_before", "chunks_before", "bytes_before"
    )
    assert sorted(offsets.collect()) == [("a", 2, 0, 0, 0), ("b", 1, 0, 0, 0)]


def test_duplicate_listing_entries_are_numbered_as_a_group(any_spark):
    numbered_df = plan_numbered_uploads(
        any_spark, [("a", b"123"), ("a", b"123"), ("b", b"1")]
    )
    offsets = sorted(
        numbered_df.select("url", "files_before", "bytes_before").collect()
    )
    assert offsets == [("a", 0, 0), ("a", 1, 3), ("a", 2, 6), ("a", 3, 9), ("b", 0, 0)]


@pytest.mark.parametrize("in_one_directory", [0, 3000])
def test_only_large_directories_are_sliced(spark, tmp_path, capsys, in_one_directory):
    keys = [f"large/{n}" for n in range(in_one_directory)] + [
        f"{n % 9}/{n}" for n in range(50)
    ]
    rows = [
        ("b", key, n % 3 * 50_000_000, timestamp_at(0), None, timestamp_at(1))
        for n, key in enumerate(keys)
    ]
    edge_cases = [
        ("b", None, 1),
        (None, "0/a", 1),
        (None, "0/b", 2),
        ("b", "0/c", None),
        ("b", "top", 1),
    ]
    rows += [
        *rows[:5],
        *((*row, timestamp_at(0), None, timestamp_at(1)) for row in edge_cases),
    ]
    write_tables(tmp_path, object_listing=rows)

    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    layout = plan_concat_layout(session, tmp_path)
    layout.explain()
    plan = capsys.readouterr().out
    assert re.search(r"Window .*\[bucket#\d+, directory#\d+\], \[object_key", plan)
    assert ("_slice" in plan) == bool(in_one_directory)
    assert Counter(layout.collect()) == Counter(
        plan_concat_layout(spark, tmp_path).collect()
    )
