"""Test per-task file operations. Remote stores are unreachable, so local directories simulate them."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from partflow.sources.mounts import (
    MAX_NAME_BYTES,
    path_to_key,
    resolve_mounted_path,
    key_to_path,
)
from tests.building import md5

UNSAFE_SEGMENTS = ["", ".", "..", ":", "~%", "~+61", "~=", "é" * 400]
SEGMENTS = st.text(max_size=5) | st.sampled_from(UNSAFE_SEGMENTS)


@settings(database=None, deadline=None)
@given(st.lists(SEGMENTS, min_size=1, max_size=4).map("/".join))
def test_any_key_round_trips_through_a_safe_path(key):
    relative_path = key_to_path("hdfs://h", key).removeprefix("hdfs://h/")
    assert path_to_key(relative_path) == key
    for segment in relative_path.split("/"):
        assert segment not in ("", ".", "..")
        assert (
            not {"\0", ":"} & set(segment) and len(segment.encode()) <= MAX_NAME_BYTES
        )


def test_mount_resolution_uses_longest_matching_prefix():
    mounts = {"s3://": "/all", "s3://b/": "/b/"}
    assert resolve_mounted_path("s3://b/a b%20", mounts) == "/b/a b%20"
    assert resolve_mounted_path("s3://c/k", mounts) == "/all/c/k"
    assert resolve_mounted_path("hdfs://h/k", mounts) == "hdfs://h/k"
