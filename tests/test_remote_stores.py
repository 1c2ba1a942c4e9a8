"""Test the object store and HDFS protocols using local directories as fakes."""

import hashlib

import pytest

from partflow.conventions import MIN_UPLOAD_CHUNK_BYTES
from partflow.sources import object_store
from partflow.sources.name_node import NameNode
from tests.building import timestamp_at, md5, write_tree

PART_BYTES = MIN_UPLOAD_CHUNK_BYTES


def test_name_node_delegates_to_hadoop_client(spark, tmp_path):
    """The local file system has the same API: it reports block sizes but rejects concat."""
    write_tree(tmp_path, {"a": b"1", "b": b"2"})
    assert NameNode(spark).block_bytes(f"{tmp_path}/a") > 0
    with pytest.raises(OSError, match="(?i)concat is not supported"):
        NameNode(spark).concat(f"{tmp_path}/a", [f"{tmp_path}/b", f"{tmp_path}/c"])
