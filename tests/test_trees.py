"""Test listing, reading and copying real directory trees."""

import pytest
from partflow.transfer.datasets import copy_dataset_files
from tests.building import make_df, md5, random_bytes, read_tree
from tests.comparing import run_sql

FILES = {
    "a": random_bytes(25),
    "sub/b": random_bytes(100),
    "sub/empty": b"",
    "sub/_hidden": random_bytes(3),
}


def test_copied_tables_match_their_sources(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    for row in copy_dataset_files(spark, data_dir, tmp_path).collect():
        counts = run_sql(
            f"SELECT count(*), count(DISTINCT #1) FROM {row.table_name}", data_dir
        )
        assert [row.row_count, row.distinct_ids] == [
            column[0].as_py() for column in counts
        ]
        assert row.files_differing == 0 and row.chunk_count >= row.size_bytes / 65_536


def test_partitioned_table_is_copied_byte_for_byte(large_spark, tmp_path):
    source = tmp_path / "in/t.parquet"
    rows = [(1, "a b"), (1, "a b"), (None, "c/d"), (2, None)]
    make_df(large_spark, "id INT, _part STRING", rows).write.parquet(
        str(source), partitionBy="_part"
    )
    data_files = {
        name: content
        for name, content in read_tree(source).items()
        if name.endswith("parquet")
    }

    report = copy_dataset_files(
        large_spark, source.parent, tmp_path / "out", ["t"], 64
    ).first()
    assert report[:5] == ("t", 4, 2, 0, len(data_files))
    assert read_tree(tmp_path / "out/t/t") == data_files | {"_SUCCESS": b""}


def test_copying_missing_table_fails_before_any_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        copy_dataset_files(spark, tmp_path, tmp_path / "out", ["absent"])
    assert not read_tree(tmp_path)
