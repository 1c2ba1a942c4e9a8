"""Test the shared workspace folder and the tables stored in it."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from partflow.operators.materialize import materialize
from partflow.settings import RANGE_ROWS
from partflow.sources.stored_table import StoredTable
from partflow.workspace import (
    CHECKPOINT_SETTING,
    list_names,
    get_shared_folder,
    temporary_scratch,
)
from tests.building import make_df
from tests.sessions import with_settings

SCHEMA = "key INT, value STRING, live BOOLEAN"


def fake_cluster_session(settings):
    """Return a stub cluster session with only the attributes ``get_shared_folder`` reads."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_uses_cluster_checkpoint_setting():
    assert (
        get_shared_folder(fake_cluster_session({CHECKPOINT_SETTING: "hdfs://c/x/"}))
        == "hdfs://c/x"
    )


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(fake_cluster_session({}))


def test_temporary_scratch_removes_only_files_created_in_its_scope(spark):
    (outer_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    with temporary_scratch(spark):
        (inner_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert list_names(spark, inner_file)
    assert list_names(spark, outer_file)
    assert not list_names(spark, inner_file)


def test_batches_upsert_and_delete_rows(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "odd [1]*", SCHEMA, ["key"], most_commits=2)
    assert table.read().isEmpty()
    batches = [
        [(1, "a", True), (2, "b", True), (3, "c", True)],
        [(1, None, True)],
        [(2, "gone", False)],
        [(4, "d", True)],
    ]
    for batch_id, rows in enumerate(batches):
        table.commit(batch_id, make_df(spark, SCHEMA, rows))
    table.commit(3, make_df(spark, SCHEMA, [(4, "replayed", True)]))

    assert sorted(table.read().collect()) == [(1, None), (3, "c"), (4, "d")]
    lookup_keys = make_df(spark, "key INT", [(2,), (2,), (9,)])
    assert table.lookup(lookup_keys).collect() == [(2, "gone", False)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_small_batches_prune_files_and_do_not_rewrite_large_table(spark, tmp_path):
    session = with_settings(spark, {RANGE_ROWS.key: 100})
    table = StoredTable(session, tmp_path, SCHEMA, ["key"], most_commits=2)
    table.commit(
        0, session.range(3000).selectExpr("id AS key", "'old' AS value", "true AS live")
    )
    base_files = set(table.read().inputFiles())
    for batch_id in (1, 2, 3):
        table.commit(batch_id, make_df(session, SCHEMA, [(batch_id, "new", True)]))

    matched_df = table.lookup(make_df(session, "key BIGINT", [(2,), (77,)]))
    assert sorted(matched_df.collect()) == [(2, "new", True), (77, "old", True)]
    assert len(base_files & set(matched_df.inputFiles())) <= len(base_files) / 16
    assert base_files <= set(table.read().inputFiles()) and table.read().count() == 3000


def test_partially_written_batch_is_not_visible(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "id BIGINT, value STRING", ["id"])
    df = spark.range(4, numPartitions=2)
    table.commit(0, df.withColumn("value", lit("old")))
    failing_expr = when(col("id") < 3, "new").otherwise(raise_error("made to fail"))
    with pytest.raises(Exception, match="made to fail"):
        table.commit(1, df.withColumn("value", failing_expr))
    assert table.last_batch() == 0
    assert [row.value for row in table.read().collect()] == ["old"] * 4


def test_writer_removes_only_its_own_superseded_commits(spark, tmp_path):
    def make_batch(batch_id):
        return make_df(spark, SCHEMA, [(batch_id % 3, str(batch_id), True)])

    StoredTable(spark, tmp_path, SCHEMA, ["key"]).commit(0, make_batch(0))
    table = StoredTable(spark, tmp_path, SCHEMA, ["key"], most_commits=2)
    for batch_id in range(1, 5):
        table.commit(batch_id, make_batch(batch_id))
    assert sorted(table.read().collect()) == [(0, "3"), (1, "4"), (2, "2")]
    retained_commits = sorted(
        ".".join(marker.name.split(".")[:2])
        for marker in tmp_path.glob("commits/[0-9]*")
    )
    assert retained_commits == [
        "0.changes",
        "2.merged",
        "3.changes",
        "4.changes",
        "4.merged",
    ]
    assert len(list((tmp_path / "data").iterdir())) == len(retained_commits)
