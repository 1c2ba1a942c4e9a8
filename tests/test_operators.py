"""Test the generic operators against brute-force results and under key skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullifzero, repeat, spark_partition_id

from partflow.operators import graphs
from partflow.operators.graphs import connected_components, find_roots
from partflow.operators.joins import join_lookup, with_group_totals
from partflow.operators.materialize import (
    is_small,
    materialize,
    materialize_and_measure,
)
from partflow.operators.running import with_running_aggregates
from partflow.settings import BROADCAST_BYTES, GRAPH_BYTES, TASK_ROWS
from tests.building import make_df, md5
from tests.sessions import with_settings

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 12,
    BROADCAST_BYTES.key: 0,
    TASK_ROWS.key: 100,
}


@pytest.fixture(scope="module")
def tiny_batches(spark):
    """Limit Arrow batches to three rows so that no task can resolve a chain on its own."""
    return with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3})


def make_skewed_df(spark, count=9000):
    return spark.range(count).withColumn("key", expr("IF(id % 3 = 0, -1, id DIV 10)"))


def max_partition_fraction(df):
    partition_counts = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_brute_force(any_spark, by):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaabcd"), n, rng.choice([None, -4, 0, 2**40]))
        for n in range(200)
    ]
    result = with_running_aggregates(
        make_df(any_spark, "key STRING, n BIGINT, value BIGINT", rows),
        by,
        ["n"],
        sums={"sum": "value"},
        maxima={"max": "value"},
        totals={"size": lit(1)},
    )

    def expected_row(key, n, value):
        group = [row for row in rows if not by or row[0] == key]
        preceding = [other for _, m, other in group if m < n and other is not None]
        return key, n, value, sum(preceding), max(preceding, default=None), len(group)

    assert result.orderBy("n").collect() == [expected_row(*row) for row in rows]


def test_running_aggregates_on_unique_keys_match_window_results(spark):
    df = make_df(spark, "key STRING, value INT", [("a", 3), ("b", None), (None, -1)])
    aggregates = {
        "sums": {"sum": "value"},
        "maxima": {"max": "value"},
        "totals": {"all": "value"},
    }
    windowed_df = with_running_aggregates(df, ["key"], ["value"], **aggregates)
    unique_df = with_running_aggregates(
        df, ["key"], ["value"], **aggregates, unique=True
    )
    assert unique_df.dtypes == windowed_df.dtypes
    assert set(unique_df.collect()) == set(windowed_df.collect())


def test_running_aggregates_spread_hot_key_across_partitions(spark):
    df = make_skewed_df(with_settings(spark, NO_BROADCASTS))
    assert (
        max_partition_fraction(
            with_running_aggregates(df, ["key"], ["id"], sums={"n": lit(1)})
        )
        < 0.2
    )


def test_running_aggregates_spread_hot_key_when_most_groups_are_small(spark):
    df = make_skewed_df(
        with_settings(spark, NO_BROADCASTS | {BROADCAST_BYTES.key: 1000})
    )
    numbered_df = with_running_aggregates(
        df, ["key"], ["id"], sums={"n": lit(1)}, mostly_small=True
    )
    assert max_partition_fraction(numbered_df) < 0.2


@pytest.mark.parametrize(
    "count, broadcast_bytes", [(0, 1000), (30, 1000), (900, 1000), (900, 0)]
)
def test_slicing_only_large_groups_preserves_aggregates(spark, count, broadcast_bytes):
    session = with_settings(
        spark, NO_BROADCASTS | {BROADCAST_BYTES.key: broadcast_bytes}
    )

    def collect_aggregates(session, **options):
        df = make_skewed_df(session, count).withColumn(
            "value", nullifzero(expr("id % 7"))
        )
        aggregates = {
            "sums": {"sum": "value"},
            "maxima": {"max": "value"},
            "totals": {"all": "value"},
        }
        return (
            with_running_aggregates(df, ["key"], ["id"], **aggregates, **options)
            .orderBy("id")
            .collect()
        )

    assert collect_aggregates(session, mostly_small=True) == collect_aggregates(spark)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(large_spark, how):
    keys = [1] * 30 + [2] * 9 + [3, 4] + [None] * 9
    df = make_df(
        large_spark, "key INT, n INT", [(key, n % 20) for n, key in enumerate(keys)]
    )
    lookup = make_df(
        large_spark, "key INT, text STRING", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    result = join_lookup(df, lookup, ["key"], how)
    assert Counter(result.collect()) == Counter(df.join(lookup, "key", how).collect())


def test_lookup_spreads_hot_key_across_partitions(spark):
    df = make_skewed_df(with_settings(spark, NO_BROADCASTS))
    assert max_partition_fraction(df.join(df.groupBy("key").count(), "key")) > 0.33
    assert (
        max_partition_fraction(with_group_totals(df, ["key"], size=F.count("*"))) < 0.2
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(200_000, True), (50_000, False)])
def test_lookup_broadcast_depends_on_uncompressed_size(
    spark, capsys, limit, is_broadcast
):
    session = with_settings(spark, NO_BROADCASTS | {BROADCAST_BYTES.key: limit})
    lookup = session.range(100).withColumn("text", repeat(lit("x"), 1000))
    join_lookup(session.range(100), lookup, ["id"]).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_is_small_requires_known_small_input_size(spark):
    unknown_size_df = spark.createDataFrame([(1,)], "id BIGINT")
    assert not is_small(unknown_size_df)
    assert is_small(materialize(unknown_size_df))
    assert not is_small(spark.range(10**9).limit(1))


def test_metrics_are_zero_for_empty_input(spark):
    df, metrics = materialize_and_measure(
        spark.range(9).where("false"), most=F.max("id")
    )
    assert (df.count(), metrics) == (0, {"most": 0})


@pytest.fixture(params=[1, 200, GRAPH_BYTES.default])
def graph_spark(request, tiny_batches):
    """Yield a session whose tasks buffer one, several or all of the small edge batches."""
    tiny_batches.conf.set(GRAPH_BYTES.key, request.param)
    yield tiny_batches
    tiny_batches.conf.unset(GRAPH_BYTES.key)


def test_find_roots_resolves_parent_chains(graph_spark):
    order = random.Random(2).sample(range(40), 40)
    parents = (
        dict(zip(order, [None, *order]))
        | {n: order[5] for n in range(40, 50)}
        | {50: None}
    )
    edges = [(node, parent, 1) for node, parent in parents.items()]
    nodes = make_df(graph_spark, "node INT, parent INT, hops BIGINT", edges)

    def path_to_root(node):
        return [node] if parents[node] is None else [node, *path_to_root(parents[node])]

    expected = [
        (node, path_to_root(node)[-1], len(path_to_root(node)))
        for node in sorted(parents)
    ]
    assert sorted(find_roots(nodes.orderBy("node"), ["hops"]).collect()) == expected


def test_connected_components(graph_spark):
    path = random.Random(3).sample(range(30), 30)
    edges = [*zip(path, path[1:]), (40, 41), (41, 42), (42, 40), (41, 40), (50, 50)]
    edges += [(69, leaf) for leaf in range(60, 69)]
    actual = dict(
        connected_components(make_df(graph_spark, "a INT, b INT", edges)).collect()
    )
    components = range(30), range(40, 43), range(60, 70)
    assert actual == {
        node: component[0] for component in components for node in component[1:]
    }


def test_tables_that_scale_with_graph_size_are_not_broadcast(spark, capsys):
    edges = materialize(
        spark.range(100_000).selectExpr("id + 1 AS node", "id AS parent")
    )
    graphs._large_star(edges).explain()
    graphs._small_star(edges).explain()
    df = spark.range(2_000_000).selectExpr("id % 100000 AS key")
    with_group_totals(df, ["key"], size=F.count("*")).explain()
    assert "Broadcast" not in capsys.readouterr().out
