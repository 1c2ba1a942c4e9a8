"""Find tree roots and connected components at any depth in a logarithmic number of shuffles."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    nullif,
    struct,
)

from partflow.operators.joins import join_lookup, estimate_total_bytes
from partflow.operators.materialize import materialize, materialize_and_measure
from partflow.settings import GRAPH_BYTES

_Batches = Iterator[pa.RecordBatch]


def find_roots(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Find the root of each ``node`` in a forest by following ``parent`` (null for roots).

    Returns ``node``, ``root`` and each weight summed over the path, including both endpoints. Uses
    pointer jumping: each iteration points nodes at their grandparents, halving the remaining paths.
    """
    paths = nodes.select("node", "parent", col("node").alias("root"), *weights)
    paths = _contract_locally(
        paths, partial(_compress_paths_within_batches, weights=weights)
    )
    while True:
        paths, metrics = materialize_and_measure(paths, unfinished=count("parent"))
        if not metrics["unfinished"]:
            return paths.drop("parent")
        parents = paths.select(
            col("node").alias("parent"),
            struct("parent", "root", *weights).alias("onward"),
        )
        unresolved = paths.where("parent IS NOT NULL")
        compressed = join_lookup(unresolved, parents, ["parent"], grows=True).select(
            "node",
            "onward.parent",
            "onward.root",
            *(
                (col(weight) + col("onward")[weight]).alias(weight)
                for weight in weights
            ),
        )
        paths = paths.where("parent IS NULL").unionByName(compressed)


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edges ``(a, b)``.

    Returns each ``node`` and the ``smallest`` node in its component, omitting the smallest nodes
    themselves. Uses the alternating large-star and small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014).
    """
    links = edges.where("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    spark = edges.sparkSession
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while True:
        links = _contract_locally(links.distinct(), _connect_within_batches)
        links, metrics = materialize_and_measure(
            links, size=estimate_total_bytes(links)
        )
        if _is_star_forest(links):
            return links.withColumnRenamed("parent", "smallest")
        # Limit the partition count, or adjacent edges would rarely end up in the same task.
        num_partitions = min(
            max_partitions, metrics["size"] // GRAPH_BYTES.of(spark) + 1
        )
        links = _small_star(materialize(_large_star(links))).repartition(
            num_partitions, "node", "parent"
        )


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node to the smallest neighbour of each of its parents."""
    min_parents = _min_parents(links).withColumnRenamed("node", "parent")
    joined = join_lookup(links, min_parents, ["parent"], "left", grows=True)
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node, and all its other parents, to its smallest parent."""
    joined = join_lookup(links, _min_parents(links), ["node"], grows=True)
    child = coalesce(nullif("parent", "lowest"), "node")
    return joined.select(child.alias("node"), col("lowest").alias("parent"))


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = links.unpivot([], ["node", "parent"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        count_if(col("role") == "node").alias("parents"), count("*").alias("links")
    )
    return degrees.where("parents > 0 AND links > 1").isEmpty()


def _contract_locally(
    links: DataFrame, contract_fn: Callable[[_Batches], _Batches]
) -> DataFrame:
    """Apply ``contract_fn`` to coalesced batches within each partition.

    Larger batches contract more edges locally, leaving fewer iterations over the whole graph.
    """
    size = GRAPH_BYTES.of(links.sparkSession)
    return links.mapInArrow(
        lambda batches: contract_fn(_coalesce_batches(batches, size)), links.schema
    )


def _coalesce_batches(batches: _Batches, size: int) -> _Batches:
    """Concatenate consecutive batches until they reach ``size`` bytes."""
    for first in batches:
        buffered = [first]
        remaining_bytes = size - first.nbytes
        while remaining_bytes > 0 and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            remaining_bytes -= batch.nbytes
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _compress_paths_within_batches(
    batches: _Batches, weights: Sequence[str]
) -> _Batches:
    """Apply path compression within each batch, before any shuffle."""
    for batch in batches:
        paths = dict(zip(batch.schema.names, batch.columns))
        while (
            parent_indices := pc.index_in(paths["parent"], paths["node"])
        ).null_count < len(parent_indices):
            for name in ("parent", "root"):
                paths[name] = pc.if_else(
                    parent_indices.is_valid(),
                    paths[name].take(parent_indices),
                    paths[name],
                )
            for name in weights:
                paths[name] = pc.add(
                    paths[name], paths[name].take(parent_indices).fill_null(0)
                )
        yield pa.RecordBatch.from_pydict(paths)


def _connect_within_batches(batches: _Batches) -> _Batches:
    """Replace each batch's edges with a star forest that has the same connected components."""
    for batch in batches:
        ids = pa.concat_arrays(batch.columns).unique().sort()
        left, right = (pc.index_in(column, ids).to_numpy() for column in batch.columns)
        roots = np.arange(len(ids))
        while (roots[left] != roots[right]).any():
            endpoint_roots = np.stack([roots[left], roots[right]])
            np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        children = np.flatnonzero(roots != np.arange(len(ids)))
        yield pa.record_batch(
            [ids.take(children), ids.take(roots[children])], names=["node", "parent"]
        )
