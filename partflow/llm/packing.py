"""Bin-pack document pieces into as few training sequences as possible.

Pieces are hash-partitioned into pools of bounded size, so each pool reflects the corpus's length
distribution. Each pool is packed by an island-model genetic algorithm: islands evolve in parallel
tasks, and after each epoch a shuffle migrates every island's elite to the next island in its pool.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from partflow.llm.grouping_genetic import Island
from partflow.operators.materialize import materialize_and_measure

_ISLAND_SCHEMA = (
    "pool LONG, island INT, sizes ARRAY<INT>, population ARRAY<ARRAY<INT>>, cost DOUBLE"
)
_ISLANDS_PER_TASK = 256


class EvolutionConfig(NamedTuple):
    """Genetic algorithm settings per pool. ``children`` counts offspring per island and epoch."""

    pool_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children: int = 25
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    Every row, including each duplicate, is assigned exactly once, and empty input gives empty
    output. Existing ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError`` if
    any ``length`` is null or outside the range 1 to ``capacity``.
    """
    length = col("length")
    indexed_df = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), monotonically_increasing_id().alias("item"), length
    )
    indexed_df, metrics = materialize_and_measure(
        indexed_df,
        short=count_if(length < capacity),
        unfit=count_if(~length.between(1, capacity) | length.isNull()),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces have no length from 1 to {capacity}"
        )

    short_df = indexed_df.where(length < capacity).select(
        "item", length.cast("int").alias("size")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy("item")
    assignments = _assign_sequence_ids(
        short_df, metrics["short"], capacity, config
    ).select(
        "item",
        "sequence_id",
        (F.sum("size").over(sequence_window) - col("size")).alias("offset"),
    )
    return indexed_df.join(assignments, "item", "left").select(
        "row.*",
        coalesce("sequence_id", "item").alias("sequence_id"),
        zeroifnull("offset").alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_sequence_ids(
    items: DataFrame, num_items: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Assign each ``(item, size)`` row a ``sequence_id``, the smallest item ID in its sequence.

    A pool's unused capacity concentrates in its least-filled sequence. Items from those sequences
    are repacked across pools, so partitioning the corpus barely reduces packing efficiency.
    """
    num_pools = max(1, -(-num_items // config.pool_pieces))
    bins = _evolve_pools(items, num_pools, capacity, config).groupBy("pool", "bin")
    bins = bins.agg(
        F.min("item").alias("sequence_id"),
        F.sum("size").alias("load"),
        collect_list(struct("item", "size")).alias("members"),
    )
    is_least_filled = (
        row_number().over(Window.partitionBy("pool").orderBy("load", "bin")) == 1
    )
    bins = bins.withColumn("loose", is_least_filled & (col("load") < capacity))
    assignments, metrics = materialize_and_measure(
        bins.select(inline("members"), "sequence_id", "loose"), loose=count_if("loose")
    )
    if num_pools == 1 or not 0 < metrics["loose"] <= num_items // 2:
        return assignments.drop("loose")
    items_to_repack = assignments.where("loose").select("item", "size")
    repacked_df = _assign_sequence_ids(
        items_to_repack, metrics["loose"], capacity, config
    )
    return assignments.where("NOT loose").drop("loose").union(repacked_df)


def _evolve_pools(
    items: DataFrame, num_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each ``(item, size)`` with its ``pool`` and its ``bin`` in the pool's best packing."""
    pools = items.groupBy(pmod(xxhash64("item"), lit(num_pools)).alias("pool"))
    pools = pools.agg(sort_array(collect_list(struct("item", "size"))).alias("members"))
    islands = pools.select(
        "pool",
        explode(lit(list(range(config.islands)))).alias("island"),
        col("members.size").alias("sizes"),
        array().cast("array<array<int>>").alias("population"),
    )
    # Islands are small but CPU-intensive, so Spark must not pick the partition count by data size.
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    num_islands = num_pools * config.islands
    num_partitions = min(
        num_islands, max(parallelism, num_islands // _ISLANDS_PER_TASK)
    )
    for epoch in range(config.epochs):
        islands = islands.repartition(num_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        islands = islands.applyInArrow(
            _make_epoch_fn(epoch, capacity, config), _ISLAND_SCHEMA
        )

    best_df = islands.groupBy("pool").agg(
        F.min(struct("cost", "population")).alias("best")
    )
    packings = pools.join(best_df, "pool").withColumn("bin", col("best.population")[0])
    assignments = packings.select("pool", inline(arrays_zip("members", "bin")))
    return assignments.select("pool", "bin", "members.*")


def _make_epoch_fn(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that evolves an island's local and migrant packings for one epoch.

    The function emits the population for the same island and its elite for the next island. It is
    deterministic, so task retries give the same result.
    """

    def evolve_island(group: pa.Table) -> pa.Table:
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        sizes = group["sizes"][0].values.to_numpy()
        genes = group["population"].combine_chunks().flatten().flatten().to_numpy()
        unique_packings = {
            packing.tobytes(): packing for packing in genes.reshape(-1, len(sizes))
        }

        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(sizes, capacity, rng)
        population = [unique_packings[key] for key in sorted(unique_packings)]
        population = island.evolve(population, config.population, config.children)
        next_populations = pa.array(
            [population, population[:1]], pa.list_(pa.list_(pa.int32()))
        )
        return pa.table(
            {
                "pool": [pool_id] * 2,
                "island": pa.array(
                    [island_id, (island_id + 1) % config.islands], pa.int32()
                ),
                "sizes": [sizes] * 2,
                "population": next_populations,
                "cost": [island.cost(population[0])] * 2,
            }
        )

    return evolve_island
