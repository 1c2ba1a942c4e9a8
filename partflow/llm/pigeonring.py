"""Link 64-bit fingerprints within a small Hamming distance using the pigeonring principle.

Split the bits into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``d``
bits, then some chain of consecutive segments is viable: its first ``k`` segments differ in at most
``k * d / m`` bits, for every ``k`` (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded
Similarity Search", 2018).

Chains prune candidates in two stages. The segments that must match in a viable chain form the
bucket key, and within a bucket only pairs with a viable chain get the full Hamming distance check.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    col,
    collect_set,
    explode,
    from_json,
    lit,
    size,
)

from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize, materialize_and_measure

_ALL_BITS = 2**64 - 1


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Build edges ``(a, b)`` that give the same components as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint``. Buckets larger than ``max_bucket_size`` are
    split repeatedly, using a new ring over the bits in which their members can still differ. This
    loses no matches and keeps the work per fingerprint bounded.
    """
    entries = _assign_buckets(
        fingerprints.withColumn("mask", lit(0).cast("long")), [0], max_distance
    )
    is_splittable = bit_count(bitwise_not("mask")) > 2 * max_distance
    finalized_dfs = []
    while True:
        bucket_sizes = entries.groupBy("mask", "key").count()
        oversized_buckets, metrics = materialize_and_measure(
            bucket_sizes.where(is_splittable & (col("count") > max_bucket_size)),
            buckets=F.count("*"),
        )
        if not metrics["buckets"]:
            break
        joined_df = join_lookup(entries, oversized_buckets, ["mask", "key"], "left")
        finalized_dfs.append(joined_df.where("count IS NULL").drop("count"))
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        entries = _assign_buckets(
            joined_df.where("count IS NOT NULL"), masks, max_distance
        )
        entries = materialize(entries.distinct())

    entries = reduce(DataFrame.unionByName, finalized_dfs, entries)
    buckets = entries.groupBy("mask", "key").agg(
        collect_set("fingerprint").alias("members")
    )
    candidates = buckets.where(size("members") > 1).select("members")
    return candidates.mapInArrow(
        partial(_build_bucket_edges, max_distance=max_distance), "a LONG, b LONG"
    )


def ring_segments(free_bits: int, max_distance: int) -> list[int]:
    """Split the set bits of ``free_bits`` into ``2 * max_distance + 1`` masks of similar size."""
    bits = [1 << bit for bit in range(64) if free_bits >> bit & 1]
    count = 2 * max_distance + 1
    return [
        sum(bits[i * len(bits) // count : (i + 1) * len(bits) // count])
        for i in range(count)
    ]


def chain_masks(free_bits: int, max_distance: int) -> list[int]:
    """Return the bucket key masks for a ring over ``free_bits``.

    Values that differ in at most ``max_distance`` of those bits match on at least one mask. Along
    a chain, each segment either matches or consumes distance budget. A mask is complete once it
    covers more than half of the ring's segments.
    """
    ring = ring_segments(free_bits, max_distance)

    def extend_chain(
        start: int, length: int, mismatches: int, mask: int
    ) -> Iterator[int]:
        if length - mismatches > max_distance:
            yield mask
            return
        yield from extend_chain(
            start, length + 1, mismatches, mask | ring[(start + length) % len(ring)]
        )
        if mismatches < (length + 1) * max_distance // len(ring):
            yield from extend_chain(start, length + 1, mismatches + 1, mask)

    return sorted(
        {mask for start in range(len(ring)) for mask in extend_chain(start, 0, 0, 0)}
    )


def has_viable_chain(xor_values: np.ndarray, max_distance: int) -> np.ndarray:
    """Return whether each XOR value has a viable chain spanning all but one of the segments."""
    ring = ring_segments(_ALL_BITS, max_distance)
    is_viable = np.zeros(len(xor_values), bool)
    for start in range(len(ring)):
        candidates = np.flatnonzero(~is_viable)
        distances = np.zeros(len(candidates), np.uint8)
        for length in range(1, len(ring)):
            segment = np.uint64(ring[(start + length - 1) % len(ring)])
            distances += np.bitwise_count(xor_values[candidates] & segment)
            within_budget = distances <= length * max_distance // len(ring)
            candidates = candidates[within_budget]
            distances = distances[within_budget]
        is_viable[candidates] = True
    return is_viable


def _assign_buckets(
    df: DataFrame, masks: Sequence[int], max_distance: int
) -> DataFrame:
    """Assign each fingerprint to one bucket per chain over the bits outside its current ``mask``."""
    extended_masks = {
        mask: [
            _to_signed_int64(mask | chain)
            for chain in chain_masks(~mask & _ALL_BITS, max_distance)
        ]
        for mask in masks
    }
    mask_lookup = from_json(lit(json.dumps(extended_masks)), "map<string, array<long>>")
    bucket_mask = explode(mask_lookup[col("mask").cast("string")]).alias("mask")
    bucket_key = col("fingerprint").bitwiseAND(col("mask"))
    return df.select("fingerprint", bucket_mask).withColumn("key", bucket_key)


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints pairwise within each bucket and emit at most one edge per member."""
    for batch in batches:
        buckets = batch["members"]
        members = buckets.flatten().to_numpy()
        sizes = buckets.value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        left = np.arange(len(members))
        roots = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_ends[left]]
            candidates = left[roots[left] != roots[left + offset]]
            xor_values = (members[candidates] ^ members[candidates + offset]).view(
                np.uint64
            )
            is_viable = has_viable_chain(xor_values, max_distance)
            matches = candidates[is_viable][
                np.bitwise_count(xor_values[is_viable]) <= max_distance
            ]
            roots = _union_components(roots, matches, matches + offset)
        is_non_root = roots != np.arange(len(members))
        yield pa.record_batch(
            {"a": members[is_non_root], "b": members[roots[is_non_root]]}
        )


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (parents[left] != parents[right]).any():
        edge_roots = np.stack([parents[left], parents[right]])
        np.minimum.at(parents, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents
