"""Cluster near-duplicate lines around a leader line, using only DataFrame functions.

Clustering lets a join do work once per cluster (``family``) instead of once per member. It affects
only the join's cost, never its result, so a cheap heuristic is sufficient.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    left,
    lit,
    max_by,
    right,
    xxhash64,
)

from partflow.llm.edit_distance import bounded_edit_distance
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize

_AFFIX_LENGTH = 24
# Below this size, pairwise comparison is about as fast as clustering.
_MIN_CLUSTER_LINES = 8


def affix_hashes(line: Column) -> Column:
    """Hash the line's prefix and suffix. Near-duplicates rarely differ in both."""
    return array(
        *(xxhash64(affix(line, lit(_AFFIX_LENGTH))) for affix in (left, right))
    )


def find_line_clusters(lines: DataFrame, max_radius: Column) -> DataFrame:
    """Return lines within ``max_radius`` edits of the most frequent line that shares an affix.

    ``lines`` must have one row per ``line``, with its ``id``, ``length``, occurrence count
    (``copies``) and affix hashes (``marks``). ``max_radius`` may reference ``length``. Adds the
    cluster's ``leader``, the leader's id as ``family``, and the exact distance to it as ``radius``.
    """
    candidates = materialize(
        join_lookup(
            lines, _find_candidate_clusters(lines, max_radius), ["id"], hot_keys=False
        )
    )
    leaders = candidates.select(col("id").alias("family"), col("line").alias("leader"))
    leaders = leaders.join(
        candidates.select("family").distinct(), "family", "left_semi"
    )
    radius = bounded_edit_distance(col("line"), col("leader"), max_radius)
    members = join_lookup(candidates, leaders, ["family"])
    return members.withColumn("radius", explode(array_compact(array(radius))))


def _find_candidate_clusters(lines: DataFrame, max_radius: Column) -> DataFrame:
    """Map the ``id`` of each line with a frequent affix to its most likely cluster (``family``)."""
    # Break ties by id hash so that the prefix and suffix groups pick the same leader.
    weight = (col("copies") + F.hash("id") / 2**32).alias("weight")
    affixes = lines.select("id", "length", weight, explode("marks").alias("mark"))
    leaders = affixes.groupBy("mark").agg(
        max_by("id", "weight").alias("family"),
        max_by("length", "weight").alias("leader_length"),
        F.max("weight").alias("leader_weight"),
        count("*").alias("lines"),
    )
    candidates = join_lookup(
        affixes, leaders.where(col("lines") >= _MIN_CLUSTER_LINES), ["mark"]
    )
    candidates = candidates.where(
        F.abs(col("length") - col("leader_length")) <= max_radius
    )
    return candidates.groupBy("id").agg(
        max_by("family", "leader_weight").alias("family")
    )
