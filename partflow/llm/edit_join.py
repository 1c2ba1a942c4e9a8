"""Edit-distance similarity join on lines, using only DataFrame functions.

If a line is split into ``max_edits + 1`` segments, at least one segment is left unedited. Each line
is therefore indexed by its length and segments, and probes the indexes for equal and slightly
shorter lengths with the few substrings that can align with a segment (Li, Deng, Wang and Feng,
"Pass-Join: A Partition-based Method for Similarity Joins", 2011).
"""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    greatest,
    inline,
    least,
    left,
    lit,
    reverse,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from partflow.llm.edit_distance import banded_edit_distance, common_affix_length
from partflow.operators.joins import join_lookup, join_salted
from partflow.operators.materialize import materialize, materialize_and_measure
from partflow.settings import SHUFFLE_CLEANUP_CONF, TASK_ROWS, using_defaults

_PIECES_PER_SEGMENT = 4


class _Probe(NamedTuple):
    """A substring lookup for a segment of a line ``surplus`` shorter, offset by ``shift``."""

    segments: int
    number: int
    surplus: int
    shift: int

    @property
    def is_own(self) -> bool:
        """Whether this is one of the line's own segments, which form its index keys."""
        return not (self.surplus or self.shift)

    def span(self) -> tuple[Column, Column]:
        """Return the substring's 1-based position and size, given the row's ``length``."""
        start, size = _part(col("length") - self.surplus, self.number, self.segments)
        return start + self.shift + 1, size

    def key(self, *scope_cols: str) -> Column:
        """Hash the scope columns, target length, segment number and substring into a join key."""
        index_cols = col("length") - self.surplus, lit(self.number)
        return xxhash64(*scope_cols, *index_cols, substr("line", *self.span()))


def join_within_edits(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return all pairs of distinct lines with a Levenshtein distance of at most ``max_edits``.

    ``lines`` must have ``line`` and ``place`` columns. Identical lines are deduplicated, keeping
    the smallest ``place``. Each pair is returned once, as ``line``, ``place``, ``other_line``,
    ``other_place`` and ``distance``.

    Only lines that share a join key are compared. When many lines share a segment, their remaining
    text is segmented again. Keys that are still skewed are salted to spread their comparisons
    across tasks, and pairs that cannot match are filtered out within the join.
    """
    probes = _build_probes(max_edits)
    lines = lines.select("line", "place", F.length("line").alias("length"))
    # Clean up shuffle files, since the shuffled keys are larger than the input text.
    with using_defaults(lines.sparkSession, SHUFFLE_CLEANUP_CONF):
        candidates = _find_candidate_lines(lines, probes)
    candidates = _split_skewed_keys(candidates, probes)

    probe_df = candidates.select(
        *lines.columns, "probed", explode("probed").alias("key")
    )
    index_df = candidates.select(
        *(col(name).alias(f"other_{name}") for name in lines.columns),
        "indexed",
        explode("indexed").alias("key"),
    )
    is_ordered = (col("length") > col("other_length")) | (
        col("line") > col("other_line")
    )
    is_first_match = col("key") == array_min(array_intersect("indexed", "probed"))
    pairs = join_salted(probe_df, index_df, ["key"], "inner", _loads(candidates))
    pairs = pairs.where(
        is_ordered & is_first_match & _passes_pigeonhole_filter(max_edits)
    )
    distance = banded_edit_distance(col("line"), col("other_line"), max_edits)
    non_null_distance = explode(array_compact(array(distance))).alias("distance")
    return pairs.select("line", "place", "other_line", "other_place", non_null_distance)


def _build_probes(max_edits: int) -> list[_Probe]:
    """Build the probes needed to find every match within ``max_edits``.

    Shifts are bounded because some unedited segment has, on each side, no more edits than segments.
    """
    return [
        _Probe(max_edits + 1, segment_index, length_diff, shift)
        for length_diff in range(max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]


def _keys(probes: list[_Probe], *scope_cols: str) -> dict[str, Column]:
    """Build the arrays of index keys (``indexed``) and probe keys (``probed``) for a line."""
    return {
        "indexed": array(*(probe.key(*scope_cols) for probe in probes if probe.is_own)),
        "probed": array(*(probe.key(*scope_cols) for probe in probes)),
    }


def _find_candidate_lines(lines: DataFrame, probes: list[_Probe]) -> DataFrame:
    """Return the distinct lines that share a key with another line, with their matching keys."""
    hashed = lines.withColumn("tag", xxhash64("line"))
    candidates = join_lookup(
        hashed, _find_matching_keys(hashed, probes), ["tag"], hot_keys=False
    )
    candidates = candidates.groupBy("line", "length", "met").agg(
        F.min("place").alias("place")
    )
    matched_keys = {
        role: array_intersect(keys, "met") for role, keys in _keys(probes).items()
    }
    return materialize(candidates.withColumns(matched_keys).drop("met"))


def _find_matching_keys(hashed: DataFrame, probes: list[_Probe]) -> DataFrame:
    """Return the keys shared with other lines (``met``) for each line hash (``tag``) that has any.

    The index is first aggregated to one row per key, so the join does not fan out. Materializing
    it lets Spark's adaptive skew join split the probes of a very frequent line.
    """
    index_entries, probe_df = (
        hashed.select("tag", explode_outer(keys).alias("key"))
        for keys in _keys(probes).values()
    )
    sole_tag = when(F.min("tag") == F.max("tag"), F.min("tag"))
    index_df = materialize(index_entries.groupBy("key").agg(sole_tag.alias("sole_tag")))
    matches = probe_df.join(index_df, "key").where(
        ~col("tag").eqNullSafe(col("sole_tag"))
    )
    # Lines also probe their own segments, so all lines sharing an index key are on the probe side.
    matched_tags = explode(array_compact(array("tag", "sole_tag"))).alias("tag")
    matched_keys = sort_array(collect_set("key")).alias("met")
    return matches.select("key", matched_tags).groupBy("tag").agg(matched_keys)


def _split_skewed_keys(candidates: DataFrame, probes: list[_Probe]) -> DataFrame:
    """Replace each key that exceeds one task's workload with finer keys from its lines' cores."""
    skewed_keys = _loads(candidates).where("load > 1")
    skewed_keys, metrics = materialize_and_measure(skewed_keys, keys=count("*"))
    if not metrics["keys"]:
        return candidates
    keys = _keys(probes, "key")
    refined = (
        _extract_cores(candidates, skewed_keys, probes)
        .groupBy("whole")
        .agg(
            collect_list("key").alias("crowded"),
            flatten(collect_list(when(col("is_own"), keys["indexed"]))).alias(
                "indexed"
            ),
            flatten(collect_list(keys["probed"])).alias("probed"),
        )
    )
    refined = refined.select(
        col("whole").alias("line"), struct("crowded", *keys).alias("finer")
    )

    def replace_keys(role: str) -> Column:
        unskewed_keys = array_except(role, "finer.crowded")
        return coalesce(array_union(unskewed_keys, f"finer.{role}"), role)

    candidates = candidates.join(refined, "line", "left")
    return materialize(
        candidates.withColumns({role: replace_keys(role) for role in keys}).drop(
            "finer"
        )
    )


def _extract_cores(
    candidates: DataFrame, skewed_keys: DataFrame, probes: list[_Probe]
) -> DataFrame:
    """Return the core, as ``line`` and ``length``, for each skewed ``key`` of a ``whole`` line.

    The core is the text before and after the shared segment, with each side stripped of the prefix
    and suffix common to all lines with that key. If the segment is unedited between two lines, all
    of their edits fall within their cores.
    """
    spans = (struct(probe.key(), lit(probe.is_own), *probe.span()) for probe in probes)
    spans = inline(array(*spans)).alias("key", "is_own", "position", "size")
    spans = candidates.select("line", spans)
    sides = {
        "before": left("line", col("position") - 1),
        "after": substr("line", col("position") + col("size")),
    }
    spans = materialize(
        join_lookup(spans, skewed_keys, ["key"], "left_semi")
    ).withColumns(sides)
    affixes = spans.groupBy("key").agg(
        *(_common_affix_lengths(side).alias(f"{side}_margins") for side in sides)
    )

    def strip_affixes(side: str) -> Column:
        affix_lengths = col(f"{side}_margins")
        return substr(
            side, affix_lengths["head"] + 1, F.length(side) - affix_lengths["both"]
        )

    core = concat(*map(strip_affixes, sides)).alias("line")
    cores = join_lookup(spans, affixes, ["key"])
    cores = cores.select(col("line").alias("whole"), "key", "is_own", core)
    return cores.withColumn("length", F.length("line"))


def _common_affix_lengths(text_col: str) -> Column:
    """Aggregate the lengths of the common prefix (``head``) and of prefix plus suffix (``both``).

    The common prefix of a group equals that of its lexicographic minimum and maximum.
    """
    min_length = F.min(F.length(text_col))
    prefix_len, suffix_len = (
        common_affix_length(F.min(text), F.max(text), left, min_length)
        for text in (text_col, reverse(text_col))
    )
    return struct(
        prefix_len.alias("head"),
        least(prefix_len + suffix_len, min_length).alias("both"),
    )


def _part(length: Column, index: int, num_parts: int) -> tuple[Column, Column]:
    """Return the 0-based start and size of one segment of a line split into near-equal parts."""
    start, end = (
        (length.cast("long") * i / num_parts).cast("int") for i in (index, index + 1)
    )
    return start, end - start


def _passes_pigeonhole_filter(max_edits: int) -> Column:
    """Check that at most ``max_edits`` pieces of ``other_line`` have no nearby match in ``line``.

    This is a finer version of the segment filter: each edit changes at most one piece and shifts
    the others by at most one character.
    """
    num_pieces = _PIECES_PER_SEGMENT * (max_edits + 1)

    def is_unmatched(piece_index: int) -> Column:
        start, size = _part(col("other_length"), piece_index, num_pieces)
        window = substr(
            "line", greatest(start - max_edits, lit(0)) + 1, size + 2 * max_edits
        )
        return (~window.contains(substr("other_line", start + 1, size))).cast("int")

    return reduce(operator.add, map(is_unmatched, range(num_pieces))) <= max_edits


def _loads(candidates: DataFrame) -> DataFrame:
    """Estimate the number of tasks needed for each key's comparisons."""
    keys_by_role = candidates.unpivot([], ["indexed", "probed"], "role", "keys")
    index_count, probe_count = (
        count_if(col("role") == role) for role in ("indexed", "probed")
    )
    load = probe_count / TASK_ROWS.of(candidates.sparkSession) * index_count
    return (
        keys_by_role.withColumn("key", explode("keys"))
        .groupBy("key")
        .agg(load.alias("load"))
    )
