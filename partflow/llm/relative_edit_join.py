"""Similarity join on lines by relative edit distance, using only DataFrame functions.

As in ``edit_join``, a line is split into more segments than the allowed edits, so at least one is
unchanged. Probing each length separately would need a number of keys cubic in the edits. Instead,
each length band shares one segment size and segments start at spaces, giving one probe per word.

A line with too few spaces is split at fixed offsets and probes at every character. In each pair,
the line split at spaces is the indexed side, or else the shorter line. Neither case misses a pair.

Frequent phrases cause false matches between unrelated lines. To limit these, a line with surplus
segments drops its most frequent ones, and the join key includes the segment's position bucket.

Near-duplicates would match on almost every segment. To avoid this, segments that cluster members
share with their leader are indexed once, so a line matches the cluster instead of each member and
each pair is generated once. Two members' distances to the leader often determine whether they are
within the threshold.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    bool_or,
    broadcast,
    call_function,
    ceil,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    desc,
    encode,
    explode,
    explode_outer,
    first,
    floor,
    format_string,
    get,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    repeat,
    replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from partflow.functions.reuse import built_once
from partflow.llm.edit_distance import UTF32_BYTES, bounded_edit_distance
from partflow.llm.expressions import let, running_sums
from partflow.llm.line_families import affix_hashes, find_line_clusters
from partflow.operators.joins import compute_salt_counts, join_lookup, join_salted
from partflow.operators.materialize import load_table, materialize, save_table
from partflow.settings import (
    SHUFFLE_CLEANUP_CONF,
    TASK_BYTES,
    TASK_ROWS,
    using_defaults,
)
from partflow.workspace import new_scratch_path, temporary_scratch

MAX_PERCENT = 50

_BAND_RATIO = 1.25
# Segment size as a fraction of its maximum. The remainder allows for reaching the next space.
_SEGMENT_FILL_RATIO = 0.75
# Position bucket width, as a multiple of the range over which edits can shift a segment.
_POSITION_BUCKET_WIDTH = 4
_HISTOGRAM_LETTERS = "etnaorislumd"
_HISTOGRAM_BITS = 5
# Letter counts are quantized in units of 2 above this length, 3 above twice this length, and so on.
_HISTOGRAM_UNIT_LENGTH = 500
# Segment frequencies are estimated from a 1-in-N sample of lines and stored in a hashed byte table.
_LINES_PER_SAMPLE = 16
_MAX_FREQUENT_SEGMENTS = 2**16
_FREQUENCY_SLOTS = 2**20
# Filtering out this many key matches inside a join costs as much as processing one row elsewhere.
_MATCHES_PER_ROW = 500
# The same ratio within a cluster, where many matches produce a pair.
_CLUSTER_MATCHES_PER_ROW = 20
# Maximum distance from a member to its cluster leader, as a multiple of the edit threshold.
_CLUSTER_RADIUS_FACTOR = 2
# Hot keys are detected by sampling. A key with one task's worth of work gets this many samples.
_SAMPLES_PER_TASK = 50
# The keys are several times larger than the text, so they are shuffled one band group at a time.
_SHUFFLED_PARTS = 6
_KEY_BYTES_PER_CHAR = 16
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "512",
    "parquet.enable.dictionary#line": "false",
}
# Spark rejects subqueries in lambdas in case they reference the lambda's arguments. Ours does not.
_LAMBDA_SUBQUERY_CONF = {
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true"
}


class _SegmentIndex(NamedTuple):
    """Lines with their unshared segments (``lines``) and cluster-level join keys (``families``)."""

    lines: DataFrame
    families: DataFrame


class _BandGroup(NamedTuple):
    """Consecutive ``bands`` joined in one pass, and their total character count (``letters``)."""

    bands: range
    letters: int


def join_within_percent(lines: DataFrame, percent: int) -> DataFrame:
    """Return all pairs of distinct lines within an edit distance of ``percent`` of the longer length.

    Input and output columns match :func:`partflow.llm.edit_join.join_within_edits`.
    """
    if not 0 < percent <= MAX_PERCENT:
        raise ValueError(f"the percentage of edits must be from 1 to {MAX_PERCENT}")
    spark = lines.sparkSession
    output_path = new_scratch_path(spark)
    with temporary_scratch(spark), using_defaults(
        spark, SHUFFLE_CLEANUP_CONF | _LAMBDA_SUBQUERY_CONF
    ):
        lines = _stored(_with_line_metadata(lines, percent))
        salts = broadcast(materialize(_salts(lines)))
        members = materialize(_find_cluster_members(lines, percent))
        index = _build_segment_index(lines, members, percent)
        matches = (
            _find_matches(lines, index, part, salts, percent)
            for part in _group_bands(lines)
        )
        pairs = _build_candidate_pairs(
            reduce(DataFrame.union, map(materialize, matches)), members, percent
        )
        pairs = save_table(pairs, f"{output_path}/pairs")
        paired_ids = pairs.select(explode(array("id", "other_id")).alias("id"))
        texts = join_lookup(
            lines, paired_ids.distinct(), ["id"], "left_semi", hot_keys=False
        )
        texts = save_table(texts.select("id", "line", "place"), f"{output_path}/texts")
    return _verify_pairs(pairs, texts)


def _verify_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate and verify pairs. For ``is_sure`` pairs, the distance is computed only if read."""
    pairs = pairs.repartition("id").groupBy("id", "other_id", "edits")
    pairs = pairs.agg(bool_or("is_sure").alias("is_sure"))
    pairs = pairs.join(texts.hint("merge"), "id").join(
        _with_other_prefix(texts).hint("merge"), "other_id"
    )
    distance = bounded_edit_distance(col("line"), col("other_line"), col("edits"))
    upper_bound = when(col("is_sure"), col("edits")).otherwise(distance)
    verified = pairs.withColumn("bound", explode(array_compact(array(upper_bound))))
    exact_distance = (
        when(col("is_sure"), distance).otherwise(col("bound")).alias("distance")
    )
    return verified.select("line", "place", "other_line", "other_place", exact_distance)


def _with_line_metadata(lines: DataFrame, percent: int) -> DataFrame:
    """Deduplicate lines and add their indexed segment ``starts`` and the ``bands`` to probe."""
    frequencies = _build_frequency_table(lines, percent)
    length = col("length")
    lines = lines.groupBy(F.length("line").alias("length"), "line")
    lines = lines.agg(F.min("place").alias("place"), F.count("*").alias("copies"))
    lines = _with_segments(lines, percent)
    max_length = when(col("at_spaces"), length).otherwise(
        length + _max_edits_for_line(percent)
    )
    bands = sequence(
        _length_band(length - _scale_length(length, percent, 100)),
        _length_band(max_length),
    )

    def build_band_structs(counts: Column) -> Column:
        return transform(bands, lambda band: _band_metadata(band, counts, percent))

    return lines.select(
        monotonically_increasing_id().alias("id"),
        "line",
        "place",
        "length",
        "copies",
        affix_hashes(col("line")).alias("marks"),
        "at_spaces",
        _rarest_segment_starts(frequencies, percent).alias("starts"),
        _length_band(length).alias("own_band"),
        let(_letter_counts(), build_band_structs).alias("bands"),
    )


def _stored(lines: DataFrame) -> DataFrame:
    """Write the lines to Parquet with small pages and read them back.

    Grouping sorts each task's lines by length, so a band group reads only the pages it needs.
    """
    path = new_scratch_path(lines.sparkSession)
    lines.write.options(**_SMALL_PAGE_OPTIONS).parquet(path)
    return load_table(lines.sparkSession, lines.schema, path)


def _band_metadata(band: Column, counts: Column, percent: int) -> Column:
    """Build a struct of the band, its segment size, bucket width, histogram unit and histogram."""
    min_length = F.pow(_BAND_RATIO, band)

    def build_struct(unit: Column) -> Column:
        return struct(
            band.alias("band"),
            _segment_size(band, percent).alias("size"),
            (
                ceil(min_length * percent / (100 - percent)) * _POSITION_BUCKET_WIDTH
            ).alias("width"),
            unit.alias("unit"),
            _pack_histogram(counts, unit).alias("tally"),
        )

    return let(ceil(min_length / _HISTOGRAM_UNIT_LENGTH), build_struct)


def _with_segments(lines: DataFrame, percent: int) -> DataFrame:
    """Split each line into ``parts``, each starting with a segment of ``size`` characters."""
    size = col("size")

    def extract_parts(pattern: str, count: Column) -> Column:
        return regexp_extract_all(_pad_line(), format_string(pattern, count), 0)

    lines = lines.withColumn(
        "size", _segment_size(_length_band(col("length")), percent)
    )
    lines = lines.withColumn("parts", extract_parts("(?s) .{%d}[^ ]*", size - 1))
    lines = lines.withColumn(
        "at_spaces", F.size("parts") > _max_edits_for_line(percent)
    )
    parts = when(col("at_spaces"), col("parts")).otherwise(
        extract_parts("(?s).{%d}", size)
    )
    return lines.withColumn("parts", parts)


def _build_frequency_table(lines: DataFrame, percent: int) -> Column:
    """Build a table with one byte per slot: the log of its segment's count, or 0 if none is frequent.

    Returned as a scalar subquery, because a literal would be printed in every plan description.
    """
    sample = lines.where(xxhash64("line") % _LINES_PER_SAMPLE == 0)
    sample = sample.select(F.length("line").alias("length"), "line").distinct()
    parts = _with_segments(sample, percent).select(
        "size", explode_outer("parts").alias("part")
    )
    counts = (
        parts.groupBy(_segment_hash(col("part")).alias("hash"))
        .count()
        .where("count > 1")
    )
    frequent = counts.orderBy(desc("count"), "hash").limit(_MAX_FREQUENT_SEGMENTS)
    slots = frequent.groupBy(_frequency_slot(col("hash")).alias("slot"))
    slots = slots.agg(F.length(F.bin(F.max("count"))).alias("byte"))
    table = let(sort_array(collect_list(struct("slot", "byte"))), _build_byte_table)
    return materialize(slots.agg(table.alias("table"))).scalar()


def _build_byte_table(entries: Column) -> Column:
    """Place each ``byte`` (below 128) at its ``slot`` and zero-fill the gaps. Slots must ascend."""

    def pad_entry(entry: Column, i: Column) -> Column:
        previous_slot = coalesce(get(entries, i - 1)["slot"], lit(-1))
        return concat(
            repeat(zero_byte, entry["slot"] - previous_slot - 1), char(entry["byte"])
        )

    zero_byte = char(lit(0))
    return array_join(transform(entries, pad_entry), "").cast("binary")


def _frequency_slot(segment_hash: Column) -> Column:
    return pmod(segment_hash, _FREQUENCY_SLOTS).cast("int")


def _segment_hash(part: Column) -> Column:
    return xxhash64(substr(part, lit(1), col("size")))


def _rarest_segment_starts(frequencies: Column, percent: int) -> Column:
    """Return offsets of all rare segments, adding the next rarest until they outnumber the edits."""
    radix = 2**32

    def pack_sort_key(part: Column, end: Column) -> Column:
        slot = _frequency_slot(_segment_hash(part))
        frequency = F.ascii(substr(frequencies, slot + 1, lit(1)).cast("string"))
        return frequency * radix + end - F.length(part)

    def select_rarest(sort_keys: Column) -> Column:
        rare_count = F.size(F.filter(sort_keys, lambda key: key < radix))
        selected = F.slice(
            sort_keys, 1, greatest(rare_count, _max_edits_for_line(percent) + 1)
        )
        return transform(selected, lambda key: (key % radix).cast("int"))

    ends = let(transform("parts", lambda part: F.length(part)), running_sums)
    return let(sort_array(zip_with("parts", ends, pack_sort_key)), select_rarest)


def _find_cluster_members(lines: DataFrame, percent: int) -> DataFrame:
    """Return all clustered lines, with the offsets of the segments ``shared`` with their leader."""
    members = find_line_clusters(
        lines, _CLUSTER_RADIUS_FACTOR * _max_edits_for_line(percent)
    )
    size = _segment_size(col("own_band"), percent)
    radius = col("radius")

    def find_shared_starts(pair: Column) -> Column:
        def is_shared(start: Column) -> Column:
            leader_window = _utf32_substring(
                pair[1], greatest(start - radius, lit(0)), size + 2 * radius
            )
            return contains(leader_window, _utf32_substring(pair[0], start, size))

        return F.filter("starts", is_shared)

    encoded_pair = array(
        *(encode(_pad_line(name), "UTF-32") for name in ("line", "leader"))
    )
    return members.withColumn("shared", let(encoded_pair, find_shared_starts)).drop(
        "leader"
    )


def _build_segment_index(
    lines: DataFrame, members: DataFrame, percent: int
) -> _SegmentIndex:
    """Build the segment index, storing shared segments once per cluster instead of per member.

    A cluster row has ``segments`` set to 0. It carries the length and histogram of one member with
    that key, and every other member with the key is within ``slack`` edits of that member.
    """
    unclustered = join_lookup(
        lines, members.select("id"), ["id"], "left_anti", hot_keys=False
    )
    unclustered, members = (
        df.withColumn("segments", F.size("starts")) for df in (unclustered, members)
    )
    unshared = members.withColumn("starts", array_except("starts", "shared")).select(
        unclustered.columns
    )

    shared = _explode_bands(
        members.withColumns({"id": col("family"), "starts": col("shared")})
    )
    keys = _explode_segments(shared, percent, "radius").groupBy(
        "key", "id", "band", "unit"
    )
    keys = keys.agg(
        F.min(struct("radius", "length", "tally")).alias("nearest"),
        (F.min("radius") + F.max("radius")).alias("slack"),
    )
    keys = keys.select("*", "nearest.length", "nearest.tally").drop("nearest")
    placeholders = {"start": lit(0), "at_spaces": lit(False), "segments": lit(0)}
    return _SegmentIndex(
        unclustered.union(unshared),
        materialize(keys).fillna(0).withColumns(placeholders),
    )


def _group_bands(lines: DataFrame) -> list[_BandGroup]:
    """Batch the bands into groups to join independently, as each key and pair has only one band."""
    band_sizes = dict(lines.groupBy("own_band").agg(F.sum("length")).collect())
    min_capacity = TASK_BYTES.of(lines.sparkSession) // _KEY_BYTES_PER_CHAR
    capacity = max(sum(band_sizes.values()) // _SHUFFLED_PARTS, min_capacity)
    groups, first_band, group_size = [], 0, 0
    for band, size in sorted(band_sizes.items()):
        if group_size and group_size + size > capacity:
            groups.append(_BandGroup(range(first_band, band), group_size))
            first_band, group_size = band, 0
        group_size += size
    return [
        *groups,
        _BandGroup(range(first_band, max(band_sizes, default=0) + 1), group_size),
    ]


def _salts(lines: DataFrame) -> DataFrame:
    """Estimate salt counts for hot keys, whose matches exceed one task's capacity."""
    matches_per_task = TASK_ROWS.of(lines.sparkSession) * _MATCHES_PER_ROW
    fraction = min(1.0, _SAMPLES_PER_TASK / math.sqrt(matches_per_task))
    probes_by_key = _explode_probes(
        _explode_bands(lines.sample(fraction, seed=0))
    ).groupBy("key")
    load = F.pow(F.count("*") / fraction, 2) / matches_per_task
    return compute_salt_counts(probes_by_key.agg(load.alias("load")), ["key"])


def _find_matches(
    lines: DataFrame,
    index: _SegmentIndex,
    part: _BandGroup,
    salts: DataFrame,
    percent: int,
) -> DataFrame:
    """Count key matches for each line-line or line-cluster pair that passes the lower-bound filters."""
    length_diff = col("length") - col("other_length")
    shift = col("start") - col("other_start")
    max_edits = when(_is_cluster_match(), _max_edits_for_line(percent)).otherwise(
        _allowed_edits(percent)
    )
    is_aligned = F.abs(shift) + F.abs(length_diff - shift) <= max_edits
    is_candidate = _is_cluster_match() | (is_aligned & _is_canonical_order())
    matches = _meetings(lines, index, part, salts, percent)
    matches = matches.where(
        is_candidate & _passes_histogram_filter(max_edits + col("other_slack"))
    )
    pairs = matches.groupBy(
        "id", "other_id", "other_band", "other_segments", max_edits.alias("edits")
    )
    probe_cols = (first(name).alias(name) for name in ("length", "at_spaces", "tally"))
    return pairs.agg(F.count("*").alias("count"), *probe_cols).where(
        "count >= other_segments - edits"
    )


def _build_candidate_pairs(
    matches: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Return ``id``, ``other_id``, the ``edits`` limit and ``is_sure`` (known to be within the limit).

    A line that matched a cluster is compared with all of its members in that band. If the line also
    matched one of them directly, that pair appears twice.
    """
    join_keys = ["family", "band"]
    cluster_matches = matches.where(_is_cluster_match()).drop("other_segments", "edits")
    cluster_matches = cluster_matches.withColumnsRenamed(
        {"other_id": "family", "other_band": "band"}
    )
    band_members = (
        _explode_bands(members)
        .where("band = own_band")
        .withColumn("shared", F.size("shared"))
    )
    band_members = band_members.select(
        *join_keys, "id", "length", "at_spaces", "tally", "unit", "radius", "shared"
    )
    matches_per_task = TASK_ROWS.of(members.sparkSession) * _CLUSTER_MATCHES_PER_ROW
    loads = (
        cluster_matches.groupBy(*join_keys)
        .count()
        .join(
            _with_other_prefix(band_members.groupBy(*join_keys).count(), *join_keys),
            join_keys,
        )
    )
    loads = loads.withColumn(
        "load", col("count") / matches_per_task * col("other_count")
    )

    radii = members.select("id", "family", "radius").hint("merge")
    cluster_matches = cluster_matches.join(radii, ["id", "family"], "left")
    pairs = join_salted(
        cluster_matches,
        _with_other_prefix(band_members, *join_keys),
        join_keys,
        "inner",
        loads,
    )
    max_edits = _allowed_edits(percent)
    lower_bound = zeroifnull(F.abs(col("radius") - col("other_radius")))
    lower_bound = greatest(lower_bound, col("other_shared") - col("count"))
    is_sure = (col("radius") + col("other_radius") <= max_edits).eqNullSafe(True)
    pairs = pairs.where(
        _is_canonical_order()
        & (lower_bound <= max_edits)
        & _passes_histogram_filter(max_edits)
    )
    pairs = pairs.select(
        "id", "other_id", max_edits.alias("edits"), is_sure.alias("is_sure")
    )
    return pairs.union(
        matches.where(~_is_cluster_match()).select(
            "id", "other_id", "edits", lit(False)
        )
    )


def _is_cluster_match() -> Column:
    return col("other_segments") == 0


def _is_canonical_order() -> Column:
    """Check whether the other line is the indexed side of the pair."""
    length_diff = col("length") - col("other_length")
    is_longer = (length_diff > 0) | ((length_diff == 0) & (col("id") > col("other_id")))
    same_split_mode = col("at_spaces") == col("other_at_spaces")
    return when(same_split_mode, is_longer).otherwise(col("other_at_spaces"))


def _passes_histogram_filter(max_edits: Column) -> Column:
    length_diff = F.abs(col("length") - col("other_length"))
    return (length_diff <= max_edits) & (
        _histogram_distance() + length_diff <= 2 * max_edits
    )


def _meetings(
    lines: DataFrame,
    index: _SegmentIndex,
    part: _BandGroup,
    salts: DataFrame,
    percent: int,
) -> DataFrame:
    """Join the probes in this band group to the indexed segments with the same key.

    The salt is XORed into the key, because Spark joins much faster on one numeric column than two.
    """
    in_length_range = col("length").between(*_probe_length_bounds(part.bands, percent))
    in_band_group = col("band").between(part.bands[0], part.bands[-1])
    probe_lines, indexed_lines = (
        _explode_bands(df.where(in_length_range)) for df in (lines, index.lines)
    )
    entries = _explode_segments(indexed_lines, percent, "segments").withColumn(
        "slack", lit(0)
    )
    entries = entries.unionByName(index.families).where(in_band_group)
    salt_count = coalesce("_salts", lit(1))

    def apply_salt(rows: DataFrame, salt: Column) -> DataFrame:
        rows = rows.join(salts, "key", "left").withColumn("salt", salt)
        return rows.withColumn("key", col("key").bitwiseXOR(col("salt"))).drop(
            "_salts", "salt"
        )

    probes = apply_salt(
        _explode_probes(probe_lines.where(in_band_group)), pmod("id", salt_count)
    )
    entries = apply_salt(entries, explode(sequence(lit(0), salt_count - 1)))
    entries = _with_other_prefix(entries, "key").hint(
        _choose_join_strategy(lines.sparkSession, part)
    )
    return probes.join(entries, "key")


def _choose_join_strategy(spark: SparkSession, part: _BandGroup) -> str:
    """Prefer a hash join if the keys fit in task memory: it avoids sorting probes but cannot spill."""
    capacity_bytes = int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ) * TASK_BYTES.of(spark)
    return (
        "shuffle_hash"
        if part.letters * _KEY_BYTES_PER_CHAR <= capacity_bytes
        else "merge"
    )


def _probe_length_bounds(bands: range, percent: int) -> tuple[int, int]:
    """Return lower and upper bounds on the length of any line with a key in these bands."""
    min_length_ratio = (100 - percent) / 100
    return (
        int(_BAND_RATIO**bands.start * min_length_ratio) - 1,
        int(_BAND_RATIO**bands.stop / min_length_ratio) + 1,
    )


def _explode_segments(lines: DataFrame, percent: int, *extra_cols: str) -> DataFrame:
    """Emit one row per segment and position bucket that edits could shift it into."""
    segments = lines.where("band = own_band").withColumn("start", explode("starts"))
    buckets = sequence(
        _position_bucket(-_max_edits_for_line(percent)),
        _position_bucket(_max_edits_for_line(percent)),
    )
    return _with_join_key(
        segments.withColumn("stretch", explode(buckets)), "band", "unit", *extra_cols
    )


def _explode_probes(lines: DataFrame) -> DataFrame:
    """Emit one row per candidate band and offset at which a similar line's segment could start."""
    last_start = greatest(col("length") + 1 - col("size"), lit(0))
    positions = lines.withColumn("start", explode(sequence(lit(0), last_start)))
    at_space = _chars_at_start(lit(1)) == encode(lit(" "), "UTF-32")
    return _with_join_key(
        positions.where(~col("at_spaces") | at_space).withColumn(
            "stretch", _position_bucket(0)
        )
    )


def _explode_bands(lines: DataFrame) -> DataFrame:
    """Emit one row per line and band, with UTF-32 ``letters`` for constant-time slicing.

    The numeric columns contain no nulls. Marking them non-nullable with ``fillna`` keeps Spark's
    generated code small enough for the JVM to compile.
    """
    lines = lines.select("*", inline("bands"))
    return (
        lines.fillna(0)
        .fillna(False)
        .withColumn("letters", encode(_pad_line(), "UTF-32"))
    )


def _position_bucket(edits: Column | int) -> Column:
    """Bucket a segment's offset from the line's midpoint, which an edit shifts by half a character."""
    return floor((2 * col("start") - col("length") + edits) / (2 * col("width")))


def _with_join_key(positions: DataFrame, *extra_cols: str) -> DataFrame:
    key = xxhash64("band", "stretch", _chars_at_start(col("size"))).alias("key")
    return positions.select(
        key, "start", "id", "length", "at_spaces", "tally", *extra_cols
    )


def _chars_at_start(count: Column) -> Column:
    return _utf32_substring(col("letters"), col("start"), count)


def _utf32_substring(encoded: Column, start: Column, count: Column) -> Column:
    return substr(encoded, start * UTF32_BYTES + 1, count * UTF32_BYTES)


def _pad_line(col_name: str = "line") -> Column:
    """Prepend a space so a segment can start at the first word. Edit distances are unaffected."""
    return concat(lit(" "), col_name)


def _length_band(length: Column) -> Column:
    return floor(log(_BAND_RATIO, greatest(length, lit(1))))


def _segment_size(band: Column, percent: int) -> Column:
    """Return a size that fits ``_max_edits_for_line`` + 1 segments in the band's shortest line."""
    min_length = F.pow(_BAND_RATIO, band)
    max_size = min_length / (min_length * percent / (100 - percent) + 1)
    return greatest(floor(max_size * _SEGMENT_FILL_RATIO), lit(1)).cast("int")


def _allowed_edits(percent: int) -> Column:
    return _scale_length(greatest("length", "other_length"), percent, 100)


def _max_edits_for_line(percent: int) -> Column:
    """Return the number of edits allowed between a line and its longest possible match."""
    return _scale_length(col("length"), percent, 100 - percent)


def _scale_length(length: Column, numerator: int, whole: int) -> Column:
    return call_function("div", length.cast("long") * numerator, lit(whole)).cast("int")


def _letter_counts() -> Column:
    """Count the occurrences of each of ``_HISTOGRAM_LETTERS`` in the line."""

    def count_letter(letter: Column) -> Column:
        return octet_length("line") - octet_length(replace("line", letter))

    return transform(lit(list(_HISTOGRAM_LETTERS)), count_letter)


def _pack_histogram(counts: Column, unit: Column) -> Column:
    """Quantize the counts by ``unit`` and pack their low bits into a single long."""

    def append_count(acc: Column, count: Column) -> Column:
        quantized = call_function("div", count.cast("long"), unit)
        return shiftleft(acc, _HISTOGRAM_BITS) + quantized % 2**_HISTOGRAM_BITS

    return aggregate(counts, lit(0).cast("long"), append_count)


@built_once
def _histogram_distance() -> Column:
    """Return a lower bound on the L1 distance between two lines' letter histograms.

    An edit changes two counts by one, or one count and the length. Alternate counts are compared
    in parallel, in lanes of twice their bit width, and a modulo sums the lanes.
    """
    field_radix = 2**_HISTOGRAM_BITS
    lane_radix = 4**_HISTOGRAM_BITS
    lane_ones = sum(lane_radix**i for i in range(len(_HISTOGRAM_LETTERS) // 2))
    field_mask = lane_ones * (field_radix - 1)

    def lane_diffs(shift: int) -> Column:
        left, right = (
            shiftright(name, shift).bitwiseAND(field_mask)
            for name in ("tally", "other_tally")
        )
        diff = (left + lane_ones * field_radix - right).bitwiseAND(field_mask)
        sign_bits = shiftright(diff, _HISTOGRAM_BITS - 1).bitwiseAND(lane_ones)
        return diff.bitwiseXOR(sign_bits * (field_radix - 1)) + sign_bits

    total_diff = (lane_diffs(0) + lane_diffs(_HISTOGRAM_BITS)) % (lane_radix - 1)
    num_letters = len(_HISTOGRAM_LETTERS)
    return (total_diff - num_letters) * col("other_unit") + num_letters


def _with_other_prefix(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.toDF(
        *(name if name in keys else f"other_{name}" for name in rows.columns)
    )
