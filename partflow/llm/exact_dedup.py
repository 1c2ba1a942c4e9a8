"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Digests are partitioned into ranges of bounded size, each with its own merge tree. Input partitions
are assigned to ranks, and each rank starts with one sorted run per range. In every round of a
binomial-tree reduction, ranks send their runs to the lowest rank in their group, which merges them
and keeps one entry per text. A run therefore never exceeds the size of its range, and a text takes
one entry per run however many duplicates it has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    conv,
    count,
    flatten,
    floor,
    get,
    inline,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from partflow.llm.corpus import filter_and_deduplicate, row_key, text_or_empty
from partflow.llm.expressions import indices, let, total
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize, materialize_and_measure

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same SHA-256, length and secondary hash."""


def find_exact_duplicates(
    docs: DataFrame, *, fan_in: int = 4, rounds: int = 3, run_entries: int = 2048
) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace to single spaces.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id in its group),
    ``group_size``, ``kept``, ``text_sha256`` of the normalized text, and ``row_key``. Exactly one
    row per group is kept, even if that row is itself duplicated. Null text is treated as empty,
    null ids sort last, and empty input produces an empty result.

    Digest matches are verified during the merge by length and an independent hash. The full texts
    in each group are compared at the end, so no document is dropped based on hashes alone.
    """
    texts = docs.select(
        "doc_id", row_key(), _normalize_whitespace(text_or_empty()).alias("text")
    )
    row_ref = struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        monotonically_increasing_id().alias("row"),
    )
    rows, metrics = materialize_and_measure(
        texts.select(
            "row_key", _identity(col("text")).alias("identity"), row_ref.alias("holder")
        ),
        rows=count("*"),
    )
    runs = _build_sorted_runs(
        rows, ranges=metrics["rows"] // run_entries + 1, ranks=fan_in**rounds
    )
    for level in range(1, rounds + 1):
        runs = _shuffle_and_merge_runs(runs, span=fan_in**level)

    groups = (
        runs.select(inline("run"))
        .where("copies > 1")
        .withColumnRenamed("holder", "keeper")
    )
    groups = materialize(groups)
    rows_with_groups = join_lookup(rows, groups, ["identity"], "left")
    _check_digest_collisions(docs, rows_with_groups.where("copies > 1"))
    canonical_ref = coalesce("keeper", "holder")
    return rows_with_groups.select(
        "holder.doc_id",
        canonical_ref["doc_id"].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (canonical_ref["row"] == col("holder.row")).alias("kept"),
        lower(F.hex("identity.digest")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``find_exact_duplicates``."""
    return filter_and_deduplicate(docs, find_exact_duplicates(docs))


def _normalize_whitespace(text: Column) -> Column:
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def _identity(text: Column) -> Column:
    """Build a fingerprint: the digest used as sort key, plus length and hash to verify matches."""
    return struct(
        unhex(sha2(text, 256)).alias("digest"),
        octet_length(text).alias("length"),
        xxhash64(text).alias("second_hash"),
    )


def _build_sorted_runs(rows: DataFrame, ranges: int, ranks: int) -> DataFrame:
    """Build one sorted run per range and rank, combining duplicates map-side before the shuffle."""
    digest_prefix = conv(F.hex(substring("identity.digest", 1, 6)), 16, 10).cast("long")
    entries = rows.groupBy(
        (spark_partition_id() % ranks).alias("rank"), "identity"
    ).agg(F.min("holder").alias("holder"), count("*").alias("copies"))
    run = sort_array(collect_list(struct("identity", "holder", "copies")))
    digest_range = floor(digest_prefix / 2**48 * ranges).alias("range")
    return entries.groupBy(digest_range, "rank").agg(run.alias("run"))


def _shuffle_and_merge_runs(runs: DataFrame, span: int) -> DataFrame:
    """Shuffle runs to the lowest rank in each group of ``span`` ranks and merge them.

    Spark sorts arrays with a merge sort that detects presorted runs, so sorting the
    concatenation is effectively a k-way merge.
    """
    target_rank = (col("rank") - col("rank") % span).alias("rank")
    merged = sort_array(flatten(collect_list("run")))
    return runs.groupBy("range", target_rank).agg(
        let(merged, _deduplicate_entries).alias("run")
    )


def _deduplicate_entries(entries: Column) -> Column:
    """Keep the first sorted entry (smallest ``holder``) per ``identity``, summing ``copies``."""

    def is_group_start(i: Column) -> Column:
        return ~entries[i]["identity"].eqNullSafe(get(entries, i - 1)["identity"])

    def merge_groups(starts: Column) -> Column:
        def merge_group(start: Column, group: Column) -> Column:
            members = sequence(
                start, coalesce(get(starts, group + 1), size(entries)) - 1
            )
            group_size = total(transform(members, lambda i: entries[i]["copies"]))
            return entries[start].withField("copies", group_size)

        return transform(starts, merge_group)

    return let(F.filter(indices(size(entries)), is_group_start), merge_groups)


def _check_digest_collisions(docs: DataFrame, duplicates: DataFrame) -> None:
    """Raise ``DigestCollisionError`` if any group in ``duplicates`` contains different texts.

    Each task shuffles only two texts per group, its minimum and maximum.
    """
    fingerprints = duplicates.select("row_key", "identity").distinct()
    texts = docs.select(row_key(), text_or_empty())
    texts = join_lookup(texts, fingerprints, ["row_key"], hot_keys=False)
    texts = texts.select("identity", _normalize_whitespace(col("text")).alias("text"))
    compared = texts.groupBy("identity").agg(
        (F.min("text") != F.max("text")).alias("differ")
    )
    if collisions := compared.where("differ").count():
        raise DigestCollisionError(
            f"{collisions} groups hold different texts with equal hashes"
        )
