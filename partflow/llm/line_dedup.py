"""Remove exact and near-duplicate lines, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from partflow.llm.corpus import row_key, text_or_empty
from partflow.llm.edit_join import join_within_edits
from partflow.llm.expressions import indices, total
from partflow.llm.relative_edit_join import join_within_percent
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize

_LINE_ID_COLUMNS = ["high_bits", "low_bits"]


def find_similar_line_pairs(
    docs: DataFrame, *, max_edits: int = 2, edit_percent: int = 0, min_length: int = 20
) -> DataFrame:
    """Find all pairs of distinct lines of at least ``min_length`` characters within ``max_edits``.

    If ``edit_percent`` percent of the longer line's length is larger, it is the threshold instead.

    Returns ``line``, ``other_line``, their ``distance``, and ``place`` and ``other_place``, which
    hold the ``doc_id`` and ``line_no`` of each line's first occurrence.
    """
    if min_length <= max_edits:
        raise ValueError(
            "min_length must exceed max_edits, or all short lines would be alike"
        )
    lines = _explode_lines(docs).where(F.length("line") >= min_length)
    if not edit_percent:
        return join_within_edits(lines, max_edits)

    def is_long(length: Column) -> Column:
        return length.cast("long") * edit_percent >= 100 * (max_edits + 1)

    long_candidates = lines.where(is_long(F.length("line") + max_edits + 1))
    long_pairs = join_within_percent(long_candidates, edit_percent)
    long_pairs = long_pairs.where(
        is_long(greatest(F.length("line"), F.length("other_line")))
    )
    short_lines = materialize(lines.where(~is_long(F.length("line"))))
    return long_pairs.union(join_within_edits(short_lines, max_edits))


def remove_repeated_lines(
    docs: DataFrame, *, max_edits: int = 2, edit_percent: int = 0, min_length: int = 20
) -> DataFrame:
    """Remove lines that match an earlier line, exactly or per ``find_similar_line_pairs``.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. Returns one row per
    input row: ``doc_id``, the remaining ``text``, ``n_lines`` (before removal), ``n_removed``,
    ``n_links`` (similar-line matches, summed over its lines) and ``removed``, which lists each
    removed ``line_no`` with its earliest match as ``first_doc_id`` and ``first_line_no``.

    Blank lines are kept, and null text is treated as one empty line. Null ids sort last. Rows with
    the same id and text count as one document, and each receives the same result.
    """
    occurrences = materialize(
        _explode_lines(docs).select("place", *_line_hash(col("line")))
    )
    counts = occurrences.groupBy(*_LINE_ID_COLUMNS).agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    pairs = find_similar_line_pairs(
        docs, max_edits=max_edits, edit_percent=edit_percent, min_length=min_length
    )
    paired_lines = pairs.select(
        explode(array("line", "other_line")).alias("line"),
        least("place", "other_place").alias("first"),
    )
    matches = paired_lines.select(
        *_line_hash(col("line")), "first", lit(1).alias("links")
    )
    matches = matches.union(
        counts.where("copies > 1").select(*_LINE_ID_COLUMNS, "first", lit(0))
    )
    first_matches = matches.groupBy(*_LINE_ID_COLUMNS).agg(
        F.min("first").alias("first"), F.sum("links").alias("links")
    )

    line_match = struct(
        "place.line_no",
        col("first.doc_id").alias("first_doc_id"),
        col("first.line_no").alias("first_line_no"),
        (col("place") > col("first")).alias("repeats"),
        "links",
    )
    doc_key = struct("place.doc_id", "place.text_hash").alias("row_key")
    doc_matches = join_lookup(occurrences, first_matches, _LINE_ID_COLUMNS).groupBy(
        doc_key
    )
    doc_matches = doc_matches.agg(sort_array(collect_set(line_match)).alias("findings"))
    duplicates = F.filter("findings", lambda line: line["repeats"])
    edits = doc_matches.select(
        "row_key",
        total(col("findings.links")).alias("n_links"),
        transform(duplicates, lambda line: line.dropFields("repeats", "links")).alias(
            "removed"
        ),
    )
    return _apply_edits(docs, edits)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with a ``place`` struct that sorts in corpus order."""
    texts = docs.select(row_key(), text_or_empty())
    lines = texts.select(
        "row_key.*", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    position = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "line_no"
    )
    is_nonblank = btrim("line", lit(" \t\r")) != ""
    return lines.where((F.ascii("line") > 32) | is_nonblank).select(
        "line", position.alias("place")
    )


def _line_hash(line: Column) -> list[Column]:
    """Return a 128-bit hash of the line as two columns, to avoid shuffling its text."""
    return [xxhash64(lit(name), line).alias(name) for name in _LINE_ID_COLUMNS]


def _apply_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Remove the lines listed in ``edits`` from each document.

    Most documents lose a line, so ``edits`` is always sort-merge joined without checking its size.
    """
    texts = docs.select("doc_id", row_key(), text_or_empty())
    joined = texts.join(edits.hint("merge"), "row_key", "left").withColumns(
        {"lines": split("text", "\n"), "removed": coalesce("removed", array())}
    )
    kept_indices = array_except(indices(size("lines")), "removed.line_no")
    return joined.select(
        "doc_id",
        array_join(transform(kept_indices, lambda i: col("lines")[i]), "\n").alias(
            "text"
        ),
        size("lines").cast("long").alias("n_lines"),
        size("removed").cast("long").alias("n_removed"),
        zeroifnull("n_links").alias("n_links"),
        "removed",
    )
