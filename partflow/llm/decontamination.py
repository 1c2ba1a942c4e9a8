"""Detect benchmark contamination in documents using Wu-Manber matching on word n-grams."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    floor,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from partflow.conventions import MIB
from partflow.llm.corpus import row_key, use_small_batches, text_or_empty
from partflow.llm.words import (
    ALPHANUMERIC,
    counts_to_offsets,
    concat_ranges,
    split_words,
    iter_text_slices,
)
from partflow.llm.wu_manber import WuManber
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize
from partflow.operators.running import with_running_aggregates

_HITS_SCHEMA = (
    "n_words LONG, spans ARRAY<STRUCT<start: LONG, end: LONG>>, item_ids ARRAY<STRING>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shard_bytes: int = 4 * MIB,
) -> DataFrame:
    """Find every occurrence of a benchmark n-gram of ``window_words`` words in ``docs``.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. An item
    shorter than the window forms a single n-gram. Null and empty texts have no words.

    Returns one row per input row, including duplicates, with ``doc_id``, ``n_words``, ``n_hit``
    (words covered by a match), ``spans`` (sorted word index ranges, end exclusive) and the matching
    ``item_ids`` as sorted strings. Items with a null ID still match but are omitted from
    ``item_ids``. An empty benchmark matches nothing.

    The benchmark is sent to tasks in shards of at most ``shard_bytes`` plus one item, and the
    documents are scanned once per shard. A single shard requires no shuffle.
    """
    scanned = _scan_documents(
        docs.select("doc_id", "text"), benchmark, window_words, shard_bytes
    )
    n_hit = _count_covered_words(col("hits.spans")).alias("n_hit")
    return scanned.select(
        "row.doc_id", "hits.n_words", n_hit, "hits.spans", "hits.item_ids"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shard_bytes: int = 4 * MIB,
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, preserving all columns."""
    scanned = _scan_documents(docs, benchmark, window_words, shard_bytes)
    return scanned.where(size("hits.spans") == 0).select("row.*")


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``hits`` across all benchmark shards."""
    use_small_batches(docs.sparkSession)
    hit_columns = (
        _match_ngrams(_Windows(items, window_words))
        for items in _iter_benchmark_shards(benchmark, shard_bytes)
    )
    scanned = docs.select(struct("*").alias("row"), row_key(), next(hit_columns))
    extra_scans = [
        materialize(docs.select(row_key(), hits).where(size("hits.spans") > 0))
        for hits in hit_columns
    ]
    if not extra_scans:
        return scanned

    array_fields = ("spans", "item_ids")
    agg_exprs = (
        flatten(collect_set(f"hits.{name}")).alias(name) for name in array_fields
    )
    extra_hits = reduce(DataFrame.union, extra_scans).groupBy("row_key").agg(*agg_exprs)
    hits = col("hits")
    spans, item_ids = (
        concat(hits[name], coalesce(name, array())) for name in array_fields
    )
    hits = hits.withField("spans", sort_array(spans))
    hits = hits.withField("item_ids", sort_array(array_distinct(item_ids)))
    scanned = join_lookup(scanned, extra_hits, ["row_key"], "left", hot_keys=False)
    return scanned.select("row", hits.alias("hits"))


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[pa.Table]:
    """Yield benchmark items in shards of bounded size. Always yields at least one shard."""
    items = benchmark.select(col("item_id").cast("string"), text_or_empty())
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    num_shards = (items.agg(F.sum(item_bytes)).first()[0] or 0) // shard_bytes + 1
    if num_shards == 1:
        yield items.toArrow()
        return
    items = materialize(
        with_running_aggregates(
            items.distinct(), [], items.columns, sums={"before": item_bytes}
        )
    )
    for shard in range(num_shards):
        yield items.where(floor(col("before") / shard_bytes) == shard).toArrow()


def _match_ngrams(ngram_index: "_Windows") -> Column:
    @arrow_udf(_HITS_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [ngram_index.hits(batch) for _, batch in iter_text_slices(texts)]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a filter and run it twice.
    return search.asNondeterministic()(text_or_empty()).alias("hits")


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted, possibly overlapping spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(word_count.alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("words"), zero.alias("reach")), add_span)[
        "words"
    ]


class _Windows:
    """A searchable index of the word n-grams in a benchmark shard.

    Words are encoded as vocabulary indices, so token IDs never collide. Each n-gram length has its
    own matcher, so one short item does not reduce the shift distance for all patterns.
    """

    def __init__(self, items: pa.Table, window_words: int) -> None:
        item_ids = items["item_id"].combine_chunks()
        self._item_ids = item_ids.unique().drop_null().sort()
        item_indices = pc.index_in(item_ids, self._item_ids).fill_null(-1).to_numpy()
        words = split_words(
            items["text"].cast(pa.large_string()).combine_chunks(), ALPHANUMERIC
        )
        self._vocabulary, token_ids = words.distinct()

        lengths = np.minimum(words.counts, window_words)
        self._groups = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            counts = np.where(lengths == length, words.counts - length + 1, 0)
            ngrams = np.lib.stride_tricks.sliding_window_view(
                token_ids.astype(np.int32), length
            )
            ngrams = ngrams[concat_ranges(words.bounds[:-1], counts)]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            source_items = np.repeat(item_indices, counts)
            pattern_ids, source_items = _distinct_pairs(
                pattern_ids.ravel()[source_items >= 0], source_items[source_items >= 0]
            )
            self._groups.append(
                (
                    WuManber(patterns),
                    _list_bounds(pattern_ids, len(patterns)),
                    source_items,
                )
            )

    def hits(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched spans and matching item IDs for each text."""
        words = split_words(texts, ALPHANUMERIC)
        token_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        matches = [np.empty((3, 0), np.int64)]
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for matcher, item_offsets, source_items in self._groups:
            starts, pattern_ids = matcher.find(token_ids)
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + matcher.length <= words.bounds[text_indices + 1]
            matches.append(
                np.stack([starts, starts + matcher.length, text_indices])[:, in_bounds]
            )
            text_indices, pattern_ids = _distinct_pairs(
                text_indices[in_bounds], pattern_ids[in_bounds]
            )
            counts = item_offsets[pattern_ids + 1] - item_offsets[pattern_ids]
            item_indices = source_items[
                concat_ranges(item_offsets[pattern_ids], counts)
            ]
            text_item_pairs.append(
                np.stack([np.repeat(text_indices, counts), item_indices])
            )

        text_indices, item_indices = _distinct_pairs(*np.hstack(text_item_pairs))
        item_ids = self._item_ids.take(item_indices)
        item_ids = pa.ListArray.from_arrays(
            _list_bounds(text_indices, len(texts)), item_ids
        )
        spans = _merge_spans(np.hstack(matches), words.bounds)
        field_names = ["n_words", "spans", "item_ids"]
        return pa.StructArray.from_arrays([words.counts, spans, item_ids], field_names)


def _merge_spans(matches: np.ndarray, text_offsets: np.ndarray) -> pa.ListArray:
    """Merge overlapping matches into spans, with word indices relative to each text."""
    starts, ends, text_indices = matches[:, np.argsort(matches[0])]
    max_ends = np.maximum.accumulate(ends)
    is_start = starts >= np.concatenate([[0], max_ends])[:-1]
    is_end = np.roll(is_start, -1)
    base_offsets = text_offsets[text_indices[is_start]]
    spans = [starts[is_start] - base_offsets, max_ends[is_end] - base_offsets]
    spans = pa.StructArray.from_arrays(spans, ["start", "end"])
    return pa.ListArray.from_arrays(
        _list_bounds(text_indices[is_start], len(text_offsets) - 1), spans
    )


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort pairs from two parallel arrays of non-negative 32-bit integers."""
    return np.divmod(np.unique(major.astype(np.int64) << 32 | minor), 2**32)


def _list_bounds(parent_indices: np.ndarray, num_lists: int) -> np.ndarray:
    return counts_to_offsets(np.bincount(parent_indices, minlength=num_lists)).astype(
        np.int32
    )
