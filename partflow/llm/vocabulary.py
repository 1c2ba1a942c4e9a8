"""Corpus-wide token counts, with a bounded subset of the vocabulary sent to every task.

Texts are split on ASCII whitespace, ASCII-lowercased, and terminated with an end-of-text token.
Each distinct token has a unique rank. Out-of-vocabulary tokens share the rank after the last.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from partflow.llm.words import (
    NOT_SPACE,
    Words,
    counts_to_offsets,
    bytes_and_offsets,
    split_words,
    iter_text_slices,
)
from partflow.operators.materialize import materialize
from partflow.operators.running import with_running_aggregates

# Pseudocount for additive smoothing.
SMOOTHING = 0.5

_MAX_COMMON_TOKEN_BYTES = 64
_LISTED_RANKS = 2**16
_VARINT_BITS = 7
_VARINT_START_FLAG = 2**_VARINT_BITS
_RANKED_TOKEN_FIELDS = [
    StructField("ranks", BinaryType()),
    StructField("rare", ArrayType(StringType())),
]


class Frequencies(NamedTuple):
    """A histogram of token frequencies: distinct ``counts`` and the number of ``types`` with each.

    Counts are in descending order, ending with 0 for the unknown token. A corpus of n tokens has at
    most about sqrt(2n) distinct counts.
    """

    counts: np.ndarray
    types: np.ndarray

    @property
    def unknown(self) -> int:
        """The rank assigned to out-of-vocabulary tokens."""
        return int(self.types.sum()) - 1

    def of(self, ranks: np.ndarray) -> np.ndarray:
        """Return each rank's count, using a lookup table for low ranks and binary search beyond."""
        ends = np.cumsum(self.types)
        lookup = self.counts.repeat(np.diff(np.minimum(ends, _LISTED_RANKS), prepend=0))
        counts = lookup.take(ranks, mode="clip")
        tail_indices = np.flatnonzero(ranks >= _LISTED_RANKS)
        counts[tail_indices] = self.counts[
            np.searchsorted(ends, ranks[tail_indices], "right")
        ]
        return counts


class Vocabulary(NamedTuple):
    """Total and distinct token counts, and the ``rank`` of each ``word``."""

    tokens: int
    types: int
    frequencies: Frequencies
    common: pa.Table
    rare: DataFrame


def build_vocabulary(texts: DataFrame, max_common: int) -> Vocabulary:
    """Count and rank all tokens, collecting at most ``max_common`` short ones to the driver."""
    counts = texts.mapInArrow(_count_tokens, "word STRING, count LONG")
    counts = materialize(counts.groupBy("word").agg(F.sum("count").alias("count")))
    histogram = counts.groupBy("count").agg(count("*").alias("types")).toArrow()
    unique_counts, types = (
        column.to_numpy() for column in histogram.sort_by([("count", "descending")])
    )
    frequencies = Frequencies(np.append(unique_counts, 0), np.append(types, 1))

    words = counts.select("word", (-col("count")).alias("rarity"))
    words = with_running_aggregates(
        words, [], ["rarity", "word"], sums={"rank": lit(1)}
    )
    words = materialize(words.select("word", "rank"))
    is_common = (col("rank") < max_common) & (
        octet_length("word") <= _MAX_COMMON_TOKEN_BYTES
    )
    common = words.where(is_common).toArrow()
    rare = words.where(~is_common)
    return Vocabulary(
        int(unique_counts @ types), int(types.sum()), frequencies, common, rare
    )


def rank_tokens(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with token ranks encoded for :func:`read_ranks`, preserving other columns.

    Only rare tokens are resolved with a join. If one is nevertheless frequent in ``texts``, Spark's
    adaptive skew join handles the hot key.
    """
    passthrough_schema = texts.drop("text").schema
    schema = StructType([*passthrough_schema, *_RANKED_TOKEN_FIELDS])
    tokenized = texts.mapInArrow(
        partial(_rank_common_tokens, common=vocabulary.common), schema
    )
    tokenized = materialize(tokenized.withColumn("row", monotonically_increasing_id()))
    rare_tokens = tokenized.select("row", posexplode("rare").alias("number", "word"))
    rare_ranks = (
        rare_tokens.join(vocabulary.rare, "word").repartition("row").groupBy("row")
    )
    rare_ranks = rare_ranks.agg(collect_list(struct("number", "rank")).alias("found"))
    return tokenized.join(rare_ranks, "row", "left").select(
        *passthrough_schema.names, "ranks", "found"
    )


def read_ranks(batch: pa.RecordBatch, unknown: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode a batch from :func:`rank_tokens` into flat token ranks and per-text offsets."""
    ranks, bounds = _unpack_ranks(batch["ranks"])
    rare_indices = np.flatnonzero(ranks < 0)
    ranks[rare_indices] = unknown
    positions, rare_ranks = (
        column.to_numpy() for column in batch["found"].flatten().flatten()
    )
    sizes = batch["found"].value_lengths().fill_null(0).to_numpy()
    ranks[
        rare_indices[
            np.repeat(np.searchsorted(rare_indices, bounds[:-1]), sizes) + positions
        ]
    ] = rare_ranks
    return ranks, bounds


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            words, counts = _tokenize(texts).values.value_counts().flatten()
            yield pa.record_batch([words.cast(pa.string()), counts], ["word", "count"])


def _rank_common_tokens(
    batches: Iterator[pa.RecordBatch], common: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Look up the ranks of common tokens. Other tokens get rank -1 and are listed in ``rare``."""
    common_words = common["word"].cast(pa.large_string()).combine_chunks()
    common_ranks = common["rank"].to_numpy()
    for batch in batches:
        passthrough_columns = [name for name in batch.schema.names if name != "text"]
        for row_slice, texts in iter_text_slices(batch["text"]):
            words = _tokenize(texts)
            ranks = _look_up_ranks(words, common_words, common_ranks)
            rare_bounds = counts_to_offsets(ranks < 0)[words.bounds].astype(np.int32)
            rare_words = words.values.filter(ranks < 0).cast(pa.string())
            yield pa.record_batch(
                {
                    **{name: batch[name][row_slice] for name in passthrough_columns},
                    "ranks": _pack_ranks(ranks, words.bounds),
                    "rare": pa.ListArray.from_arrays(rare_bounds, rare_words),
                }
            )


def _look_up_ranks(
    words: Words, common_words: pa.Array, common_ranks: np.ndarray
) -> np.ndarray:
    """Return each word's rank, or -1 if it is not in ``common_words``.

    Arrow rebuilds its hash table on every call, so use the slice's small set of distinct words as
    the build side.
    """
    unique_words, indices = words.distinct()
    ranks = np.full(len(unique_words) + 1, -1)
    ranks[
        pc.index_in(common_words, unique_words).fill_null(len(unique_words)).to_numpy()
    ] = common_ranks
    return ranks.take(indices)


def _pack_ranks(ranks: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each text's ranks as varints. The high bit marks the first byte of each rank."""
    sizes = np.maximum(1, -(-np.frexp(ranks + 1)[1] // _VARINT_BITS))
    offsets = counts_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    remaining, positions = ranks + 1, offsets[:-1]
    data[positions] = remaining.astype(np.uint8) | _VARINT_START_FLAG
    while len(pending := np.flatnonzero(remaining >= _VARINT_START_FLAG)):
        remaining = remaining.take(pending) >> _VARINT_BITS
        positions = positions.take(pending) + 1
        data[positions] = remaining.astype(np.uint8) & (_VARINT_START_FLAG - 1)
    buffers = [None, pa.py_buffer(offsets[bounds]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_ranks(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = bytes_and_offsets(packed.cast(pa.large_binary()))
    starts = np.flatnonzero(data >= _VARINT_START_FLAG)
    ranks = data.take(starts).astype(np.int64) - (_VARINT_START_FLAG + 1)
    data = np.append(data, np.uint8(_VARINT_START_FLAG))
    pending = np.flatnonzero(data[1:].take(starts) < _VARINT_START_FLAG)
    byte_index = 1
    while len(pending):
        positions = starts.take(pending) + byte_index
        ranks[pending] += data.take(positions).astype(np.int64) << (
            _VARINT_BITS * byte_index
        )
        pending = pending.compress(data[1:].take(positions) < _VARINT_START_FLAG)
        byte_index = byte_index + 1
    return ranks, np.searchsorted(starts, offsets)


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into words and append an empty end-of-text token, which no word can equal."""
    words = split_words(texts, NOT_SPACE)
    word_bytes, offsets = bytes_and_offsets(words.values)
    offsets = np.insert(offsets, words.bounds[1:], offsets[words.bounds[1:]])
    buffers = pa.py_buffer(offsets), pa.py_buffer(word_bytes)
    values = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
    return Words(values, words.bounds + np.arange(len(words.bounds)))
