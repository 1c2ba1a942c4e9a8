"""Near-duplicate detection by SimHash fingerprints of word shingles."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count

from partflow.llm.corpus import (
    filter_and_deduplicate,
    row_key,
    use_small_batches,
    text_or_empty,
)
from partflow.llm.pigeonring import build_fingerprint_edges
from partflow.llm.words import (
    NOT_SPACE,
    bytes_and_offsets,
    concat_ranges,
    split_words,
    iter_text_slices,
)
from partflow.operators.graphs import connected_components
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 256
) -> DataFrame:
    """Group documents connected by fingerprints within a Hamming distance of ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a signed 64-bit integer),
    ``component_id`` (the group's minimum id, null only if all ids are null) and ``row_key``. Null
    and blank texts have fingerprint 0 and are linked like any others. Duplicate rows get the same
    result, and empty input gives empty output. Fingerprints are deduplicated before the search.
    """
    use_small_batches(docs.sparkSession)
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    hashed_docs = materialize(docs.select("doc_id", fingerprint, row_key()))
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("rows")
        )
    )
    edges = build_fingerprint_edges(
        fingerprints.select("fingerprint"), max_distance, bucket_size
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    roots = roots.union(roots.select("root", "root").distinct())

    linked = materialize(
        join_lookup(fingerprints, roots, ["fingerprint"], hot_keys=False)
    )
    min_ids = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = join_lookup(linked, min_ids, ["root"])
    duplicates = fingerprints.where("rows > 1").select("fingerprint", "first")
    components = linked.select("fingerprint", "component_id").union(duplicates)
    components = components.groupBy("fingerprint").agg(
        F.min("component_id").alias("component_id")
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    labelled = join_lookup(hashed_docs, components, ["fingerprint"], "left")
    return labelled.select("doc_id", "fingerprint", component_id, "row_key")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns.

    A group whose ids are all null keeps one row per distinct text.
    """
    groups = find_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return filter_and_deduplicate(docs, groups.withColumn("kept", is_representative))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time,
    and a text with fewer than ``shingle_words`` words forms a single shingle.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = np.empty(len(texts), np.int64)
        for row_slice, chunk in iter_text_slices(texts):
            fingerprints[row_slice] = _majority_bits(
                *_shingle_hashes(chunk, shingle_words)
            )
        return pa.array(fingerprints)

    return fingerprint(text)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count per text."""
    words = split_words(texts, NOT_SPACE)
    word_bytes, offsets = bytes_and_offsets(words.values)
    joined_words = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
    offsets = offsets + np.arange(len(offsets))

    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, shingle_words), counts)
    spans = zip(offsets[starts].data, (offsets[ends] - 1).data)
    digest = xxhash.xxh64_intdigest
    hashes = (digest(joined_words[start:end], _SEED) for start, end in spans)
    return np.fromiter(hashes, "<u8", len(starts)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Take a bitwise majority vote using per-byte histograms, which is cheaper than bit by bit."""
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
