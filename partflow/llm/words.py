"""Vectorized tokenization and substring hashing, without allocating a Python object per word.

Texts are processed in slices of a few MiB, so a task's memory usage depends on its longest text
rather than its partition size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 * 1024 * 1024

_BYTES = np.arange(256)
# Masks of valid word bytes: everything but ASCII whitespace, or alphanumerics plus all non-ASCII.
NOT_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# Odd 64-bit multipliers: the golden ratio, and one from the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.LargeStringArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def distinct(self) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp)


def iter_text_slices(
    texts: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row_slice, texts)`` chunks of about ``size`` bytes.

    Individual texts are never split, and nulls become empty strings.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = bytes_and_offsets(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop), texts[start:stop]
        start = stop


def bytes_and_offsets(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and zero-based offsets, including the end offset."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.LargeStringArray, alphabet: np.ndarray, lower: bool = True
) -> Words:
    """Split texts into maximal runs of ``alphabet`` bytes. ``lower`` lowercases ASCII only."""
    data, offsets = bytes_and_offsets(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(raw.translate(alphabet.tobytes()), bool)
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_start = in_word & ~prev_in_word[:-1]
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(in_word & np.append(is_start[1:] | ~in_word[1:], True)) + 1

    table = bytes(range(256)).lower() if lower else None
    word_bytes = raw.translate(table, bytes(_BYTES[~alphabet].tolist()))
    buffers = pa.py_buffer(counts_to_offsets(ends - starts)), pa.py_buffer(word_bytes)
    values = pa.LargeStringArray.from_buffers(len(starts), *buffers)
    return Words(values, np.searchsorted(starts, offsets))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a fast, stable ``argsort``. Each value and its index must fit in 63 bits combined."""
    index_bits = len(values).bit_length()
    return np.sort(values.astype(np.int64) << index_bits | np.arange(len(values))) & (
        2**index_bits - 1
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. ``bounds`` must span the array; segments may be empty."""
    sums = np.zeros(len(bounds) - 1)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.float64)
    return sums


def mix_hash(values: np.ndarray, salt: int | np.ndarray = 0) -> np.ndarray:
    """Hash integers with ``salt``, mixing so that any subset of the output bits is usable."""
    mixed = values.astype(np.uint64) * np.uint64(_HASH_BASE) + np.asarray(salt).astype(
        np.uint64
    )
    mixed ^= mixed >> np.uint64(31)
    mixed *= _HASH_MIX_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


class SliceHasher:
    """Compute polynomial hashes of arbitrary slices of a byte array.

    Intended for feature hashing. Collisions are possible, so equal hashes do not prove equality.
    """

    def __init__(self, data: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(data) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers * (data + np.uint64(1)), out=self._sums[1:])

    def __call__(
        self, starts: np.ndarray, ends: np.ndarray, salt: int = 0
    ) -> np.ndarray:
        return mix_hash(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts], salt
        )
