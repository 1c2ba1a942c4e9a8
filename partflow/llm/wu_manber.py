"""Multi-pattern search over a symbol sequence, skipping positions where no pattern can end.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The sequence is
split into lanes that are scanned together, so one NumPy operation advances thousands of cursors.
"""

import numpy as np

from partflow.llm.words import mix_hash

_LANE = 128
_HALF_WORD_BITS = np.uint64(32)


class WuManber:
    """A matcher for distinct, equal-length ``patterns``, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray) -> None:
        num_patterns, self.length = patterns.shape
        self._patterns = patterns
        self._block = min(3, (self.length + 1) // 2)
        symbols = patterns.ravel()
        ends = np.arange(1, num_patterns + 1) * self.length - 1

        # Shift table: how far a cursor can advance before a pattern containing the block could end.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            16 << num_patterns.bit_length(), max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(symbols, ends - shift)] = shift

        keys = self._bucket_keys(symbols, ends)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        ends = self._possible_ends(symbols)
        keys = self._bucket_keys(symbols, ends)
        cursors, limits = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        starts = ends - self.length + 1
        matches = [np.empty((2, 0), np.int64)]
        while (active := cursors < limits).any():
            starts = starts[active]
            cursors = cursors[active]
            limits = limits[active]
            pattern_ids = self._by_key[cursors]
            is_match = np.ones(len(pattern_ids), bool)
            for offset in range(self.length):
                is_match &= (
                    symbols[starts + offset] == self._patterns[pattern_ids, offset]
                )
            matches.append(np.stack([starts[is_match], pattern_ids[is_match]]))
            cursors = np.where(is_match, limits, cursors + 1)
        return tuple(np.hstack(matches))

    def _possible_ends(self, symbols: np.ndarray) -> np.ndarray:
        """Return candidate match ends, where the shift is 0. Most other positions are skipped."""
        cursors = np.arange(self.length - 1, len(symbols), _LANE)
        limits = np.minimum(cursors + _LANE, len(symbols))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(symbols, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidates)

    def _bucket_keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build keys from the suffix block hash (bucket) and the prefix block hash (sub-bucket)."""
        suffix = self._block_hashes(symbols, ends)
        prefix = self._block_hashes(symbols, ends - self.length + self._block)
        return suffix << _HALF_WORD_BITS | prefix >> _HALF_WORD_BITS

    def _slots(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._block_hashes(symbols, ends).view(np.int64) & (
            len(self._shifts) - 1
        )

    def _block_hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = 0
        for offset in range(self._block):
            hashes = mix_hash(symbols[ends - offset], hashes)
        return hashes
