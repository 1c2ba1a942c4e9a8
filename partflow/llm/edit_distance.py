"""Bounded edit distances, implemented as column expressions.

Small limits use the Myers (1999) recurrence on the diagonal band from Hyyrö, "A
Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003). The band fits in
one 64-bit word, so the strings can be any length.

Arbitrary limits track only the furthest-reaching cell on each diagonal per edit count (Ukkonen,
"Algorithms for Approximate String Matching", 1985), skipping over matching substrings.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bitwise_not,
    call_function,
    encode,
    get,
    getbit,
    greatest,
    least,
    left,
    lit,
    octet_length,
    reverse,
    right,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from partflow.llm.expressions import indices, let, powers_of_two

MAX_EDITS = 30
UTF32_BYTES = 4

# Unrelated positions in two texts rarely match for this many characters. Must be a power of two.
_SHORT_MATCH_LENGTH = 16


def banded_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in characters, or null if it exceeds ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(
            f"max_edits must be from 0 to {MAX_EDITS}, for the band to fit one word"
        )

    def compute_distance(*substrings: Column) -> Column:
        char_arrays = array(*(array_remove(split(s, ""), "") for s in substrings))
        return let(
            char_arrays,
            lambda pair: _bit_parallel_edit_distance(pair[0], pair[1], max_edits),
        )

    return when(
        F.abs(F.length(a) - F.length(b)) <= max_edits,
        _measure_without_common_affixes(a, b, compute_distance),
    )


def bounded_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Return the Levenshtein distance, or null if it exceeds a per-row ``max_edits`` of any size.

    The cost is quadratic in the number of edits, whereas Spark's ``levenshtein`` is quadratic in
    the string length, even with a threshold.
    """

    def compute_distance(a: Column, b: Column, limit: Column) -> Column:
        length_diff = ((octet_length(b) - octet_length(a)) / UTF32_BYTES).cast("int")
        distance = let(
            length_diff, lambda target: _diagonal_edit_distance(a, b, target, limit)
        )
        return when(F.abs(length_diff) <= limit, distance)

    a_utf32 = encode(a, "UTF-32")
    b_utf32 = encode(b, "UTF-32")
    return let(
        a_utf32,
        lambda a: let(b_utf32, lambda b: compute_distance(a, b, max_edits.cast("int"))),
    )


def _diagonal_edit_distance(
    a: Column, b: Column, target: Column, limit: Column
) -> Column:
    """Advance a wavefront one edit at a time until it reaches the end of diagonal ``target``.

    On diagonal ``d``, ``b`` is ``d`` characters ahead. A wavefront stores a byte position in ``a``
    for each diagonal starting at ``first``. Diagonals that cannot reach the target within the
    remaining edits are pruned.
    """

    def make_wavefront(edits: Column, first: Column, positions: Column) -> Column:
        return struct(
            edits.alias("edits"), first.alias("first"), positions.alias("positions")
        )

    def has_reached_end(state: Column) -> Column:
        return get(state["positions"], target - state["first"]) > octet_length(a)

    def step(state: Column, edits: Column) -> Column:
        first = greatest(-edits, target - limit + edits)
        last = least(edits, target + limit - edits)

        def apply_edit(previous: Column) -> Column:
            def get_furthest_position(i: Column) -> Column:
                replaced_or_deleted = greatest(get(previous, i), get(previous, i + 1))
                return greatest(get(previous, i - 1), replaced_or_deleted + UTF32_BYTES)

            return transform(
                sequence(first - state["first"], last - state["first"]),
                get_furthest_position,
            )

        shifts = sequence(first * UTF32_BYTES, last * UTF32_BYTES, lit(UTF32_BYTES))
        starts = let(state["positions"], apply_edit)
        positions = zip_with(
            starts, shifts, lambda start, shift: _find_match_end(a, b, start, shift)
        )
        return when(has_reached_end(state), state).otherwise(
            make_wavefront(edits, first, positions)
        )

    def extract_distance(state: Column) -> Column:
        return when(has_reached_end(state), state["edits"])

    zero, one = lit(0), lit(1)
    initial_state = make_wavefront(zero, zero, array(_find_match_end(a, b, one, zero)))
    return aggregate(
        F.slice(sequence(zero, limit), 2, limit), initial_state, step, extract_distance
    )


def _find_match_end(a: Column, b: Column, start: Column, shift: Column) -> Column:
    """Find the first mismatch at or after ``start`` between ``a`` and ``b`` offset by ``shift`` bytes.

    If they match until both end, return an unspecified position past the end.
    """

    def bytes_match(position: Column, size: Column) -> Column:
        return substring(a, position, size) == substring(b, position + shift, size)

    def prefix_matches(num_chars: int) -> Column:
        return bytes_match(start, lit(num_chars * UTF32_BYTES))

    def binary_search(max_chars: Column) -> Column:
        def advance(position: Column, bit: Column) -> Column:
            size = call_function("shiftleft", lit(UTF32_BYTES), bit)
            return when(bytes_match(position, size), position + size).otherwise(
                position
            )

        return aggregate(
            sequence(F.length(F.bin(max_chars)) - 1, lit(0)), start, advance
        )

    end = binary_search(shiftright(octet_length(a), 2))
    end = _if_else(
        prefix_matches(_SHORT_MATCH_LENGTH),
        end,
        binary_search(lit(_SHORT_MATCH_LENGTH - 1)),
    )
    for num_chars in (2, 1):
        end = _if_else(
            prefix_matches(num_chars + 1), end, start + num_chars * UTF32_BYTES
        )
    return _if_else(prefix_matches(1), end, start)


def _if_else(condition: Column, then: Column, otherwise: Column) -> Column:
    return call_function("if", condition, then, otherwise)


def _measure_without_common_affixes(
    a: Column, b: Column, distance_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``distance_fn`` to two strings after stripping their common prefix and suffix."""
    min_length = least(F.length(a), F.length(b))

    def bind_prefix_length(prefix_len: Column) -> Column:
        def compute_distance(suffix_len: Column) -> Column:
            substrings = (
                substr(s, prefix_len + 1, F.length(s) - prefix_len - suffix_len)
                for s in (a, b)
            )
            return distance_fn(*substrings)

        return let(
            common_affix_length(a, b, right, min_length - prefix_len), compute_distance
        )

    return let(common_affix_length(a, b, left, min_length), bind_prefix_length)


def common_affix_length(
    a: Column, b: Column, affix_fn: Callable[[Column, Column], Column], limit: Column
) -> Column:
    """Binary search for the length of the common prefix or suffix, which contributes no edits."""

    def try_extend(length: Column, step: Column) -> Column:
        candidate = length + step
        return when(
            (candidate <= limit) & (affix_fn(a, candidate) == affix_fn(b, candidate)),
            candidate,
        ).otherwise(length)

    return aggregate(reverse(powers_of_two(limit)), lit(0), try_extend)


def _bit_parallel_edit_distance(
    row_chars: Column, col_chars: Column, max_edits: int
) -> Column:
    """Evaluate the band column by column. In column ``j``, bit ``k`` is row ``j - max_edits + k``.

    ``vp`` and ``vn`` are the positive and negative vertical delta vectors (state fields ``rising``
    and ``falling``), marking cells that are one more or one less than the cell above. The score
    tracks the diagonal ending in the last cell, along which it never decreases.
    """
    width = 2 * max_edits + 1
    band_mask = 2**width - 1
    padding_mask = 2**max_edits - 1
    length_diff = F.size(row_chars) - F.size(col_chars)

    def build_match_mask(j: Column) -> Column:
        bits = (
            when(
                get(row_chars, j + (k - max_edits)) == col_chars[j], _long_literal(2**k)
            ).otherwise(_long_literal(0))
            for k in range(width)
        )
        return reduce(operator.add, bits)

    def step(state: Column, match_mask: Column) -> Column:
        vp = state["rising"]
        vn = state["falling"]
        score = state["score"]

        def build_next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(d0.bitwiseOR(vp)))
            shifted_d0 = shiftright(d0, 1)
            next_vp = d0.bitwiseAND(vp).bitwiseOR(bitwise_not(shifted_d0.bitwiseOR(hp)))
            cost = 1 - getbit(d0, max_edits + length_diff)
            return _band_state(
                next_vp.bitwiseAND(band_mask), shifted_d0.bitwiseAND(hp), score + cost
            )

        carry_bits = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
        diagonal_zero = (
            carry_bits.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)
        )
        return when(score > max_edits, state).otherwise(
            let(diagonal_zero, build_next_state)
        )

    def extract_distance(state: Column) -> Column:
        return when(state["score"] <= max_edits, state["score"])

    initial_state = _band_state(
        _long_literal(band_mask - padding_mask),
        _long_literal(padding_mask),
        F.abs(length_diff),
    )
    return aggregate(
        transform(indices(F.size(col_chars)), build_match_mask),
        initial_state,
        step,
        extract_distance,
    )


def _band_state(vp: Column, vn: Column, score: Column) -> Column:
    return struct(vp.alias("rising"), vn.alias("falling"), score.alias("score"))


def _long_literal(bits: int) -> Column:
    return lit(bits).cast("long")
