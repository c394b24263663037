"""Column expressions for the Levenshtein distance between two strings, in code points."""

from __future__ import annotations

from functools import partial, reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    floor,
    get,
    getbit,
    least,
    left,
    length,
    lit,
    log2,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from roomtally.llm.expressions import let

# The band plus a carry bit must fit in a signed 64-bit integer.
MAX_THRESHOLD = 30


def banded_edit_distance(a: Column, b: Column, threshold: int) -> Column:
    """Return the edit distance, capped at `threshold + 1`.

    Only `2 * threshold + 1` diagonals of the distance matrix matter. The vertical deltas in one
    column of that band are stored in two bit vectors, `up` and `down`, and a few bitwise
    operations advance all of them to the next column (Hyyrö, "A bit-vector algorithm for
    computing Levenshtein and Damerau edit distances", 2003).
    """
    if not 0 <= threshold <= MAX_THRESHOLD:
        raise ValueError(f"The threshold must lie between 0 and {MAX_THRESHOLD}")
    width = 2 * threshold + 1
    band_mask = _long_literal(2**width - 1)
    above_diag_mask = _long_literal(2**threshold - 1)

    def make_state(up: Column, down: Column, distance: Column) -> Column:
        return struct(up.alias("up"), down.alias("down"), distance.alias("distance"))

    def bitwise_nor(x: Column, y: Column) -> Column:
        return x.bitwiseOR(y).bitwiseXOR(band_mask)

    def compute_distance(pair: Column) -> Column:
        length_diff = size(pair.a) - size(pair.b)

        def build_match_mask(char: Column, col_idx: Column) -> Column:
            band_chars = [
                get(pair.a, col_idx + (bit - threshold)) for bit in range(width)
            ]
            bits = [
                when(c == char, _long_literal(2**i)).otherwise(0)
                for i, c in enumerate(band_chars)
            ]
            return reduce(add, bits)

        def advance(state: Column, match_mask: Column) -> Column:
            def update_state(diag_zero: Column) -> Column:
                h_pos = state.down.bitwiseOR(bitwise_nor(diag_zero, state.up))
                h_neg = diag_zero.bitwiseAND(state.up)
                shifted = shiftright(diag_zero, 1)
                up = h_neg.bitwiseOR(bitwise_nor(shifted, h_pos))
                down = shifted.bitwiseAND(h_pos)
                return make_state(
                    up,
                    down,
                    state.distance + 1 - getbit(diag_zero, threshold + length_diff),
                )

            # Find the cells with a zero diagonal delta, i.e. equal to their upper-left neighbour.
            carry_bits = (match_mask.bitwiseAND(state.up) + state.up).bitwiseXOR(
                state.up
            )
            diag_zero = (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(state.down)
                .bitwiseAND(band_mask)
            )
            return when(state.distance > threshold, state).otherwise(
                let(diag_zero, update_state)
            )

        initial_state = make_state(
            band_mask - above_diag_mask, above_diag_mask, F.abs(length_diff)
        )
        final_state = aggregate(
            transform(pair.b, build_match_mask), initial_state, advance
        )
        return least(final_state.distance, lit(threshold + 1))

    trimmed = _strip_prefix_and_reverse(_strip_prefix_and_reverse(_pair_struct(a, b)))
    return let(
        trimmed,
        lambda pair: let(
            _pair_struct(split_chars(pair.a), split_chars(pair.b)), compute_distance
        ),
    )


def _strip_prefix_and_reverse(strings: Column) -> Column:
    """Strip a string pair's common prefix and reverse both. Neither changes the edit distance."""

    def strip_and_reverse(pair: Column, prefix_len: Column) -> Column:
        return _pair_struct(
            *(reverse(substr(text, prefix_len + 1)) for text in (pair.a, pair.b))
        )

    return let(
        strings,
        lambda pair: let(
            common_prefix_length(pair.a, pair.b), partial(strip_and_reverse, pair)
        ),
    )


def signature(text: Column) -> Column:
    """Hash a text's character bigrams to a 64-bit parity mask. One edit flips at most four bits."""

    def hash_bigrams(chars: Column) -> Column:
        def to_bit(char: Column, i: Column) -> Column:
            return call_function(
                "shiftleft", _long_literal(1), F.hash(char, get(chars, i + 1))
            )

        return aggregate(
            transform(chars, to_bit), _long_literal(0), lambda acc, x: acc.bitwiseXOR(x)
        )

    return let(split_chars(text), hash_bigrams)


def common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length in characters of the longest common prefix, using binary search."""

    def binary_search(pair: Column) -> Column:
        def extend_prefix(prefix_len: Column, exponent: Column) -> Column:
            new_len = prefix_len + F.pow(lit(2), exponent).cast("int")
            return when(
                left(pair.a, new_len) == left(pair.b, new_len), new_len
            ).otherwise(prefix_len)

        max_prefix_len = least(length(pair.a), length(pair.b))
        exponents = sequence(floor(log2(max_prefix_len + 1)), lit(0))
        return least(aggregate(exponents, lit(0), extend_prefix), max_prefix_len)

    return let(_pair_struct(a, b), binary_search)


def split_chars(text: Column) -> Column:
    """Split a text into an array of strings, one per code point."""
    return when(text == "", array()).otherwise(split(text, ""))


def _pair_struct(a: Column, b: Column) -> Column:
    return struct(a.alias("a"), b.alias("b"))


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
