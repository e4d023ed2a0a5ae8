"""A keyed permutation of mixed-radix numbers, implemented using only Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10
# A SHA-512 digest provides 16 bits for each of the 32 symbols in one Feistel half.
MAX_SYMBOLS = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed, format-preserving bijection to an array of at most `MAX_SYMBOLS` ints, each below its radix.

    Symbols at even and odd indices form the two halves of a Feistel network. Each round adds a keyed hash of one half
    to the other, element-wise and modulo the radix, so results always stay in range and no cycle walking is needed.
    """
    rounds = range(ROUNDS - 1, -1, -1) if inverse else range(ROUNDS)

    def apply_round(state: Column, round_idx: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: (i + round_idx) % 2 == 1)
        message = F.concat_ws(
            "|",
            key,
            radices.cast("string"),
            round_idx.cast("string"),
            fixed_half.cast("string"),
        )

        def shift_symbol(digest: Column, symbol: Column, i: Column) -> Column:
            shift = F.conv(
                F.substring(digest, F.shiftright(i, 1) * 4 + 1, 4), 16, 10
            ).cast("int")
            shifted = F.pmod(
                symbol - shift if inverse else symbol + shift, F.get(radices, i)
            )
            return F.when((i + round_idx) % 2 == 0, shifted).otherwise(symbol)

        return let(
            F.sha2(message, 512),
            lambda digest: F.transform(state, lambda s, i: shift_symbol(digest, s, i)),
        )

    return F.aggregate(F.lit(list(rounds)), symbols.cast("array<int>"), apply_round)
