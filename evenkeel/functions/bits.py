"""Bitsets stored as rows of 64-bit words."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, shiftright

BIT_INDEX_WIDTH = 6
WORD_BITS = 2**BIT_INDEX_WIDTH


def word_index(position: Column) -> Column:
    """Return the index of the word that contains the bit at ``position``."""
    return shiftright(position, BIT_INDEX_WIDTH)


def single_bit(position: Column) -> Column:
    """Return a 64-bit mask with only the bit for ``position`` set."""
    offset = position.bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), offset)


def count_set_bits_by_position(word_col: str) -> Column:
    """Aggregate words into an array with the count of set bits at each position."""
    sums = ", ".join(f"sum(getbit(`{word_col}`, {bit}))" for bit in range(WORD_BITS))
    return expr(f"array({sums})")
