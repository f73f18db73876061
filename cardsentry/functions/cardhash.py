"""The by-card partitioner: Java's ``String.hashCode`` of the card id.

``h = 31*h + u`` over the UTF-16 code units ``u`` of the string, wrapping at
2^32 and read as a signed 32-bit integer.  Spark's own ``hash`` is Murmur3, so
the hash is folded here with ``aggregate`` over the characters.  The fold runs in
the JVM; every step stays below 2^37, so 64-bit arithmetic never overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def _with_unit(h: Column, unit: Column) -> Column:
    return (h * F.lit(31) + unit).bitwiseAND(F.lit(_TWO_32 - 1))


def _with_character(h: Column, character: Column) -> Column:
    """Characters of four UTF-8 bytes are two code units, a surrogate pair."""
    point = F.ascii(character)
    above = point - F.lit(0x10000)
    pair = _with_unit(_with_unit(h, F.shiftright(above, 10) + F.lit(0xD800)), above.bitwiseAND(F.lit(0x3FF)) + F.lit(0xDC00))
    return F.when(F.octet_length(character) < 4, _with_unit(h, point)).otherwise(pair)


def java_string_hash(card: Column | str) -> Column:
    """Signed 32-bit Java string hash of a string column (null stays null)."""
    c = F.col(card) if isinstance(card, str) else card
    unsigned = F.aggregate(F.split(c, ""), F.lit(0).cast("long"), _with_character)
    return F.when(unsigned >= F.lit(_TWO_31), unsigned - F.lit(_TWO_32)).otherwise(unsigned).cast("int")


def card_partition(card: Column | str, n_partitions: int) -> Column:
    """Partition ``|h| mod n`` of the card, the absolute value taken in 64
    bits so that the hash -2^31 maps to a non-negative partition."""
    h = java_string_hash(card).cast("long")
    return (F.abs(h) % F.lit(int(n_partitions))).cast("int")
