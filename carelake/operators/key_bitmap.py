"""A bitmap of keys that tells which rows can match them.

It has a limited number of words, so it can be broadcast however many keys
there are. A row whose key isn't among them is seldom taken for a match, and a
match is never missed. Keys are given as 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD, _BITS = "_bitmap_word", "_bitmap_bits"


def _word(hashed: Column, words: int) -> Column:
    return F.pmod(hashed, F.lit(words)).cast("int")


def _mask(hashed: Column) -> Column:
    """Two bits of a word: few other keys have both."""
    one, other = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(hashed, n).bitwiseAND(F.lit(63)).cast("int")) for n in (32, 38)]
    return one.bitwiseOR(other)


def key_matches(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column, words: int, how: str = "left_semi") -> DataFrame:
    """The rows whose key can be among the ``wanted`` ones; with ``left_anti`` for ``how``, all others."""
    bits = wanted.groupBy(_word(wanted_key, words).alias(_WORD)).agg(F.bit_or(_mask(wanted_key)).alias(_BITS))
    return rows.join(F.broadcast(bits), (_word(key, words) == F.col(_WORD)) & (F.col(_BITS).bitwiseAND(_mask(key)) == _mask(key)), how)
