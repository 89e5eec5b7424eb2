"""Tells rows that a join may need from those that it surely does not, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the table that every task gets. With more keys than that, more rows are taken for possible matches.
SLOTS = 1 << 23


def sieve(rows: DataFrame, key: str, wanted: DataFrame, matching: bool = True) -> DataFrame:
    """The rows whose ``key`` may be in ``wanted``: all that are, and a few others.

    With ``matching=False`` the remaining rows, whose keys are surely not in ``wanted``. Each wanted key sets one
    of ``SLOTS`` bits, so what is broadcast has a fixed greatest size.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    word, bit = F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")
    bits = wanted.select(word.alias("_word"), F.expr("1L").alias("_one"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(_one, _bit)")).alias("_bits"))
    found = F.coalesce(F.getbit("_bits", bit), F.lit(0)) == F.lit(1 if matching else 0)
    return rows.join(F.broadcast(bits), word == F.col("_word"), "left").where(found).select(*rows.columns)
