"""Dropping most unneeded rows of a wide table before they are shuffled for a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonwise.llm.arrays import column


def sieved(texts: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """``texts`` without most rows whose ``key`` is not among ``wanted``; all others stay.

    One bit per hash of a wanted key, in at most 2^19 rows of 64 bits: this broadcast table has the same
    bound for any corpus. Where it is full it lets every row pass, which the join that follows sorts out.
    """
    bit = lambda name: F.pmod(F.xxhash64(column(name)), F.lit(1 << 25))
    sieve = wanted.select(bit(wanted_key).alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_bit & 63 as int))")).alias("_bits"))
    marked = texts.withColumn("_bit", bit(key)).withColumn("_slot", F.shiftright("_bit", 6)).join(F.broadcast(sieve), "_slot")
    return marked.filter("shiftright(_bits, cast(_bit & 63 as int)) & 1 = 1").select(*(column(c) for c in texts.columns))
