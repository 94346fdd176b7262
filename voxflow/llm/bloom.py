"""A blocked Bloom filter made of plain Spark expressions.

The filter is an array of 64-bit blocks. A key sets a few bits in one block, so a test reads a single
number. The array is built by Spark and reaches the rows as a scalar subquery; its size is fixed by
``bits``, never by the data. A filter that is too small for its keys only lets more false positives
through, which the exact join after it removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _block(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits).cast("int")


def _mask(key: Column) -> Column:
    # SQL's shiftleft takes the bit number from a column; six bits of the key choose each.
    mask = None
    for k in range(4):
        number = F.shiftrightunsigned(key, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), number)
        mask = bit if mask is None else mask.bitwiseOR(bit)
    return mask


def build(keys: DataFrame, column: str, bits: int = 12) -> DataFrame:
    """One row with the filter over the 64-bit hashes in ``column``: 2**bits blocks of 64 bits."""
    key = F.col(column)
    filled = (keys.filter(key.isNotNull()).groupBy(_block(key, bits).alias("block"))
              .agg(F.bit_or(_mask(key)).alias("mask")))
    every = keys.sparkSession.range(0, 1 << bits, 1, 1).select(F.col("id").cast("int").alias("block"))
    cells = every.join(filled, "block", "left").select("block", F.coalesce("mask", F.lit(0)).alias("mask"))
    return cells.agg(F.sort_array(F.collect_list(F.struct("block", "mask"))).alias("cells")).select(
        F.col("cells.mask").alias("blocks"))


def may_contain(blocks: Column, key: Column, bits: int = 12) -> Column:
    """Whether ``key`` may be among the filter's keys: never false for one that is."""
    mask = _mask(key)
    return F.get(blocks, _block(key, bits)).bitwiseAND(mask) == mask
