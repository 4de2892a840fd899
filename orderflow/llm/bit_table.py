"""A table of bits that tells most absent hashes from those it was built of.

It lets tasks drop rows before a shuffle whose join would drop them anyway.  Its
size is fixed: the more hashes it holds, the more others it lets through."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32 MB.
TABLE_BITS = 1 << 28


def bit_table(rows: DataFrame, hashed: Column) -> np.ndarray:
    """The bits of all ``hashed`` values (bigint), as 64-bit words."""
    words = (
        rows.select(F.pmod(hashed, F.lit(TABLE_BITS)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash (64 bits, unsigned) is set."""
    bit = hashes % np.uint64(TABLE_BITS)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
