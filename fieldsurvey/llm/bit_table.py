"""A table of bits that tells tasks which ids are worth looking at.

It has a fixed size, so it can be sent to every executor however many ids
there are.  Ids may share a bit: the table lets some others through, and more
of them the fuller it is, but never holds one back.  It spares shuffles and
decides nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 8 MB.
BITS = 1 << 26


def bit_table(ids: DataFrame) -> np.ndarray:
    """The table of the only column (long) of ``ids``."""
    place = ids.toDF("id").select(F.expr(f"pmod(id, {BITS}L)").alias("b")).select(F.expr("b div 64").alias("word"), F.expr("shiftleft(1L, cast(b % 64 as int))").alias("bit"))
    words = place.groupBy("word").agg(F.bit_or("bit").alias("bits")).where("word is not null").toArrow()
    table = np.zeros(BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def may_hold(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids (int64) may be in the table."""
    place = ids & (BITS - 1)
    return (table[place >> 6] >> (place & 63)) & 1 == 1
