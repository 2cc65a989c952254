"""Sets of hashed keys in a bitmap of fixed size, small enough to send to every worker.

A bitmap never misses a key that was put in, but holds some that were not. The
operators use it to leave out most of the rows that cannot matter, and decide
exactly later; a fuller bitmap costs time, never results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap, as a power of two: 16 MB.
BITS = 27


def empty_bitmap() -> np.ndarray:
    """A bitmap without keys."""
    return np.zeros(1 << (BITS - 6), np.uint64)


def bitmap(keys: DataFrame, key: str = "key") -> np.ndarray:
    """The bitmap of a column of 64-bit hashes, put together by Spark; at most 2**21 words reach the driver."""
    place = F.shiftrightunsigned(key, 64 - BITS)
    marked = keys.select(F.shiftright(place, 6).cast("int").alias("word"), place.bitwiseAND(63).cast("int").alias("bit"))
    words = marked.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    out = empty_bitmap()
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes a bitmap holds."""
    place = keys >> np.uint64(64 - BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
