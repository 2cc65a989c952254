"""Size-checked broadcast joins.

A side is broadcast only when its size is bounded: either by construction
(seed and generated dimensions, whose row counts follow from parameters) or
by a row count taken before the join. Beyond the limit the join is left to
the planner (sort-merge or shuffled hash join, with AQE able to re-plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast after a count check. Dimension rows are a few
# hundred bytes, so this stays well under executor memory.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_bounded(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a frame whose row count is already known."""
    return F.broadcast(df) if rows <= limit else df


def broadcast_checked(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, int]:
    """Count a small side and hint a broadcast only when it is under the limit.

    Returns the (possibly hinted) frame and its row count.
    """
    rows = df.count()
    return broadcast_bounded(df, rows, limit), rows


#: Words of 64 bits in the filter of ``flag_possible``; few enough to broadcast.
_WORDS = 1 << 20


def flag_possible(rows: DataFrame, keys: DataFrame, on: list[str], flag: str = "possible") -> DataFrame:
    """Add ``flag`` to ``rows``: false where ``keys`` surely has no row with the same values in ``on``.

    Null equals null. Some rows without a match are flagged too, so join those that are flagged; the others
    need not be shuffled. ``keys`` is reduced to a broadcast of bounded size, however many rows it has.
    """
    hashed = F.xxhash64(*on)
    word, bit = F.pmod(hashed, F.lit(_WORDS)).alias("_word"), F.shiftrightunsigned(hashed, 58).cast("int").alias("_bit")
    marks = keys.select(word, bit).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    marked = rows.select("*", word, bit).join(F.broadcast(marks), "_word", "left")
    return marked.withColumn(flag, F.expr("coalesce(getbit(_bits, _bit) = 1, false)")).select(*rows.columns, flag)
