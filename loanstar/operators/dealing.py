"""Dealing rows out by key before they are grouped or sorted.

An aggregate that combines rows before its shuffle holds a whole file split at
once, and adaptive execution then joins small shuffle partitions into few large
ones. Where nearly every row has a key of its own, combining saves little, so
rows are dealt out first and each task groups only its own share. Shares keep
their size when tables grow, and so does the memory that sorting one takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark estimates rows by the size of their compressed files; typed and sorted, they take many times as much.
SHARE_BYTES = 4 << 20
# Estimates from here on stand for rows whose size isn't known.
UNKNOWN_BYTES = 1 << 55
# More tasks than this cost a shuffle more than smaller shares save.
MOST_SHARES = 10_000


def shares(rows: DataFrame) -> int:
    """Into how many partitions to deal `rows`: as many as the session sets for shuffles, or more for large tables."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return usual if size >= UNKNOWN_BYTES else max(usual, min(MOST_SHARES, -(-size // SHARE_BYTES)))


def dealt_by(rows: DataFrame, *keys: str) -> DataFrame:
    """`rows` with those of a key together, over as many partitions as their size asks for."""
    return rows.repartition(shares(rows), *keys)
