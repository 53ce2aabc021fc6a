"""Joins and groupings that follow the size of their tables.

Broadcast only behind a size check.

A side is broadcast when its measured row count (and, for string keys, byte size) is
under the limits below; otherwise it is left to a shuffle join, where adaptive execution
can still switch strategy at run time and split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def bounded_broadcast(df: DataFrame, n_rows: int, n_bytes: int = 0) -> DataFrame:
    """``broadcast(df)`` when the measured size is within the limits, else ``df`` unchanged."""
    if n_rows <= BROADCAST_MAX_ROWS and n_bytes <= BROADCAST_MAX_BYTES:
        return F.broadcast(df)
    return df


# Rows that one task groups at once, so that its memory doesn't grow with the table.
ROWS_PER_TASK = 500_000


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one partition and as many partitions as its rows ask for.

    Grouping by these and any further columns then needs no other shuffle. Small files can hold many
    rows, and the session's number of partitions stays the same however large the table is."""
    return df.repartition(max(1, -(-df.count() // ROWS_PER_TASK)), *keys)
