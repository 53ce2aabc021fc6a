"""Fixed-size bitmaps of 64-bit hashes, small enough for every task at any table size.

A bitmap answers whether a hash may be in a set: always yes for members, and seldom yes for
others while the set is small against ``2 ** BITS``. A fuller bitmap lets more rows through to
the exact step that follows; it never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27
_SHIFT = np.uint64(64 - BITS)


def bitmap(hashes: DataFrame) -> np.ndarray:
    """The bitmap of the one column of ``hashes``, as ``2 ** BITS / 8`` bytes."""
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - BITS) + 1
    blocks = hashes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("block")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    found = np.zeros((2 ** BITS // 8 // 4096, 4096), np.uint8)
    for row in blocks.toLocalIterator():
        found[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def may_contain(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set."""
    slot = hashes >> _SHIFT
    return (found[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


def possible_members(rows: DataFrame, column: str, hashes: DataFrame) -> DataFrame:
    """The rows whose ``column`` may be among ``hashes``, found without a shuffle of the rows."""
    shared = rows.sparkSession.sparkContext.broadcast(bitmap(hashes))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(shared.value, batch.column(column).to_numpy().view(np.uint64))))

    return rows.mapInArrow(keep, rows.schema)
