"""Dense, repeatable row numbering without a single-partition window.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` alone leaves gaps. Instead rows are range-partitioned on
the ordering columns and sorted inside each partition; each row records its partition and
its place inside it, and that is written once to the shared folder, so the sampled range
bounds cannot move between the two reads that follow. A tiny per-partition count (one row
per partition, so its size is bounded by the partition count we chose) gives every
partition its starting offset, which is added to the local place. The numbers follow the
global order of the ordering columns, so they do not depend on how the input was
partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandscope.session import cut_lineage

_PID = "__part"
_SEQ = "__seq"

# Largest literal offset table we are willing to inline into a plan (one entry per
# range partition).
MAX_PARTITIONS = 100_000
# When the row count is known in advance, at most this many rows share a range partition
# (one partition needs no sampling job to find range bounds).
ROWS_PER_RANGE = 2_000_000


@dataclass(frozen=True)
class Numbered:
    """A numbered frame together with its row count and the summed size of its string keys
    (and, when asked for, both per value of a grouping column)."""

    df: DataFrame
    count: int
    key_bytes: int
    by_group: dict | None = None


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def number_rows(df: DataFrame, order_cols: list[str], id_col: str, start: int = 1,
                num_partitions: int | None = None, size_col: str | None = None,
                known_rows: int | None = None, group_col: str | None = None) -> Numbered:
    """Number the rows of ``df`` ``start, start+1, ...`` in ascending order of ``order_cols``.

    ``order_cols`` should identify rows uniquely (add a tie-breaker otherwise), so that
    the numbering is repeatable. ``size_col`` names a string column whose total byte size
    is reported, which callers use to decide whether the result may be broadcast. With
    ``known_rows`` the partition count follows the row count (``ROWS_PER_RANGE`` each).
    """
    if num_partitions is None and known_rows is None:
        # Adaptive execution sizes the range partitions from the data (it only merges
        # neighbouring ranges, so the partitions stay in key order).
        ranged = df.repartitionByRange(*order_cols)
    else:
        parts = min(_partitions(df, num_partitions), MAX_PARTITIONS)
        if known_rows is not None:
            parts = max(1, min(parts, -(-known_rows // ROWS_PER_RANGE)))
        ranged = df.repartitionByRange(parts, *order_cols)
    staged = (ranged.sortWithinPartitions(*order_cols)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_SEQ, F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    staged = cut_lineage(staged)

    size_expr = (F.sum(F.octet_length(F.col(size_col))) if size_col else F.lit(0))
    keys = [_PID] + ([group_col] if group_col else [])
    stats = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                      size_expr.alias("bytes")).collect()
    counts: dict = {}
    by_group: dict = {}
    for row in stats:
        counts[row[_PID]] = counts.get(row[_PID], 0) + row["n"]
        if group_col:
            rows, size = by_group.get(row[group_col], (0, 0))
            by_group[row[group_col]] = (rows + row["n"], size + int(row["bytes"] or 0))
    key_bytes = int(sum((row["bytes"] or 0) for row in stats))
    n_parts = (max(counts) + 1) if counts else 0
    offsets, running = [], start
    for pid in range(n_parts):
        offsets.append(running)
        running += counts.get(pid, 0)
    total = running - start

    local = F.col(_SEQ)
    if offsets:
        base: Column = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]),
                                    F.col(_PID) + 1)
    else:
        base = F.lit(start).cast("long")
    numbered = staged.select(*[F.col(c) for c in df.columns],
                             (base + local).cast("int").alias(id_col))
    return Numbered(numbered, total, key_bytes, by_group if group_col else None)


def number_keys(df: DataFrame, key: str, id_col: str, start: int = 1,
                num_partitions: int | None = None) -> Numbered:
    """Dictionary of the distinct values of ``key``, numbered densely in ascending binary order.

    Spark compares strings by their UTF-8 bytes, which is code point order, so the ids do
    not depend on locale or collation settings.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    string_key = dict(df.dtypes).get(key) == "string"
    return number_rows(keys, [key], id_col, start=start, num_partitions=num_partitions,
                       size_col=key if string_key else None)


def kth_smallest(df: DataFrame, value_col: str, tie_col: str, ranks: list[int],
                 known_rows: int | None = None) -> dict[int, float]:
    """Exact order statistics: the value at each 1-based rank in ascending ``value_col``.

    Distributed sort plus offsets (see ``number_rows``); only the requested rows reach the
    driver. ``tie_col`` breaks ties so that range partitions split equal values.
    """
    numbered = number_rows(df.select(value_col, tie_col), [value_col, tie_col], "__rank",
                           known_rows=known_rows)
    wanted = sorted({r for r in ranks if 1 <= r <= numbered.count})
    if not wanted:
        return {}
    rows = numbered.df.where(F.col("__rank").isin(wanted)).select("__rank", value_col).collect()
    return {row["__rank"]: row[value_col] for row in rows}
