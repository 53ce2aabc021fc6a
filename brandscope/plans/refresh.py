"""Incremental refresh of pair totals and dictionaries as new extract rows land.

The state is a log of merges. What a delivery brings is kept apart by its parts: the rows of one
source file that landed on one day. A ledger records each part's content, so a merge writes only
the parts that are new or have changed, and a changed part replaces its old share. Merging the same
delivery again therefore changes nothing, and one that has grown counts every row once.

Primary train parties and brands never seen before get ids after the current maximum, in binary
order of the new keys; existing ids never change. A merge writes its ledger entries last. One that
was stopped half-way is invisible until then, and the next merge takes its place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandscope.functions.ids import number_keys
from brandscope.operators import prepare as pr
from brandscope.operators.joins import bounded_broadcast
from brandscope.session import cut_lineage, is_missing_path
from brandscope.sources import feeds

PART = ["feed", "source_file", "day"]
LAYOUT = {
    "ledger": "feed string, source_file string, day date, content string, version int",
    "shares": "feed string, source_file string, day date, split string, party_id string, brand_name string, "
              "txn double, version int",
    "customers": "party_id string, cust_id int, version int",
    "brands": "brand_name string, brand_id int, version int",
}


def delivery_parts(primary_raw: DataFrame, secondary_raw: DataFrame) -> DataFrame:
    """Each part of a delivery with a fingerprint of its rows that doesn't depend on their order."""
    def parts(feed: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.lit(feed).alias("feed"), "source_file", F.to_date("extract_ts").alias("day")).agg(
            F.concat_ws("|", F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).alias("content"))
    return parts("primary", primary_raw).unionByName(parts("secondary", secondary_raw))


class RefreshState:
    """The saved state below ``root``: a folder per table and merge."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, table: str) -> DataFrame:
        """What the finished merges wrote."""
        try:
            rows = self.spark.read.schema(LAYOUT[table]).parquet(f"{self.root}/{table}")
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return self.spark.createDataFrame([], LAYOUT[table])
        return rows if table == "ledger" else rows.where(F.col("version") <= self.version())

    def _write(self, rows: DataFrame, table: str, version: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/version={version}")

    def version(self) -> int:
        """Number of the last finished merge, 0 before the first."""
        return self._read("ledger").agg(F.max("version")).first()[0] or 0

    def merge(self, primary_raw: DataFrame, secondary_raw: DataFrame) -> bool:
        """Merge one delivery of raw rows; returns False when there was nothing new in it."""
        latest = self._read("ledger").groupBy(*PART).agg(F.max_by("content", "version").alias("content"))
        changed = cut_lineage(delivery_parts(primary_raw, secondary_raw).join(latest, [*PART, "content"], "left_anti"))
        if changed.isEmpty():
            return False
        version = self.version() + 1
        rows = feeds.wellformed_rows(primary_raw, secondary_raw, with_meta=True) \
            .withColumn("day", F.to_date("extract_ts")).join(changed.select(*PART), PART, "left_semi")
        self._write(rows.groupBy(*PART, "split", "party_id", "brand_name").agg(F.sum("txn").alias("txn")), "shares", version)

        train = rows.where("feed = 'primary' AND split = 'train'")
        for table, key, id_col in (("customers", "party_id", "cust_id"), ("brands", "brand_name", "brand_id")):
            existing = self._read(table)
            top = existing.agg(F.max(id_col)).first()[0] or 0
            fresh = train.select(key).distinct().join(existing.select(key), key, "left_anti")
            self._write(number_keys(fresh, key, id_col, start=top + 1).df.select(key, id_col), table, version)

        self._write(changed.coalesce(1), "ledger", version)
        return True

    def pairs(self) -> DataFrame:
        """Current totals per split, party and brand: the latest share of every part."""
        current = self._read("ledger").groupBy(*PART).agg(F.max("version").alias("version"))
        return pr.pair_totals(self._read("shares").join(current, [*PART, "version"], "left_semi"))

    def encoded(self) -> DataFrame:
        """Encoded interactions of the current state: split, cust_id, brand_id, txn."""
        brands = self._read("brands")
        size = brands.agg(F.count(F.lit(1)), F.sum(F.octet_length("brand_name"))).first()
        return (self.pairs().join(bounded_broadcast(brands, size[0], size[1] or 0), "brand_name")
                .join(self._read("customers"), "party_id")
                .select("split", "cust_id", "brand_id", "txn"))
