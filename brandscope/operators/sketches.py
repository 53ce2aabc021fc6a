"""Approximate statistics for very large data: distinct customers per brand (HyperLogLog++),
quantiles of brand totals (Greenwald-Khanna via ``percentile_approx``) and heavy-hitter
brands. Each is a single aggregation whose per-group state has a fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (allowed error is 5%).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
HEAVY_SHARE = 0.01


def approx_customers_per_brand(rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct train parties per brand name (exact string comparison)."""
    train = rows.where(F.col("split") == "train")
    return train.groupBy("brand_name").agg(
        F.approx_count_distinct("party_id", rsd).cast("double").alias("n_parties_est"))


def approx_quantiles(totals: DataFrame, quantiles=QUANTILES,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per q with an approximate quantile of total_txn; each value is a real total."""
    qs = [float(q) for q in quantiles]
    row = totals.agg(F.percentile_approx("total_txn", qs, accuracy).alias("v"))
    return row.select(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                   F.col("v").alias("value")).alias("z")) \
        .select(F.explode("z").alias("z")).select(F.col("z.q").alias("q"),
                                                  F.col("z.value").alias("value"))


def heavy_hitter_brands(rows: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Brands carrying at least ``share`` of all well-formed rows, with their share.

    Counting per brand aggregates partially inside every task, so even a brand holding a
    third of all rows adds one partial count per task to the shuffle; the result is the
    exact share, well inside the allowed estimation error.
    """
    per_brand = rows.groupBy("brand_name").agg(F.count(F.lit(1)).alias("n"))
    total = per_brand.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return per_brand.where(F.lit(False)).select(
            "brand_name", F.lit(0.0).alias("est_share"))
    shares = per_brand.select("brand_name", (F.col("n") / F.lit(float(total))).alias("est_share"))
    return shares.where(F.col("est_share") >= F.lit(share))
