"""Frequency filters: resolve the target list, drop low-volume brands (targets always
survive), then drop customers who bought too few kept brands.

Both thresholds are strict and judged on the train split only; each filter runs once and
brand totals are not recomputed after it (``iterate_core_filter`` repeats them instead).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandscope.functions.ids import kth_smallest
from brandscope.operators.joins import bounded_broadcast

DEFAULT_BRAND_QUANTILE = 0.25
DEFAULT_CUSTOMER_THRESHOLD = 3


def resolve_targets(target_names: DataFrame, brands: DataFrame) -> DataFrame:
    """Targets found, by exact name, in the brand dictionary: brand_name, brand_id.

    Unknown names vanish and a name listed twice counts once (semi join against the
    fixed-size target list, which is broadcast). The number of rows is N, the divisor of
    every percentile rank.
    """
    return brands.join(F.broadcast(target_names.distinct()), "brand_name", "left_semi") \
        .select("brand_name", "brand_id")


def brand_totals(encoded: DataFrame) -> DataFrame:
    """Sum of train txn per brand (negative and zero counts included)."""
    return (encoded.where(F.col("split") == "train")
            .groupBy("brand_id").agg(F.sum("txn").alias("total_txn")))


def quantile_rank(q: float, n: int) -> int:
    """1-based rank of the smallest value with at least a share ``q`` of n values at or below it."""
    return max(1, math.ceil(Fraction(str(q)) * n))


def brand_thresholds(totals: DataFrame, quantiles: list[float]) -> dict[float, float | None]:
    """Exact thresholds: for each q, the smallest total with at least a share q of brands
    at or below it (a value of the data, so a brand can sit exactly on it)."""
    n = totals.count()
    if n == 0:
        return {q: None for q in quantiles}
    ranks = {q: quantile_rank(q, n) for q in quantiles}
    values = kth_smallest(totals, "total_txn", "brand_id", list(ranks.values()), known_rows=n)
    return {q: values.get(r) for q, r in ranks.items()}


def brand_threshold(totals: DataFrame, quantile: float = DEFAULT_BRAND_QUANTILE) -> float | None:
    return brand_thresholds(totals, [quantile])[quantile]


def frequent_brands(totals: DataFrame, threshold: float | None) -> DataFrame:
    """Brands whose train total is strictly above the threshold, with the threshold."""
    if threshold is None:
        return totals.where(F.lit(False)).select(
            "brand_id", "total_txn", F.lit(None).cast("double").alias("threshold"))
    return totals.where(F.col("total_txn") > F.lit(threshold)).select(
        "brand_id", "total_txn", F.lit(float(threshold)).alias("threshold"))


def kept_brands(totals: DataFrame, threshold: float | None, targets: DataFrame) -> DataFrame:
    """Frequent brands plus every resolved target: brand_id, is_frequent, is_target."""
    frequent = frequent_brands(totals, threshold).select(
        "brand_id", F.lit(True).alias("is_frequent"))
    target_ids = targets.select("brand_id", F.lit(True).alias("is_target"))
    return (frequent.join(target_ids, "brand_id", "full")
            .select("brand_id",
                    F.coalesce("is_frequent", F.lit(False)).alias("is_frequent"),
                    F.coalesce("is_target", F.lit(False)).alias("is_target")))


def filter_by_brands(interactions: DataFrame, kept: DataFrame, n_brands: int) -> DataFrame:
    """Interactions of kept brands (both splits). ``n_brands`` bounds the kept set's size."""
    kept_ids = bounded_broadcast(kept.select("brand_id"), n_brands)
    return interactions.join(kept_ids, "brand_id", "left_semi") \
        .select("split", "cust_id", "brand_id", "txn")


def customer_activity(brand_filtered: DataFrame, measure: str = "brands") -> DataFrame:
    """Per customer with brand-filtered train rows: n_brands (rows, i.e. distinct brands,
    since pairs are unique) or, with ``measure='txn'``, total_txn."""
    train = brand_filtered.where(F.col("split") == "train")
    if measure == "txn":
        return train.groupBy("cust_id").agg(F.sum("txn").alias("total_txn"))
    return train.groupBy("cust_id").agg(F.count(F.lit(1)).alias("n_brands"))


def split_customers(activity: DataFrame, threshold: int = DEFAULT_CUSTOMER_THRESHOLD) -> DataFrame:
    """Flag customers as selected (n_brands strictly above the threshold) or excluded."""
    return activity.select("cust_id", "n_brands",
                           (F.col("n_brands") > F.lit(threshold)).alias("selected"))


def filter_by_customers(interactions: DataFrame, flags: DataFrame) -> DataFrame:
    """Interactions of selected customers (both splits); a shuffle semi join on cust_id,
    because the selected set grows with the data."""
    selected = flags.where("selected").select("cust_id")
    return interactions.join(selected, "cust_id", "left_semi") \
        .select("split", "cust_id", "brand_id", "txn")


@dataclass(frozen=True)
class CoreFilterResult:
    interactions: DataFrame
    rounds: int


def iterate_core_filter(encoded: DataFrame, threshold: float | None, targets: DataFrame,
                        n_brands: int, customer_threshold: int = DEFAULT_CUSTOMER_THRESHOLD
                        ) -> CoreFilterResult:
    """Repeat the brand filter (fixed threshold, recomputed totals) and the customer filter
    until a round removes nothing. Each round's result is checkpointed so the plan does not
    grow with the number of rounds; a round's row count decides whether to stop. Every round
    but the last removes rows, so this ends however many rounds it takes.
    """
    from brandscope.session import cut_lineage

    current = cut_lineage(encoded.select("split", "cust_id", "brand_id", "txn"))
    size = current.count()
    rounds = 0
    while True:
        rounds += 1
        totals = brand_totals(current)
        kept = kept_brands(totals, threshold, targets)
        by_brand = filter_by_brands(current, kept, n_brands)
        flags = split_customers(customer_activity(by_brand), customer_threshold)
        nxt = cut_lineage(filter_by_customers(by_brand, flags))
        new_size = nxt.count()
        current = nxt
        if new_size == size:
            return CoreFilterResult(current, rounds)
        size = new_size


def threshold_sensitivity(encoded: DataFrame, totals: DataFrame, targets: DataFrame,
                          quantiles: list[float], n_brands: int,
                          customer_threshold: int = DEFAULT_CUSTOMER_THRESHOLD) -> DataFrame:
    """For each brand quantile q: the threshold, kept brands, selected customers and
    filtered train rows, all in one pass over the train split.

    Each brand carries one kept flag per q (a table of one row per brand, broadcast when
    its size allows); each customer's kept-brand count is then computed for every q at
    once, so the matrix is read once however many thresholds are compared.
    """
    thresholds = brand_thresholds(totals, list(quantiles))
    is_target = F.col("_t").isNotNull()
    flags = []
    for q in quantiles:
        t = thresholds[q]
        frequent = F.lit(False) if t is None else (F.col("total_txn") > F.lit(float(t)))
        flags.append((frequent | is_target).alias(f"k{len(flags)}"))
    brand_flags = (totals.join(F.broadcast(targets.select("brand_id", F.lit(1).alias("_t"))),
                               "brand_id", "left")
                   .select("brand_id", *flags))
    brand_flags = cut_lineage_small(brand_flags)
    n_q = len(quantiles)
    kept_counts = brand_flags.agg(*[F.count_if(f"k{i}").alias(f"n{i}") for i in range(n_q)])
    train = encoded.where(F.col("split") == "train").join(
        bounded_broadcast(brand_flags, n_brands), "brand_id", "inner")
    per_customer = train.groupBy("cust_id").agg(
        *[F.count_if(f"k{i}").alias(f"c{i}") for i in range(n_q)])
    survivors = per_customer.agg(
        *[F.count_if(F.col(f"c{i}") > customer_threshold).alias(f"s{i}") for i in range(n_q)],
        *[F.coalesce(F.sum(F.when(F.col(f"c{i}") > customer_threshold, F.col(f"c{i}"))),
                     F.lit(0)).alias(f"r{i}") for i in range(n_q)]).first()
    kept = kept_counts.first()
    rows = [(float(q), thresholds[q], int(kept[f"n{i}"]), int(survivors[f"s{i}"]),
             int(survivors[f"r{i}"])) for i, q in enumerate(quantiles)]
    spark = encoded.sparkSession
    return spark.createDataFrame(
        rows, "q double, threshold double, n_kept long, n_selected long, n_train long")


def cut_lineage_small(df: DataFrame) -> DataFrame:
    from brandscope.session import cut_lineage
    return cut_lineage(df)


def breadth_histogram(activity: DataFrame) -> DataFrame:
    """Customers per activity value and customers with at least that activity.

    The histogram has one row per distinct activity value (bounded by the number of
    brands), so the running total is computed over that small table.
    """
    from pyspark.sql.window import Window

    hist = activity.groupBy("n_brands").agg(F.count(F.lit(1)).alias("n_customers"))
    running = Window.orderBy(F.col("n_brands").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return hist.select("n_brands", F.col("n_customers").cast("long"),
                       F.sum("n_customers").over(running).cast("long").alias("n_at_least"))
