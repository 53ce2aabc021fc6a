"""Whom to address for a brand, and which brands go well together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brandscope.functions.matrices import BLOCK_SCORES, candidate_matrix, scores, vectors

AUDIENCE = 1000
# Groups in which the tasks' best are merged before the groups' best meet.
MERGE_GROUPS = 64


def bought_targets(filtered: DataFrame, targets: DataFrame) -> DataFrame:
    """``cust_id, bought``: the target brands that each train customer has an interaction with,
    whatever its count. The list is bounded by the number of targets."""
    marked = filtered.where("split = 'train'").join(
        targets.select("brand_id", F.col("brand_id").alias("target")), "brand_id", "left")
    return marked.groupBy("cust_id").agg(F.collect_set("target").alias("bought"))


def audiences(customer_factors: DataFrame, candidates: DataFrame, bought: DataFrame,
              size: int = AUDIENCE) -> DataFrame:
    """``brand_id, cust_id, pos, score``: for each candidate the ``size`` customers with the
    highest scores who haven't bought it, ties by ascending cust_id.

    Each task keeps its own best for every brand. These are merged in groups and then once more, so
    no step sees all customers of a brand, even if it suits everybody."""
    ids, matrix = candidate_matrix(candidates)
    block = max(1, BLOCK_SCORES // max(1, len(ids)))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int32), np.empty(0)) for _ in ids]
        for batch in batches:
            for part in (batch.slice(at, block) for at in range(0, batch.num_rows, block)):
                customer = part.column("cust_id").to_numpy()
                found = scores(vectors(part.column("f")), matrix)
                owned = part.column("bought")
                row = np.repeat(np.arange(part.num_rows), owned.value_lengths().fill_null(0).to_numpy())
                brand = owned.flatten().to_numpy()
                place = np.minimum(np.searchsorted(ids, brand), len(ids) - 1)
                known = ids[place] == brand if len(ids) else np.zeros(len(brand), bool)
                found[row[known], place[known]] = -np.inf
                for k, (who, score) in enumerate(best):
                    free = found[:, k] > -np.inf
                    who, score = np.concatenate([who, customer[free]]), np.concatenate([score, found[free, k]])
                    order = np.lexsort((who, -score))[:size]
                    best[k] = who[order], score[order]
        for brand, (who, score) in zip(ids, best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(who), brand)), pa.array(who), pa.array(score)],
                                             ["brand_id", "cust_id", "score"])

    customers = customer_factors.join(bought, "cust_id", "left").select(
        "cust_id", F.col("features").cast("array<double>").alias("f"), "bought")
    chosen = customers.mapInArrow(choose, "brand_id int, cust_id int, score double")
    order = [F.col("score").desc(), F.col("cust_id")]
    group = Window.partitionBy("brand_id", F.pmod("cust_id", F.lit(MERGE_GROUPS))).orderBy(*order)
    chosen = chosen.withColumn("pos", F.row_number().over(group)).where(F.col("pos") <= size)
    return chosen.withColumn("pos", F.row_number().over(Window.partitionBy("brand_id").orderBy(*order)) - 1) \
        .where(F.col("pos") < size).select("brand_id", "cust_id", "pos", "score")


def co_purchases(filtered: DataFrame, targets: DataFrame) -> DataFrame:
    """``target_id, brand_id, n_target, n_brand, n_both, lift``: for each target and other brand
    with common train customers, how many there are, and how much more than expected if the two
    were bought independently.

    Each customer pairs their targets, of which there are few, with all their brands. The pairs
    are counted within the tasks before they are shuffled."""
    train = filtered.where("split = 'train'").select("cust_id", "brand_id")
    baskets = train.join(targets.select("brand_id", F.col("brand_id").alias("target")), "brand_id", "left") \
        .groupBy("cust_id").agg(F.collect_set("brand_id").alias("brands"), F.collect_set("target").alias("targets"))
    pairs = baskets.select("brands", F.explode("targets").alias("target_id")) \
        .select("target_id", F.explode("brands").alias("brand_id")) \
        .groupBy("target_id", "brand_id").agg(F.count(F.lit(1)).alias("n_both"))
    customers = train.select("cust_id").distinct().count()
    sizes = train.groupBy("brand_id").agg(F.countDistinct("cust_id").alias("n"))
    return (pairs.where("target_id != brand_id")
            .join(sizes.select(F.col("brand_id").alias("target_id"), F.col("n").alias("n_target")), "target_id")
            .join(sizes.withColumnRenamed("n", "n_brand"), "brand_id")
            .select("target_id", "brand_id", "n_target", "n_brand", "n_both",
                    (F.col("n_both").cast("double") * customers / (F.col("n_target").cast("double") * F.col("n_brand"))).alias("lift")))
