"""Scoring and ranking the target brands for every modelled customer.

The candidates are the resolved targets that have a factor vector. Every customer's list holds all
of them, so they always fit where one row does: a subquery gathers them into one array, and each
customer row is scored against it and sorted in place. No customer-brand pairs are joined or
shuffled, and the plan is the same for any number of candidates.

Order: descending score, ties by ascending brand_id. Nothing is cut off and brands the
customer already bought stay in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandscope.functions.columns import standin_brand_factors, standin_customer_factors


def standin_factors(filtered: DataFrame, rank: int = 4) -> tuple[DataFrame, DataFrame]:
    """Exact integer stand-in factors for the customers and brands of the filtered train
    split: (cust_id, features) and (brand_id, features), features array<double>."""
    train = filtered.where(F.col("split") == "train")
    customers = train.select("cust_id").distinct().select(
        "cust_id", standin_customer_factors(F.col("cust_id"), rank).alias("features"))
    brands = train.select("brand_id").distinct().select(
        "brand_id", standin_brand_factors(F.col("brand_id"), rank).alias("features"))
    return customers, brands


def target_factors(brand_factors: DataFrame, targets: DataFrame) -> DataFrame:
    """Brand vectors of resolved targets that have one: the ranking candidates."""
    return brand_factors.join(F.broadcast(targets.select("brand_id")), "brand_id", "left_semi") \
        .select("brand_id", F.col("features").cast("array<double>").alias("features"))


def rank_arrays(customer_factors: DataFrame, candidates: DataFrame,
                id_col: str = "cust_id") -> DataFrame:
    """One row per customer with a vector: ``id_col`` and ``ranked``, an array of
    (brand_id, score) best first."""
    first = candidates.select(F.size("features")).first()
    listed = candidates.select(F.struct("brand_id", F.col("features").cast("array<double>").alias("g")).alias("c")) \
        .agg(F.collect_list("c").alias("all")).scalar()

    def scored(candidate: Column) -> Column:
        score = F.lit(0.0)
        for j in range(first[0] if first else 0):
            score = score + F.col("f")[j] * candidate["g"][j]
        return F.struct((-score).alias("less"), candidate["brand_id"].alias("brand_id"), score.alias("score"))

    customers = customer_factors.select(id_col, F.col("features").cast("array<double>").alias("f"), listed.alias("all"))
    ordered = customers.select(id_col, F.sort_array(F.transform("all", scored)).alias("r"))
    return ordered.select(id_col, F.arrays_zip("r.brand_id", "r.score")
                          .cast("array<struct<brand_id: int, score: double>>").alias("ranked"))


def rank_long(ranked: DataFrame, id_col: str = "cust_id") -> DataFrame:
    """Long form of ``rank_arrays``: one row per customer and brand with score and pos."""
    # The outer form keeps Spark from scoring twice, once to look for empty lists.
    return ranked.select(id_col, F.posexplode_outer("ranked").alias("pos", "r")).where("r IS NOT NULL").select(
        id_col, F.col("r.brand_id").alias("brand_id"), F.col("r.score").alias("score"),
        F.col("pos").cast("int").alias("pos"))


def ranked_ids(ranked: DataFrame) -> DataFrame:
    """cust_id and the ranked brand ids, best first."""
    return ranked.select("cust_id", F.col("ranked.brand_id").alias("ranked_ids"))


def top_k(ranked: DataFrame, k: int = 10) -> DataFrame:
    """The first k ranked brands per customer: cust_id, pos, brand_id, score."""
    return rank_long(ranked.select("cust_id", F.slice("ranked", 1, k).alias("ranked")))


def audience_sizes(ranked: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per candidate: customers ranking it first, in the top three and in the top ten.

    Only the first ten positions of each ranking are exploded, and counting aggregates
    partially before the shuffle on brand_id.
    """
    head = top_k(ranked, 10)
    counts = head.groupBy("brand_id").agg(
        F.count_if(F.col("pos") == 0).alias("n_first"),
        F.count_if(F.col("pos") < 3).alias("n_top3"),
        F.count_if(F.col("pos") < 10).alias("n_top10"))
    return (F.broadcast(candidates.select("brand_id")).join(counts, "brand_id", "left")
            .select("brand_id",
                    F.coalesce("n_first", F.lit(0)).cast("long").alias("n_first"),
                    F.coalesce("n_top3", F.lit(0)).cast("long").alias("n_top3"),
                    F.coalesce("n_top10", F.lit(0)).cast("long").alias("n_top10")))
