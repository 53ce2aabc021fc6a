"""Scoring rankings on the holdout period.

Percentile rank (lower is better): a holdout target's 0-based position in the customer's
ranking divided by N, the number of resolved targets (targets without a vector
included), averaged per customer and then over customers. The history baseline uses the
customer's own train list instead of the model ranking, with N/2 for a brand absent from it.

Hit rate (higher is better), per customer with V the holdout targets, T the train targets
and R_k the first k ranked brands: new rate |(V-T) n R_k| / |V-T|, repeat rate
|V n T n R_k| / |V n T| and overall rate |V n R_k| / |V|, which by default is defined
only when the customer has a repeat brand.

Per-customer work is done inside each customer's row with array functions (the lists are
bounded by the number of targets); only the final means shuffle, after partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brandscope.functions.columns import ACTIVITY_BANDS, HIT_RATE_CUTOFFS, activity_band


def _train(filtered: DataFrame) -> DataFrame:
    return filtered.where(F.col("split") == "train")


def _valid(filtered: DataFrame) -> DataFrame:
    return filtered.where(F.col("split") == "valid")


def restrict_to_targets(interactions: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows of target brands; the target set is fixed-size, so it is broadcast."""
    return interactions.join(F.broadcast(targets.select("brand_id")), "brand_id", "left_semi")


def holdout_target_rows(filtered: DataFrame, targets: DataFrame) -> DataFrame:
    """Filtered validation interactions of resolved targets: cust_id, brand_id, txn."""
    return restrict_to_targets(_valid(filtered), targets).select("cust_id", "brand_id", "txn")


def _position(ids: Column, brand: Column) -> Column:
    """0-based position of ``brand`` in ``ids``, NULL when absent."""
    return (F.nullif(F.array_position(ids, brand), F.lit(0)) - 1).cast("int")


def holdout_positions(holdout: DataFrame, ranked_ids: DataFrame) -> DataFrame:
    """Position of each holdout row's brand in its customer's ranking (NULL when the brand
    has no vector); customers without a ranking have no rows."""
    return (holdout.join(ranked_ids, "cust_id", "inner")
            .select("cust_id", "brand_id", _position(F.col("ranked_ids"), F.col("brand_id"))
                    .alias("pos")))


def customer_percentile_rank(positions: DataFrame, n_targets: int) -> DataFrame:
    """Per customer: mean non-null position / N (NULL if none) and the number of NULLs."""
    return positions.groupBy("cust_id").agg(
        F.try_divide(F.avg("pos"), F.lit(float(n_targets))).alias("pct_rank"),
        F.count_if(F.col("pos").isNull()).alias("n_unranked"))


def train_list_positions(filtered: DataFrame, descending: bool = False,
                         targets: DataFrame | None = None) -> DataFrame:
    """0-based place of each brand in its customer's train list, ordered by txn (ascending
    by default), ties by ascending brand_id; optionally only target brands."""
    train = _train(filtered)
    if targets is not None:
        train = restrict_to_targets(train, targets)
    txn = F.col("txn").desc() if descending else F.col("txn").asc()
    order = Window.partitionBy("cust_id").orderBy(txn, F.col("brand_id").asc())
    return train.select("cust_id", "brand_id",
                        (F.row_number().over(order) - 1).alias("list_pos"))


def baseline_positions(holdout: DataFrame, filtered: DataFrame, n_targets: int,
                       descending: bool = False, targets: DataFrame | None = None) -> DataFrame:
    """Each holdout brand's place in its customer's train list, or N/2 when absent.

    Holdout rows count when their customer has at least one filtered train interaction.
    """
    with_history = _train(filtered).select("cust_id").distinct()
    places = train_list_positions(filtered, descending, targets)
    return (holdout.join(with_history, "cust_id", "left_semi")
            .join(places, ["cust_id", "brand_id"], "left")
            .select("cust_id", "brand_id",
                    F.coalesce(F.col("list_pos").cast("double"),
                               F.lit(n_targets / 2.0)).alias("pos")))


def customer_baseline_rank(positions: DataFrame, n_targets: int) -> DataFrame:
    """Per customer: mean baseline position / N (may exceed 1 with non-target history)."""
    return positions.groupBy("cust_id").agg(
        F.try_divide(F.avg("pos"), F.lit(float(n_targets))).alias("pct_rank"))


def rank_summary(model_ranks: DataFrame, baseline_ranks: DataFrame) -> DataFrame:
    """One row: unweighted means over customers of the model and baseline ranks, the number
    of customers with a ranking and a holdout row, and the holdout rows without position."""
    model = model_ranks.select("cust_id", "pct_rank", "n_unranked",
                               F.lit(True).alias("_in_model"))
    base = baseline_ranks.select("cust_id", F.col("pct_rank").alias("_base_rank"))
    joined = model.join(base, "cust_id", "full")
    return joined.agg(
        F.avg("pct_rank").alias("mean_rank"),
        F.avg("_base_rank").alias("baseline_mean_rank"),
        F.count_if(F.coalesce("_in_model", F.lit(False))).cast("long").alias("n_customers"),
        F.coalesce(F.sum("n_unranked"), F.lit(0)).cast("long").alias("n_unranked"))


def history_lists(interactions: DataFrame, descending: bool = False) -> DataFrame:
    """Per customer the brand ids ordered by txn (ascending by default), ties by brand_id.

    The list per customer is bounded by the number of brands."""
    key = F.col("txn") * (-1 if descending else 1)
    return (interactions.groupBy("cust_id")
            .agg(F.array_sort(F.collect_list(F.struct(key.alias("k"), F.col("brand_id"))))
                 .alias("entries"))
            .select("cust_id", F.transform("entries", lambda e: e["brand_id"]).alias("brand_ids")))


# ------------------------------------------------------------------ hit rates

def _id_lists(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("cust_id").agg(F.array_sort(F.collect_set("brand_id")).alias(name))


def evaluation_cohort(filtered: DataFrame, targets: DataFrame, ranked_ids: DataFrame,
                      require_history: bool = True) -> DataFrame:
    """Per customer with a ranking and a holdout target: valid_ids, ranked_ids, train_ids.

    With ``require_history`` (the default) customers without a train target are left
    out; otherwise their train_ids is empty.
    """
    valid = _id_lists(restrict_to_targets(_valid(filtered), targets), "valid_ids")
    train = _id_lists(restrict_to_targets(_train(filtered), targets), "train_ids")
    base = valid.join(ranked_ids, "cust_id", "inner")
    if require_history:
        cohort = base.join(train, "cust_id", "inner")
    else:
        cohort = base.join(train, "cust_id", "left").withColumn(
            "train_ids", F.coalesce("train_ids", F.array().cast("array<int>")))
    return cohort.select("cust_id", "valid_ids", "ranked_ids", "train_ids")


def _cutoff_column(cutoffs) -> Column:
    return F.explode(F.array(*[F.lit(int(k)) for k in cutoffs])).alias("k")


def label_holdout(cohort: DataFrame, cutoffs=HIT_RATE_CUTOFFS) -> DataFrame:
    """One row per cohort customer, holdout target and cutoff: pos (NULL if unranked),
    is_repeat (bought in train) and is_hit (pos < k)."""
    per_brand = cohort.select(
        "cust_id", F.explode("valid_ids").alias("brand_id"), "ranked_ids", "train_ids")
    labelled = per_brand.select(
        "cust_id", "brand_id",
        _position(F.col("ranked_ids"), F.col("brand_id")).alias("pos"),
        F.array_contains("train_ids", F.col("brand_id")).alias("is_repeat"))
    return labelled.select("cust_id", "brand_id", _cutoff_column(cutoffs), "pos",
                           "is_repeat").select(
        "cust_id", "brand_id", "k", "pos", "is_repeat",
        F.coalesce(F.col("pos") < F.col("k"), F.lit(False)).alias("is_hit"))


def customer_hit_rates(cohort: DataFrame, cutoffs=HIT_RATE_CUTOFFS,
                       require_repeat: bool = True) -> DataFrame:
    """Per cohort customer and cutoff: new_rate, repeat_rate and all_rate (NULL when
    undefined).

    Each holdout brand is looked up once in the ranking; one grouped pass then counts, for
    every cutoff at once, the new and repeat hits per customer. The cohort arrives
    partitioned by cust_id, so the grouping needs no further shuffle."""
    cutoffs = [int(k) for k in cutoffs]
    labelled = cohort.select(
        "cust_id", F.explode("valid_ids").alias("brand_id"), "ranked_ids", "train_ids") \
        .select("cust_id", _position(F.col("ranked_ids"), F.col("brand_id")).alias("pos"),
                F.array_contains("train_ids", F.col("brand_id")).alias("rep"))
    hit = {k: F.coalesce(F.col("pos") < k, F.lit(False)) for k in cutoffs}
    counts = labelled.groupBy("cust_id").agg(
        F.count_if(~F.col("rep")).alias("n_new"), F.count_if(F.col("rep")).alias("n_rep"),
        *[F.count_if(~F.col("rep") & hit[k]).alias(f"hn{i}") for i, k in enumerate(cutoffs)],
        *[F.count_if(F.col("rep") & hit[k]).alias(f"hr{i}") for i, k in enumerate(cutoffs)])
    per_k = counts.select("cust_id", "n_new", "n_rep", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"hn{i}").alias("hn"), F.col(f"hr{i}").alias("hr"))
        for i, k in enumerate(cutoffs)])).alias("c"))
    n_new, n_rep = F.col("n_new"), F.col("n_rep")
    hit_new, hit_rep = F.col("c.hn"), F.col("c.hr")
    all_defined = (n_rep > 0) if require_repeat else ((n_new + n_rep) > 0)
    return per_k.select(
        "cust_id", F.col("c.k").cast("int").alias("k"),
        F.when(n_new > 0, F.try_divide(hit_new.cast("double"), n_new)).alias("new_rate"),
        F.when(n_rep > 0, F.try_divide(hit_rep.cast("double"), n_rep)).alias("repeat_rate"),
        F.when(all_defined, F.try_divide((hit_new + hit_rep).cast("double"), n_new + n_rep))
        .alias("all_rate"))


def hit_rate_curve(rates: DataFrame, cutoffs=()) -> DataFrame:
    """One row per cutoff: each rate averaged over the customers where it is defined.

    Each of ``cutoffs`` has a row even when no customer has rates for it."""
    wanted = rates.sparkSession.createDataFrame([(int(k),) for k in cutoffs], "k int")
    return (rates.unionByName(wanted, allowMissingColumns=True).groupBy("k").agg(
        F.avg("new_rate").alias("new_rate"),
        F.avg("repeat_rate").alias("repeat_rate"),
        F.avg("all_rate").alias("all_rate"),
        F.count("new_rate").alias("n_new"),
        F.count("repeat_rate").alias("n_repeat"),
        F.count("all_rate").alias("n_all"))
        .select(F.col("k").cast("int"), "new_rate", "repeat_rate", "all_rate",
                F.col("n_new").cast("long"), F.col("n_repeat").cast("long"),
                F.col("n_all").cast("long")))


def per_brand_hit_rate(labels: DataFrame) -> DataFrame:
    """Per (brand_id, k): cohort customers holding the brand in the holdout, those for
    whom it is new, those for whom it is a hit, and the hit share."""
    counts = labels.groupBy("brand_id", "k").agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.count_if(~F.col("is_repeat")).alias("n_new"),
        F.count_if(F.col("is_hit")).alias("n_hit"))
    return counts.select("brand_id", F.col("k").cast("int"), F.col("n_holdout").cast("long"),
                         F.col("n_new").cast("long"), F.col("n_hit").cast("long"),
                         (F.col("n_hit") / F.col("n_holdout")).alias("hit_rate"))


# ------------------------------------------------------------------ diagnostics

def rank_by_activity(model_ranks: DataFrame, baseline_ranks: DataFrame,
                     flags: DataFrame) -> DataFrame:
    """Model and baseline percentile ranks per band of customer activity."""
    joined = (model_ranks.select("cust_id", "pct_rank")
              .join(baseline_ranks.select("cust_id", F.col("pct_rank").alias("base_rank")),
                    "cust_id", "left")
              .join(flags.select("cust_id", "n_brands"), "cust_id", "left")
              .withColumn("band", activity_band(F.col("n_brands"))))
    return (joined.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("pct_rank").alias("mean_rank"),
        F.avg("base_rank").alias("baseline_mean_rank"))
        .select("band", F.col("n_customers").cast("long"), "mean_rank", "baseline_mean_rank"))


def unranked_holdout_targets(holdout: DataFrame, targets: DataFrame,
                             brand_factors: DataFrame) -> DataFrame:
    """Resolved targets without a vector that occur in the holdout, with their row counts."""
    without = F.broadcast(targets.join(brand_factors.select("brand_id"), "brand_id", "left_anti")
                          .select("brand_id", "brand_name"))
    counts = holdout.join(without.select("brand_id"), "brand_id", "left_semi") \
        .groupBy("brand_id").agg(F.count(F.lit(1)).alias("n_customers"))
    return counts.join(without, "brand_id").select(
        "brand_id", "brand_name", F.col("n_customers").cast("long"))


def popularity_positions(filtered: DataFrame, targets: DataFrame) -> DataFrame:
    """One ranking for everyone: targets by descending filtered train total, ties by brand_id;
    targets with no train interaction follow by brand_id. Small: one row per target."""
    totals = restrict_to_targets(_train(filtered), targets).groupBy("brand_id") \
        .agg(F.sum("txn").alias("total"))
    ordered = targets.select("brand_id").join(totals, "brand_id", "left")
    order = Window.orderBy(F.col("total").isNull().asc(), F.col("total").desc(),
                           F.col("brand_id").asc())
    return ordered.select("brand_id", (F.row_number().over(order) - 1).alias("pop_pos"))


def popularity_rank(holdout: DataFrame, filtered: DataFrame, targets: DataFrame,
                    n_targets: int) -> DataFrame:
    """Mean percentile rank of the popularity ranking over holdout customers."""
    positions = F.broadcast(popularity_positions(filtered, targets))
    per_customer = holdout.join(positions, "brand_id", "inner").groupBy("cust_id").agg(
        F.try_divide(F.avg("pop_pos"), F.lit(float(n_targets))).alias("pct_rank"))
    return per_customer.agg(F.avg("pct_rank").alias("mean_rank"),
                            F.count(F.lit(1)).cast("long").alias("n_customers"))


def popularity_drift(filtered: DataFrame, targets: DataFrame) -> DataFrame:
    """Per resolved target: customers buying it in filtered train and in the holdout, each
    as a share of all customers of that split, and the change between the two shares."""
    per_split = restrict_to_targets(filtered, targets).groupBy("brand_id").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "valid").alias("n_holdout"))
    customers = filtered.groupBy("split").agg(F.countDistinct("cust_id").alias("n")).collect()
    totals = {r["split"]: r["n"] for r in customers}
    n_train, n_valid = totals.get("train", 0), totals.get("valid", 0)
    joined = targets.select("brand_id", "brand_name").join(per_split, "brand_id", "left")
    train_share = F.try_divide(F.coalesce("n_train", F.lit(0)).cast("double"), F.lit(n_train))
    holdout_share = F.try_divide(F.coalesce("n_holdout", F.lit(0)).cast("double"),
                                 F.lit(n_valid))
    return joined.select(
        "brand_id", "brand_name",
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.coalesce("n_holdout", F.lit(0)).cast("long").alias("n_holdout"),
        train_share.alias("train_share"), holdout_share.alias("holdout_share"),
        (holdout_share - train_share).alias("share_change"))


POPULARITY_BANDS = ((10, "top_10"), (25, "top_11_25"))


def hit_rate_by_popularity(labels: DataFrame, filtered: DataFrame,
                           targets: DataFrame) -> DataFrame:
    """Hit rates per band of target popularity (rank of the brand's filtered train customer
    count among the targets: top 10, 11-25, the rest) and cutoff, to see whether the
    rankings only find popular brands. One small window over the fixed-size target list."""
    buyers = restrict_to_targets(filtered.where(F.col("split") == "train"), targets) \
        .groupBy("brand_id").agg(F.count(F.lit(1)).alias("n_buyers"))
    order = Window.orderBy(F.coalesce("n_buyers", F.lit(0)).desc(), F.col("brand_id").asc())
    ranked = targets.select("brand_id").join(buyers, "brand_id", "left") \
        .select("brand_id", F.row_number().over(order).alias("pop_rank"))
    band = F.when(F.col("pop_rank") <= POPULARITY_BANDS[0][0], POPULARITY_BANDS[0][1]) \
        .when(F.col("pop_rank") <= POPULARITY_BANDS[1][0], POPULARITY_BANDS[1][1]) \
        .otherwise("rest")
    banded = labels.join(F.broadcast(ranked.select("brand_id", band.alias("band"))),
                         "brand_id", "inner")
    counts = banded.groupBy("band", "k").agg(
        F.count(F.lit(1)).alias("n_holdout"), F.count_if("is_hit").alias("n_hit"))
    return counts.select("band", F.col("k").cast("int"), F.col("n_holdout").cast("long"),
                         F.col("n_hit").cast("long"),
                         (F.col("n_hit") / F.col("n_holdout")).alias("hit_rate"))


def new_hits_by_activity(labels: DataFrame, flags: DataFrame) -> DataFrame:
    """Per band of customer activity the hits among new holdout targets, from ``labels`` at one
    cutoff: cohort customers, those with a new target, the new targets, the hits among them, and
    the customers' mean rate. Every band has a row."""
    customers = labels.groupBy("cust_id").agg(
        F.count_if(~F.col("is_repeat")).alias("new"), F.count_if(~F.col("is_repeat") & F.col("is_hit")).alias("hit"))
    bands = labels.sparkSession.createDataFrame([(b,) for b in ACTIVITY_BANDS], "band string")
    return customers.join(flags.select("cust_id", activity_band(F.col("n_brands")).alias("band")), "cust_id") \
        .unionByName(bands, allowMissingColumns=True).groupBy("band").agg(
            F.count("cust_id").alias("n_customers"), F.count_if(F.col("new") > 0).alias("n_with_new"),
            F.coalesce(F.sum("new"), F.lit(0)).alias("n_new"), F.coalesce(F.sum("hit"), F.lit(0)).alias("n_hit"),
            F.avg(F.try_divide("hit", "new")).alias("new_rate"))
