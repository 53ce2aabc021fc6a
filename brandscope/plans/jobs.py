"""Named jobs of the recommender: each takes ``(spark, tables_dir)`` (plus an optional output
folder) and returns a DataFrame. ``tables_dir`` holds ``feed_primary``,
``feed_secondary_raw`` and ``target_brands`` as Parquet.

Jobs whose purpose includes writing (stages, dictionaries, reports, models) write under
``out_dir`` when given, else under a stable per-input folder in the shared checkpoint
folder, replacing earlier output; they return what they wrote, read back.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandscope.functions.columns import ntz
from brandscope.operators import campaigns as cp
from brandscope.operators import evaluation as ev
from brandscope.operators import filters as fl
from brandscope.operators import foldin as fi
from brandscope.operators import lifecycle as lc
from brandscope.operators import model as md
from brandscope.operators import prepare as pr
from brandscope.operators import quality as qa
from brandscope.operators import ranking as rk
from brandscope.operators import sketches as sk
from brandscope.operators.joins import dealt_by
from brandscope.plans.recommender import RecommenderFlow
from brandscope.plans.stages import StagedRun, StageParams
from brandscope.session import cut_lineage, dropping_shuffles, free_unused, is_missing_path, job_dir, release
from brandscope.sources import feeds
from brandscope.sources import text as tx
from brandscope.sources import textfeeds as tf


def _flow(spark: SparkSession, tables_dir: str) -> RecommenderFlow:
    return RecommenderFlow.from_tables(spark, tables_dir)


def _staged(spark, tables_dir, job, out_dir) -> StagedRun:
    return StagedRun(spark, tables_dir, job_dir(spark, tables_dir, job, out_dir))


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_splits(df: DataFrame, path: str) -> DataFrame:
    """Write interactions with one folder per split and return them read back."""
    df.write.mode("overwrite").partitionBy("split").parquet(path)
    return df.sparkSession.read.parquet(path).select("split", "cust_id", "brand_id", "txn")


def _write_summary(spark: SparkSession, path: str, values: dict) -> None:
    spark.createDataFrame([(json.dumps(values, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def _one_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(values.values())], schema)


# ================================================================= sources

def read_primary_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Well-formed primary rows (split, party_id, brand_name, txn); rejects are quarantined."""
    primary = feeds.load_table(spark, tables_dir, feeds.PRIMARY_TABLE)
    path = job_dir(spark, tables_dir, "read_primary_feed", out_dir)
    feeds.primary_rejects(primary).write.mode("overwrite").parquet(f"{path}/quarantine")
    return feeds.read_primary_feed(primary)


def parse_secondary_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed secondary rows; header lines dropped, malformed lines quarantined."""
    secondary = feeds.load_table(spark, tables_dir, feeds.SECONDARY_TABLE)
    path = job_dir(spark, tables_dir, "parse_secondary_feed", out_dir)
    feeds.secondary_rejects(secondary).write.mode("overwrite").parquet(f"{path}/quarantine")
    return feeds.parse_secondary_feed(secondary)


def quarantine_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rejected feed row or line with its reason, written to its own table."""
    primary, secondary = feeds.load_feeds(spark, tables_dir)
    path = job_dir(spark, tables_dir, "quarantine_report", out_dir)
    return _write_read(feeds.quarantine_report(primary, secondary), f"{path}/quarantine")


# ================================================================= matrix

def prepare_interactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encoded train and validation interactions; the quarantine, both dictionaries and the
    interactions are written, replacing earlier output."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "prepare_interactions", out_dir)
    flow.quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    flow.customers.df.write.mode("overwrite").parquet(f"{path}/customer_dictionary")
    flow.brands.df.write.mode("overwrite").parquet(f"{path}/brand_dictionary")
    return _write_splits(flow.encoded, f"{path}/interactions")


def pair_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """txn summed per (split, party_id, brand_name) over both feeds."""
    return _flow(spark, tables_dir).pairs


def brand_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Primary train brands numbered 1..m in binary order; written, replacing earlier output."""
    path = job_dir(spark, tables_dir, "brand_dictionary", out_dir)
    return _write_read(_flow(spark, tables_dir).brands.df, f"{path}/brand_dictionary")


def customer_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Primary train parties numbered 1..n in binary order; written, replacing earlier output."""
    path = job_dir(spark, tables_dir, "customer_dictionary", out_dir)
    return _write_read(_flow(spark, tables_dir).customers.df, f"{path}/customer_dictionary")


def unencodable_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair totals lost in encoding, with the reason."""
    return _flow(spark, tables_dir).unencodable


# ================================================================= filters

def resolve_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target names found in the brand dictionary (N rows)."""
    return _flow(spark, tables_dir).targets


def brand_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train total per brand, with names; also written as one report file sorted by brand_id."""
    flow = _flow(spark, tables_dir)
    totals = flow.named(flow.totals).select("brand_id", "brand_name", "total_txn")
    path = job_dir(spark, tables_dir, "brand_totals", out_dir)
    tx.write_delimited(totals, f"{path}/brand_totals_report", ["brand_id", "total_txn"],
                       single_file=True, sort_by=["brand_id"])
    return totals


def frequent_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands with train total strictly above the 25% threshold, with the threshold."""
    flow = _flow(spark, tables_dir)
    return fl.frequent_brands(flow.totals, flow.threshold)


def kept_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent brands plus resolved targets, with both flags and the name."""
    flow = _flow(spark, tables_dir)
    return flow.named(flow.kept).select("brand_id", "brand_name", "is_frequent", "is_target")


def brand_filter_stage(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Interactions of kept brands, both splits; the brand totals report (one file sorted by
    brand_id), the filtered interactions and the brand counts are written."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "brand_filter_stage", out_dir)
    tx.write_delimited(flow.totals, f"{path}/brand_totals_report", ["brand_id", "total_txn"],
                       single_file=True, sort_by=["brand_id"])
    result = _write_splits(flow.brand_filtered, f"{path}/interactions")
    _write_summary(spark, f"{path}/_summary", {
        "n_brands": flow.totals.count(), "n_kept": flow.kept.count(),
        "threshold": flow.threshold})
    return result


def brand_filter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands judged and kept, N, the threshold and interactions left per split."""
    flow = _flow(spark, tables_dir)
    n_brands = flow.totals.count()
    n_kept = flow.kept.count()
    counts = flow.split_counts(flow.brand_filtered)
    return _one_row(spark, {"n_brands": n_brands, "n_kept": n_kept,
                            "n_targets": flow.n_targets, "threshold": flow.threshold,
                            "n_train": counts["train"], "n_valid": counts["valid"]},
                    "n_brands long, n_kept long, n_targets long, threshold double, "
                    "n_train long, n_valid long")


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept train brands per customer."""
    return _flow(spark, tables_dir).activity


def customer_activity_by_txn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train txn over kept brands per customer."""
    return fl.customer_activity(_flow(spark, tables_dir).brand_filtered, measure="txn")


def split_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers flagged selected (more than 3 kept brands) or excluded."""
    return _flow(spark, tables_dir).flags


def customer_filter_stage(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The filtered interaction matrix; activity reports of all and of selected customers
    (one sorted file each), the matrix and the customer and row counts are written."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "customer_filter_stage", out_dir)
    for report, rows in (("customers_all", flow.flags),
                         ("customers_selected", flow.flags.where("selected"))):
        tx.write_delimited(rows, f"{path}/{report}_report", ["cust_id", "n_brands"],
                           single_file=True, sort_by=["cust_id"])
    result = _write_splits(flow.filtered, f"{path}/interactions")
    agg = flow.flags.agg(F.count(F.lit(1)).alias("n"), F.count_if("selected").alias("s")).first()
    _write_summary(spark, f"{path}/_summary", {
        "n_customers": agg["n"], "n_selected": agg["s"], "n_excluded": agg["n"] - agg["s"],
        **flow.split_counts(result)})
    return result


def customer_filter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by filter outcome and interactions left per split."""
    flow = _flow(spark, tables_dir)
    agg = flow.flags.agg(F.count(F.lit(1)).alias("n"), F.count_if("selected").alias("s")).first()
    counts = flow.split_counts(flow.filtered)
    return _one_row(spark, {"n_customers": agg["n"], "n_selected": agg["s"],
                            "n_excluded": agg["n"] - agg["s"], "n_train": counts["train"],
                            "n_valid": counts["valid"]},
                    "n_customers long, n_selected long, n_excluded long, n_train long, "
                    "n_valid long")


def report_customer_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Activity reports of all and of selected customers, each one file sorted by cust_id."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "report_customer_lists", out_dir)
    schema = T.StructType([T.StructField("cust_id", T.IntegerType()),
                           T.StructField("n_brands", T.LongType())])
    frames = []
    for report, rows in (("all", flow.flags), ("selected", flow.flags.where("selected"))):
        target = f"{path}/{report}"
        tx.write_delimited(rows, target, ["cust_id", "n_brands"], single_file=True,
                           sort_by=["cust_id"])
        frames.append(tx.read_delimited(spark, target, schema)
                      .select(F.lit(report).alias("report"), "cust_id", "n_brands"))
    return frames[0].unionByName(frames[1])


def threshold_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands, customers and train rows surviving both filters for five brand thresholds."""
    flow = _flow(spark, tables_dir)
    return fl.threshold_sensitivity(flow.encoded, flow.totals, flow.targets,
                                    [0.1, 0.25, 0.5, 0.75, 0.9], flow.brands.count,
                                    flow.customer_threshold)


def customer_breadth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per number of kept train brands, and customers with at least that many."""
    return fl.breadth_histogram(_flow(spark, tables_dir).activity)


def iterative_core_filter(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Brand and customer filters repeated until stable; rounds and matrices written."""
    flow = _flow(spark, tables_dir)
    result = fl.iterate_core_filter(flow.encoded, flow.threshold, flow.targets,
                                    flow.brands.count, flow.customer_threshold)
    path = job_dir(spark, tables_dir, "iterative_core_filter", out_dir)
    result.interactions.write.mode("overwrite").partitionBy("split").parquet(
        f"{path}/interactions")
    spark.createDataFrame([(json.dumps({"rounds": result.rounds}),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(f"{path}/_rounds")
    return spark.read.parquet(f"{path}/interactions").select("split", "cust_id", "brand_id", "txn")


def stage_matrix_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, customers, brands, txn and density per matrix stage and split."""
    flow = _flow(spark, tables_dir)
    return (qa.matrix_stats("encoded", flow.encoded)
            .unionByName(qa.matrix_stats("brand_filtered", flow.brand_filtered))
            .unionByName(qa.matrix_stats("filtered", flow.filtered)))


# ================================================================= model

def log_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Implicit ratings ln(1 + 10000 txn); counts without a logarithm are quarantined."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "log_ratings", out_dir)
    md.unloggable_interactions(flow.filtered).write.mode("overwrite").parquet(
        f"{path}/quarantine")
    return md.log_ratings(flow.filtered)


def _train(spark, tables_dir, flow: RecommenderFlow, path: str, **als) -> md.TrainedModel:
    settings = dict(md.DEFAULT_ALS, **als)
    md.unloggable_interactions(flow.filtered).write.mode("overwrite").parquet(
        f"{path}/rejected_ratings")
    trained = md.fit_implicit_als(md.log_ratings(flow.filtered), **settings)
    md.save_model(trained.model, f"{path}/model")
    spark.createDataFrame([(json.dumps({"train_seconds": trained.seconds, **settings}),)],
                          "value string").coalesce(1).write.mode("overwrite") \
        .text(f"{path}/training_log")
    return trained


def train_implicit_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit implicit ALS (rank 8, 5 iterations, lambda 0.1, alpha 1, seed 42) and save it."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "train_implicit_model", out_dir)
    trained = _train(spark, tables_dir, flow, path)
    # Factors are stored by id; with the dictionaries the model stays readable when feeds change.
    flow.customers.df.write.mode("overwrite").parquet(f"{path}/customer_dictionary")
    flow.brands.df.write.mode("overwrite").parquet(f"{path}/brand_dictionary")
    return md.factor_table(trained.model)


def model_save_reload(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, save over any earlier model, load again and return the loaded factors."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "model_save_reload", out_dir)
    _train(spark, tables_dir, flow, path)
    return md.factor_table(md.load_model(f"{path}/model"))


# ================================================================= ranking

def target_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in vectors of the resolved targets that have one (the candidates)."""
    return _flow(spark, tables_dir).candidates


def rank_target_brands(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every candidate ranked per customer with the stand-in factors; one ranked list per
    customer, best first, is written."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "rank_target_brands", out_dir)
    return rk.rank_long(_write_read(flow.ranked, f"{path}/rankings"))


def recommend_targets_from_feeds(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """From raw feeds to each selected customer's target brands in order, by name.

    Names are attached before the rankings are exploded: the customer dictionary joins one
    row per customer, and only the fixed-size candidate list is broadcast."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "recommend_targets_from_feeds", out_dir)
    flow.quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    ranked = flow.ranked.join(flow.customers.df, "cust_id", "inner")
    named = (rk.rank_long(ranked, "party_id")
             .join(F.broadcast(flow.targets), "brand_id", "inner")
             .select("party_id", "brand_name", "pos", "score"))
    return _write_read(named, f"{path}/rankings_by_name")


def top_k_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best candidates per customer with names and scores."""
    flow = _flow(spark, tables_dir)
    head = rk.top_k(flow.ranked, 10)
    return head.join(F.broadcast(flow.targets), "brand_id", "inner").select(
        "cust_id", "pos", "brand_id", "brand_name", "score")


def target_audience_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate: customers ranking it first, in the top three and in the top ten."""
    flow = _flow(spark, tables_dir)
    sizes = rk.audience_sizes(flow.ranked, flow.candidates)
    return sizes.join(F.broadcast(flow.targets), "brand_id", "inner").select(
        "brand_id", "brand_name", "n_first", "n_top3", "n_top10")


def rank_with_trained_model(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Rank the candidates with a really trained and saved model."""
    path = job_dir(spark, tables_dir, "rank_with_trained_model", out_dir)
    return rk.rank_long(_trained_rankings(spark, tables_dir, _flow(spark, tables_dir), path)[2])


def _trained_rankings(spark: SparkSession, tables_dir: str, flow: RecommenderFlow,
                      path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train and save a model and its rankings: brand vectors, candidates and ranked lists."""
    _train(spark, tables_dir, flow, path)
    model = md.load_model(f"{path}/model")
    candidates = rk.target_factors(md.brand_factors(model), flow.targets)
    ranked = rk.rank_arrays(md.customer_factors(model), candidates)
    return md.brand_factors(model), candidates, _write_read(ranked, f"{path}/rankings")


def ranking_text_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save rankings as 'cust_id;[b1, b2, ...]' lines and load them back."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "ranking_text_roundtrip", out_dir)
    tx.ranking_lines(flow.ranked_ids).write.mode("overwrite").text(f"{path}/rankings")
    return tx.read_ranking_lines(spark, f"{path}/rankings")


def interactions_text_roundtrip(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Write the filtered interactions as 'cust_id;brand_id;txn' per split, read back strictly."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "interactions_text_roundtrip", out_dir)
    schema = T.StructType([T.StructField("cust_id", T.IntegerType()),
                           T.StructField("brand_id", T.IntegerType()),
                           T.StructField("txn", T.DoubleType())])
    frames = []
    for split in ("train", "valid"):
        target = f"{path}/{split}"
        tx.write_delimited(flow.select_split(flow.filtered, split), target,
                           ["cust_id", "brand_id", "txn"])
        frames.append(tx.read_delimited(spark, target, schema)
                      .select(F.lit(split).alias("split"), "cust_id", "brand_id", "txn"))
    return frames[0].unionByName(frames[1])


def export_dictionary_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dictionaries as headerless 'name;id' text; names that would break the format fail."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "export_dictionary_text", out_dir)
    frames = []
    for kind, dictionary, cols in (("customer", flow.customers, ["party_id", "cust_id"]),
                                   ("brand", flow.brands, ["brand_name", "brand_id"])):
        target = f"{path}/{kind}_dictionary"
        tx.write_delimited(dictionary.df, target, cols)
        frames.append(spark.read.text(target).select(F.lit(kind).alias("kind"),
                                                     F.col("value").alias("line")))
    return frames[0].unionByName(frames[1])


# ================================================================= evaluation

def holdout_target_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered validation interactions of resolved targets."""
    return _flow(spark, tables_dir).holdout


def holdout_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holdout target's position in its customer's ranking."""
    return _flow(spark, tables_dir).positions


def customer_percentile_rank(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Per customer mean normalised holdout position; written."""
    path = job_dir(spark, tables_dir, "customer_percentile_rank", out_dir)
    return _write_read(_flow(spark, tables_dir).model_ranks, f"{path}/customer_ranks")


def baseline_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holdout target's place in the customer's own train history (N/2 if absent)."""
    return _flow(spark, tables_dir).baseline_positions


def customer_baseline_rank(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Per customer history-baseline percentile rank; written."""
    path = job_dir(spark, tables_dir, "customer_baseline_rank", out_dir)
    return _write_read(_flow(spark, tables_dir).baseline_ranks, f"{path}/baseline_ranks")


def history_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per split and customer the brands by ascending txn (holdout: targets only); written."""
    flow = _flow(spark, tables_dir)
    train = ev.history_lists(flow.select_split(flow.filtered, "train")) \
        .select(F.lit("train").alias("split"), "cust_id", "brand_ids")
    valid = ev.history_lists(flow.holdout).select(F.lit("valid").alias("split"), "cust_id",
                                                  "brand_ids")
    path = job_dir(spark, tables_dir, "history_lists", out_dir)
    train.unionByName(valid).write.mode("overwrite").partitionBy("split").parquet(
        f"{path}/lists")
    return spark.read.parquet(f"{path}/lists").select("split", "cust_id", "brand_ids")


def percentile_rank_report(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Model and history-baseline mean percentile ranks on the holdout; per-customer ranks,
    baseline ranks and the holdout and train history lists are written."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "percentile_rank_report", out_dir)
    model = _write_read(flow.model_ranks, f"{path}/customer_ranks")
    base = _write_read(flow.baseline_ranks, f"{path}/baseline_ranks")
    ev.history_lists(flow.holdout).write.mode("overwrite").parquet(f"{path}/holdout_lists")
    ev.history_lists(flow.select_split(flow.filtered, "train")).write.mode("overwrite") \
        .parquet(f"{path}/train_lists")
    return ev.rank_summary(model, base)


def hit_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, repeat and overall hit rates at twelve cutoffs."""
    return ev.hit_rate_curve(ev.customer_hit_rates(_flow(spark, tables_dir).cohort()),
                             ev.HIT_RATE_CUTOFFS)


def resume_staged_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All six stages, skipping those a previous (possibly stopped) run finished."""
    run = _staged(spark, tables_dir, "resume_staged_run", out_dir)
    run.run(resume=True)
    return run.read("hit_rate", "curve")


def evaluation_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer the holdout targets, the ranking and the train targets."""
    return _flow(spark, tables_dir).cohort()


def label_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cohort holdout target labelled new or repeat and hit or miss per cutoff."""
    return ev.label_holdout(_flow(spark, tables_dir).cohort())


def customer_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort customer and cutoff: new, repeat and overall hit rates."""
    return ev.customer_hit_rates(_flow(spark, tables_dir).cohort())


def hit_rate_curve_unguarded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit-rate curve whose overall rate also counts customers with only new brands."""
    cohort = _flow(spark, tables_dir).cohort()
    return ev.hit_rate_curve(ev.customer_hit_rates(cohort, require_repeat=False), ev.HIT_RATE_CUTOFFS)


def hit_rate_curve_without_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit-rate curve whose cohort includes customers without a train target."""
    cohort = _flow(spark, tables_dir).cohort(require_history=False)
    return ev.hit_rate_curve(ev.customer_hit_rates(cohort), ev.HIT_RATE_CUTOFFS)


def per_brand_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit rates broken down by target brand and cutoff."""
    return ev.per_brand_hit_rate(ev.label_holdout(_flow(spark, tables_dir).cohort()))


def descending_baseline_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History baseline with the most bought brand first."""
    flow = _flow(spark, tables_dir)
    positions = ev.baseline_positions(flow.holdout, flow.filtered, flow.n_targets,
                                      descending=True)
    return ev.customer_baseline_rank(positions, flow.n_targets)


def target_only_baseline_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History baseline whose train list holds only target brands."""
    flow = _flow(spark, tables_dir)
    positions = ev.baseline_positions(flow.holdout, flow.filtered, flow.n_targets,
                                      targets=flow.targets)
    return ev.customer_baseline_rank(positions, flow.n_targets)


def popularity_baseline_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One popularity ranking for everyone, scored by mean percentile rank."""
    flow = _flow(spark, tables_dir)
    return ev.popularity_rank(flow.holdout, flow.filtered, flow.targets, flow.n_targets)


def percentile_rank_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and baseline percentile ranks per band of customer activity."""
    flow = _flow(spark, tables_dir)
    return ev.rank_by_activity(flow.model_ranks, flow.baseline_ranks, flow.flags)


def unranked_holdout_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout targets without a factor vector, which can never be ranked."""
    flow = _flow(spark, tables_dir)
    return ev.unranked_holdout_targets(flow.holdout, flow.targets, flow.standin[1])


def evaluation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation customers left at each step before the metrics."""
    flow = _flow(spark, tables_dir)
    valid_pairs = flow.select_split(flow.pairs, "valid")
    cohort = flow.cohort()
    labels = cohort.select(F.exists("valid_ids", lambda b: ~F.array_contains("train_ids", b))
                           .alias("has_new"),
                           F.exists("valid_ids", lambda b: F.array_contains("train_ids", b))
                           .alias("has_rep"))
    cohort_counts = labels.agg(F.count(F.lit(1)).alias("n"), F.count_if("has_new").alias("new"),
                               F.count_if("has_rep").alias("rep")).first()
    ranked_holdout = flow.holdout.select("cust_id").distinct() \
        .join(flow.ranked_ids.select("cust_id"), "cust_id", "left_semi")
    values = {
        "n_valid_parties": valid_pairs.select("party_id").distinct().count(),
        "n_valid_encoded": flow.select_split(flow.encoded, "valid").select("cust_id")
        .distinct().count(),
        "n_valid_filtered": flow.select_split(flow.filtered, "valid").select("cust_id")
        .distinct().count(),
        "n_holdout": flow.holdout.select("cust_id").distinct().count(),
        "n_ranked": ranked_holdout.count(),
        "n_cohort": cohort_counts["n"],
        "n_with_new": cohort_counts["new"],
        "n_with_repeat": cohort_counts["rep"],
        "n_unranked_rows": flow.positions.where(F.col("pos").isNull()).count(),
    }
    return _one_row(spark, values, ", ".join(f"{k} long" for k in values))


# ================================================================= audits

def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: header, malformed, well-formed and repeated counts."""
    primary, secondary = feeds.load_feeds(spark, tables_dir)
    return qa.feed_quality_report(primary, secondary)


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary rows delivered more than once."""
    return qa.duplicate_feed_rows(feeds.load_table(spark, tables_dir, feeds.PRIMARY_TABLE))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landing after their period closed, per feed and split."""
    primary, secondary = feeds.load_feeds(spark, tables_dir)
    return qa.late_arrivals(feeds.wellformed_rows(primary, secondary, with_meta=True))


def train_snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train pair totals as known at the train closing time."""
    primary, secondary = feeds.load_feeds(spark, tables_dir)
    return qa.train_snapshot_as_of(feeds.wellformed_rows(primary, secondary, with_meta=True))


def brand_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand spellings that differ only in case or spacing."""
    primary, secondary = feeds.load_feeds(spark, tables_dir)
    return qa.brand_name_variants(feeds.wellformed_rows(primary, secondary))


def secondary_only_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secondary parties and brands unknown to the primary train dictionaries."""
    flow = _flow(spark, tables_dir)
    return qa.secondary_only_entities(flow.secondary_rows, flow.customers, flow.brands)


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """txn per split through merging and encoding; nothing is lost silently."""
    flow = _flow(spark, tables_dir)
    rows = feeds.wellformed_rows(flow.primary_raw, flow.secondary_raw)
    return qa.feed_reconciliation(rows, flow.pairs, flow.encoded, flow.unencodable)


def split_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation parties and brands known from train versus new ones."""
    flow = _flow(spark, tables_dir)
    return qa.split_overlap(flow.pairs, flow.customers, flow.brands)


def brand_mcc_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category codes per primary brand and the code carrying most of its txn."""
    primary = feeds.load_table(spark, tables_dir, feeds.PRIMARY_TABLE)
    return qa.brand_mcc_mix(feeds.primary_wellformed(primary))


def top_brands_by_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty brands with most distinct train customers across both feeds."""
    return qa.top_brands_by_customers(_flow(spark, tables_dir).pairs)


# ================================================================= sketches

def approx_customers_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct train customers per brand name."""
    return sk.approx_customers_per_brand(_flow(spark, tables_dir).rows)


def approx_brand_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the train brand totals."""
    return sk.approx_quantiles(_flow(spark, tables_dir).totals)


def approx_heavy_hitter_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands carrying at least one percent of all well-formed rows."""
    return sk.heavy_hitter_brands(_flow(spark, tables_dir).rows)


# ================================================================= trained-model runs

def _trained_evaluation(flow: RecommenderFlow, model) -> tuple[DataFrame, DataFrame, DataFrame]:
    candidates = rk.target_factors(md.brand_factors(model), flow.targets)
    ranked_ids = rk.ranked_ids(rk.rank_arrays(md.customer_factors(model), candidates))
    ranks = ev.customer_percentile_rank(ev.holdout_positions(flow.holdout, ranked_ids),
                                        flow.n_targets)
    cohort = ev.evaluation_cohort(flow.filtered, flow.targets, ranked_ids)
    return ranked_ids, ranks, cohort


def full_recommender_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feeds to filtered matrix, a really trained model, rankings, percentile ranks and
    hit-rate curves; every intermediate is written. Returns a long-form report:
    metric, k (cutoff, or NULL), value and n_customers."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "full_recommender_run", out_dir)
    flow.filtered.write.mode("overwrite").partitionBy("split").parquet(f"{path}/interactions")
    trained = _train(spark, tables_dir, flow, path)
    ranked_ids, ranks, cohort = _trained_evaluation(flow, trained.model)
    ranked_ids = _write_read(ranked_ids, f"{path}/rankings")
    ranks = _write_read(ranks, f"{path}/customer_ranks")
    base = _write_read(flow.baseline_ranks, f"{path}/baseline_ranks")
    summary = ev.rank_summary(ranks, base).first()
    curve = _write_read(ev.hit_rate_curve(ev.customer_hit_rates(cohort), ev.HIT_RATE_CUTOFFS),
                        f"{path}/hit_rates")
    pct = spark.createDataFrame(
        [("mean_rank", None, summary["mean_rank"], summary["n_customers"]),
         ("baseline_mean_rank", None, summary["baseline_mean_rank"], summary["n_customers"])],
        "metric string, k int, value double, n_customers long")
    rates = curve.select(F.explode(F.array(
        F.struct(F.lit("new_rate").alias("metric"), "k", F.col("new_rate").alias("value"),
                 F.col("n_new").alias("n_customers")),
        F.struct(F.lit("repeat_rate").alias("metric"), "k", F.col("repeat_rate").alias("value"),
                 F.col("n_repeat").alias("n_customers")),
        F.struct(F.lit("all_rate").alias("metric"), "k", F.col("all_rate").alias("value"),
                 F.col("n_all").alias("n_customers")))).alias("m")).select("m.*")
    return pct.unionByName(rates)


SWEEP_GRID = {"rank": (4, 8), "reg_param": (0.01, 0.1), "alpha": (1.0, 10.0)}


def _holdout_scores(flow: RecommenderFlow, ratings: DataFrame, settings: dict) -> tuple:
    """Mean percentile rank, the three hit rates at k = 10 and the training time of one model.
    Only customers with a holdout row are scored."""
    trained = md.fit_implicit_als(ratings, **settings)
    with dropping_shuffles(ratings.sparkSession):
        judged = md.customer_factors(trained.model).join(flow.holdout.select("cust_id"), "cust_id", "left_semi")
        ranked_ids = rk.ranked_ids(rk.rank_arrays(judged, rk.target_factors(md.brand_factors(trained.model), flow.targets)))
        mean_rank = ev.customer_percentile_rank(ev.holdout_positions(flow.holdout, ranked_ids), flow.n_targets) \
            .agg(F.avg("pct_rank")).first()[0]
        cohort = ev.evaluation_cohort(flow.filtered, flow.targets, ranked_ids)
        at10 = ev.hit_rate_curve(ev.customer_hit_rates(cohort, [10])).first()
    rates = [at10[name] if at10 else None for name in ("new_rate", "repeat_rate", "all_rate")]
    return mean_rank, *rates, trained.seconds


def als_hyperparameter_sweep(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Train over a grid of rank, regularisation and alpha; score each on the holdout by mean
    percentile rank and by hit rates at k = 10."""
    flow = _flow(spark, tables_dir)
    ratings = md.log_ratings(flow.filtered)
    results = []
    for rank in SWEEP_GRID["rank"]:
        for reg in SWEEP_GRID["reg_param"]:
            for alpha in SWEEP_GRID["alpha"]:
                settings = dict(md.DEFAULT_ALS, rank=rank, reg_param=reg, alpha=alpha)
                results.append((rank, reg, alpha, *_holdout_scores(flow, ratings, settings)))
                free_unused(spark)    # the model's factors and shuffle files
    report = spark.createDataFrame(
        results, "rank int, reg_param double, alpha double, mean_rank double, "
                 "new_rate_10 double, repeat_rate_10 double, all_rate_10 double, "
                 "train_seconds double")
    path = job_dir(spark, tables_dir, "als_hyperparameter_sweep", out_dir)
    return _write_read(report, f"{path}/sweep")


def model_quality_vs_random(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """The trained model's holdout percentile rank next to random, popularity and history
    baselines; ``beats_model`` says whether a baseline is better (lower) than the model."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "model_quality_vs_random", out_dir)
    trained = _train(spark, tables_dir, flow, path)
    _, ranks, _ = _trained_evaluation(flow, trained.model)
    model = ranks.agg(F.avg("pct_rank").alias("m"), F.count(F.lit(1)).alias("n")).first()
    history = flow.baseline_ranks.agg(F.avg("pct_rank").alias("m"),
                                      F.count(F.lit(1)).alias("n")).first()
    popular = ev.popularity_rank(flow.holdout, flow.filtered, flow.targets,
                                 flow.n_targets).first()
    n = flow.n_targets
    random_rank = (n - 1) / (2 * n) if n else None
    rows = [("model", model["m"], model["n"]),
            ("random", random_rank, model["n"]),
            ("history", history["m"], history["n"]),
            ("popularity", popular["mean_rank"], popular["n_customers"])]
    frame = spark.createDataFrame(rows, "ranking string, mean_rank double, n_customers long")
    return frame.select("*", F.when(F.col("ranking") == "model", F.lit(None).cast("boolean"))
                        .otherwise(F.col("mean_rank") < F.lit(model["m"])).alias("beats_model"))


def _saved_dictionaries(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame] | None:
    try:
        return (spark.read.parquet(f"{path}/customer_dictionary"),
                spark.read.parquet(f"{path}/brand_dictionary"))
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise


def recommend_to_unmodelled_customers(spark: SparkSession, tables_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    """Ranked target brands for every party without a vector in the saved model, by name.

    Their vectors are solved from their purchases in both splits against the model's brand vectors;
    the model is read and not changed. If ``train_implicit_model`` hasn't saved one yet, it does so
    first. One ranked list per party is written."""
    saved = job_dir(spark, tables_dir, "train_implicit_model", out_dir)
    if _saved_dictionaries(spark, saved) is None:
        train_implicit_model(spark, tables_dir, out_dir)
    customers, brands = _saved_dictionaries(spark, saved)
    model = md.load_model(f"{saved}/model")
    flow = _flow(spark, tables_dir)
    known = md.customer_factors(model).join(customers, "cust_id").select("party_id")
    purchases = dealt_by(flow.rows, "party_id").groupBy("party_id", "brand_name").agg(F.sum("txn").alias("txn")) \
        .join(brands, "brand_name").join(known, "party_id", "left_anti")
    folded = fi.fold_in(purchases, md.brand_factors(model), reg_param=md.DEFAULT_ALS["reg_param"],
                        alpha=md.DEFAULT_ALS["alpha"])
    targets = fl.resolve_targets(flow.target_names, brands)
    ranked = rk.rank_arrays(folded, rk.target_factors(md.brand_factors(model), targets), "party_id")
    path = job_dir(spark, tables_dir, "recommend_to_unmodelled_customers", out_dir)
    return rk.rank_long(_write_read(ranked, f"{path}/rankings"), "party_id") \
        .join(targets, "brand_id").select("party_id", "brand_name", "score", "pos")


def resume_trained_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       params: StageParams | None = None) -> DataFrame:
    """All seven stages with a trained model, skipping those that an earlier run finished with the
    same input and settings. Returns the hit-rate curve."""
    run = StagedRun(spark, tables_dir, job_dir(spark, tables_dir, "resume_trained_run", out_dir),
                    params or StageParams(model=md.DEFAULT_ALS))
    run.run(resume=True)
    return run.read("hit_rate", "curve")


BACKTEST_CUTS = [f"2025-{month:02}-01" for month in range(7, 13)]


def _backtest_scores(flow: RecommenderFlow, path: str) -> tuple:
    """Train and holdout rows of a flow, the mean percentile rank of a model trained on it and that
    of plain popularity. Model and rankings are written; the flow's own tables go."""
    ratings = md.log_ratings(flow.filtered)
    mean_rank = None
    if not ratings.isEmpty():
        model = md.fit_implicit_als(ratings, **md.DEFAULT_ALS).model
        md.save_model(model, f"{path}/model")
        candidates = rk.target_factors(md.brand_factors(model), flow.targets)
        ranked = _write_read(rk.rank_arrays(md.customer_factors(model), candidates), f"{path}/rankings")
        positions = ev.holdout_positions(flow.holdout, rk.ranked_ids(ranked))
        mean_rank = ev.customer_percentile_rank(positions, flow.n_targets).agg(F.avg("pct_rank")).first()[0]
    popular = ev.popularity_rank(flow.holdout, flow.filtered, flow.targets, flow.n_targets).first()
    scores = flow.split_counts(flow.filtered)["train"], flow.holdout.count(), mean_rank, popular["mean_rank"]
    release(flow.encoded, flow.filtered)
    return scores


def rolling_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per monthly cut: a model trained on what had landed before it, scored on what landed in the
    month after it, next to plain popularity. Each cut's model and rankings are written.

    The feeds are added up once by landing month; every cut reads these partial totals."""
    primary, secondary = feeds.load_feeds(spark, tables_dir)
    monthly = cut_lineage(feeds.wellformed_rows(primary, secondary, with_meta=True).groupBy(
        "feed", F.date_trunc("month", "extract_ts").cast("date").alias("month"), "party_id", "brand_name")
        .agg(F.sum("txn").alias("txn")))
    targets_raw = feeds.load_table(spark, tables_dir, feeds.TARGET_TABLE)
    results = []
    for cut in BACKTEST_CUTS:
        path = f"{job_dir(spark, tables_dir, 'rolling_backtest', out_dir)}/cut={cut}"
        day = F.lit(cut).cast("date")
        rows = monthly.where(F.col("month") <= day).select(
            "feed", F.when(F.col("month") < day, "train").otherwise("valid").alias("split"),
            "party_id", "brand_name", "txn")
        with dropping_shuffles(spark):
            results.append((cut, *_backtest_scores(RecommenderFlow.from_rows(rows, targets_raw), path)))
        free_unused(spark)    # the model's factors and shuffle files
    release(monthly)
    return spark.createDataFrame(results, "cut string, n_train long, n_holdout long, mean_rank double, "
                                          "popularity_rank double").withColumn("cut", F.col("cut").cast("date"))


# ================================================================= campaigns

def campaign_audience(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each candidate brand the thousand customers with the highest scores who don't buy it
    yet, best first; one audience per brand is written."""
    flow = _flow(spark, tables_dir)
    chosen = cp.audiences(flow.standin[0], flow.candidates, cp.bought_targets(flow.filtered, flow.targets))
    named = chosen.join(flow.targets, "brand_id").join(flow.customers.df, "cust_id") \
        .select("brand_name", "party_id", F.col("pos").cast("int"), "score")
    path = job_dir(spark, tables_dir, "campaign_audience", out_dir)
    return _write_read(named, f"{path}/audiences")


def target_co_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target brand the brands that its customers buy too, with the lift over chance."""
    flow = _flow(spark, tables_dir)
    pairs = cp.co_purchases(flow.filtered, flow.targets)
    names = flow.targets.select(F.col("brand_id").alias("target_id"), F.col("brand_name").alias("target_name"))
    return flow.named(pairs.join(names, "target_id")).select(
        "target_name", "brand_name", "n_target", "n_brand", "n_both", "lift")


def explain_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each customer's ten best target brands the three own purchases that add most to the
    score, by name. The model, its rankings and the explanations are written."""
    flow = _flow(spark, tables_dir)
    path = job_dir(spark, tables_dir, "explain_recommendations", out_dir)
    brands, candidates, ranked = _trained_rankings(spark, tables_dir, flow, path)
    reasons = fi.score_reasons(
        ranked.select("cust_id", F.slice("ranked", 1, 10).alias("ranked")).join(flow.customers.df, "cust_id"), flow.filtered.where("split = 'train'"), brands, candidates,
        reg_param=md.DEFAULT_ALS["reg_param"], alpha=md.DEFAULT_ALS["alpha"])
    names = flow.targets.select(F.col("brand_id").alias("target_id"), F.col("brand_name").alias("target_name"))
    named = flow.named(reasons.join(F.broadcast(names), "target_id"))
    return _write_read(named.select("party_id", "target_name", "place", "brand_name", "contribution", "score"), f"{path}/reasons")


def monthly_customer_flow(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers that each target brand wins, keeps, wins back and loses, month by month. Rows of
    files whose name gives no month are set aside."""
    flow = _flow(spark, tables_dir)
    rows = feeds.wellformed_rows(flow.primary_raw, flow.secondary_raw, with_meta=True).withColumn("month", lc.file_month())
    path = job_dir(spark, tables_dir, "monthly_customer_flow", out_dir)
    rows.where("month IS NULL").drop("month").write.mode("overwrite").parquet(f"{path}/quarantine")
    return lc.monthly_customer_flow(rows, flow.targets)


def new_brand_hit_rate_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-brand hit rate among the first ten recommendations, per band of customer activity."""
    flow = _flow(spark, tables_dir)
    return ev.new_hits_by_activity(ev.label_holdout(flow.cohort(), [10]), flow.flags)


def brand_variant_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Size of the matrix at each stage before and after spellings that differ only in case or
    spacing are given one name; the mapping, dictionaries and merged interactions are written."""
    path = job_dir(spark, tables_dir, "brand_variant_merge", out_dir)
    before = _flow(spark, tables_dir)
    names = _write_read(pr.canonical_names(before.rows), f"{path}/brand_names")
    merged = pr.with_canonical_names(before.wellformed, names)
    after = RecommenderFlow.from_rows(cut_lineage(merged), pr.canonical_targets(before.targets_raw, names))
    after.customers.df.write.mode("overwrite").parquet(f"{path}/customer_dictionary")
    after.brands.df.write.mode("overwrite").parquet(f"{path}/brand_dictionary")
    _write_splits(after.filtered, f"{path}/interactions")

    def sizes(flow: RecommenderFlow, suffix: str) -> DataFrame:
        stats = qa.matrix_stats("encoded", flow.encoded) \
            .unionByName(qa.matrix_stats("brand_filtered", flow.brand_filtered)) \
            .unionByName(qa.matrix_stats("filtered", flow.filtered))
        columns = ("n_rows", "n_customers", "n_brands", "total_txn")
        return stats.select("stage", "split", *(F.coalesce(c, F.lit(0)).alias(f"{c}_{suffix}") for c in columns))

    both = sizes(before, "before").join(sizes(after, "after"), ["stage", "split"])
    return both.select("stage", "split", *(f"{c}_{when}" for c in ("n_rows", "n_customers", "n_brands", "total_txn")
                                           for when in ("before", "after")))


def matrix_from_extracts(spark: SparkSession, extracts_dir: str, targets_raw: DataFrame, out_dir: str,
                         sep: str = ",", **thresholds) -> DataFrame:
    """The filtered matrix by name, from text files in ``primary/train``, ``primary/valid``,
    ``secondary/train`` and ``secondary/valid`` below ``extracts_dir``. ``thresholds`` are those of
    ``RecommenderFlow``. Malformed lines, dictionaries and the encoded matrix are written."""
    primary, secondary = (
        read(f"{extracts_dir}/{feed}/train", "train").unionByName(read(f"{extracts_dir}/{feed}/valid", "valid"))
        for feed, read in (("primary", lambda path, split: tf.read_primary_text(spark, path, split, sep)),
                           ("secondary", lambda path, split: tf.read_secondary_text(spark, path, split))))
    flow = RecommenderFlow(primary, secondary, targets_raw, sep=sep, **thresholds)
    flow.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    flow.customers.df.write.mode("overwrite").parquet(f"{out_dir}/customer_dictionary")
    flow.brands.df.write.mode("overwrite").parquet(f"{out_dir}/brand_dictionary")
    matrix = _write_splits(flow.filtered, f"{out_dir}/interactions")
    return flow.named(matrix.join(flow.customers.df, "cust_id")).select("split", "party_id", "brand_name", "txn")


# ================================================================= incremental and streaming

REFRESH_CUTOFF = "2025-10-01 00:00:00"


def incremental_feed_refresh(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Load the rows landed before 1 October 2025, then merge everything landed later into
    the existing totals and dictionaries (existing ids kept, new keys appended)."""
    from brandscope.plans.refresh import RefreshState

    primary, secondary = feeds.load_feeds(spark, tables_dir)
    cutoff = ntz(REFRESH_CUTOFF)
    state = RefreshState(spark, f"{job_dir(spark, tables_dir, 'incremental_feed_refresh', out_dir)}/state")
    state.merge(primary.where(F.col("extract_ts") < cutoff),
                secondary.where(F.col("extract_ts") < cutoff))
    state.merge(primary.where(F.col("extract_ts") >= cutoff),
                secondary.where(F.col("extract_ts") >= cutoff))
    return state.encoded()


def _stream_job(name: str):
    def run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
        from brandscope.streaming import ingest
        return getattr(ingest, name)(spark, tables_dir, job_dir(spark, tables_dir, name, out_dir))
    return run


def stream_pair_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-split pair totals kept current as extract rows land (exactly once)."""
    return _stream_job("stream_pair_totals")(spark, tables_dir, out_dir)


def stream_secondary_ingest(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Secondary lines ingested continuously into a typed table and a quarantine."""
    return _stream_job("stream_secondary_ingest")(spark, tables_dir, out_dir)


def stream_brand_totals_upsert(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Train totals per brand name, updated in place as rows arrive."""
    return _stream_job("stream_brand_totals_upsert")(spark, tables_dir, out_dir)


def stream_late_row_monitor(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Late rows per landing day, feed and split."""
    return _stream_job("stream_late_row_monitor")(spark, tables_dir, out_dir)


def stream_dictionary_growth(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Stable customer ids issued as parties first appear in the primary train stream."""
    return _stream_job("stream_dictionary_growth")(spark, tables_dir, out_dir)


# ================================================================= diagnostics of our own

def target_popularity_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target brand, the share of customers buying it in train and in the holdout."""
    flow = _flow(spark, tables_dir)
    return ev.popularity_drift(flow.filtered, flow.targets)


def hit_rate_by_brand_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit rates per band of target-brand popularity and cutoff."""
    flow = _flow(spark, tables_dir)
    return ev.hit_rate_by_popularity(ev.label_holdout(flow.cohort()), flow.filtered,
                                     flow.targets)
