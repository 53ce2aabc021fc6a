"""The staged recommender run: every stage reads the previous stages' written outputs and
writes its own, so a stopped run can restart where it stopped.

Stages, in order: prepare, brand_filter, customer_filter, train, rank, percentile_rank and
hit_rate; without model settings nothing is trained and the rankings use stand-in factors. A stage
is finished only when all its outputs are written and its marker records a fingerprint of the input
tables, the settings that the stage uses and the stages that it builds on. A restart skips finished
stages; a stage that was stopped is rerun and its outputs are replaced (never appended). A changed
setting thus reruns the stages that depend on it and no others. Before a stage runs, the markers of
all stages that depend on it are invalidated. Ids are assigned in key order, so a rerun reproduces
every output row for row.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandscope.operators import evaluation as ev
from brandscope.operators import filters as fl
from brandscope.operators import model as md
from brandscope.operators import prepare as pr
from brandscope.operators import ranking as rk
from brandscope.session import absolute_path, is_missing_path
from brandscope.sources import feeds
from brandscope.sources import text as tx

STAGES = ("prepare", "brand_filter", "customer_filter", "rank", "percentile_rank", "hit_rate")
TRAINED_STAGES = STAGES[:3] + ("train",) + STAGES[3:]
# The stages that each stage builds on, and the settings that it uses.
NEEDS = {"prepare": (), "brand_filter": ("prepare",), "customer_filter": ("brand_filter",),
         "train": ("customer_filter",), "rank": ("customer_filter", "train"),
         "percentile_rank": ("rank",), "hit_rate": ("rank",)}
SETTINGS = {"brand_filter": ("brand_quantile", "brand_total", "sep"),
            "customer_filter": ("customer_threshold", "sep"), "train": ("model",),
            "hit_rate": ("cutoffs",)}
_VERSION = "2"
_RUNNING = "running"


@dataclass(frozen=True)
class StageParams:
    """Settings of a run. ``brand_total`` is an absolute threshold that replaces the one derived
    from ``brand_quantile``; ``model`` holds settings of the trained model, as in ``DEFAULT_ALS``."""

    brand_quantile: float = fl.DEFAULT_BRAND_QUANTILE
    brand_total: float | None = None
    customer_threshold: int = fl.DEFAULT_CUSTOMER_THRESHOLD
    cutoffs: tuple[int, ...] = field(default=tuple(ev.HIT_RATE_CUTOFFS))
    sep: str = tx.DEFAULT_SEP
    model: dict | None = None


class StagedRun:
    """Paths and markers of one staged run over one input folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str,
                 params: StageParams | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.out = out_dir.rstrip("/")
        self.params = params or StageParams()

    # ----------------------------------------------------------- layout
    def path(self, stage: str, name: str) -> str:
        return f"{self.out}/{stage}/{name}"

    def read(self, stage: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(stage, name))

    def interactions(self, stage: str) -> DataFrame:
        return self.read(stage, "interactions").select("split", "cust_id", "brand_id", "txn")

    def write(self, df: DataFrame, stage: str, name: str, by_split: bool = False) -> None:
        writer = df.write.mode("overwrite")
        if by_split:
            writer = writer.partitionBy("split")
        writer.parquet(self.path(stage, name))

    def write_summary(self, stage: str, values: dict) -> None:
        self.spark.createDataFrame([(json.dumps(values, sort_keys=True),)], "value string") \
            .coalesce(1).write.mode("overwrite").text(self.path(stage, "_summary"))

    def summary(self, stage: str) -> dict:
        return json.loads(self.spark.read.text(self.path(stage, "_summary")).first()["value"])

    # ----------------------------------------------------------- markers
    @cached_property
    def input_state(self) -> str:
        """Changes whenever an input file is added, removed, replaced or touched; reads only
        the files' listing, not their content."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
            .option("pathGlobFilter", "*.parquet").load(self.tables_dir)
        state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(
            "path", "length", "modificationTime").cast("decimal(38,0)"))).first()
        return f"{absolute_path(self.tables_dir)} {state[0]} {state[1]}"

    @property
    def stages(self) -> tuple[str, ...]:
        return STAGES if self.params.model is None else TRAINED_STAGES

    def needs(self, stage: str) -> set[str]:
        """All stages that a stage builds on, directly or not."""
        direct = {s for s in NEEDS[stage] if s in self.stages}
        return direct.union(*map(self.needs, direct))

    def fingerprint(self, stage: str) -> str:
        used = {name: getattr(self.params, name) for s in {stage} | self.needs(stage)
                for name in SETTINGS.get(s, ())}
        payload = json.dumps({"tables": self.input_state, "stage": stage,
                              "trained": self.params.model is not None, "settings": used,
                              "version": _VERSION}, sort_keys=True, default=list)
        return hashlib.sha1(payload.encode("utf-8")).hexdigest()

    def _marker(self, stage: str) -> str:
        return f"{self.out}/{stage}/_stage_state"

    def _set_marker(self, stage: str, value: str) -> None:
        self.spark.createDataFrame([(value,)], "value string").coalesce(1) \
            .write.mode("overwrite").text(self._marker(stage))

    def is_finished(self, stage: str) -> bool:
        try:
            row = self.spark.read.text(self._marker(stage)).first()
        except AnalysisException as error:
            if is_missing_path(error):
                return False
            raise
        return row is not None and row["value"] == self.fingerprint(stage)

    def run(self, upto: str = STAGES[-1], resume: bool = True) -> list[str]:
        """Run stages up to ``upto``; with ``resume`` skip finished ones. Returns the stages
        that actually ran."""
        ran = []
        for stage in self.stages[:self.stages.index(upto) + 1]:
            if resume and not self.needs(stage) & set(ran) and self.is_finished(stage):
                continue
            for other in self.stages:
                if other == stage or (stage in self.needs(other) and self.is_finished(other)):
                    self._set_marker(other, _RUNNING)
            STAGE_FUNCTIONS[stage](self)
            self._set_marker(stage, self.fingerprint(stage))
            ran.append(stage)
        return ran


# ---------------------------------------------------------------- stages

def _prepare(run: StagedRun) -> None:
    primary_raw, secondary_raw = feeds.load_feeds(run.spark, run.tables_dir)
    run.write(feeds.classified_rows(primary_raw, secondary_raw), "prepare", "classified")
    classified = run.read("prepare", "classified")
    wellformed = feeds.wellformed_from(classified)
    rows = wellformed.select("split", "party_id", "brand_name", "txn")
    primary = wellformed.where(F.col("feed") == "primary").select(
        "split", "party_id", "brand_name", "txn")
    customers, brands = pr.dictionaries(primary)
    run.write(feeds.quarantine_from(classified), "prepare", "quarantine")
    run.write(customers.df, "prepare", "customer_dictionary")
    run.write(brands.df, "prepare", "brand_dictionary")
    encoded = pr.encode_pairs(pr.pair_totals(rows), customers, brands)
    run.write(encoded, "prepare", "interactions", by_split=True)
    run.write_summary("prepare", {"n_customers": customers.count, "n_brands": brands.count,
                                  "brand_bytes": brands.key_bytes,
                                  "customer_bytes": customers.key_bytes})


def stage_dictionary(run: StagedRun, kind: str) -> pr.Dictionary:
    """A written dictionary with its recorded size."""
    info = run.summary("prepare")
    if kind == "brand":
        return pr.Dictionary(run.read("prepare", "brand_dictionary"), info["n_brands"],
                             info["brand_bytes"])
    return pr.Dictionary(run.read("prepare", "customer_dictionary"), info["n_customers"],
                         info["customer_bytes"])


def _brand_filter(run: StagedRun) -> None:
    encoded = run.interactions("prepare")
    brands = stage_dictionary(run, "brand")
    targets_raw = feeds.load_table(run.spark, run.tables_dir, feeds.TARGET_TABLE)
    targets = fl.resolve_targets(feeds.read_target_list(targets_raw), brands.df)
    run.write(targets, "brand_filter", "targets")
    targets = run.read("brand_filter", "targets")
    totals = fl.brand_totals(encoded)
    run.write(totals, "brand_filter", "brand_totals")
    totals = run.read("brand_filter", "brand_totals")
    threshold = run.params.brand_total
    if threshold is None:
        threshold = fl.brand_threshold(totals, run.params.brand_quantile)
    tx.write_delimited(totals, run.path("brand_filter", "brand_totals_report"),
                       ["brand_id", "total_txn"], run.params.sep, single_file=True,
                       sort_by=["brand_id"])
    kept = fl.kept_brands(totals, threshold, targets)
    run.write(kept, "brand_filter", "kept_brands")
    kept = run.read("brand_filter", "kept_brands")
    filtered = fl.filter_by_brands(encoded, kept, brands.count)
    run.write(filtered, "brand_filter", "interactions", by_split=True)
    counts = _split_counts(run.interactions("brand_filter"))
    run.write_summary("brand_filter", {
        "n_brands": totals.count(), "n_kept": kept.count(), "n_targets": targets.count(),
        "threshold": threshold, "n_train": counts["train"], "n_valid": counts["valid"]})


def _customer_filter(run: StagedRun) -> None:
    brand_filtered = run.interactions("brand_filter")
    flags = fl.split_customers(fl.customer_activity(brand_filtered),
                               run.params.customer_threshold)
    run.write(flags, "customer_filter", "customer_flags")
    flags = run.read("customer_filter", "customer_flags")
    tx.write_delimited(flags, run.path("customer_filter", "customers_all_report"),
                       ["cust_id", "n_brands"], run.params.sep, single_file=True,
                       sort_by=["cust_id"])
    tx.write_delimited(flags.where("selected"),
                       run.path("customer_filter", "customers_selected_report"),
                       ["cust_id", "n_brands"], run.params.sep, single_file=True,
                       sort_by=["cust_id"])
    filtered = fl.filter_by_customers(brand_filtered, flags)
    run.write(filtered, "customer_filter", "interactions", by_split=True)
    counts = _split_counts(run.interactions("customer_filter"))
    agg = flags.agg(F.count(F.lit(1)).alias("n"), F.count_if("selected").alias("s")).first()
    run.write_summary("customer_filter", {
        "n_customers": agg["n"], "n_selected": agg["s"], "n_excluded": agg["n"] - agg["s"],
        "n_train": counts["train"], "n_valid": counts["valid"]})


def _train(run: StagedRun) -> None:
    filtered = run.interactions("customer_filter")
    run.write(md.unloggable_interactions(filtered), "train", "rejected_ratings")
    trained = md.fit_implicit_als(md.log_ratings(filtered), **run.params.model)
    md.save_model(trained.model, run.path("train", "model"))
    run.write_summary("train", {"train_seconds": trained.seconds, **run.params.model})


def _rank(run: StagedRun) -> None:
    targets = run.read("brand_filter", "targets")
    if run.params.model is None:
        customers, brands = rk.standin_factors(run.interactions("customer_filter"))
    else:
        model = md.load_model(run.path("train", "model"))
        customers, brands = md.customer_factors(model), md.brand_factors(model)
    candidates = rk.target_factors(brands, targets)
    run.write(candidates, "rank", "candidates")
    ranked = rk.rank_arrays(customers, run.read("rank", "candidates"))
    run.write(ranked, "rank", "rankings")


def _percentile_rank(run: StagedRun) -> None:
    filtered = run.interactions("customer_filter")
    targets = run.read("brand_filter", "targets")
    n_targets = targets.count()
    ranked_ids = rk.ranked_ids(run.read("rank", "rankings"))
    holdout = ev.holdout_target_rows(filtered, targets)
    model = ev.customer_percentile_rank(ev.holdout_positions(holdout, ranked_ids), n_targets)
    run.write(model, "percentile_rank", "customer_ranks")
    base = ev.customer_baseline_rank(ev.baseline_positions(holdout, filtered, n_targets),
                                     n_targets)
    run.write(base, "percentile_rank", "baseline_ranks")
    run.write(ev.history_lists(holdout), "percentile_rank", "holdout_lists")
    run.write(ev.history_lists(filtered.where(F.col("split") == "train")),
              "percentile_rank", "train_lists")
    summary = ev.rank_summary(run.read("percentile_rank", "customer_ranks"),
                              run.read("percentile_rank", "baseline_ranks"))
    run.write(summary, "percentile_rank", "summary")


def _hit_rate(run: StagedRun) -> None:
    filtered = run.interactions("customer_filter")
    targets = run.read("brand_filter", "targets")
    ranked_ids = rk.ranked_ids(run.read("rank", "rankings"))
    cohort = ev.evaluation_cohort(filtered, targets, ranked_ids)
    rates = ev.customer_hit_rates(cohort, run.params.cutoffs)
    run.write(rates, "hit_rate", "customer_rates")
    run.write(ev.hit_rate_curve(run.read("hit_rate", "customer_rates"), run.params.cutoffs),
              "hit_rate", "curve")


STAGE_FUNCTIONS = {"prepare": _prepare, "brand_filter": _brand_filter,
                   "customer_filter": _customer_filter, "train": _train, "rank": _rank,
                   "percentile_rank": _percentile_rank, "hit_rate": _hit_rate}


def _split_counts(df: DataFrame) -> dict[str, int]:
    rows = df.groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in rows}
    return {"train": counts.get("train", 0), "valid": counts.get("valid", 0)}

