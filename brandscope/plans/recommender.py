"""The recommender flow as one lazily-built object.

``RecommenderFlow`` composes the operators from raw feeds to evaluation. Each property is
built once per object, so a job that needs several of them shares one plan. Three results
reused by many later steps are written once to the shared folder and read back (cutting
their lineage): both feeds classified in one pass, the encoded interaction matrix and the
filtered matrix. Dictionaries are frozen by the id assignment itself.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandscope.operators import evaluation as ev
from brandscope.operators import filters as fl
from brandscope.operators import prepare as pr
from brandscope.operators import ranking as rk
from brandscope.session import cut_lineage, is_missing_path
from brandscope.sources import feeds


class RecommenderFlow:
    """Raw feeds and target list in; matrix, rankings and evaluation out."""

    def __init__(self, primary_raw: DataFrame, secondary_raw: DataFrame,
                 targets_raw: DataFrame | None = None,
                 brand_quantile: float = fl.DEFAULT_BRAND_QUANTILE,
                 customer_threshold: int = fl.DEFAULT_CUSTOMER_THRESHOLD,
                 brand_total: float | None = None, sep: str = ","):
        """``brand_total`` is an absolute threshold for a brand's train total; without it the
        threshold follows from ``brand_quantile``. ``sep`` separates the fields of secondary lines."""
        self.primary_raw = primary_raw
        self.secondary_raw = secondary_raw
        self.targets_raw = targets_raw
        self.brand_quantile = brand_quantile
        self.customer_threshold = customer_threshold
        self.brand_total = brand_total
        self.sep = sep

    @classmethod
    def from_rows(cls, wellformed: DataFrame, targets_raw: DataFrame | None = None,
                  **params) -> "RecommenderFlow":
        """A flow over rows that are already parsed: feed, split, party_id, brand_name, txn."""
        flow = cls(None, None, targets_raw, **params)
        flow.wellformed = wellformed
        return flow

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **params) -> "RecommenderFlow":
        primary, secondary = feeds.load_feeds(spark, tables_dir)
        try:
            targets = feeds.load_table(spark, tables_dir, feeds.TARGET_TABLE)
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            targets = None
        return cls(primary, secondary, targets, **params)

    # ------------------------------------------------------------ inputs
    @cached_property
    def classified(self) -> DataFrame:
        """Both feeds judged in one pass and written once; everything else reads this."""
        return cut_lineage(feeds.classified_rows(self.primary_raw, self.secondary_raw, self.sep))

    @cached_property
    def wellformed(self) -> DataFrame:
        return feeds.wellformed_from(self.classified)

    @cached_property
    def primary_rows(self) -> DataFrame:
        return self.wellformed.where(F.col("feed") == "primary").select(
            "split", "party_id", "brand_name", "txn")

    @cached_property
    def secondary_rows(self) -> DataFrame:
        return self.wellformed.where(F.col("feed") == "secondary").select(
            "split", "party_id", "brand_name", "txn")

    @cached_property
    def rows(self) -> DataFrame:
        """Bag union of well-formed rows of both feeds: split, party_id, brand_name, txn."""
        return self.wellformed.select("split", "party_id", "brand_name", "txn")

    @cached_property
    def quarantine(self) -> DataFrame:
        return feeds.quarantine_from(self.classified)

    # ------------------------------------------------------------ matrix
    @cached_property
    def pairs(self) -> DataFrame:
        return pr.pair_totals(self.rows)

    @cached_property
    def _dictionaries(self) -> tuple[pr.Dictionary, pr.Dictionary]:
        return pr.dictionaries(self.primary_rows)

    @property
    def customers(self) -> pr.Dictionary:
        return self._dictionaries[0]

    @property
    def brands(self) -> pr.Dictionary:
        return self._dictionaries[1]

    @cached_property
    def encoded(self) -> DataFrame:
        return cut_lineage(pr.encode_pairs(self.pairs, self.customers, self.brands))

    @cached_property
    def unencodable(self) -> DataFrame:
        return pr.unencodable_pairs(self.pairs, self.customers, self.brands)

    # ------------------------------------------------------------ filters
    @cached_property
    def target_names(self) -> DataFrame:
        if self.targets_raw is None:
            raise ValueError("this flow has no target list")
        return feeds.read_target_list(self.targets_raw)

    @cached_property
    def targets(self) -> DataFrame:
        """Resolved targets: brand_name, brand_id. Small (bounded by the list length)."""
        return fl.resolve_targets(self.target_names, self.brands.df)

    @cached_property
    def n_targets(self) -> int:
        return self.targets.count()

    @cached_property
    def totals(self) -> DataFrame:
        return fl.brand_totals(self.encoded)

    @cached_property
    def threshold(self) -> float | None:
        return fl.brand_threshold(self.totals, self.brand_quantile) if self.brand_total is None \
            else self.brand_total

    @cached_property
    def kept(self) -> DataFrame:
        return fl.kept_brands(self.totals, self.threshold, self.targets)

    @cached_property
    def brand_filtered(self) -> DataFrame:
        return fl.filter_by_brands(self.encoded, self.kept, self.brands.count)

    @cached_property
    def activity(self) -> DataFrame:
        return fl.customer_activity(self.brand_filtered)

    @cached_property
    def flags(self) -> DataFrame:
        return fl.split_customers(self.activity, self.customer_threshold)

    @cached_property
    def filtered(self) -> DataFrame:
        return cut_lineage(fl.filter_by_customers(self.brand_filtered, self.flags))

    # ------------------------------------------------------------ ranking
    @cached_property
    def standin(self) -> tuple[DataFrame, DataFrame]:
        return rk.standin_factors(self.filtered)

    @cached_property
    def candidates(self) -> DataFrame:
        return rk.target_factors(self.standin[1], self.targets)

    @cached_property
    def ranked(self) -> DataFrame:
        return rk.rank_arrays(self.standin[0], self.candidates)

    @cached_property
    def ranked_ids(self) -> DataFrame:
        return rk.ranked_ids(self.ranked)

    # ------------------------------------------------------------ evaluation
    @cached_property
    def holdout_ranked_ids(self) -> DataFrame:
        """Rankings of the customers that have a holdout row; nobody else is scored."""
        judged = self.standin[0].join(self.holdout.select("cust_id"), "cust_id", "left_semi")
        return rk.ranked_ids(rk.rank_arrays(judged, self.candidates))

    @cached_property
    def holdout(self) -> DataFrame:
        return ev.holdout_target_rows(self.filtered, self.targets)

    @cached_property
    def positions(self) -> DataFrame:
        return ev.holdout_positions(self.holdout, self.holdout_ranked_ids)

    @cached_property
    def model_ranks(self) -> DataFrame:
        return ev.customer_percentile_rank(self.positions, self.n_targets)

    @cached_property
    def baseline_positions(self) -> DataFrame:
        return ev.baseline_positions(self.holdout, self.filtered, self.n_targets)

    @cached_property
    def baseline_ranks(self) -> DataFrame:
        return ev.customer_baseline_rank(self.baseline_positions, self.n_targets)

    def cohort(self, require_history: bool = True) -> DataFrame:
        return ev.evaluation_cohort(self.filtered, self.targets, self.holdout_ranked_ids,
                                    require_history)

    def brand_names(self) -> DataFrame:
        return self.brands.df

    def named(self, df: DataFrame) -> DataFrame:
        """Attach brand_name to a frame with brand_id (brand dictionary, size-checked)."""
        from brandscope.operators.joins import bounded_broadcast
        names = bounded_broadcast(self.brands.df, self.brands.count, self.brands.key_bytes)
        return df.join(names, "brand_id", "left")

    def split_counts(self, df: DataFrame) -> dict[str, int]:
        rows = df.groupBy("split").count().collect()
        counts = {r["split"]: r["count"] for r in rows}
        return {"train": counts.get("train", 0), "valid": counts.get("valid", 0)}

    def select_split(self, df: DataFrame, split: str) -> DataFrame:
        return df.where(F.col("split") == split)
