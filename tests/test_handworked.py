"""Every stage of the recommender on the hand-worked miniature."""

from __future__ import annotations

from fractions import Fraction

import pytest

import handworked as hw
from brandscope.operators import evaluation as ev
from brandscope.operators import ranking as rk
from brandscope.plans.recommender import RecommenderFlow


def _flow(spark, **extra):
    primary, secondary, targets = hw.frames(spark, **extra)
    flow = RecommenderFlow(primary, secondary, targets, customer_threshold=1)
    flow.__dict__["threshold"] = 3.0  # the miniature's brand threshold
    return flow


def _factors(spark):
    customers = spark.createDataFrame(hw.CUSTOMER_FACTORS, "cust_id int, features array<double>")
    brands = spark.createDataFrame(hw.BRAND_FACTORS, "brand_id int, features array<double>")
    return customers, brands


@pytest.fixture(scope="module")
def flow(spark):
    return _flow(spark)


def test_dictionaries_come_from_primary_train_only(flow):
    customers = {r["party_id"]: r["cust_id"] for r in flow.customers.df.collect()}
    brands = {r["brand_name"]: r["brand_id"] for r in flow.brands.df.collect()}
    assert customers == {f"p{i}": i for i in range(1, 7)}
    assert brands == {b: i + 1 for i, b in enumerate("ABCDEFG")}


def test_encoding_sums_across_codes_and_feeds(flow):
    assert flow.split_counts(flow.encoded) == {"train": 13, "valid": 7}
    rows = {(r["split"], r["cust_id"], r["brand_id"]): r["txn"] for r in flow.encoded.collect()}
    assert rows[("train", 1, 1)] == 5.0      # 3 + 2 under two category codes
    assert rows[("train", 1, 2)] == 2.0      # primary 1 + secondary 1
    assert rows[("valid", 1, 3)] == 3.0


def test_targets_skip_empty_duplicate_and_unknown(flow):
    assert sorted(r["brand_id"] for r in flow.targets.collect()) == [1, 2, 3]
    assert flow.n_targets == 3


def test_brand_filter_is_strict_and_keeps_targets(flow):
    totals = {r["brand_id"]: r["total_txn"] for r in flow.totals.collect()}
    assert totals == {1: 6.0, 2: 8.0, 3: 1.0, 4: 8.0, 5: 5.0, 6: 3.0, 7: 1.0}
    kept = sorted(r["brand_id"] for r in flow.kept.collect())
    assert kept == [1, 2, 3, 4, 5]          # F sits on the threshold; C is a target


def test_customer_filter_outcomes(flow):
    flags = {r["cust_id"]: r["selected"] for r in flow.flags.collect()}
    assert flags == {1: True, 2: True, 3: False, 4: True, 6: True}   # p5 is in neither
    assert flow.split_counts(flow.filtered) == {"train": 10, "valid": 6}


def test_rankings_break_ties_by_brand_id(spark, flow):
    customers, brands = _factors(spark)
    ranked = rk.ranked_ids(rk.rank_arrays(customers, rk.target_factors(brands, flow.targets)))
    got = {r["cust_id"]: r["ranked_ids"] for r in ranked.collect()}
    assert got == {1: [1, 3, 2], 2: [1, 3, 2], 4: [2, 3, 1], 6: [2, 3, 1]}


def test_percentile_and_baseline_ranks(spark, flow):
    customers, brands = _factors(spark)
    ranked = rk.ranked_ids(rk.rank_arrays(customers, rk.target_factors(brands, flow.targets)))
    model = ev.customer_percentile_rank(ev.holdout_positions(flow.holdout, ranked), 3)
    base = ev.customer_baseline_rank(ev.baseline_positions(flow.holdout, flow.filtered, 3), 3)
    got = {r["cust_id"]: Fraction(r["pct_rank"]).limit_denominator(100) for r in model.collect()}
    assert got == {1: Fraction(1, 6), 2: Fraction(2, 3), 4: Fraction(2, 3), 6: Fraction(0)}
    got = {r["cust_id"]: Fraction(r["pct_rank"]).limit_denominator(100) for r in base.collect()}
    assert got == {1: Fraction(7, 12), 2: Fraction(1, 2), 4: Fraction(1, 2), 6: Fraction(1, 3)}
    summary = ev.rank_summary(model, base).first()
    assert summary["mean_rank"] == pytest.approx(0.375)
    assert summary["baseline_mean_rank"] == pytest.approx(23 / 48)
    assert summary["n_customers"] == 4 and summary["n_unranked"] == 0


def test_hit_rate_curves(spark, flow):
    customers, brands = _factors(spark)
    ranked = rk.ranked_ids(rk.rank_arrays(customers, rk.target_factors(brands, flow.targets)))
    cohort = ev.evaluation_cohort(flow.filtered, flow.targets, ranked)
    assert sorted(r["cust_id"] for r in cohort.collect()) == [1, 2, 6]   # p4 has no train target
    curve = {r["k"]: r for r in ev.hit_rate_curve(ev.customer_hit_rates(cohort, [1, 2, 3]))
             .collect()}
    assert [curve[k]["new_rate"] for k in (1, 2, 3)] == [0.0, 0.5, 1.0]
    assert [curve[k]["repeat_rate"] for k in (1, 2, 3)] == [1.0, 1.0, 1.0]
    assert [curve[k]["all_rate"] for k in (1, 2, 3)] == [0.75, 1.0, 1.0]
    open_curve = {r["k"]: r["all_rate"] for r in ev.hit_rate_curve(
        ev.customer_hit_rates(cohort, [1, 2, 3], require_repeat=False)).collect()}
    assert open_curve[1] == pytest.approx(0.5)
    assert open_curve[2] == pytest.approx(2 / 3)
    assert open_curve[3] == pytest.approx(1.0)


def test_target_without_vector_is_unranked_and_a_miss(spark):
    flow = _flow(spark, extra_valid=["p1,5411,G,1"], extra_targets=[(7, "G")])
    customers, brands = _factors(spark)
    assert flow.n_targets == 4
    ranked = rk.ranked_ids(rk.rank_arrays(customers, rk.target_factors(brands, flow.targets)))
    model = ev.customer_percentile_rank(ev.holdout_positions(flow.holdout, ranked), 4)
    base = ev.customer_baseline_rank(ev.baseline_positions(flow.holdout, flow.filtered, 4), 4)
    summary = ev.rank_summary(model, base).first()
    assert summary["n_unranked"] == 1
    assert summary["mean_rank"] == pytest.approx(0.28125)
    cohort = ev.evaluation_cohort(flow.filtered, flow.targets, ranked)
    at3 = ev.hit_rate_curve(ev.customer_hit_rates(cohort, [3])).first()
    assert at3["new_rate"] == pytest.approx(0.75)


def test_empty_target_list_and_empty_holdout(spark):
    primary, secondary, _ = hw.frames(spark)
    no_targets = spark.createDataFrame([(1, None), (2, "Unknown Brand")],
                                       "entry_no int, brand_name string")
    flow = RecommenderFlow(primary.where("split = 'train'"), secondary, no_targets,
                           customer_threshold=1)
    flow.__dict__["threshold"] = 3.0
    assert flow.n_targets == 0
    assert flow.holdout.count() == 0
    ranked = flow.ranked.collect()
    assert ranked and all(r["ranked"] == [] for r in ranked)
    summary = ev.rank_summary(flow.model_ranks, flow.baseline_ranks).first()
    assert summary["n_customers"] == 0 and summary["mean_rank"] is None
    curve = ev.hit_rate_curve(ev.customer_hit_rates(flow.cohort()), ev.HIT_RATE_CUTOFFS).collect()
    assert sorted(r["k"] for r in curve) == sorted(ev.HIT_RATE_CUTOFFS)
    assert {tuple(r)[1:] for r in curve} == {(None, None, None, 0, 0, 0)}
