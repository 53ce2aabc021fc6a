"""Jobs whose answer no SQL statement can state, checked against brute force, exact
bounds or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from brandscope.operators import filters as fl
from brandscope.plans import jobs
from brandscope.plans.recommender import RecommenderFlow


@pytest.fixture(scope="module")
def flow(spark, small_tables):
    return RecommenderFlow.from_tables(spark, small_tables)


def test_distinct_customer_estimates_are_within_bounds(spark, small_tables, flow):
    exact = defaultdict(set)
    for r in flow.rows.where("split = 'train'").collect():
        exact[r["brand_name"]].add(r["party_id"])
    estimates = {r["brand_name"]: r["n_parties_est"]
                 for r in jobs.approx_customers_per_brand(spark, small_tables).collect()}
    assert set(estimates) == set(exact)
    for name, parties in exact.items():
        assert abs(estimates[name] - len(parties)) <= max(0.05 * len(parties), 2), name


def test_quantile_estimates_are_real_totals_near_the_exact_rank(spark, small_tables, flow):
    totals = sorted(r["total_txn"] for r in flow.totals.collect())
    n = len(totals)
    for row in jobs.approx_brand_total_quantiles(spark, small_tables).collect():
        assert row["value"] in totals
        target = math.ceil(row["q"] * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == row["value"]]
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_match_exact_shares(spark, small_tables, flow):
    counts = defaultdict(int)
    rows = flow.rows.collect()
    for r in rows:
        counts[r["brand_name"]] += 1
    exact = {b: c / len(rows) for b, c in counts.items()}
    got = {r["brand_name"]: r["est_share"]
           for r in jobs.approx_heavy_hitter_brands(spark, small_tables).collect()}
    assert {b for b, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[b] >= 0.009 and abs(s - exact[b]) <= 0.001 for b, s in got.items())


def test_iterated_core_filter_matches_a_plain_fixed_point(spark, flow):
    rows = [tuple(r) for r in flow.encoded.collect()]
    targets = {r["brand_id"] for r in flow.targets.collect()}
    t = flow.threshold
    current = rows
    while True:
        totals = defaultdict(float)
        for split, c, b, txn in current:
            if split == "train":
                totals[b] += txn
        kept = {b for b, v in totals.items() if v > t} | targets
        by_brand = [r for r in current if r[2] in kept]
        activity = defaultdict(int)
        for split, c, b, txn in by_brand:
            if split == "train":
                activity[c] += 1
        nxt = [r for r in by_brand if activity[r[1]] > 3]
        if len(nxt) == len(current):
            break
        current = nxt
    result = fl.iterate_core_filter(flow.encoded, t, flow.targets, flow.brands.count)
    assert sorted(map(tuple, result.interactions.collect())) == sorted(current)
    assert result.rounds >= 1
