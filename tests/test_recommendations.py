"""Folding in unknown customers, choosing audiences, trained staged runs and monthly backtests.

All feeds and vectors are made up for the tests or derived from the test tables.
"""

from __future__ import annotations

import math
import os
import random
import shutil
import tempfile
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from brandscope.operators import campaigns, foldin
from brandscope.plans import jobs
from compare import diff_rows


def test_no_vectors_no_recommendations(spark):
    none = spark.createDataFrame([], "brand_id int, features array<float>")
    purchases = spark.createDataFrame([("a", 1, 2.0)], "party_id string, brand_id int, txn double")
    assert foldin.fold_in(purchases, none).count() == 0
    some = spark.createDataFrame([(1, [1.0, 2.0])], "brand_id int, features array<double>")
    assert foldin.fold_in(purchases.where("txn < 0"), some).count() == 0


def test_audiences_match_brute_force_when_one_brand_suits_everybody(spark):
    rng = random.Random(3)
    customers = {c: [1.0, float(rng.randrange(-5, 6))] for c in range(3000)}
    brands = {7: [100.0, 0.0], 9: [1.0, 1.0], 12: [0.0, -2.0]}
    bought = {c: rng.sample([7, 9, 99], rng.randrange(3)) for c in customers if c % 5}
    got = campaigns.audiences(
        spark.createDataFrame(list(customers.items()), "cust_id int, features array<double>").repartition(9),
        spark.createDataFrame(list(brands.items()), "brand_id int, features array<double>"),
        spark.createDataFrame(list(bought.items()), "cust_id int, bought array<int>"), 40).collect()
    expected = []
    for b, v in brands.items():
        free = sorted((-sum(x * y for x, y in zip(f, v)), c) for c, f in customers.items() if b not in bought.get(c, []))
        expected += [(b, c, pos, -score) for pos, (score, c) in enumerate(free[:40])]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_co_purchases_are_symmetric(spark, small_tables):
    rows = {(r["target_name"], r["brand_name"]): (r["n_both"], r["lift"])
            for r in jobs.target_co_purchases(spark, small_tables).collect()}
    targets = {t for t, _ in rows}
    both = [(t, b) for t, b in rows if b in targets]
    assert both and all(rows[b, t] == pytest.approx(rows[t, b]) for t, b in both)


def test_backtest_ignores_what_lands_later(spark, small_tables, out_dir, monkeypatch):
    monkeypatch.setattr(jobs, "BACKTEST_CUTS", ["2025-02-01", "2025-08-01"])
    first = jobs.rolling_backtest(spark, small_tables, out_dir).collect()
    cut_off = tempfile.mkdtemp(prefix="tables-")
    for table in ("feed_primary", "feed_secondary_raw"):
        spark.read.parquet(f"{small_tables}/{table}.parquet").where(F.col("extract_ts") < "2025-09-01") \
            .write.parquet(f"{cut_off}/{table}.parquet")
    spark.read.parquet(f"{small_tables}/target_brands.parquet").write.parquet(f"{cut_off}/target_brands.parquet")
    again = jobs.rolling_backtest(spark, cut_off, tempfile.mkdtemp(prefix="backtest-")).collect()
    assert not diff_rows(first, again)
    assert [r["n_train"] for r in first][0] == 0 and first[0]["mean_rank"] is None and first[1]["mean_rank"] < 1


def test_merged_spellings_dont_depend_on_who_wrote_them(spark, small_tables, out_dir):
    before = jobs.brand_variant_merge(spark, small_tables, out_dir).collect()
    tables = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(f"{small_tables}/feed_primary.parquet") \
        .withColumn("brand_name", F.when(F.hash("party_id") % 3 == 0, F.upper("brand_name")).otherwise(F.col("brand_name"))) \
        .write.parquet(f"{tables}/feed_primary.parquet")
    for table in ("feed_secondary_raw", "target_brands"):
        spark.read.parquet(f"{small_tables}/{table}.parquet").write.parquet(f"{tables}/{table}.parquet")
    after = jobs.brand_variant_merge(spark, tables, tempfile.mkdtemp(prefix="variants-")).collect()
    merged = lambda rows: [[r["stage"], r["split"], *(r[c] for c in r.asDict() if c.endswith("_after"))] for r in rows]
    assert not diff_rows(merged(before), merged(after))
    assert sum(r["n_brands_before"] for r in after) > sum(r["n_brands_before"] for r in before)
