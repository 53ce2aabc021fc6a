"""Customer flow by month and the reasons behind scores, on small made-up rows and test tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from brandscope.operators import foldin
from brandscope.operators import lifecycle as lc


def test_customers_come_and_go(spark):
    files = {1: "prim_202411_x", 2: "prim_202412_x", 3: "sec_202501_x", 4: "sec_202502_x"}
    rows = [(files[m], p, "A", t) for m, p, t in [
        (1, "p", 1.0), (2, "p", 2.0), (2, "p", -2.0), (3, "p", 1.0), (3, "q", 1.0), (4, "q", 1.0), (4, "p", 0.0)]]
    rows += [("prim_202513_x", "z", "A", 1.0), ("prim202501", "z", "A", 1.0), (files[1], "z", "other", 1.0)]
    frame = spark.createDataFrame(rows, "source_file string, party_id string, brand_name string, txn double") \
        .withColumn("month", lc.file_month())
    assert frame.where("month IS NULL").count() == 2
    brands = spark.createDataFrame([("A",), ("B",)], "brand_name string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in lc.monthly_customer_flow(frame, brands).collect()}
    months = [dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    counts = [(1, 1, 0, 0, 0), (0, 0, 0, 0, 1), (2, 1, 0, 1, 0), (1, 0, 1, 0, 1)]
    assert got == {("A", m): c for m, c in zip(months, counts)} | {("B", m): (0,) * 5 for m in months}
    assert lc.monthly_customer_flow(frame.limit(0), brands).count() == 0


def test_no_vectors_no_reasons(spark):
    none = spark.createDataFrame([], "brand_id int, features array<double>")
    ranked = spark.createDataFrame([(1, [])], "cust_id int, ranked array<struct<brand_id: int, score: double>>")
    purchases = spark.createDataFrame([(1, 1, 2.0)], "cust_id int, brand_id int, txn double")
    assert foldin.score_reasons(ranked, purchases, none, none).count() == 0
    some = spark.createDataFrame([(1, [1.0, 2.0])], "brand_id int, features array<double>")
    assert foldin.score_reasons(ranked, purchases, some, some).count() == 0


def test_reasons_are_the_same_in_small_blocks_and_keep_further_columns(spark, monkeypatch):
    vectors = spark.createDataFrame([(b, [b / 10, 1.0 - b / 7]) for b in range(1, 9)], "brand_id int, features array<double>")
    ranked = spark.createDataFrame([(c, [(2, 0.5), (5, 0.25)][:c % 3], f"p{c}") for c in range(20)],
                                   "cust_id int, ranked array<struct<brand_id: int, score: double>>, party_id string").coalesce(1)
    purchases = spark.createDataFrame([(c, b, 1.0 + b) for c in range(20) for b in range(1, 2 + c % 8)],
                                      "cust_id int, brand_id int, txn double")

    def reasons() -> list:
        return sorted(map(tuple, foldin.score_reasons(ranked, purchases, vectors, vectors).collect()))
    whole = reasons()
    assert len(whole) == sum(c % 3 * min(3, 1 + c % 8) for c in range(20))
    assert all(r[6] == f"p{r[0]}" for r in whole)
    monkeypatch.setattr(foldin, "BLOCK_REASONS", 5)
    assert reasons() == whole


def test_reasons_shuffle_purchases_and_not_sums(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0])], "brand_id int, features array<double>")
    ranked = spark.createDataFrame([(1, [(1, 0.5)])], "cust_id int, ranked array<struct<brand_id: int, score: double>>")
    purchases = spark.createDataFrame([(1, 1, 2.0)], "cust_id int, brand_id int, txn double")
    plan = foldin.score_reasons(ranked, purchases, vectors, vectors)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("sum(" in line or "Window" in line for line in plan.splitlines() if "Exchange" in line)
    assert "Window" not in plan and len(shuffles) <= 3
