"""Physical plans of the jobs keep all work on the JVM: no Python evaluation anywhere. Groupings of
whole feeds take more tasks for more rows."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest
from pyspark.sql import functions as F

from brandscope.operators import joins
from brandscope.operators import prepare as pr
from brandscope.operators import quality as qa
from brandscope.plans import jobs
from brandscope.sources import feeds

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                    "FlatMapGroupsInPandas", "MapInArrow")
JOBS = ("recommend_targets_from_feeds", "percentile_rank_report", "hit_rate_report",
        "customer_filter_stage", "label_holdout", "per_brand_hit_rate", "baseline_positions",
        "feed_quality_report", "threshold_sensitivity", "top_k_targets",
        "hit_rate_curve_without_history", "brand_mcc_mix", "rank_with_trained_model")


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, small_tables, name, out_dir):
    job = getattr(jobs, name)
    kwargs = {"out_dir": out_dir} if "out_dir" in inspect.signature(job).parameters else {}
    plan = _plan(job(spark, small_tables, **kwargs))
    assert not [op for op in PYTHON_OPERATORS if op in plan]
    assert "WholeStageCodegen" in plan or "Scan" in plan


def _partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_grouping_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    rows = spark.createDataFrame([("train", f"p{i % 200}", "b", 1.5) for i in range(400)],
                                 "split string, party_id string, brand_name string, txn double")
    pairs = pr.pair_totals(rows)
    assert _partitions(pairs) == 8 and pairs.count() == pairs.where("txn = 3").count() == 200
    assert [tuple(r) for r in qa.top_brands_by_customers(pairs).collect()] == [(1, "b", 200, 600.0)]


def test_copies_are_found_in_as_many_tasks_as_the_rows_ask_for(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    rows = spark.createDataFrame([(f"p{i % 200}", *[None] * 6) for i in range(400)], feeds.PRIMARY_SCHEMA)
    copies = qa.duplicate_feed_rows(rows)
    assert _partitions(copies) == 8 and copies.count() == copies.where("n_copies = 2").count() == 200


def test_summed_pairs_meet_the_customer_dictionary_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    rows = spark.range(400).selectExpr("'train' AS split", "concat('p', id % 200) AS party_id", "'b' AS brand_name", "1.5D AS txn")
    customers = spark.range(200).selectExpr("concat('p', id) AS party_id", "CAST(id AS INT) AS cust_id")
    joined = pr.pair_totals(rows).join(customers.hint("merge"), "party_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and joined.count() == 200
