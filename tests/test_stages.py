"""The staged run: a restart after a stop finishes only what was unfinished and reproduces
an uninterrupted run row for row."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from brandscope.plans.stages import STAGES, StagedRun
from compare import diff_rows

OUTPUTS = [("prepare", "customer_dictionary"), ("prepare", "brand_dictionary"),
           ("prepare", "interactions"), ("brand_filter", "interactions"),
           ("customer_filter", "interactions"), ("rank", "rankings"),
           ("percentile_rank", "summary"), ("hit_rate", "curve")]


def _snapshot(run):
    return {(s, n): run.read(s, n).collect() for s, n in OUTPUTS}


def test_restart_after_a_stop_matches_an_uninterrupted_run(spark, small_tables):
    uninterrupted = StagedRun(spark, small_tables, tempfile.mkdtemp(prefix="staged-full-"))
    assert uninterrupted.run() == list(STAGES)
    expected = _snapshot(uninterrupted)

    stopped = StagedRun(spark, small_tables, tempfile.mkdtemp(prefix="staged-stop-"))
    stopped.run(upto="customer_filter")
    # Simulate a stop in the middle of the customer filter: its marker says running and
    # only part of its output was written.
    stopped._set_marker("customer_filter", "running")
    partial = stopped.interactions("brand_filter").where(F.col("split") == "train").limit(10)
    partial.write.mode("overwrite").partitionBy("split").parquet(
        stopped.path("customer_filter", "interactions"))

    assert stopped.run() == ["customer_filter", "rank", "percentile_rank", "hit_rate"]
    assert stopped.run() == []
    got = _snapshot(stopped)
    for key in expected:
        assert not diff_rows(got[key], expected[key]), key


def test_rerun_replaces_rather_than_appends(spark, small_tables):
    run = StagedRun(spark, small_tables, tempfile.mkdtemp(prefix="staged-twice-"))
    run.run(upto="prepare", resume=False)
    first = run.interactions("prepare").count()
    run.run(upto="prepare", resume=False)
    assert run.interactions("prepare").count() == first
    assert os.path.isdir(run.path("prepare", "interactions"))


def test_replaced_input_is_noticed(spark, small_tables):
    tables, out = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="staged-input-")
    for name in ("feed_primary", "feed_secondary_raw", "target_brands"):
        shutil.copyfile(os.path.join(small_tables, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    assert StagedRun(spark, tables, out).run(upto="prepare") == ["prepare"]
    assert StagedRun(spark, tables, out).run(upto="prepare") == []
    half = spark.read.parquet(os.path.join(small_tables, "feed_primary.parquet")).toPandas()
    half.head(len(half) // 2).to_parquet(os.path.join(tables, "feed_primary.parquet"), coerce_timestamps="us")
    assert StagedRun(spark, tables, out).run(upto="prepare") == ["prepare"]
