"""Laws the jobs promise, checked on the small tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from brandscope.plans import jobs


def test_customer_rates_are_bounded_and_never_fall(spark, small_tables):
    per_customer = defaultdict(list)
    for r in jobs.customer_hit_rates(spark, small_tables).collect():
        per_customer[r["cust_id"]].append(r)
    assert per_customer
    for rows in per_customer.values():
        rows.sort(key=lambda r: r["k"])
        for name in ("new_rate", "repeat_rate", "all_rate"):
            values = [r[name] for r in rows if r[name] is not None]
            assert all(0.0 <= v <= 1.0 for v in values)
            assert values == sorted(values)


def test_audience_sizes_are_nested(spark, small_tables):
    sizes = jobs.target_audience_sizes(spark, small_tables).collect()
    ranked = jobs.rank_target_brands(spark, small_tables)
    n_customers = ranked.select("cust_id").distinct().count()
    assert all(r["n_first"] <= r["n_top3"] <= r["n_top10"] for r in sizes)
    assert sum(r["n_first"] for r in sizes) == n_customers


def test_totals_are_conserved_through_merge_and_encoding(spark, small_tables):
    for row in jobs.feed_reconciliation(spark, small_tables).collect():
        assert row["primary_txn"] + row["secondary_txn"] == \
            pytest.approx(row["encoded_txn"] + row["lost_txn"])
    quality = jobs.feed_quality_report(spark, small_tables).collect()
    assert all(r["n_input"] == r["n_header"] + r["n_malformed"] + r["n_wellformed"]
               for r in quality)


def test_snapshot_differs_only_by_late_rows(spark, small_tables):
    snapshot = {(r["party_id"], r["brand_name"]): r["txn"]
                for r in jobs.train_snapshot_as_of(spark, small_tables).collect()}
    totals = {(r["party_id"], r["brand_name"]): r["txn"]
              for r in jobs.pair_totals(spark, small_tables).collect() if r["split"] == "train"}
    late = [r for r in jobs.late_arrivals(spark, small_tables).collect() if r["split"] == "train"]
    late_txn = sum(r["txn_late"] for r in late)
    assert set(snapshot) <= set(totals)
    assert sum(totals.values()) - sum(snapshot.values()) == pytest.approx(late_txn)


def test_trained_model_reports(spark, small_tables, out_dir):
    report = jobs.full_recommender_run(spark, small_tables, out_dir=out_dir).collect()
    metrics = {(r["metric"], r["k"]): r["value"] for r in report}
    assert ("mean_rank", None) in metrics and ("all_rate", 10) in metrics
    assert all(v is None or v >= 0 for v in metrics.values())
    quality = {r["ranking"]: r for r in jobs.model_quality_vs_random(
        spark, small_tables, out_dir=out_dir).collect()}
    assert set(quality) == {"model", "random", "history", "popularity"}
    assert 0.0 <= quality["model"]["mean_rank"] <= 1.0
