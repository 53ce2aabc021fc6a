"""Every job with an expected-result statement returns what the statement returns, on the small
tables and on the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import inspect
import os

import duckdb
import pytest

from brandscope.plans import jobs
from brandscope.plans.expected_sql import EXPECTED_SQL
from compare import diff_rows

TABLES = ("feed_primary", "feed_secondary_raw", "target_brands")
ODD_CHECKED = ("pair_totals", "prepare_interactions", "customer_filter_stage",
               "rank_target_brands", "percentile_rank_report", "hit_rate_report",
               "feed_quality_report", "quarantine_report", "duplicate_feed_rows",
               "brand_name_variants", "incremental_feed_refresh", "monthly_customer_flow")


def _connection(folder: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _check(spark, folder, name, out_dir):
    job = getattr(jobs, name)
    kwargs = {"out_dir": out_dir} if "out_dir" in inspect.signature(job).parameters else {}
    got = job(spark, folder, **kwargs).collect()
    expected = _connection(folder).execute(EXPECTED_SQL[name]).fetchall()
    problems = diff_rows(got, expected)
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_small_tables(spark, small_tables, name, out_dir):
    _check(spark, small_tables, name, out_dir)


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_odd_tables(spark, data_root, name, out_dir):
    odd = os.path.join(os.path.dirname(os.path.normpath(data_root)), "odd") \
        if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    _check(spark, odd, name, out_dir)
