"""Streaming jobs: files landing in two deliveries, a restart with nothing new, and the
final tables equal to the batch answers."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from brandscope.plans import jobs
from brandscope.streaming import ingest
from compare import diff_rows


def _land(source_dir: str, landing: str, part: int) -> None:
    """Copy one half of each feed (split by landing time) into the landing folder."""
    for table in ("feed_primary", "feed_secondary_raw"):
        data = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
        cut = pc.min(data["extract_ts"]).as_py() + (pc.max(data["extract_ts"]).as_py()
                                                     - pc.min(data["extract_ts"]).as_py()) / 2
        mask = pc.less(data["extract_ts"], cut) if part == 1 else \
            pc.greater_equal(data["extract_ts"], cut)
        pq.write_table(data.filter(mask), os.path.join(landing, f"{table}-{part}.parquet"))


def test_totals_survive_restarts_without_double_counting(spark, small_tables):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(small_tables, landing, 1)
    ingest.stream_pair_totals(spark, landing, out)
    _land(small_tables, landing, 2)
    ingest.stream_pair_totals(spark, landing, out)
    final = ingest.stream_pair_totals(spark, landing, out).collect()    # nothing new
    expected = jobs.pair_totals(spark, small_tables).collect()
    assert not diff_rows(final, expected)


def test_dictionary_ids_never_change(spark, small_tables):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(small_tables, landing, 1)
    first = {r["party_id"]: r["cust_id"]
             for r in ingest.stream_dictionary_growth(spark, landing, out).collect()}
    _land(small_tables, landing, 2)
    second = {r["party_id"]: r["cust_id"]
              for r in ingest.stream_dictionary_growth(spark, landing, out).collect()}
    assert all(second[p] == i for p, i in first.items())
    assert sorted(second.values()) == list(range(1, len(second) + 1))


def test_secondary_ingest_writes_each_line_once(spark, small_tables):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(small_tables, landing, 1)
    _land(small_tables, landing, 2)
    ingest.stream_secondary_ingest(spark, landing, out)
    again = ingest.stream_secondary_ingest(spark, landing, out).collect()
    expected = jobs.parse_secondary_feed(spark, small_tables, out_dir=out).collect()
    assert not diff_rows(again, expected)


def test_tables_stored_as_folders_stream_like_single_files(spark, small_tables):
    landing = tempfile.mkdtemp(prefix="landing-")
    for table in ("feed_primary", "feed_secondary_raw"):
        spark.read.parquet(os.path.join(small_tables, f"{table}.parquet")).repartition(3) \
            .write.parquet(os.path.join(landing, f"{table}.parquet"))
    got = ingest.stream_pair_totals(spark, landing, tempfile.mkdtemp(prefix="stream-out-"))
    assert not diff_rows(got.collect(), jobs.pair_totals(spark, small_tables).collect())


@pytest.mark.parametrize("job, table", [
    ("stream_dictionary_growth", "customer_dictionary"),
    ("stream_secondary_ingest", "parsed"),
    ("stream_late_row_monitor", "late_rows"),
    ("stream_brand_totals_upsert", "brand_totals"),
    ("stream_pair_totals", "pair_totals"),
])
def test_files_that_landed_together_are_merged_at_once(spark, small_tables, job, table):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-out-")
    for name in ("feed_primary", "feed_secondary_raw"):
        spark.read.parquet(os.path.join(small_tables, f"{name}.parquet")).repartition(4) \
            .write.parquet(os.path.join(landing, f"{name}.parquet"))
    assert not getattr(ingest, job)(spark, landing, out).isEmpty()
    assert [name.split("=")[1] for name in os.listdir(os.path.join(out, table)) if "=" in name] == ["0"]
