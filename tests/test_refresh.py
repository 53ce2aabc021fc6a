"""Deliveries merged one after the other give the totals of a fresh run over all rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from brandscope.operators import prepare as pr
from brandscope.plans.refresh import RefreshState
from brandscope.sources import feeds
from compare import diff_rows


def test_a_delivery_that_grew_counts_every_row_once(spark, small_tables, out_dir):
    primary, secondary = feeds.load_feeds(spark, small_tables)
    state = RefreshState(spark, out_dir)
    early = F.col("extract_ts") < "2025-06-01"
    some = F.hash("party_id") % 3 != 0
    assert state.merge(primary.where(early & some), secondary.where(early))
    ids = {r["party_id"]: r["cust_id"] for r in state._read("customers").collect()}
    assert not state.merge(primary.where(early & some), secondary.where(early))
    # The same files again with more rows, then everything.
    assert state.merge(primary.where(early), secondary.where(early))
    assert state.merge(primary, secondary) and not state.merge(primary, secondary)
    assert not diff_rows(state.pairs().collect(), pr.pair_totals(feeds.wellformed_rows(primary, secondary)).collect())
    later = {r["party_id"]: r["cust_id"] for r in state._read("customers").collect()}
    assert ids.items() <= later.items() and sorted(later.values()) == list(range(1, len(later) + 1))


def test_a_merge_that_was_stopped_is_done_again(spark, small_tables, out_dir):
    primary, secondary = feeds.load_feeds(spark, small_tables)
    state = RefreshState(spark, out_dir)
    early = F.col("extract_ts") < "2025-06-01"
    state.merge(primary.where(early), secondary.where(early))
    before = state.encoded().collect()
    state.merge(primary, secondary)
    after = state.encoded().collect()
    # Without its ledger entries the second merge hasn't happened yet.
    os.rename(f"{out_dir}/ledger/version=2", f"{out_dir}/stopped")
    assert not diff_rows(state.encoded().collect(), before)
    assert state.merge(primary, secondary)
    assert not diff_rows(state.encoded().collect(), after)
