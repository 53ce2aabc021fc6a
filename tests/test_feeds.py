"""Parsing and quarantine of the raw feeds on made-up lines, odd ones included."""

from __future__ import annotations

import datetime as dt

from brandscope.sources import feeds

LANDED = dt.datetime(2025, 3, 2)

# Made-up secondary lines covering every outcome.
LINES = [
    ("party_id,brand_name,txn", "header"),
    ("party_id,brand_name,txn\r", "header"),
    ("PARTY_ID,BRAND_NAME,TXN", "bad_count"),
    ("PA0000000001,Alpha Deli,3", "ok"),
    ("PA0000000001,Alpha Deli,3.0\r", "ok"),
    ("PA0000000002,Alpha Deli, 3", "ok"),
    ("PA0000000003,Beta Books,2.5", "ok"),
    ("PA0000000003,Beta Books,-1", "ok"),
    ("PA0000000003,Beta Books,+4", "ok"),
    (",Beta Books,0", "ok"),
    ("PA0000000004,Gamma, Ta & Co Fuel,1", "field_count"),
    ("PA0000000004,Gamma Fuel", "field_count"),
    ("", "field_count"),
    ("\r", "field_count"),
    ("PA0000000005,Delta Cabs,NA", "bad_count"),
    ("PA0000000005,Delta Cabs,n/a", "bad_count"),
    ("PA0000000005,Delta Cabs,3x", "bad_count"),
    ('PA0000000005,Delta Cabs,""', "bad_count"),
    ("PA0000000005,Delta Cabs,", "bad_count"),
    ("PA0000000005,Delta Cabs,1.", "bad_count"),
]


def _secondary(spark):
    rows = [("sec_test.csv", i + 1, value, "train", LANDED) for i, (value, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, feeds.SECONDARY_SCHEMA)


def test_every_line_gets_its_outcome(spark):
    judged = {r["line_no"]: r for r in feeds.classify_secondary(_secondary(spark)).collect()}
    for i, (value, outcome) in enumerate(LINES):
        row = judged[i + 1]
        if outcome == "header":
            assert row["is_header"], value
        elif outcome == "ok":
            assert not row["is_header"] and row["reason"] is None, value
        else:
            assert row["reason"] == outcome, value


def test_parsed_values_are_verbatim(spark):
    parsed = {r["line_no"]: r for r in feeds.parse_secondary_feed(_secondary(spark)).collect()}
    assert parsed[5]["txn"] == 3.0 and parsed[6]["txn"] == 3.0
    assert parsed[8]["txn"] == -1.0 and parsed[9]["txn"] == 4.0
    assert parsed[10]["party_id"] == "" and parsed[10]["txn"] == 0.0
    assert parsed[7]["brand_name"] == "Beta Books" and parsed[7]["txn"] == 2.5


def test_quarantine_lists_every_rejected_input(spark):
    primary = spark.createDataFrame([
        ("PA1", "5411", "Alpha", 1.0, "train", LANDED, "p.dat"),
        (None, "5411", "Alpha", 1.0, "train", LANDED, "p.dat"),
        ("PA2", None, None, 1.0, "valid", LANDED, "p.dat"),
        ("PA3", "5411", "Alpha", None, "valid", LANDED, "p.dat"),
        ("PA3", "5411", "Alpha", None, "valid", LANDED, "p.dat"),
    ], feeds.PRIMARY_SCHEMA)
    report = feeds.quarantine_report(primary, _secondary(spark)).collect()
    primary_rows = [r for r in report if r["feed"] == "primary"]
    assert len(primary_rows) == 4 and {r["reason"] for r in primary_rows} == {"null_field"}
    secondary_rows = [r for r in report if r["feed"] == "secondary"]
    expected = sum(1 for _, o in LINES if o not in ("ok", "header"))
    assert len(secondary_rows) == expected
    kept = feeds.read_primary_feed(primary).collect()
    assert len(kept) == 1 and kept[0]["party_id"] == "PA1"


def test_a_line_is_split_and_parsed_once(spark):
    lines = spark.createDataFrame([("f", 1, "p,b,2", "train", None)], feeds.SECONDARY_SCHEMA)
    judged = feeds.classify_secondary(lines)
    # Without local rows the optimised plan still shows the expressions.
    plan = feeds.classify_secondary(lines.repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == plan.count("split(value") == 1 and "RLIKE" not in plan
    assert judged.first()["txn"] == 2.0
