"""Feeds delivered as delimited text files give the same results as the Parquet tables."""

from __future__ import annotations

import os
import tempfile

import handworked as hw
from brandscope.plans.recommender import RecommenderFlow
from brandscope.sources import textfeeds


def _write(folder: str, name: str, lines: list[str], crlf: bool = False) -> None:
    os.makedirs(folder, exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
        handle.write(end.join(lines) + end)


def test_text_feeds_match_the_table_layout(spark):
    root = tempfile.mkdtemp(prefix="textfeeds-")
    _write(f"{root}/primary/train", "prim_train.dat", hw.PRIMARY_TRAIN)
    _write(f"{root}/primary/valid", "prim_valid.dat", hw.PRIMARY_VALID)
    _write(f"{root}/secondary/train", "sec_train.csv", hw.SECONDARY_TRAIN, crlf=True)
    _write(f"{root}/secondary/valid", "sec_valid.csv", hw.SECONDARY_VALID)
    _write(root, "targets.txt", ["1;A", "2;B", "", "3;C", "4;C", "5;Y"])

    primary = textfeeds.read_primary_text(spark, f"{root}/primary/train", "train").unionByName(
        textfeeds.read_primary_text(spark, f"{root}/primary/valid", "valid"))
    secondary = textfeeds.read_secondary_text(spark, f"{root}/secondary/train", "train") \
        .unionByName(textfeeds.read_secondary_text(spark, f"{root}/secondary/valid", "valid"))
    targets = textfeeds.read_target_text(spark, f"{root}/targets.txt")

    lines = {r["line_no"]: r["value"] for r in secondary.where("split = 'train'").collect()}
    assert lines == dict(enumerate(hw.SECONDARY_TRAIN, 1))
    assert [r["brand_name"] for r in targets.orderBy("entry_no").collect()] == \
        ["A", "B", None, "C", "C", "Y"]

    from_text = RecommenderFlow(primary, secondary, targets, customer_threshold=1)
    table_primary, table_secondary, table_targets = hw.frames(spark)
    from_tables = RecommenderFlow(table_primary, table_secondary, table_targets,
                                  customer_threshold=1)
    for flow in (from_text, from_tables):
        flow.__dict__["threshold"] = 3.0
    assert sorted(map(tuple, from_text.filtered.collect())) == \
        sorted(map(tuple, from_tables.filtered.collect()))
    assert sorted(map(tuple, from_text.targets.collect())) == \
        sorted(map(tuple, from_tables.targets.collect()))


def test_lines_keep_their_numbers_however_a_file_is_split(spark):
    root = tempfile.mkdtemp(prefix="textlines-")
    lines = [f"PA{i},5411,Brand {i % 7},{i}" + ",more,fields" * (i % 3) for i in range(500)]
    with open(os.path.join(root, "mixed.dat"), "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + ("\n", "\r\n", "\r")[i % 3] for i, line in enumerate(lines)))
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for size in ("1g", "700b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found.append(sorted((r["line_no"], r["value"]) for r in
                                textfeeds.read_secondary_text(spark, root, "train").collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert found[0] == found[1] == [(i + 1, line) for i, line in enumerate(lines)]
    primary = textfeeds.read_primary_text(spark, root, "train").collect()
    assert {(r["party_id"], r["brand_name"], r["txn"]) for r in primary} == \
        {(f"PA{i}", f"Brand {i % 7}", float(i)) for i in range(500)}


def test_lines_are_numbered_without_shuffling_the_text(spark, tmp_path):
    (tmp_path / "lines").write_text("a\nb\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = textfeeds.read_secondary_text(spark, str(tmp_path / "lines"), "train")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
