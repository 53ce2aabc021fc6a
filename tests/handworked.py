"""A hand-worked miniature of the feeds, small enough to check every stage by hand.

All party ids, brands and counts are made up for the tests. Brand threshold 3 and customer
threshold 1 are used with it; the expected values are worked out in the test comments.
"""

from __future__ import annotations

import datetime as dt

from brandscope.sources import feeds

LANDED = dt.datetime(2025, 5, 2)

PRIMARY_TRAIN = ["p1,5411,A,3", "p1,5812,A,2", "p1,5411,B,1", "p1,5411,D,2", "p2,5411,A,1",
                 "p2,5411,C,1", "p2,5411,E,4", "p3,5411,B,4", "p3,5411,F,3", "p4,5411,D,5",
                 "p4,5411,E,1", "p5,5411,G,1", "p6,5411,B,2", "p6,5411,D,1"]
PRIMARY_VALID = ["p1,5411,A,1", "p1,5411,C,2", "p2,5411,B,1", "p3,5411,A,1", "p4,5411,A,2",
                 "p6,5411,B,1", "p6,5411,D,1", "p8,5411,A,1"]
SECONDARY_TRAIN = ["party_id,brand,txn", "p1,B,1", "p9,A,7", "party_id,brand,txn", "p2,Z,9"]
SECONDARY_VALID = ["party_id,brand,txn", "p1,C,1"]
TARGETS = [(1, "A"), (2, "B"), (3, None), (4, "C"), (5, "C"), (6, "Y")]


def primary_rows(extra_valid: list[str] = ()) -> list[tuple]:
    rows = []
    for split, lines in (("train", PRIMARY_TRAIN), ("valid", PRIMARY_VALID + list(extra_valid))):
        for line in lines:
            party, mcc, brand, txn = line.split(",")
            rows.append((party, mcc, brand, float(txn), split, LANDED, f"prim_{split}.dat"))
    return rows


def secondary_rows() -> list[tuple]:
    rows = []
    for split, lines in (("train", SECONDARY_TRAIN), ("valid", SECONDARY_VALID)):
        for i, line in enumerate(lines):
            rows.append((f"sec_{split}.csv", i + 1, line, split, LANDED))
    return rows


def frames(spark, extra_valid: list[str] = (), extra_targets: list[tuple] = ()):
    primary = spark.createDataFrame(primary_rows(extra_valid), feeds.PRIMARY_SCHEMA)
    secondary = spark.createDataFrame(secondary_rows(), feeds.SECONDARY_SCHEMA)
    targets = spark.createDataFrame(TARGETS + list(extra_targets), feeds.TARGET_SCHEMA)
    return primary, secondary, targets


CUSTOMER_FACTORS = [(1, [2.0, -1.0]), (2, [1.0, 0.0]), (4, [-1.0, 2.0]), (6, [0.0, 1.0])]
BRAND_FACTORS = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0]), (4, [2.0, 2.0]),
                 (5, [0.0, 0.0])]
