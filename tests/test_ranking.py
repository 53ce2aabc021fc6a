"""Rankings have one layout and the right order for any number of candidates."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from brandscope.operators import ranking as rk


@pytest.mark.parametrize("n_candidates", [0, 3, 600, 25_000])
def test_rankings_match_brute_force(spark, n_candidates):
    rng = random.Random(n_candidates)
    vector = lambda: [float(rng.randrange(-9, 10)) for _ in range(3)]
    customers = {c: vector() for c in range(5)}
    brands = {b: vector() for b in range(1, n_candidates + 1)}
    ranked = rk.rank_arrays(
        spark.createDataFrame(list(customers.items()), "cust_id int, features array<double>"),
        spark.range(1, n_candidates + 1).select(F.col("id").cast("int").alias("brand_id")).join(
            spark.createDataFrame(list(brands.items()), "brand_id int, features array<double>"), "brand_id"))
    assert ranked.schema["ranked"].dataType.simpleString() == "array<struct<brand_id:int,score:double>>"
    for row in ranked.collect():
        score = {b: sum(x * y for x, y in zip(customers[row["cust_id"]], v)) for b, v in brands.items()}
        assert [tuple(r) for r in row["ranked"]] == sorted(score.items(), key=lambda s: (-s[1], s[0]))
    assert rk.rank_long(ranked).count() == 5 * n_candidates
