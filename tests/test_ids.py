"""Dense id assignment and exact order statistics."""

from __future__ import annotations

import random

from brandscope.functions.ids import kth_smallest, number_keys, number_rows


def test_ids_are_dense_and_follow_binary_order_under_any_partitioning(spark):
    # Made-up keys, including the empty string, accents and case variants.
    keys = ["", "a", "B", "b", "É", "e", "é", "Z", "zz", "a b", "a  b"] + \
           [f"PA{n:010d}" for n in random.Random(7).sample(range(10**9), 300)]
    df = spark.createDataFrame([(k,) for k in keys * 3], "name string")
    expected = {k: i + 1 for i, k in enumerate(sorted(set(keys), key=lambda s: s.encode()))}
    for parts in (1, 3, 8, 50, None):
        source = df.repartition(parts or 5)
        numbered = number_keys(source, "name", "id", num_partitions=parts)
        got = {r["name"]: r["id"] for r in numbered.df.collect()}
        assert got == expected
        assert numbered.count == len(expected)


def test_numbering_starts_where_asked(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "v int")
    got = sorted((r["v"], r["n"]) for r in number_rows(df, ["v"], "n", start=11).df.collect())
    assert got == [(1, 11), (2, 12), (3, 13)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "v int")
    numbered = number_rows(df, ["v"], "n")
    assert numbered.count == 0 and numbered.df.count() == 0


def test_kth_smallest_matches_sorting(spark):
    rng = random.Random(3)
    values = [float(rng.choice([1, 2, 2, 3, 5, 8, 8, 8, 13])) for _ in range(200)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v double, i int")
    ranks = [1, 17, 50, 100, 199, 200]
    got = kth_smallest(df, "v", "i", ranks)
    ordered = sorted(values)
    assert got == {r: ordered[r - 1] for r in ranks}
