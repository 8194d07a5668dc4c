"""Bounded-error heavy hitters against exact counts (brute force)."""

import random

from pyspark.sql import functions as F

from clickstar.operators.topk import heavy_hitters, top_k_per_group


def test_guarantees_hold_on_skewed_data(spark):
    rng = random.Random(7)
    # A made-up skewed stream: one item holds a third of the rows, a few are
    # near the support threshold and a long tail of 5,000 items.
    items = ["hot"] * 20000 + ["warm"] * 700 + ["edge"] * 610 + ["cool"] * 280
    items += [f"t{rng.randrange(5000)}" for _ in range(38000)]
    items += [None] * 500
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "product_id string").repartition(16)
    got = {r["product_id"]: r["view_count"] for r in heavy_hitters(df, "product_id", 0.01, 0.001).collect()}
    exact = {r["product_id"]: r["n"] for r in df.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count("*").alias("n")).collect()}
    n = sum(exact.values())
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert exact[item] - 0.001 * n <= est <= exact[item]


def test_top_k_per_group_ranks_and_breaks_ties_by_key(spark):
    df = spark.createDataFrame(
        [("d1", "b", 5), ("d1", "a", 5), ("d1", "c", 9), ("d1", "z", 1), ("d2", "x", 2)],
        "day string, product_id string, view_count long",
    )
    got = [(r["day"], r["rank"], r["product_id"]) for r in top_k_per_group(df, "day", "view_count", "product_id", 3).orderBy("day", "rank").collect()]
    assert got == [("d1", 1, "c"), ("d1", 2, "a"), ("d1", 3, "b"), ("d2", 1, "x")]
