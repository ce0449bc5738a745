"""Exact money: cents, half-up ratios, NTILE-style deciles computed in parallel."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.functions.money import ratio_half_up, share_pct, to_cents


def test_ratio_half_up(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (4, 3), (7, 0), (2, 4), (10**15 + 1, 2)], "n long, d long")
    got = [r.q for r in df.select(ratio_half_up(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got == [3, -3, 1, None, 1, 5 * 10**14 + 1]


def test_cents_and_shares(spark):
    df = spark.createDataFrame([(1.005, 1, 3), (-2.675, 0, 0), (19.99, 2, 3)], "a double, p long, t long")
    rows = df.select(to_cents(F.col("a")).alias("c"), share_pct(F.col("p"), F.col("t")).alias("s")).collect()
    assert [r.c for r in rows] == [101, -268, 1999]
    assert [None if r.s is None else float(r.s) for r in rows] == [33.33, None, 66.67]
