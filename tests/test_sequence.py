"""Per-key scans split hot keys into segments and still equal a single window."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.history import scd2_history
from strata.operators.sequence import CHANGE_ORDER, drop_segments, previous_values, running_max, with_segments
from strata.spec import TableSpec

CITY = TableSpec(name="people", topic="t", payload_ddl="id INT, city STRING", tracked_columns=("city",),
                 keeps_history=True)


def skewed_changes(spark, n=3000, seed=7):
    """Made-up changes where key 1 holds about a third of the rows, with NULL times and copies."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.35 else rnd.randint(2, 60)
        ts = None if rnd.random() < 0.01 else rnd.randint(0, 10_000)
        op = "d" if rnd.random() < 0.05 else "u"
        rows.append((op, ts, i, key, rnd.choice(["A", "B", None])))
    rows += rows[:50]  # redelivered copies
    return spark.createDataFrame(rows, "op string, ts_ms bigint, lsn bigint, id int, city string")


def test_previous_values_match_lag(spark):
    df = skewed_changes(spark)
    w = Window.partitionBy("id").orderBy(F.col("ts_ms").asc_nulls_first(), F.col("lsn").asc_nulls_first())
    expected = df.withColumn("p", F.lag("lsn").over(w)).select("id", "lsn", "p")
    split = drop_segments(previous_values(with_segments(df, ["id"], CHANGE_ORDER, ranges=40),
                                          ["id"], CHANGE_ORDER, ["lsn"], out="prev"))
    got = split.select("id", "lsn", F.col("prev.lsn").alias("p"))
    assert Counter(got.collect()) == Counter(expected.collect())


def test_hot_keys_are_split(spark):
    df = skewed_changes(spark)
    seg = with_segments(df, ["id"], CHANGE_ORDER, ranges=40)
    per_seg = seg.groupBy("id", "__seg").count()
    assert per_seg.filter("id = 1").count() > 10
    assert per_seg.agg(F.max("count")).first()[0] < 200


def test_an_outlier_time_does_not_undo_the_split(spark):
    """Made-up changes of one key within two seconds, and one a long time later."""
    df = (spark.range(2000).selectExpr("1 AS id", "id AS ts_ms", "id AS lsn")
          .union(spark.sql("SELECT 1, 4000000000000, 5000L")))
    seg = with_segments(df, ["id"], CHANGE_ORDER, ranges=20)
    assert seg.groupBy("__seg").count().agg(F.max("count")).first()[0] < 400
    found = previous_values(seg, ["id"], CHANGE_ORDER, ["lsn"], out="prev")
    assert found.filter("prev.lsn = least(lsn, 2000) - 1").count() == 2000


def test_running_max_matches_window(spark):
    df = skewed_changes(spark)
    w = (Window.partitionBy("id").orderBy(F.col("ts_ms").asc_nulls_first(), F.col("lsn").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, -1))
    expected = df.withColumn("m", F.max("lsn").over(w)).select("id", "lsn", "m")
    got = drop_segments(running_max(with_segments(df, ["id"], CHANGE_ORDER, ranges=40), ["id"],
                                    CHANGE_ORDER, F.col("lsn"), "m")).select("id", "lsn", "m")
    assert Counter(got.collect()) == Counter(expected.collect())


def test_history_is_the_same_with_and_without_splitting(spark):
    df = skewed_changes(spark)
    plain = scd2_history(df, CITY, ranges=1)
    split = scd2_history(df, CITY, ranges=40)
    assert Counter(plain.collect()) == Counter(split.collect())
