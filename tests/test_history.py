"""Type 2 history: versions, no-op collapse, deletes, re-inserts and late changes."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from strata.operators.history import collapse_noops, current_versions, merge_history, scd2_history
from strata.spec import TableSpec

CITY = TableSpec(name="people", topic="t", payload_ddl="id INT, city STRING, updated_at STRING",
                 tracked_columns=("city",), keeps_history=True)
CHANGES = "op string, ts_ms bigint, lsn bigint, id int, city string, updated_at string"


def versions(df):
    rows = [(r.id, r.city, r.effective_from.timestamp() * 1000 if r.effective_from else None,
             r.effective_to.timestamp() * 1000 if r.effective_to else None, r.is_current)
            for r in df.collect()]
    return Counter(rows)


def test_only_moves_open_versions(spark):
    # Key 31 touches its profile between two moves and returns home; key 32 only ever touches it.
    df = spark.createDataFrame([
        ("r", 70, 8, 31, "Oslo", "a"), ("u", 75, 9, 31, "Oslo", "b"), ("u", 82, 10, 31, "Bergen", "c"),
        ("u", 90, 12, 31, "Bergen", "d"), ("u", 96, 15, 31, "Oslo", "e"),
        ("r", 70, 8, 32, "Turku", "a"), ("u", 88, 11, 32, "Turku", "b"), ("d", 99, 16, 32, "Turku", "b")], CHANGES)
    assert versions(scd2_history(df, CITY)) == Counter([
        (31, "Oslo", 70, 82, False), (31, "Bergen", 82, 96, False), (31, "Oslo", 96, None, True), (32, "Turku", 70, 99, False)])
    assert sorted(r.lsn for r in collapse_noops(df, CITY).collect()) == [8, 8, 10, 15, 16]


def test_reinsert_after_delete_is_a_new_version(spark):
    df = spark.createDataFrame([("c", 1, 1, 1, "A", None), ("d", 2, 2, 1, "A", None), ("c", 3, 3, 1, "A", None)],
                               CHANGES)
    assert versions(scd2_history(df, CITY)) == Counter([(1, "A", 1, 2, False), (1, "A", 3, None, True)])


def test_null_tracked_values_are_equal(spark):
    df = spark.createDataFrame([("c", 1, 1, 1, None, None), ("u", 2, 2, 1, None, None),
                                ("u", 3, 3, 1, "Pune", None)], CHANGES)
    assert versions(scd2_history(df, CITY)) == Counter([(1, None, 1, 3, False), (1, "Pune", 3, None, True)])


def test_incremental_batches_match_the_rebuild(spark):
    # Two keys; the second batch brings a change older than the first, the last one a key that is deleted and comes back.
    batches = [[("c", 40, 4, 5, "Lyon", "a"), ("c", 41, 5, 6, "Nice", "a")], [("c", 20, 2, 5, "Metz", "b")],
               [("u", 60, 7, 6, "Nice", "c"), ("d", 61, 8, 5, "Lyon", "c"), ("c", 65, 9, 5, "Lyon", "c")]]
    changes = spark.createDataFrame([], CHANGES)
    history = scd2_history(changes, CITY)
    counts = []
    for b in batches:
        history, changes = merge_history(changes, history, spark.createDataFrame(b, CHANGES), CITY)
        history, changes = history.checkpoint(), changes.checkpoint()
        counts.append(history.count())
    assert counts == [2, 3, 4]
    assert sorted((r.id, r.city) for r in current_versions(history).collect()) == [(5, "Lyon"), (6, "Nice")]
    everything = spark.createDataFrame([r for b in batches for r in b], CHANGES)
    assert versions(history) == versions(scd2_history(everything, CITY))


def test_late_change_splits_a_noop(spark):
    first = spark.createDataFrame([("c", 1, 1, 1, "A", None), ("u", 3, 3, 1, "A", None)], CHANGES)
    history = scd2_history(first, CITY)
    assert versions(history) == Counter([(1, "A", 1, None, True)])
    late = spark.createDataFrame([("u", 2, 2, 1, "B", None)], CHANGES)
    merged, _ = merge_history(first, history, late, CITY)
    assert versions(merged) == Counter([(1, "A", 1, 2, False), (1, "A", 3, None, True), (1, "B", 2, 3, False)])


def test_several_changes_in_one_batch_all_kept(spark):
    batch = spark.createDataFrame([("c", 1, 1, 1, "A", None), ("u", 2, 2, 1, "B", None), ("u", 3, 3, 1, "C", None)],
                                  CHANGES)
    empty = spark.createDataFrame([], CHANGES)
    merged, stored = merge_history(empty, scd2_history(empty, CITY), batch, CITY)
    assert merged.count() == 3 and stored.count() == 3


def test_versions_never_overlap(spark):
    rows = [("c" if i == 0 else "u", i * 10, i, k, f"c{(i * k) % 3}", None) for k in range(1, 6) for i in range(12)]
    h = scd2_history(spark.createDataFrame(rows, CHANGES), CITY)
    a, b = h.alias("a"), h.alias("b")
    overlap = a.join(b, (F.col("a.id") == F.col("b.id")) & (F.col("a.effective_from") < F.col("b.effective_from"))
                     & (F.coalesce(F.col("a.effective_to"), F.lit("9999-01-01").cast("timestamp"))
                        > F.col("b.effective_from")))
    assert overlap.count() == 0
    assert h.groupBy("id").agg(F.count_if("is_current").alias("n")).filter("n > 1").count() == 0
