"""Shipment alerts, replayed dead letters, product pairs and restated revenue on made-up changes."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from strata.operators.quality import valid_changes
from strata.operators.routing import typed_changes
from strata.operators.state import merge_changes
from strata.plans import deadletters, erasure, sales
from strata.sources.raw_log import append_to_log
from strata.sources.store import TableStore
from strata.streaming.merge import log_stream
from strata.streaming.shipments import ShipmentWatch
from tests.conftest import ORDERS
from tests.test_shared_store import order

HOUR = 3_600_000


def test_alerts_follow_late_changes_over_a_restart(spark, scratch):
    watch, log = ShipmentWatch(TableStore(spark, f"{scratch}/alerts")), f"{scratch}/log"

    def after(*changes):
        for key, hours, status in changes:
            append_to_log(order(spark, key, hours * HOUR, status), log)
        stream = valid_changes(typed_changes(log_stream(spark, [log]), ORDERS), ORDERS)
        watch.start(stream, f"{scratch}/checkpoint", available_now=True).awaitTermination()
        found = watch.alerts().select("order_id", (F.unix_seconds("closed_at") / 3600).cast("int").alias("hour"))
        return {r.order_id: r.hour for r in found.collect()}

    assert after((1, 10, "paid"), (2, 20, "paid"), (2, 80, "shipped")) == {1: None, 2: 80}
    # an order without a change of its own becomes late; a late record withdraws an alert
    assert after((3, 70, "paid"), (4, 130, "placed"), (1, 30, "shipped")) == {2: 80, 3: None}
    # paid earlier than known so far, and a closing change from before the payment
    assert after((1, -40 + 10, "paid"), (3, 60, "cancelled")) == {1: 30, 2: 80, 3: None}


def letter(spark, key, ms, customer="4", status="PAID "):
    """One invented order record whose customer is given as JSON text."""
    return order(spark, key, ms, status).withColumn("after_json", F.lit(
        f'{{"id":{key},"customer_id":{customer},"status":"{status}","total_amount":"9.5"}}'))


def test_replayed_letters_leave_the_quarantine_and_keep_newer_rows(spark, scratch):
    store = TableStore(spark, scratch)
    log = (letter(spark, 1, 100).union(order(spark, 2, 500)).union(letter(spark, 2, 400)).union(letter(spark, 3, 100, '"007"'))
           .union(letter(spark, 4, 100, '"12"')).union(order(spark, 4, 50)).union(letter(spark, 5, 1, "null", "lost")))
    deadletters.store_with_origin(log, store, ORDERS)
    for _ in range(2):  # a second run changes nothing
        deadletters.replay_dead_letters(store, ORDERS, deadletters.repaired_orders)
        rows = store.read("orders_state").collect()
        assert sorted((r.id, r.status, r.customer_id, r.total_amount, r.repaired) for r in rows) == [
            (1, "paid", 4, 9.5, True), (2, "placed", 4, 9.5, False), (4, "paid", 12, 9.5, True)]
        left = store.read("dead_letters/orders").collect()
        assert sorted((r.ts_ms, r.image.count('"007"'), r.dq_failures) for r in left) == [
            (1, 0, "customer_fk_present,status_known"), (100, 1, "customer_fk_present")]


def test_pairs_of_a_large_basket_are_counted_in_parts(spark):
    rng = random.Random(3)
    rows = [(b, rng.randrange(12)) for b in range(30) for _ in range(rng.randint(1, 9))] + [(99, i) for i in range(12)] + [(None, 1), (5, None)]
    baskets = {}
    for b, i in rows:
        if b is not None and i is not None:
            baskets.setdefault(b, set()).add(i)
    pairs = Counter(p for items in baskets.values() for p in combinations(sorted(items), 2))
    single = Counter(i for items in baskets.values() for i in items)
    found = sales.pair_counts(spark.createDataFrame(rows, "b int, i int"), "b", "i", part=3).collect()
    assert {(r.item_a, r.item_b): (r.baskets, r.baskets_a, r.baskets_b) for r in found} == {
        (a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()} and len(found) == len(pairs)
    assert all(abs(r.lift - r.baskets * len(baskets) / (r.baskets_a * r.baskets_b)) < 1e-9 for r in found)


def test_restated_revenue_ends_with_zero_when_all_orders_vanish(spark):
    day = 24 * HOUR
    rows = [("c", 1, 1, 1, "placed", 5.0), ("u", day + 1, 2, 1, "paid", 5.0), ("u", 2 * day, 3, 1, "paid", 7.25),
            ("u", 2 * day + 5, 4, 1, "cancelled", 7.25), ("u", 4 * day, 5, 1, "refunded", 1.0), ("d", 5 * day, 6, 1, "refunded", 1.0)]
    valid = spark.createDataFrame([(*r, "1970-01-01T09:00:00Z") for r in rows + rows[:2]],
                                  "op string, ts_ms long, lsn long, id long, status string, total_amount double, created_at string")
    found = sorted((r.day.day, r.orders, str(r.revenue)) for r in sales.restatements(valid, ["id"], ["ts_ms", "lsn"]).collect())
    assert found == [(1, 1, "5.00"), (3, 0, "0.00"), (5, 1, "1.00"), (6, 0, "0.00")]


def test_a_small_batch_moves_only_the_rows_it_touches(spark, scratch):
    columns = f"op string, ts_ms long, lsn long, {ORDERS.payload_ddl}"
    row = ("c", 1, 1, 1, 1, "placed", 1.0, None, None)
    spark.createDataFrame([(*row[:3], i, *row[4:]) for i in range(100)], columns).write.parquet(f"{scratch}/state")
    state = spark.read.parquet(f"{scratch}/state")
    merged = merge_changes(state, spark.createDataFrame([("d", 2, 2, 7, *row[4:])], columns), ORDERS, small_batch=True)
    assert merged.count() == 100 and merged.where("op = 'd'").count() == 1
    plan = merged._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    # neither join shuffles the stored rows
    assert joins and all("BroadcastHashJoin" in line and "BuildRight" in line for line in joins)
    assert {kind for kind in ("LeftAnti", "LeftSemi") for line in joins if kind in line} == {"LeftAnti", "LeftSemi"}


def test_erased_images_keep_all_other_text(spark):
    # made-up images; the second name is no name field
    texts = ['{"id":1,"name":"A \\"name\\":\\"x\\", B","city":"name","email":null,"phone":{"home":"1, 2"},"tier":"gold"}', '{"id":2,"nickname":"C"}', None]
    rows = spark.createDataFrame([(t,) for t in texts], "j string").select(erasure.without_fields(F.col("j"))).collect()
    assert [r[0] for r in rows] == ['{"id":1,"name":null,"city":"name","email":null,"phone":null,"tier":"gold"}', texts[1], None]
