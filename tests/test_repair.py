"""Streams and rebuilds that share one log and one store, and marts over what either has stored."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from strata.plans.marts import tables_read
from strata.plans.reporting import next_version, rebuild, refresh_marts, repair_tables
from strata.sources.raw_log import append_to_log, compact_raw_log
from strata.sources.store import TableStore
from strata.streaming.merge import current_table, log_stream, quarantined, start_merge
from tests.conftest import ORDERS
from tests.test_shared_store import order


def ids(df):
    return sorted(r.id for r in df.collect())


def merge(spark, registry, store, log, checkpoint):
    start_merge(log_stream(spark, [log]), registry, store, checkpoint, available_now=True).awaitTermination()


def test_a_rebuild_reads_new_input_after_a_compaction(spark, scratch, registry):
    store = TableStore(spark, scratch)
    orders = [order(spark, 71, 5000), order(spark, 72, 6000)]
    inputs = SimpleNamespace(registry=registry, log=lambda: orders[0])
    rebuild(spark, inputs, store, next_version(inputs, store))
    compact_raw_log(store)
    inputs.log = lambda: orders[0].union(orders[1])
    stats = rebuild(spark, inputs, store, next_version(inputs, store))
    assert {r.table: r.events for r in stats.collect()}["orders"] == 2
    assert ids(current_table(store, ORDERS)) == [71, 72]


def test_two_streams_on_one_store_lose_nothing(spark, scratch, registry):
    store = TableStore(spark, f"{scratch}/tables")
    for i, (key, status) in enumerate([(71, "placed"), (72, "paid"), (73, "lost at sea")]):
        append_to_log(order(spark, key, 5000 + key, status), f"{scratch}/log{i}")
        merge(spark, registry, store, f"{scratch}/log{i}", f"{scratch}/checkpoint{i}")
    assert ids(current_table(store, ORDERS)) == [71, 72]
    assert ids(quarantined(store, ORDERS)) == [73]


def test_a_stream_goes_on_after_a_rebuild_of_its_store(spark, scratch, registry):
    store, log = TableStore(spark, f"{scratch}/tables"), f"{scratch}/log"

    def deliver(*changes):
        for key, ms, status in changes:
            append_to_log(order(spark, key, ms, status), log)

    deliver((71, 5000, "placed"), (80, 5000, "lost at sea"))
    merge(spark, registry, store, log, f"{scratch}/checkpoint")
    # the rebuild sees these first, and the stream again afterwards
    deliver((71, 7000, "paid"), (81, 5000, "eaten by a dog"), (81, 5000, "eaten by a dog"))
    repair_tables(spark, SimpleNamespace(registry=registry), store, log)
    assert ids(quarantined(store, ORDERS)) == [80, 81, 81]
    deliver((71, 6000, "shipped"), (72, 8000, "placed"), (82, 5000, "unknown"))
    merge(spark, registry, store, log, f"{scratch}/checkpoint")
    assert sorted((r.id, r.status) for r in current_table(store, ORDERS).collect()) == [(71, "paid"), (72, "placed")]
    assert ids(quarantined(store, ORDERS)) == [80, 81, 81, 82]


def test_marts_of_a_store_follow_its_writers(spark, scratch, registry, tmp_path):
    (tmp_path / "paid.sql").write_text("-- customers don't matter here\nSELECT id, 'products' AS x FROM orders WHERE status = 'paid'")
    store, log = TableStore(spark, f"{scratch}/tables"), f"{scratch}/log"
    with pytest.raises(AnalysisException):
        refresh_marts(spark, registry, store, tmp_path)
    append_to_log(order(spark, 71, 5000, "paid"), log)
    merge(spark, registry, store, log, f"{scratch}/checkpoint")
    assert [tuple(r) for r in refresh_marts(spark, registry, store, tmp_path).collect()] == [("paid", 1)]
    append_to_log(order(spark, 72, 5000, "paid"), log)
    repair_tables(spark, SimpleNamespace(registry=registry), store, log)
    assert [tuple(r) for r in refresh_marts(spark, registry, store, tmp_path).collect()] == [("paid", 2)]
    assert ids(store.read("paid")) == [71, 72]


def test_tables_read_by_sql():
    sql = "SELECT 'it''s -- orders' FROM a.customers /* not\nproducts */ JOIN items -- nor orders"
    assert tables_read(sql, ["orders", "customers", "products", "items"]) == ["customers", "items"]
