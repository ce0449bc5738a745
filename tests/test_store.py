"""Versioned tables: atomic replace, idempotent versions, missing tables."""

from __future__ import annotations

import os
from collections import Counter

from strata.sources.raw_log import compact_raw_log, read_raw_log, write_raw_log
from strata.sources.store import TableStore


def test_missing_table_reads_as_empty(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.read("t") is None
    assert store.read("t", schema=spark.createDataFrame([], "a int").schema).count() == 0


def test_versions_replace_and_are_idempotent(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.range(3), version=0)
    store.write("t", spark.range(5), version=1)
    store.write("t", spark.range(100), version=1)  # replay of version 1: nothing written
    assert store.read("t").count() == 5
    assert store.read("t", below=1).count() == 3


def test_incomplete_write_is_never_read(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.range(3), version=0)
    # A write that failed before committing: files but no success marker.
    broken = os.path.join(scratch, "t", "v000000000001-deadbeef")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as f:
        f.write("partial")
    assert store.latest_version("t") == 0
    assert store.read("t").count() == 3


def test_raw_log_partitions_and_compaction(spark, scratch):
    from strata.operators.decode import as_raw_log, decode_records

    lines = ['{"op":"c","ts_ms":86400000,"source":{"table":"a","lsn":1},"after":{"id":1}}',
             '{"op":"c","ts_ms":1,"source":{"table":"b","lsn":2},"after":{"id":2}}', "not json"]
    log = as_raw_log(decode_records(spark.createDataFrame([(v,) for v in lines * 3], "value string")))
    store = TableStore(spark, scratch)
    write_raw_log(store, log.repartition(3))
    before = Counter(read_raw_log(store).collect())
    compact_raw_log(store)
    assert Counter(read_raw_log(store).collect()) == before
    one_day = read_raw_log(store).filter("`table` = 'a' AND ingest_date = DATE '1970-01-02'")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and one_day.count() == 3


def test_rerunning_a_rebuild_version_changes_nothing(spark, data_dir, scratch):
    from strata.plans.inputs import Inputs
    from strata.plans.reporting import rebuild

    inp = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    store = TableStore(spark, scratch)
    first = sorted(tuple(r) for r in rebuild(spark, inp, store, version=0).collect() if r.table)
    again = sorted(tuple(r) for r in rebuild(spark, inp, store, version=0).collect() if r.table)
    assert first == again
    assert store.latest_version("orders_state") == 0 and store.latest_version("quarantine/orders") == 0
