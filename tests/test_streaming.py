"""Streaming ingest and merge on made-up bus records, against the batch fold."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata.operators.decode import as_raw_log, decode_records
from strata.operators.quality import valid_changes
from strata.operators.routing import typed_changes
from strata.operators.state import snapshot
from strata.sources.bus import BUS_RECORD_SCHEMA, DataLossError, bus_export_stream, check_data_loss, offset_availability
from strata.sources.store import TableStore
from strata.streaming.merge import MergeBatch, audit_rows, current_table
from strata.streaming.runs import StreamDeployment
from tests.conftest import ORDERS


def record(offset, op, ts, lsn, key, status, amount, partition=0, topic="shop.public.orders"):
    image = {"id": key, "customer_id": 1, "status": status, "total_amount": amount,
             "created_at": "2025-01-01T00:00:00Z", "updated_at": None}
    env = {"before": image if op == "d" else None, "after": None if op == "d" else image,
           "source": {"table": "orders", "lsn": lsn}, "op": op, "ts_ms": ts}
    arrived = datetime.fromtimestamp(1_700_000_000 + offset, tz=timezone.utc)
    return (json.dumps({"id": key}).encode(), json.dumps(env).encode(), topic, partition, offset, arrived, 1)


def made_up_bus():
    """Made-up order changes with a late update, a redelivered copy, a reject and a heartbeat."""
    rows = [record(0, "c", 100, 1, 1, "placed", 10.0), record(1, "c", 110, 2, 2, "placed", 20.0),
            record(2, "u", 300, 5, 1, "paid", 10.0), record(3, "u", 200, 3, 1, "PAID", 10.0),
            record(4, "u", 250, 4, 2, "shipped", 20.0), record(5, "u", 250, 4, 2, "shipped", 20.0),
            record(6, "d", 400, 6, 2, "shipped", 20.0), record(7, "u", 350, 7, 1, "delivered", -1.0)]
    rows.append((b"{}", b'{"ts_ms":5}', "__heartbeat.shop", 0, 0, datetime(2025, 1, 1, tzinfo=timezone.utc), 1))
    return rows


def test_stream_merge_equals_batch_fold(spark, scratch, registry):
    export = os.path.join(scratch, "export")
    for i, chunk in enumerate([made_up_bus()[:3], made_up_bus()[3:6], made_up_bus()[6:]]):
        spark.createDataFrame(chunk, BUS_RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(export, f"p{i}"))
    spark.read.schema(BUS_RECORD_SCHEMA).parquet(f"{export}/p*").write.mode("errorifexists") \
        .option("maxRecordsPerFile", 3).parquet(os.path.join(scratch, "bus"))
    dep = StreamDeployment(spark, registry, os.path.join(scratch, "run"))
    dep.ingest(bus_export_stream(spark, os.path.join(scratch, "bus"), max_files_per_trigger=1))
    assert dep.ingested_log().count() == 8
    dep.merge([dep.bus_log], max_files_per_trigger=1)
    streamed = current_table(dep.store, registry["orders"])
    batch = snapshot(valid_changes(typed_changes(dep.ingested_log(), ORDERS), ORDERS), ORDERS)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert [(r.id, r.status) for r in streamed.collect()] == [(1, "paid")]
    audit = audit_rows(dep.store).groupBy().agg(F.sum("events"), F.sum("quarantined")).first()
    assert tuple(audit) == (8, 2)


def test_ingest_adds_few_files_however_many_tasks_decode(spark, scratch, registry):
    bus = os.path.join(scratch, "bus")
    made_up = [record(i, "c", 100 + i, i, i, "placed", 10.0) for i in range(6)]
    spark.createDataFrame(made_up, BUS_RECORD_SCHEMA).coalesce(1).write.option("maxRecordsPerFile", 1).parquet(bus)
    dep = StreamDeployment(spark, registry, os.path.join(scratch, "run"))
    dep.ingest(bus_export_stream(spark, bus, max_files_per_trigger=6))
    assert dep.ingested_log().count() == 6
    assert len(dep.ingested_log().inputFiles()) == 1


def test_replayed_batch_leaves_tables_unchanged(spark, scratch, registry):
    store = TableStore(spark, scratch)
    batch = as_raw_log(decode_records(spark.createDataFrame(made_up_bus()[:5], BUS_RECORD_SCHEMA)))
    merge = MergeBatch(registry, store)
    merge.process(batch, 0)
    first = sorted(current_table(store, registry["orders"]).collect())
    merge.process(batch, 0)
    assert sorted(current_table(store, registry["orders"]).collect()) == first
    assert len(store.complete_versions("orders_state")) == 1


def test_data_loss_is_an_error_by_default(spark):
    records = spark.createDataFrame([r for r in made_up_bus() if r[2] == "shop.public.orders"], BUS_RECORD_SCHEMA)
    requested = spark.createDataFrame([("shop.public.orders", 0, 0)], "topic string, `partition` int, requested bigint")
    fine = check_data_loss(offset_availability(records, requested)).collect()
    assert [r.status for r in fine] == ["ok"]
    trimmed = records.filter("offset >= 3")
    with pytest.raises(DataLossError):
        check_data_loss(offset_availability(trimmed, requested))
    tolerated = check_data_loss(offset_availability(trimmed, requested), fail_on_data_loss=False).first()
    assert (tolerated.lost, tolerated.status) == (3, "lost")


def test_archive_text_scan_keeps_every_line(spark, scratch):
    from strata.plans.log import land_archive_text

    folder = os.path.join(scratch, "archive", "dt=2025-01-01")
    os.makedirs(folder)
    # Made-up archive lines: a good envelope, an empty line and a line cut short.
    with open(os.path.join(folder, "shard-0.jsonl"), "w") as f:
        f.write('{"op":"c","ts_ms":86400000,"source":{"table":"orders","lsn":1},"after":{"id":1}}\n\n{"op":"u","ts\n')
    log = land_archive_text(spark, os.path.join(scratch, "archive"), os.path.join(scratch, "store"))
    rows = log.collect()
    assert len(rows) == 3
    assert sorted((r.table or "", str(r.ingest_date)) for r in rows) == [("", "None"), ("", "None"),
                                                                           ("orders", "1970-01-02")]
