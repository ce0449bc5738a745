"""Rebuilds and stream batches that write the same store, and marts over missing tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from strata.functions.envelope import decoded_columns, millis_to_timestamp
from strata.plans.changes import write_quarantine
from strata.plans.marts import run_mart
from strata.sources.bus import DataLossError, check_data_loss, offset_availability
from strata.sources.raw_log import RAW_LOG_SCHEMA
from strata.sources.store import TableStore
from strata.streaming.merge import MergeBatch, state_table
from tests.conftest import ORDERS


def order(spark, key, ms, status="placed"):
    """One invented order record as the merge reads it."""
    text = (f'{{"op":"c","ts_ms":{ms},"before":null,"source":{{"table":"orders","lsn":{ms}}},'
            f'"after":{{"id":{key},"customer_id":4,"status":"{status}","total_amount":9.5}}}}')
    row = spark.createDataFrame([(text,)], "value string").select("value", *decoded_columns(F.col("value")))
    return row.select(*[F.col(f.name) if f.name in row.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_LOG_SCHEMA])


def test_a_batch_is_kept_whoever_wrote_the_version_before(spark, scratch, registry):
    store = TableStore(spark, scratch)
    merge = MergeBatch(registry, store)
    merge.process(order(spark, 71, 5000), 0)
    for _ in range(3):  # a rebuild publishes further versions of the same table
        store.write(state_table(ORDERS), store.read(state_table(ORDERS)))
    merge.process(order(spark, 72, 6000), 1)
    merge.process(order(spark, 73, 7000), 1)  # the same batch again changes nothing
    assert sorted(r.id for r in store.read(state_table(ORDERS)).collect()) == [71, 72]


def test_quarantine_empties_when_nothing_is_rejected(spark, scratch):
    from strata.operators.quality import split_valid, tag_failures
    from strata.operators.routing import typed_changes
    store = TableStore(spark, scratch)
    for version, (status, left) in enumerate([("lost at sea", 1), ("paid", 0)]):
        rejected = split_valid(tag_failures(typed_changes(order(spark, 5, 100, status), ORDERS), ORDERS))[1]
        write_quarantine(store, rejected, ORDERS, version=version)
        assert store.read("quarantine/orders").count() == left


def test_a_mart_reads_only_the_tables_it_is_given(spark):
    one = spark.range(3)
    spark.range(5).createOrReplaceTempView("parcels")
    assert run_mart(spark, {"parcels": one, "depots": one}, "SELECT * FROM parcels JOIN depots USING (id)").count() == 3
    assert spark.table("parcels").count() == 5
    with pytest.raises(AnalysisException):
        run_mart(spark, {"parcels": one}, "SELECT * FROM depots")
    spark.catalog.dropTempView("parcels")


def test_times_outside_the_calendar_are_null(spark):
    texts = [('{"op":"u","ts_ms":1747000000000000000,"source":{"table":"orders"}}',)]
    row = spark.createDataFrame(texts, "value string").select(*decoded_columns(F.col("value"))).first()
    assert (row.op, row.ts_ms, row.ingest_date) == ("u", 1747000000000000000, None)
    assert spark.range(1).select(millis_to_timestamp(F.lit(1747000000000000000))).first()[0] is None


def test_quoted_nan_is_not_a_number(spark):
    from strata.operators.routing import typed_changes
    log = order(spark, 5, 100).withColumn("after_json", F.lit('{"id":5,"status":"paid","total_amount":"NaN"}'))
    row = typed_changes(log, ORDERS).first()
    assert (row.status, row.total_amount) == ("paid", None)


def test_an_expired_partition_counts_as_lost(spark):
    records = spark.createDataFrame([("t", 0, 7)], "topic string, partition int, offset long")
    wanted = spark.createDataFrame([("t", 0, 7), ("t", 1, 3)], "topic string, partition int, requested long")
    found = offset_availability(records, wanted)
    assert {(r.partition, r.lost > 0) for r in found.collect()} == {(0, False), (1, True)}
    with pytest.raises(DataLossError):
        check_data_loss(found)
