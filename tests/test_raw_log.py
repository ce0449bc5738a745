"""Compaction of the raw log and the comparison of row images."""

from __future__ import annotations

import datetime
from collections import Counter

from pyspark.sql import functions as F

from strata.functions.envelope import RAW_LOG_SCHEMA
from strata.plans.log import canonical_json
from strata.sources.raw_log import compact_raw_log, read_raw_log, write_raw_log
from strata.sources.store import TableStore


def test_compaction_leaves_one_file_for_a_small_day(spark, scratch):
    days = [datetime.date(2024, 2, d) for d in (28, 29)]
    rows = [("t", n % 3, n, None, "u", n, "orders", n, None, "{}", days[n % 2]) for n in range(60)]
    log = spark.createDataFrame(rows, RAW_LOG_SCHEMA).repartition(5)
    store = TableStore(spark, scratch)
    write_raw_log(store, log, rebalance=False)
    landed = read_raw_log(store)
    assert len(landed.inputFiles()) == 10
    compact_raw_log(store)
    compacted = read_raw_log(store)
    assert len(compacted.inputFiles()) == 2
    assert Counter(compacted.collect()) == Counter(landed.collect()) == Counter(log.collect())


def test_images_compare_by_fields_and_types(spark):
    texts = ['{"a":1,"b":{"c":null}}', '{"b": {"c": null}, "a": 1}', '{"a":"1","b":{"c":null}}', "{broken", None]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).select(canonical_json(F.col("t"))).collect()]
    assert found[0] == found[1] != found[2] and found[3:] == ["{broken", None]
