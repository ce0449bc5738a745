"""Jobs over the decoded log: route and type, validate, quarantine, count.

Every job takes a SparkSession and the folder of input tables (see
:mod:`strata.plans.inputs`) and returns a DataFrame; jobs that store results
write them under the session's checkpoint folder. Jobs that visit every
table decode the log once and keep it (memory, spilling to disk) while the
per-table branches read it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators.history import scd2_history
from strata.operators.quality import (
    DQ_FAILURES,
    quarantine_rows,
    rule_failure_counts,
    split_valid,
    tag_failures,
)
from strata.operators.routing import typed_changes, unroutable
from strata.operators.state import snapshot
from strata.plans.inputs import Inputs
from strata.sources.store import TableStore, run_folder

QUARANTINE_COLUMNS = ["table", "op", "ts_ms", "lsn", "id", DQ_FAILURES, "quarantined_at"]


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shared_log(inp: Inputs) -> DataFrame:
    """The decoded log of both sources, kept for several per-table passes."""
    if inp.share_log:
        return inp.log()
    return inp.log().persist(StorageLevel.MEMORY_AND_DISK)


def typed_table_changes(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table's changes from both sources, typed by its registry schema."""
    return Inputs(spark, folder).changes(table)


def typed_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers changes from both sources: ``op, ts_ms, lsn`` and the declared payload columns."""
    return typed_table_changes(spark, folder, "customers")


def typed_product_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Products changes from both sources; a price sent as a JSON string reads as NULL."""
    return typed_table_changes(spark, folder, "products")


def typed_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders changes from both sources: ``op, ts_ms, lsn`` and the declared payload columns."""
    return typed_table_changes(spark, folder, "orders")


def typed_order_item_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Order-item changes from both sources: ``op, ts_ms, lsn`` and the declared payload columns."""
    return typed_table_changes(spark, folder, "order_items")


def tagged_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders changes with the ordered list of rules each one violates."""
    tagged = Inputs(spark, folder).tagged("orders")
    return tagged.select("op", "ts_ms", "lsn", "id", "status", "total_amount", "customer_id", DQ_FAILURES)


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: changes, valid and rejected (valid + rejected = changes).

    Valid and rejected are the two sides of one tagging pass
    (:func:`strata.operators.quality.split_valid`); both are counted in a
    single aggregation over the tagged changes.
    """
    inp = Inputs(spark, folder)
    log = shared_log(inp)
    parts = []
    for name, spec in inp.registry.items():
        tagged = tag_failures(typed_changes(log, spec), spec)
        parts.append(tagged.agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.size(DQ_FAILURES) == 0).alias("valid"),
        ).select(F.lit(name).alias("table"), "events", "valid",
                 (F.col("events") - F.col("valid")).alias("rejected")))
    return union_all(parts)


def rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and rule: changes failing it, and all changes of the table."""
    inp = Inputs(spark, folder)
    log = shared_log(inp)
    return union_all([rule_failure_counts(typed_changes(log, spec), spec) for spec in inp.registry.values()])


def write_quarantine(store: TableStore, rejected: DataFrame, spec, version: int | None = None,
                     expected: int | None = None) -> int:
    """Store one table's rejected changes as a new quarantine version; returns the row count.

    A version replaces earlier contents, so a rerun or a replayed batch never
    appends the same rejects again. Without rejects an empty version is
    written if an earlier one exists, and else nothing (``expected`` passes a count already known, saving a pass).
    """
    rows = quarantine_rows(rejected, spec)
    name = f"quarantine/{spec.name}"
    if expected == 0 or (expected is None and rows.isEmpty()):
        if store.latest_version(name) is not None:
            store.write(name, rows.limit(0), version=version, rebalance=False)
        return 0
    if version is not None and store.version_path(name, version) is not None:
        return store.read(name, version=version).count()  # written by an earlier run
    obs = Observation(f"quarantine_{spec.name}")
    store.write(name, rows.observe(obs, F.count(F.lit(1)).alias("n")), version=version)
    return int(obs.get["n"])


def read_quarantine(store: TableStore, names) -> DataFrame | None:
    parts = []
    for name in names:
        stored = store.read(f"quarantine/{name}")
        if stored is not None:
            parts.append(stored.select(*QUARANTINE_COLUMNS))
    return union_all(parts) if parts else None


def quarantine(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Write every table's rejects to its own quarantine table and read them all back."""
    inp = Inputs(spark, folder)
    store = TableStore(spark, store_root or run_folder(spark, "quarantine"))
    log = shared_log(inp)
    for spec in inp.registry.values():
        _, rejected = split_valid(tag_failures(typed_changes(log, spec), spec))
        write_quarantine(store, rejected, spec)
    out = read_quarantine(store, inp.registry)
    if out is None:
        return spark.createDataFrame([], "`table` string, op string, ts_ms bigint, lsn bigint, id bigint, "
                                         "dq_failures string, quarantined_at timestamp")
    return out


def unroutable_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Log entries no table takes, counted by reason and table text."""
    inp = Inputs(spark, folder)
    bad = unroutable(inp.log(), inp.registry)
    return bad.groupBy("reason", "table").agg(F.count(F.lit(1)).alias("events"))


def stats_frame(inp: Inputs, log: DataFrame, folded: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per table: ``events``, ``quarantined`` and resulting ``rows``; plus a NULL-table row.

    ``folded`` gives each table's folded result (current rows, or history
    versions for a table that keeps history); missing ones are folded here.
    The NULL-table row counts unroutable log entries.
    """
    parts = []
    for name, spec in inp.registry.items():
        tagged = tag_failures(typed_changes(log, spec), spec)
        parts.append(tagged.agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.size(DQ_FAILURES) > 0).alias("quarantined"),
        ).select(F.lit(name).alias("table"), "events", "quarantined", F.lit(None).cast("long").alias("rows")))
        if folded and name in folded:
            result = folded[name]
        else:
            valid = split_valid(tagged)[0]
            result = scd2_history(valid, spec) if spec.keeps_history else snapshot(valid, spec)
        parts.append(result.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(None).cast("long").alias("events"),
            F.lit(None).cast("long").alias("quarantined"), "rows"))
    per_table = union_all(parts).groupBy("table").agg(
        F.max("events").alias("events"), F.max("quarantined").alias("quarantined"), F.max("rows").alias("rows"))
    bad = unroutable(log, inp.registry).agg(F.count(F.lit(1)).alias("events")).select(
        F.lit(None).cast("string").alias("table"), "events",
        F.lit(0).cast("long").alias("quarantined"), F.lit(0).cast("long").alias("rows"))
    return per_table.unionByName(bad)


def load_stats(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load statistics of a full rebuild, stored as a table and read back."""
    inp = Inputs(spark, folder)
    log = shared_log(inp)
    store = TableStore(spark, store_root or run_folder(spark, "load-stats"))
    store.write("load_stats", stats_frame(inp, log), rebalance=False)
    return store.read("load_stats")
