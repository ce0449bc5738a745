"""Jobs that fold changes into current state and Type 2 history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.envelope import millis_to_timestamp
from strata.operators.asof import as_of_join
from strata.operators.history import (
    current_versions,
    collapse_noops,
    merge_history,
    scd2_history,
    version_transitions,
    versions_as_of,
)
from strata.operators.state import (
    latest_per_key,
    live_rows,
    merge_changes,
    snapshot,
    state_as_of,
    state_diff,
    state_with_tombstones,
    tombstones,
)
from strata.operators.quality import valid_changes
from strata.operators.routing import typed_changes
from strata.plans.changes import union_all
from strata.plans.inputs import Inputs, keep_result
from strata.sources.store import TableStore, run_folder


def to_millis(instant: str) -> int:
    """Epoch milliseconds of an ISO-8601 instant (``Z`` or an offset; naive means UTC)."""
    dt = datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp() * 1000)


# -- current state ---------------------------------------------------------------

def table_snapshot(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Live rows of a table after all of its valid changes in change order."""
    inp = Inputs(spark, folder)
    return snapshot(inp.valid(table), inp.registry[table])


def product_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Live products after all valid changes of both sources in change order."""
    return table_snapshot(spark, folder, "products")


def order_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Live orders after all valid changes of both sources in change order."""
    return table_snapshot(spark, folder, "orders")


def order_item_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Live order items after all valid changes of both sources in change order."""
    return table_snapshot(spark, folder, "order_items")


def newest_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Newest change of every order key (no validation), deletes included."""
    inp = Inputs(spark, folder)
    spec = inp.registry["orders"]
    newest = latest_per_key(inp.changes("orders"), spec.key_columns, spec.order_columns)
    return newest.select("id", "op", "ts_ms", "lsn", *[c for c in spec.payload_columns if c != "id"])


def merged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders state from the archive, then the bus changes merged into it."""
    inp = Inputs(spark, folder)
    spec = inp.registry["orders"]
    state = state_with_tombstones(inp.valid("orders", bus=False), spec)
    merged = merge_changes(state, inp.valid("orders", archive=False), spec)
    return live_rows(merged, spec)


def replace_orders_table(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Store the archive's orders state, derive a merged state from it and replace it.

    The stored table keeps order values and tombstones; the returned public
    view has payload columns only. Readers of the store see the old version
    until the new one is complete.
    """
    inp = Inputs(spark, folder)
    spec = inp.registry["orders"]
    store = TableStore(spark, store_root or run_folder(spark, "table-replace"))
    state_schema = state_with_tombstones(inp.valid("orders", bus=False), spec).schema
    prior = store.read("orders", schema=state_schema)  # missing table: empty state
    store.write("orders", merge_changes(prior, inp.valid("orders", bus=False), spec))
    current = store.read("orders", schema=state_schema)
    store.write("orders", merge_changes(current, inp.valid("orders", archive=False), spec))
    return live_rows(store.read("orders", schema=state_schema), spec)


def replay_orders_in_batches(spark: SparkSession, folder: str, batches: int = 10,
                             store_root: str | None = None) -> DataFrame:
    """Fold the bus's orders changes into the archive state in ``batches`` arrival-ordered batches.

    Records are cut by arrival (broker time, partition, offset) into
    ``batches`` ranges of about equal size; each batch is merged into the
    stored state and the state is written as a new version, which cuts the
    lineage between batches.
    """
    inp = Inputs(spark, folder)
    spec = inp.registry["orders"]
    store = TableStore(spark, store_root or run_folder(spark, "replay"))
    store.write("orders", state_with_tombstones(inp.valid("orders", bus=False), spec), version=0)
    bus = inp.decoded_bus("orders")
    # Range cut points of the arrival order (an approximate quantile pass; cuts need not be exact).
    # Decoded once and stored: every batch below reads its range from it.
    with_t = keep_result(bus.withColumn("__t", F.unix_micros(F.col("kafka_ts"))))
    cuts = with_t.agg(F.percentile_approx("__t", [i / batches for i in range(1, batches)], 10_000)).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    for b in range(len(bounds) - 1):
        lo, hi = bounds[b], bounds[b + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("__t") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("__t") <= F.lit(hi))
        part = with_t.filter(cond).drop("__t")
        batch = valid_changes(typed_changes(part, spec), spec)
        state = store.read("orders", below=b + 1)
        store.write("orders", merge_changes(state, batch, spec), version=b + 1)
    return live_rows(store.read("orders"), spec)


def tombstone_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of every table whose newest valid change is a delete."""
    inp = Inputs(spark, folder, share_log=True)
    parts = []
    for name, spec in inp.registry.items():
        key = spec.key_columns[0]
        parts.append(tombstones(inp.valid(name), spec).select(
            F.lit(name).alias("table"), F.col(key).cast("bigint").alias("id"),
            millis_to_timestamp(F.col("ts_ms")).alias("deleted_at"), "lsn"))
    return union_all(parts)


def orders_as_of(spark: SparkSession, folder: str, as_of: str = "2025-04-15T00:00:00Z") -> DataFrame:
    """Live orders as they stood at ``as_of``: only valid changes up to that instant are folded."""
    inp = Inputs(spark, folder)
    return state_as_of(inp.valid("orders"), inp.registry["orders"], to_millis(as_of))


def orders_diff(spark: SparkSession, folder: str, t1: str = "2025-04-01T00:00:00Z",
                t2: str = "2025-05-01T00:00:00Z") -> DataFrame:
    """Orders inserted, deleted or updated between ``t1`` and ``t2``, with the status on each side."""
    inp = Inputs(spark, folder)
    spec = inp.registry["orders"]
    valid = inp.valid("orders", keep=True)  # read by both states
    a = state_as_of(valid, spec, to_millis(t1))
    b = state_as_of(valid, spec, to_millis(t2))
    return state_diff(a, b, spec, show="status")


# -- history ---------------------------------------------------------------------

def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of customers from all valid changes of both sources."""
    inp = Inputs(spark, folder)
    return scd2_history(inp.valid("customers", keep=True), inp.registry["customers"])


def customer_changes_without_noops(spark: SparkSession, folder: str) -> DataFrame:
    """Valid customer changes without the updates that change no tracked attribute."""
    inp = Inputs(spark, folder)
    spec = inp.registry["customers"]
    out = collapse_noops(inp.valid("customers", keep=True), spec)
    return out.select("id", "op", "ts_ms", "lsn", *[c for c in spec.tracked_columns], "updated_at")


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Current (open-ended) version of every live customer."""
    return current_versions(customer_history(spark, folder))


def merged_customer_history(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """History built from the archive, then the bus's changes merged in (touched keys only)."""
    inp = Inputs(spark, folder)
    spec = inp.registry["customers"]
    store = TableStore(spark, store_root or run_folder(spark, "scd2-merge"))
    archive_valid = inp.valid("customers", bus=False)
    store.write("customers_changes", archive_valid, version=0)
    store.write("customers", scd2_history(store.read("customers_changes"), spec), version=0)
    history, changes = merge_history(store.read("customers_changes"), store.read("customers"),
                                     inp.valid("customers", archive=False), spec)
    store.write("customers", history, version=1)
    store.write("customers_changes", changes, version=1)
    return store.read("customers")


def customers_as_of(spark: SparkSession, folder: str, as_of: str = "2025-05-01T00:00:00Z") -> DataFrame:
    """Customer attributes valid at ``as_of``, from the Type 2 history."""
    hist = customer_history(spark, folder)
    at = millis_to_timestamp(F.lit(to_millis(as_of)))
    return versions_as_of(hist, at).select("id", "name", "email", "city", "tier")


def tier_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Tier changes between consecutive customer versions, per month of the change."""
    inp = Inputs(spark, folder)
    spec = inp.registry["customers"]
    hist = keep_result(scd2_history(inp.valid("customers", keep=True), spec))
    moves = version_transitions(hist, spec, "tier")
    day = F.date_from_unix_date(F.floor(F.unix_millis(F.col("at")) / F.lit(86_400_000)).cast("int"))
    month = F.trunc(day, "month")
    return (moves.groupBy(month.alias("month"), F.col("from_value").alias("from_tier"),
                          F.col("to_value").alias("to_tier"))
            .agg(F.count(F.lit(1)).alias("moves")))


def product_price_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of product prices: one row per price version."""
    inp = Inputs(spark, folder)
    spec = inp.registry["products"]
    hist = scd2_history(inp.valid("products", keep=True), spec, tracked=["price"])
    return hist.select("id", "name", "category", "price", "effective_from", "effective_to", "is_current")


def orders_with_customer(spark: SparkSession, folder: str, time: str) -> DataFrame:
    """Each live order with the customer's city and tier in force at the time in column ``time``, as ``customer``."""
    inp = Inputs(spark, folder, share_log=True)
    orders = snapshot(inp.valid("orders"), inp.registry["orders"]).withColumn("at", F.try_to_timestamp(F.col(time)))
    history = scd2_history(inp.valid("customers", keep=True), inp.registry["customers"])
    return as_of_join(orders, history, F.col("customer_id"), F.col("at"), "id", ["city", "tier"], "customer")


def orders_with_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each live order with the customer's city and tier valid when it was created."""
    return orders_with_customer(spark, folder, "created_at").select(F.col("id").alias("order_id"), "customer_id", "customer.city", "customer.tier")


def orders_with_customer_as_of_update(spark: SparkSession, folder: str) -> DataFrame:
    """Each live order with the customer's city and tier in force at its last update, to attribute changes of revenue."""
    return orders_with_customer(spark, folder, "updated_at").select(
        F.col("id").alias("order_id"), "customer_id", "total_amount", F.col("at").alias("update_time"), "customer.city", "customer.tier")
