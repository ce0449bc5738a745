"""Operational and business profiles of the change feed and the folded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.envelope import millis_to_timestamp, utc_date_of_millis
from strata.operators.history import current_versions, scd2_history
from strata.operators.sequence import Order, drop_segments, previous_values, running_max, with_segments
from strata.operators.state import snapshot
from strata.plans.changes import union_all
from strata.plans.inputs import Inputs, keep_result
from strata.plans.log import routable_with_ids

# Order statuses, in lifecycle order.
ORDER_STATUSES = ["placed", "paid", "shipped", "delivered", "cancelled", "refunded"]


def _is_delete(op):
    return F.coalesce(op == F.lit("d"), F.lit(False))


def monday_of(day):
    """Monday of the ISO week containing a date."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of status changes between consecutive valid non-delete changes of an order.

    A change is paired with the change just before it in change order; the
    pair counts when neither is a delete and the statuses differ. Repeated
    copies of a change have equal statuses, so they never add a pair.
    """
    inp = Inputs(spark, folder)
    spec = inp.registry["orders"]
    valid = inp.valid("orders", keep=True).filter(F.col("id").isNotNull())
    order = Order(tuple(spec.order_columns), spec.order_columns[0])
    seg = with_segments(valid, ["id"], order)
    paired = drop_segments(previous_values(seg, ["id"], order, ["op", "status"], out="__prev"))
    moved = paired.filter(F.col("__prev").isNotNull() & ~_is_delete(F.col("op"))
                          & ~_is_delete(F.col("__prev.op"))
                          & ~F.col("__prev.status").eqNullSafe(F.col("status")))
    return (moved.groupBy(F.col("__prev.status").alias("from_status"), F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def lifecycle_frame(valid_orders: DataFrame) -> DataFrame:
    """Per order: first time it reached each status and whether its newest change is a delete.

    One grouped pass (partially aggregated, so a busy order is cheap).
    """
    live = ~_is_delete(F.col("op"))
    firsts = [F.min(F.when(live & (F.col("status") == F.lit(s)), F.col("ts_ms"))).alias(f"__{s}")
              for s in ORDER_STATUSES]
    newest = F.max(F.struct(F.col("ts_ms"), F.col("lsn"), _is_delete(F.col("op")).alias("d"))).alias("__newest")
    per_order = valid_orders.filter(F.col("id").isNotNull()).groupBy("id").agg(*firsts, newest)
    return per_order.select(
        "id", *[millis_to_timestamp(F.col(f"__{s}")).alias(f"{s}_at") for s in ORDER_STATUSES],
        F.col("__newest.d").alias("deleted"))


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: first time it reached each status, and whether its newest valid change is a delete."""
    return lifecycle_frame(Inputs(spark, folder).valid("orders"))


def fulfilment_latency(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hours from placement to delivery, per week placed."""
    life = lifecycle_frame(Inputs(spark, folder).valid("orders"))
    done = life.filter(F.col("placed_at").isNotNull() & F.col("delivered_at").isNotNull())
    hours = (F.unix_millis("delivered_at") - F.unix_millis("placed_at")) / F.lit(3_600_000.0)
    week = monday_of(utc_date_of_millis(F.unix_millis("placed_at")))
    pct = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (done.groupBy(week.alias("week"))
            .agg(F.count(F.lit(1)).alias("orders"), pct.alias("__p"))
            .select("week", "orders", F.col("__p")[0].alias("p50_hours"), F.col("__p")[1].alias("p90_hours")))


def hot_keys(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` keys with most change events per table (ties by id), ranked 1..top."""
    inp = Inputs(spark, folder)
    counts = (routable_with_ids(inp).filter(F.col("id").isNotNull())
              .groupBy("table", "id").agg(F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("table").orderBy(F.col("events").desc(), F.col("id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("table", "rank", "id", "events"))


def distinct_keys_daily(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct keys changed per table and UTC day, with the exact event count."""
    inp = Inputs(spark, folder)
    rows = routable_with_ids(inp).filter(F.col("id").isNotNull() & F.col("ts_ms").isNotNull())
    agg = rows.groupBy("table", utc_date_of_millis(F.col("ts_ms")).alias("day")).agg(
        F.approx_count_distinct("id", rsd).alias("__keys"), F.count(F.lit(1)).alias("events"))
    return agg.select("table", "day", F.least(F.col("__keys"), F.col("events")).alias("keys"), "events")


def ingest_lag(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate delivery-lag percentiles (broker time minus change time) per table and day."""
    inp = Inputs(spark, folder)
    bus = inp.decoded_bus().filter(F.col("ts_ms").isNotNull() & F.col("table").isNotNull())
    lag = F.unix_millis(F.col("kafka_ts")) - F.col("ts_ms")
    day = utc_date_of_millis(F.unix_millis(F.col("kafka_ts")))
    pct = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (bus.groupBy("table", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), pct.alias("__p"))
            .select("table", "day", "events", *[F.col("__p")[i].cast("bigint").alias(n)
                                                for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])]))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Bus records delivered after a newer change of the same key had already arrived.

    Per table and key, in arrival order (broker time, partition, offset),
    the greatest change seen so far is carried forward; a record behind it
    is late by the difference of their change times.
    """
    inp = Inputs(spark, folder)
    bus = routable_with_ids(inp, inp.decoded_bus()).filter(
        F.col("ts_ms").isNotNull() & F.col("id").isNotNull())
    bus = bus.withColumn("__arrival", F.unix_micros(F.col("kafka_ts")))
    arrival = Order(("__arrival", "partition", "offset"), "__arrival")
    seg = with_segments(keep_result(bus), ["table", "id"], arrival)
    newest = F.struct(F.col("ts_ms"), F.coalesce(F.col("lsn"), F.lit(-(2 ** 63))).alias("lsn"))
    seen = drop_segments(running_max(seg, ["table", "id"], arrival, newest, "__seen"))
    late = seen.filter(F.col("__seen").isNotNull() & (F.col("__seen") > newest))
    return late.select("topic", "partition", "offset", "table", "id", "ts_ms", "lsn",
                       (F.col("__seen.ts_ms") - F.col("ts_ms")).alias("behind_ms"))


def referential_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows whose referenced parent is not live (NULL references are not orphans).

    Anti joins on the reference; a parent referenced by a large share of
    the children is split across tasks by adaptive execution's skew
    handling of the join.
    """
    inp = Inputs(spark, folder, share_log=True)
    reg = inp.registry
    orders = keep_result(snapshot(inp.valid("orders"), reg["orders"]))
    items = snapshot(inp.valid("order_items"), reg["order_items"])
    products = snapshot(inp.valid("products"), reg["products"])
    customers = current_versions(scd2_history(inp.valid("customers", keep=True), reg["customers"]))

    def orphans(child, child_table, ref, parents, parent_table):
        live = parents.select(F.col("id").alias(ref))
        return (child.filter(F.col(ref).isNotNull()).join(live, ref, "left_anti")
                .select(F.lit(child_table).alias("child_table"), F.col("id").cast("bigint").alias("child_id"),
                        F.lit(parent_table).alias("parent_table"), F.col(ref).cast("bigint").alias("parent_id")))

    return union_all([
        orphans(orders, "orders", "customer_id", customers, "customers"),
        orphans(items, "order_items", "order_id", orders, "orders"),
        orphans(items, "order_items", "product_id", products, "products"),
    ])
