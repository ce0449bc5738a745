"""Alerts on paid orders that were not shipped in time, kept up to date while the stream runs.

The state of an order is what its changes so far say: when it was first paid,
every time at which it left the warehouse or was given up, and its customer.
No watermark is set, because a change that arrives days late can still
disprove an alert or raise one. Each micro-batch stores the new state of the
orders it has touched. Whether an order is late is decided on reading, by the
latest change time of all orders: this clock moves on for orders that have no
further change themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.envelope import millis_to_timestamp
from strata.sources.store import TableStore
from strata.streaming.merge import read_batch_tables

CLOSING = ("shipped", "delivered", "cancelled", "refunded")
MS_PER_HOUR = 3_600_000
STATE_SCHEMA = ("order_id bigint, customer_id int, paid_ms bigint, closing_ms array<bigint>, last_ms bigint, changes bigint")


def shipment_states(valid: DataFrame) -> DataFrame:
    """What valid orders changes, streamed or not, say about the shipping of each order."""
    alive = F.coalesce(F.col("op") != "d", F.lit(True))
    closes = ~alive | F.coalesce(F.col("status").isin(*CLOSING), F.lit(False))
    # NULL order values are the oldest
    place = F.struct("ts_ms", "lsn")
    return valid.where("id IS NOT NULL").groupBy(F.col("id").cast("bigint").alias("order_id")).agg(
        F.max(F.struct(place.alias("place"), "customer_id"))["customer_id"].alias("customer_id"),
        F.min(F.when(alive & (F.col("status") == "paid"), F.col("ts_ms"))).alias("paid_ms"),
        F.collect_set(F.when(closes, F.col("ts_ms"))).alias("closing_ms"),
        F.max("ts_ms").alias("last_ms"), F.count("*").alias("changes"))


def late_orders(states: DataFrame, max_hours: float = 48) -> DataFrame:
    """Orders that were not closed within ``max_hours`` of being paid: ``order_id, customer_id, paid_at, closed_at``.

    ``closed_at`` is NULL for an order that is still open.
    """
    clock = states.agg(F.max("last_ms").alias("clock"))
    closed = F.array_min(F.filter("closing_ms", lambda t: t >= F.col("paid_ms")))
    found = states.where("paid_ms IS NOT NULL").withColumn("closed_ms", closed).join(F.broadcast(clock))  # one row
    late = F.coalesce("closed_ms", "clock") - F.col("paid_ms") > F.lit(int(max_hours * MS_PER_HOUR))
    return found.where(late).select("order_id", "customer_id", millis_to_timestamp(F.col("paid_ms")).alias("paid_at"),
                                    millis_to_timestamp(F.col("closed_ms")).alias("closed_at"))


class ShipmentWatch:
    """The stored states of a running watch, and the alerts that follow from them."""

    def __init__(self, store: TableStore, name: str = "shipments"):
        self.store = store
        self.name = name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Store the states that a micro-batch has changed, once for each batch."""
        self.store.write(f"{self.name}/b{int(batch_id):012d}", batch, version=0)

    def start(self, valid: DataFrame, checkpoint: str, available_now: bool = False,
              processing_time: str = "10 seconds") -> StreamingQuery:
        """Follow a stream of valid orders changes; started again, it goes on from ``checkpoint``."""
        writer = shipment_states(valid).writeStream.outputMode("update").foreachBatch(self).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()

    def states(self) -> DataFrame:
        """The newest state of every order: the one that counts most changes."""
        rows = read_batch_tables(self.store, self.name, STATE_SCHEMA)
        newest = Window.partitionBy("order_id").orderBy(F.col("changes").desc())
        return rows.withColumn("n", F.row_number().over(newest)).where("n = 1").drop("n")

    def alerts(self, max_hours: float = 48) -> DataFrame:
        """Orders that are late by all changes read so far; an alert that a late change disproves is gone."""
        return late_orders(self.states(), max_hours)
