"""Streaming metrics over the change feed and reconciliation of stream and rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.envelope import millis_to_timestamp
from strata.sources.store import TableStore

WINDOW_COUNT_SCHEMA = "`table` string, window_start timestamp, events bigint, deletes bigint, batch_id bigint"


def events_per_minute(decoded: DataFrame) -> DataFrame:
    """Running count of change events and deletes per table and one-minute change-time window.

    No watermark: a late record still counts in its own window, so the
    final counts equal a batch count. The state is one row per table and
    minute of change time, which grows with the time span, not the volume.
    """
    rows = decoded.filter(F.col("table").isNotNull() & F.col("ts_ms").isNotNull())
    start = millis_to_timestamp(F.col("ts_ms") - F.col("ts_ms") % F.lit(60_000))
    return (rows.groupBy("table", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("op") == F.lit("d")).alias("deletes")))


class WindowCountSink:
    """``foreachBatch`` sink for update-mode window counts.

    Each micro-batch carries the new running totals of the windows it
    changed; they are stored per batch id (written once), and readers keep
    the newest total per window.
    """

    def __init__(self, store: TableStore, name: str = "events_per_minute"):
        self.store = store
        self.name = name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        table = f"{self.name}/b{int(batch_id):012d}"
        self.store.write(table, batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")), version=0)

    def read(self) -> DataFrame:
        from strata.streaming.merge import read_batch_tables

        rows = read_batch_tables(self.store, self.name, WINDOW_COUNT_SCHEMA)
        w = Window.partitionBy("table", "window_start").orderBy(F.col("batch_id").desc())
        return (rows.withColumn("__n", F.row_number().over(w)).filter(F.col("__n") == 1)
                .select("table", "window_start", "events", "deletes"))


def start_window_counts(decoded: DataFrame, sink: WindowCountSink, checkpoint: str,
                        available_now: bool = False, processing_time: str | None = "10 seconds") -> StreamingQuery:
    writer = (events_per_minute(decoded).writeStream.outputMode("update")
              .foreachBatch(sink).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def reconcile(table: str, stream_rows: DataFrame, rebuild_rows: DataFrame) -> DataFrame:
    """Rows that differ between two versions of a table, compared as multisets.

    ``side`` says which version holds the extra row; ``row`` is the row as
    JSON text. Empty when the tables agree.
    """
    cols = rebuild_rows.columns
    a = stream_rows.select(*cols)
    b = rebuild_rows.select(*cols)

    def extra(x, y, side):
        return x.exceptAll(y).select(F.lit(table).alias("table"), F.lit(side).alias("side"),
                                     F.to_json(F.struct(*cols)).alias("row"))

    return extra(a, b, "stream").unionByName(extra(b, a, "rebuild"))
