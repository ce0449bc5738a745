"""Streaming ingest: bus records into the append-only raw change log.

Stateless: subscribe, decode, append. The parquet file sink with a
checkpoint gives exactly-once delivery to the log: a restarted query resumes
from its committed offsets and the sink's own metadata log hides files of
an uncommitted batch from readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strata.operators.decode import as_raw_log, decode_records
from strata.sources.bus import subscribed
from strata.sources.raw_log import PARTITION_COLUMNS


def decoded_stream(records: DataFrame, topic_pattern: str) -> DataFrame:
    """Subscribed records decoded into raw-log rows (one row per record)."""
    return as_raw_log(decode_records(subscribed(records, topic_pattern)))


def start_ingest(records: DataFrame, topic_pattern: str, log_path: str, checkpoint: str,
                 available_now: bool = False, processing_time: str | None = "10 seconds",
                 query_name: str | None = None) -> StreamingQuery:
    """Start the ingest query: decode and append to ``log_path`` partitioned by table and day.

    ``available_now=True`` processes what is available (respecting the
    source's per-trigger caps) and stops; otherwise the query runs on a
    processing-time trigger. The rows of a table and day meet in one task, or
    a few if they are many, so a batch adds few files.
    """
    writer = (decoded_stream(records, topic_pattern).hint("rebalance", *PARTITION_COLUMNS).writeStream
              .format("parquet")
              .option("checkpointLocation", checkpoint)
              .partitionBy(*PARTITION_COLUMNS)
              .outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(log_path)
