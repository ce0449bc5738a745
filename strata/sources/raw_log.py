"""The raw change log: append-only envelopes partitioned by table and day.

Header fields are typed; row images stay JSON text. The batch log is a
versioned table (see :mod:`strata.sources.store`), so an overwrite or a
compaction publishes a new version atomically. The streamed log is a file
sink of its own under a separate root, because readers of a streaming sink
trust its ``_spark_metadata`` log and would not see batch-appended files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.envelope import RAW_LOG_COLUMNS, RAW_LOG_SCHEMA
from strata.sources.store import TableStore

PARTITION_COLUMNS = ["table", "ingest_date"]
RAW_LOG_TABLE = "raw_log"


def write_raw_log(store: TableStore, log: DataFrame, version: int | None = None, rebalance: bool = True) -> int:
    """Publish the decoded log as a new version partitioned by table and day.

    Without ``rebalance`` every task writes its own files, without a shuffle.
    """
    return store.write(RAW_LOG_TABLE, log.select(*RAW_LOG_COLUMNS), version=version,
                       partition_by=PARTITION_COLUMNS, rebalance=rebalance)


def read_raw_log(store: TableStore, version: int | None = None) -> DataFrame:
    """Newest complete raw log (or a given version) with partition discovery and the declared schema.

    Filters on ``table`` and ``ingest_date`` prune directories at planning
    time. An absent log reads as empty.
    """
    df = store.read(RAW_LOG_TABLE, schema=RAW_LOG_SCHEMA, version=version)
    return df.select(*RAW_LOG_COLUMNS)


def append_to_log(log: DataFrame, path: str) -> None:
    """Add decoded rows to a live log: a plain folder that streams follow and rebuilds read."""
    (log.select(*RAW_LOG_COLUMNS).hint("rebalance", *PARTITION_COLUMNS)
     .write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path))


def read_live_log(spark: SparkSession, path: str) -> DataFrame:
    """All rows that a live log holds now."""
    return spark.read.schema(RAW_LOG_SCHEMA).parquet(path).select(*RAW_LOG_COLUMNS)


def log_file(path: Column) -> Column:
    """A log file's name with its partition folders, which tells it apart however the log's path is written."""
    return F.substring_index(path, "/", -len(PARTITION_COLUMNS) - 1)


def read_streamed_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of the log written by the streaming ingest (through its sink metadata)."""
    return spark.read.schema(RAW_LOG_SCHEMA).parquet(path).select(*RAW_LOG_COLUMNS)


def compact_raw_log(store: TableStore) -> int:
    """Rewrite the newest raw log into fewer, larger files per partition.

    The rows are unchanged; the rewrite is a new version, so readers see the
    old files until the new version is complete. A small ``(table, day)``
    becomes one file; a large one is split over tasks by its size.
    """
    return write_raw_log(store, read_raw_log(store))
