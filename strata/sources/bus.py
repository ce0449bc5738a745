"""Message-bus records: Kafka streams and Kafka-shaped exports.

A Kafka read yields ``key, value (binary), topic, partition, offset,
timestamp, timestampType``. The same columns stored as parquet (an export of
the bus) can be read as a batch or as a file stream, which is how the
pipeline is exercised where no broker is reachable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

# Columns of a Kafka batch or stream read.
BUS_RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])


class DataLossError(RuntimeError):
    """Requested offsets are no longer held by the bus."""


@dataclass(frozen=True)
class BusOptions:
    """Subscription of the bus ingest.

    ``max_offsets_per_trigger`` caps the records of one micro-batch;
    ``fail_on_data_loss`` stops the query when requested offsets were already
    removed (retention or compaction) instead of silently skipping them.
    """

    bootstrap_servers: str = "localhost:9092"
    topic_pattern: str = r"^shop\.public\.(customers|products|orders|order_items)$"
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = 50_000
    fail_on_data_loss: bool = True

    def kafka_options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribePattern": self.topic_pattern,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(int(self.max_offsets_per_trigger))
        return opts


def kafka_stream(spark: SparkSession, options: BusOptions) -> DataFrame:
    """Streaming read of the bus (needs the Spark Kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka")
    for k, v in options.kafka_options().items():
        reader = reader.option(k, v)
    return reader.load()


def read_bus_export(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of Kafka-shaped records stored as parquet."""
    return spark.read.schema(BUS_RECORD_SCHEMA).parquet(path)


def bus_export_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a directory of Kafka-shaped parquet files, oldest first.

    The schema is declared, so a query can start before any file exists.
    """
    reader = spark.readStream.schema(BUS_RECORD_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def subscribed(records: DataFrame, topic_pattern: str) -> DataFrame:
    """Records of the topics matching ``topic_pattern`` (heartbeats and other tables drop out)."""
    return records.filter(F.col("topic").rlike(topic_pattern))


def offset_availability(records: DataFrame, starting_offsets: DataFrame | None = None) -> DataFrame:
    """Per topic partition: earliest and latest held offsets and, if requested, the gap.

    ``starting_offsets`` has ``topic, partition, requested`` rows. ``lost`` is
    the number of requested offsets that the bus no longer holds
    (``earliest - requested`` when positive). Offsets inside the held range
    may have gaps (transaction markers, compaction), which are not loss.
    """
    held = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), F.max("offset").alias("latest"), F.count(F.lit(1)).alias("records"))
    if starting_offsets is None:
        return held.withColumn("requested", F.col("earliest")).withColumn("lost", F.lit(0).cast("long"))
    joined = held.join(starting_offsets, ["topic", "partition"], "full")
    req = F.coalesce(F.col("requested"), F.col("earliest"))
    # A requested partition without any record has lost at least the offset asked for.
    lost = F.when(F.col("earliest").isNull(), F.lit(1)).otherwise(F.greatest(F.col("earliest") - req, F.lit(0)))
    return (joined.withColumn("requested", req).withColumn("lost", lost.cast("long"))
            .withColumn("records", F.coalesce("records", F.lit(0).cast("long"))))


def check_data_loss(availability: DataFrame, fail_on_data_loss: bool = True) -> DataFrame:
    """Raise :class:`DataLossError` when offsets were lost and loss is not tolerated.

    Returns ``availability`` with a ``status`` column otherwise. Only the
    per-partition summary (one row per topic partition) reaches the driver.
    """
    status = F.when(F.col("lost") > 0, F.lit("lost" if not fail_on_data_loss else "fail")).otherwise(F.lit("ok"))
    out = availability.withColumn("status", status)
    if fail_on_data_loss:
        lost = out.filter(F.col("lost") > 0).select("topic", "partition", "requested", "earliest").collect()
        if lost:
            desc = ", ".join(f"{r['topic']}[{r['partition']}] requested {r['requested']} earliest {r['earliest']}"
                             for r in lost[:10])
            more = f" and {len(lost) - 10} more partitions" if len(lost) > 10 else ""
            raise DataLossError(f"offsets no longer on the bus: {desc}{more}")
    return out
