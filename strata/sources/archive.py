"""The JSON-lines archive: one envelope (or an empty or broken line) per text line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_archive_text(spark: SparkSession, path: str, glob: str | None = "*.jsonl") -> DataFrame:
    """Text scan of the files under ``path`` (matching ``glob``): ``value, file_name`` per line.

    Empty and truncated lines are kept; decoding turns them into NULL fields.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path).select(F.col("value"), F.col("_metadata.file_path").alias("file_name"))


def read_archive_table(spark: SparkSession, path: str) -> DataFrame:
    """The archive already loaded as a table of ``value, file_name, line_no`` rows."""
    return spark.read.parquet(path)
