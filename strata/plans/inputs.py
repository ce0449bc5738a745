"""Inputs of the jobs: the change feed, the archive, the registry and the rules.

A folder of parquet tables holds

* ``change_feed``: bus records as a Kafka read yields them,
* ``envelope_files``: the JSON-lines archive, one row per line,
* ``table_registry`` and ``quality_rules``: the table specs and their rules.

:class:`Inputs` builds the decoded change log of both sources and, per
table, the typed, tagged and valid changes; every accessor returns a lazy
DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.envelope import may_name
from strata.operators.decode import change_log, decode_records
from strata.operators.quality import split_valid, tag_failures
from strata.operators.routing import typed_changes
from strata.sources.bus import read_bus_export
from strata.spec import Registry, load_registry


class Inputs:
    """Lazy access to the inputs in one folder of parquet tables."""

    def __init__(self, spark: SparkSession, folder: str, share_log: bool = False):
        """``share_log=True`` decodes the log once and keeps it for every table read from it."""
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.share_log = share_log
        self._kept: dict[tuple, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def registry(self) -> Registry:
        return load_registry(self.table("table_registry"), self.table("quality_rules"))

    def bus_records(self) -> DataFrame:
        return read_bus_export(self.spark, f"{self.folder}/change_feed.parquet")

    def subscribed_records(self) -> DataFrame:
        return self.bus_records().filter(F.col("topic").rlike(self.registry.topic_pattern()))

    def archive_lines(self) -> DataFrame:
        return self.table("envelope_files")

    def log(self, bus: bool = True, archive: bool = True) -> DataFrame:
        """Decoded log of the subscribed bus records and/or every archive line."""
        key = ("log", bus, archive)
        if key in self._kept:
            return self._kept[key]
        decoded = change_log(self.bus_records() if bus else None,
                             self.archive_lines() if archive else None,
                             self.registry.topic_pattern())
        if self.share_log:
            decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
            self._kept[key] = decoded
        return decoded

    def table_log(self, table: str, bus: bool = True, archive: bool = True) -> DataFrame:
        """A log with all entries of one table; most others are left out before they are decoded."""
        if self.share_log:
            return self.log(bus, archive)
        sources = [self.bus_records() if bus else None, self.archive_lines() if archive else None]
        return change_log(*[s if s is None else s.filter(may_name(s["value"], table)) for s in sources], self.registry.topic_pattern())

    def decoded_bus(self, table: str | None = None) -> DataFrame:
        """Subscribed bus records decoded with their transport metadata, all or those of one table."""
        if table is None:
            return decode_records(self.subscribed_records())
        records = self.subscribed_records()
        return decode_records(records.filter(may_name(records["value"], table))).filter(F.col("table") == table)

    def changes(self, table: str, bus: bool = True, archive: bool = True) -> DataFrame:
        return typed_changes(self.table_log(table, bus, archive), self.registry[table])

    def tagged(self, table: str, bus: bool = True, archive: bool = True) -> DataFrame:
        return tag_failures(self.changes(table, bus, archive), self.registry[table])

    def valid(self, table: str, bus: bool = True, archive: bool = True, keep: bool = False) -> DataFrame:
        """Valid changes of a table; ``keep=True`` checkpoints them for several readers."""
        if not keep:
            return split_valid(self.tagged(table, bus, archive))[0]
        key = ("valid", table, bus, archive)
        if key not in self._kept:
            self._kept[key] = keep_result(split_valid(self.tagged(table, bus, archive))[0])
        return self._kept[key]

    def rejected(self, table: str, bus: bool = True, archive: bool = True) -> DataFrame:
        return split_valid(self.tagged(table, bus, archive))[1]


def keep_result(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it from there.

    Cuts the lineage where a result feeds several branches of a plan (a
    hot-key count and the scan itself, or the several passes of a ranking),
    so the decode and validation upstream run once. Executors lost later
    re-read the checkpoint files instead of recomputing.
    """
    from strata.sources.store import work_root

    work_root(df.sparkSession)  # makes sure a checkpoint folder is set
    return df.checkpoint(eager=True)
