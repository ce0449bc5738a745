"""A streaming deployment: ingest query, merge query and their state under one root.

Layout under ``root``:

* ``bus_log``: the raw log written by the ingest query (its own file sink);
* ``tables``: the versioned current-state, history, quarantine and audit
  tables written by the merge;
* ``checkpoints/ingest`` and ``checkpoints/merge``: query checkpoints.

Each query resumes from its checkpoint when started again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.sources.raw_log import read_streamed_log
from strata.sources.store import TableStore
from strata.spec import Registry
from strata.streaming.ingest import start_ingest
from strata.streaming.merge import log_stream, start_merge


@dataclass
class StreamDeployment:
    spark: SparkSession
    registry: Registry
    root: str

    @property
    def bus_log(self) -> str:
        return f"{self.root}/bus_log"

    @property
    def store(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/tables")

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def ingest(self, records: DataFrame, available_now: bool = True, wait: bool = True) -> StreamingQuery:
        """Run the ingest query over a bus stream (until the available input is consumed)."""
        q = start_ingest(records, self.registry.topic_pattern(), self.bus_log, self.checkpoint("ingest"),
                         available_now=available_now)
        if wait:
            q.awaitTermination()
        return q

    def merge(self, log_paths: list[str], max_files_per_trigger: int | None = 2,
              available_now: bool = True, wait: bool = True, batch_fn=None) -> StreamingQuery:
        """Run the merge query over raw logs (the ingest's and any landed ones)."""
        q = start_merge(log_stream(self.spark, log_paths, max_files_per_trigger), self.registry,
                        self.store, self.checkpoint("merge"), available_now=available_now,
                        batch_fn=batch_fn)
        if wait:
            q.awaitTermination()
        return q

    def ingested_log(self) -> DataFrame:
        return read_streamed_log(self.spark, self.bus_log)
