"""Micro-batch merge of the raw-log stream into current state and history.

Ranking windows are not allowed on a streaming DataFrame, so each
micro-batch is folded as a static DataFrame inside ``foreachBatch``:

* the batch is typed and validated per table present in it; tables absent
  from the batch are left untouched;
* rejects go to a quarantine table of that batch (a replay rewrites nothing);
* current-state tables merge the valid changes into the stored state
  (greatest change per key, tombstones kept), so late or replayed changes
  never undo newer ones;
* a history table keeps its valid changes beside it and recomputes only the
  keys the batch touches, so a late change can split a version;
* an audit row per table records the batch's changes and rejects.

Every write is keyed by the stream's id and the batch's number, and builds on
the newest version of a table, whoever wrote it. A batch replayed after a
failure between a table write and the checkpoint commit therefore leaves
every table unchanged, and several streams can share a store.

A rebuild (:func:`strata.plans.reporting.rebuild_tables`) may replace all
tables between two batches. It records the log files it has read; the stream
leaves those out when it comes to them, so no reject is held twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.envelope import RAW_LOG_SCHEMA
from strata.operators.history import merge_history, scd2_history
from strata.operators.quality import DQ_FAILURES, quarantine_rows, split_valid, tag_failures
from strata.operators.routing import CHANGE_COLUMNS, typed_changes
from strata.operators.state import live_rows, merge_changes, state_with_tombstones
from strata.sources.raw_log import log_file
from strata.sources.store import TableStore
from strata.spec import Registry, TableSpec

LOG_FILE = "log_file"
AUDIT_SCHEMA = "batch_id bigint, `table` string, events bigint, quarantined bigint"


def state_table(spec: TableSpec) -> str:
    return spec.name if spec.keeps_history else f"{spec.name}_state"


def changes_table(spec: TableSpec) -> str:
    return f"{spec.name}_changes"


#: Table of the log files that the last complete rebuild has read; its version is that of the rebuild.
REBUILT_FILES = "rebuilt_files"
#: Changes up to which a batch's keys are sent to all tasks.
SMALL_BATCH = 1_000_000


def stream_id(df: DataFrame) -> str:
    """The id of the stream whose batch is being processed, the same after a restart; empty outside a stream."""
    return (df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "").replace("-", "")


def reject_parts(spec: TableSpec, rebuilt: int | None) -> str:
    """Folder of the rejects that streams have added since a rebuild, or since the beginning."""
    return f"quarantine_batches/{spec.name}/{'start' if rebuilt is None else rebuilt}"


@dataclass
class MergeBatch:
    """The ``foreachBatch`` function of the merge stream."""

    registry: Registry
    store: TableStore

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"{stream_id(batch)}{int(batch_id):012d}"
        audit_name = f"audit/b{tag}"
        if self.store.version_path(audit_name, 0) is not None:
            return  # the whole batch was applied before
        rebuilt = self.store.latest_version(REBUILT_FILES)
        if rebuilt is not None and LOG_FILE in batch.columns:
            batch = batch.join(self.store.read(REBUILT_FILES, version=rebuilt), LOG_FILE, "left_anti")
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        # Tables present in this batch: one small grouped count (bounded by the registry).
        present = {r["table"] for r in batch.groupBy("table").count().collect()}

        def one_table(name: str) -> tuple:
            spec = self.registry[name]
            tagged = tag_failures(typed_changes(batch, spec), spec).persist(StorageLevel.MEMORY_AND_DISK)
            counts = tagged.agg(F.count(F.lit(1)).alias("events"),
                                F.count_if(F.size(DQ_FAILURES) > 0).alias("quarantined")).first()
            valid, rejected = split_valid(tagged)
            if counts["quarantined"]:
                self.store.write(f"{reject_parts(spec, rebuilt)}/b{tag}", quarantine_rows(rejected, spec), version=0)
            self._merge(spec, valid, tag, counts["events"] <= SMALL_BATCH)
            tagged.unpersist()
            return (int(batch_id), name, int(counts["events"]), int(counts["quarantined"]))

        # Tables are independent within a batch: their jobs run side by side.
        names = [n for n in self.registry if n in present]
        with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
            audit = list(pool.map(one_table, names))
        batch.unpersist()
        spark = batch.sparkSession
        self.store.write(audit_name, spark.createDataFrame(audit, AUDIT_SCHEMA), version=0, rebalance=False)

    def _merge(self, spec: TableSpec, valid: DataFrame, batch: str, small: bool) -> None:
        """Publish the next version of a table, once for each batch, on top of the newest one."""
        if self.store.batch_version(state_table(spec), batch) is not None:
            return
        cols = [*CHANGE_COLUMNS, *spec.payload_columns]
        if spec.keeps_history:
            own = self.store.batch_version(changes_table(spec), batch)
            stored = self.store.read(changes_table(spec), below=own)
            history = self.store.read(state_table(spec))
            if stored is None or history is None:
                new_changes = valid.select(*cols).dropDuplicates(cols)
                new_history = scd2_history(new_changes, spec)
            else:
                new_history, new_changes = merge_history(stored, history, valid, spec)
            # Changes first: the history of this version is computed from them.
            self.store.write(changes_table(spec), new_changes, batch=batch)
            self.store.write(state_table(spec), new_history, batch=batch)
        else:
            prior = self.store.read(state_table(spec))
            self.store.write(state_table(spec), merge_changes(prior, valid.select(*cols), spec, small), batch=batch)


def log_stream(spark: SparkSession, paths: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw log under ``paths`` as one stream, with the declared log schema.

    Declaring the schema lets the stream start on an empty log. The column
    ``log_file`` names the file of each row.
    """
    streams = []
    for p in paths:
        reader = spark.readStream.schema(RAW_LOG_SCHEMA).option("basePath", p)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        streams.append(reader.parquet(p).withColumn(LOG_FILE, log_file(F.col("_metadata.file_path"))))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def start_merge(log: DataFrame, registry: Registry, store: TableStore, checkpoint: str,
                available_now: bool = False, processing_time: str | None = "10 seconds",
                query_name: str | None = None, batch_fn=None) -> StreamingQuery:
    """Start the merge query over a raw-log stream (``batch_fn`` defaults to :class:`MergeBatch`)."""
    writer = (log.writeStream.foreachBatch(batch_fn or MergeBatch(registry, store))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_table(store: TableStore, spec: TableSpec) -> DataFrame | None:
    """Public view of a merged table: live rows, or the history."""
    stored = store.read(state_table(spec))
    if stored is None:
        return None
    return stored if spec.keeps_history else live_rows(stored, spec)


def _batch_tables(store: TableStore, prefix: str) -> list[str]:
    return [f"{prefix}/{d}" for d in sorted(store._list_dirs(store.table_path(prefix)))]


def read_batch_tables(store: TableStore, prefix: str, schema=None) -> DataFrame | None:
    """Union of the per-batch tables under ``prefix`` (each written once per batch id)."""
    paths = [store.version_path(t, 0) for t in _batch_tables(store, prefix)]
    paths = [p for p in paths if p]
    if not paths:
        return None if schema is None else store.spark.createDataFrame([], schema)
    reader = store.spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def audit_rows(store: TableStore) -> DataFrame:
    """Per batch and table: changes and rejects, as recorded by the merge."""
    return read_batch_tables(store, "audit", AUDIT_SCHEMA)


def quarantined(store: TableStore, spec: TableSpec) -> DataFrame | None:
    """All rejects of a table: those of the last rebuild and those that streams have added since."""
    rebuilt = store.latest_version(REBUILT_FILES)
    base = None if rebuilt is None else store.read(f"quarantine/{spec.name}", version=rebuilt)
    added = read_batch_tables(store, reject_parts(spec, rebuilt))
    return added if base is None else base if added is None else base.unionByName(added)
