"""Marts, the full rebuild, the quality gate and the gated refresh."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators.history import scd2_history
from strata.operators.quality import gate, split_valid, tag_failures
from strata.operators.routing import typed_changes
from strata.operators.state import live_rows, state_with_tombstones
from strata.plans.changes import stats_frame, write_quarantine
from strata.plans.inputs import Inputs
from strata.plans.marts import BUILTIN_MARTS, all_sql, materialize_marts, mart_sql, run_mart, tables_read
from strata.sources.raw_log import RAW_LOG_TABLE, log_file, read_live_log, read_raw_log, write_raw_log
from strata.sources.store import TableStore, run_folder
from strata.spec import Registry
from strata.streaming.merge import LOG_FILE, REBUILT_FILES, current_table

STATS_SCHEMA = "`table` string, events bigint, quarantined bigint, rows bigint"


def current_tables(inp: Inputs, sql_text: str) -> dict[str, DataFrame]:
    """Views that marts read in ``sql_text``: current state of each table, history for tables that keep it.

    Each table is kept (memory, spilling to disk) when first read, so a mart
    that reads a view several times (the decile ranking does) folds it once.
    Other tables are not prepared.
    """
    out = {}
    for name in tables_read(sql_text, inp.registry):
        spec = inp.registry[name]
        if spec.keeps_history:
            folded = scd2_history(inp.valid(name, keep=True), spec)
        else:
            folded = live_rows(state_with_tombstones(inp.valid(name), spec), spec)
        out[name] = folded.persist(StorageLevel.MEMORY_AND_DISK)
    return out


def mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One built-in mart computed from the current tables."""
    sql = mart_sql(name)
    return run_mart(spark, current_tables(Inputs(spark, folder, share_log=True), sql), sql)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and average order value per order date and current status."""
    return mart(spark, folder, "daily_revenue")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by revenue within their category, with category shares."""
    return mart(spark, folder, "top_products")


def customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value, order count, average order and value decile per current customer."""
    return mart(spark, folder, "customer_ltv")


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units and gross revenue per category and product name (the ranking without ranks)."""
    return mart(spark, folder, "top_products").select("category", "product", "units", "gross_revenue")


# -- the rebuild ------------------------------------------------------------------

def publish_raw_log(inp: Inputs, store: TableStore, version: int = 0) -> int:
    """Decode the log of both sources once and store it partitioned by table and day."""
    return write_raw_log(store, inp.log(), version=version)


def rebuild_tables(spark: SparkSession, inp: Inputs, store: TableStore, version: int = 0,
                   log: DataFrame | None = None) -> DataFrame:
    """Rebuild every table from the raw log stored as ``version``, or from ``log``; returns the load statistics.

    Each table is typed from its own partitions of the raw log and its
    tagged changes are kept while they feed the counts, the quarantine and
    the fold. Per table, with the tables side by side: count, replace the
    quarantine, fold (current state with tombstones, or history plus the
    valid changes it is recomputed from), publish. Unroutable entries are
    counted from the partitions of no registered table. Statistics are stored
    as a table. Every write is keyed by ``version``, so rerunning the same
    rebuild leaves every table unchanged. Last, the log files that were read
    are recorded, so that a stream on the same log leaves them out.
    """
    log = read_raw_log(store, version) if log is None else log
    files = [(f,) for f in log.inputFiles()]  # as listed when the log was opened

    def one_table(name: str) -> tuple:
        spec = inp.registry[name]
        part = log.filter(F.col("table") == F.lit(name))  # partition pruning
        tagged = tag_failures(typed_changes(part, spec), spec).persist(StorageLevel.MEMORY_AND_DISK)
        counts = tagged.agg(F.count(F.lit(1)).alias("events"),
                            F.count_if(F.size("dq_failures") > 0).alias("quarantined")).first()
        valid, rejected = split_valid(tagged)
        write_quarantine(store, rejected, spec, version=version, expected=counts["quarantined"])
        # Resulting rows are counted while the table is written, in the same pass
        # (or read back when this version was already written by an earlier run).
        target = name if spec.keeps_history else f"{name}_state"
        done_before = store.version_path(target, version) is not None
        obs = Observation(f"rows_{name}_{version}")
        if spec.keeps_history:
            store.write(f"{name}_changes", valid, version=version)
            history = scd2_history(store.read(f"{name}_changes"), spec)
            store.write(name, history.observe(obs, F.count(F.lit(1)).alias("rows")), version=version)
        else:
            state = state_with_tombstones(valid, spec)
            live = F.count_if(~F.coalesce(F.col("op") == F.lit("d"), F.lit(False))).alias("rows")
            store.write(f"{name}_state", state.observe(obs, live), version=version)
        if done_before:
            stored = store.read(target)
            rows = (stored if spec.keeps_history else live_rows(stored, spec)).count()
        else:
            rows = obs.get["rows"]
        tagged.unpersist()
        return (name, int(counts["events"]), int(counts["quarantined"]), int(rows))

    # Tables are independent: their jobs run side by side from separate threads.
    with ThreadPoolExecutor(max_workers=max(1, len(inp.registry))) as pool:
        stats = list(pool.map(one_table, list(inp.registry)))
    known = list(inp.registry)
    stray = log.filter(F.col("table").isNull() | ~F.col("table").isin(known)).count()
    stats.append((None, int(stray), 0, 0))
    store.write("load_stats", spark.createDataFrame(stats, STATS_SCHEMA), version=version, rebalance=False)
    read = spark.createDataFrame(files, "path string").select(log_file(F.col("path")).alias(LOG_FILE))
    store.write(REBUILT_FILES, read, version=version, rebalance=False)
    return store.read("load_stats", version=version)


def next_version(inp: Inputs, store: TableStore) -> int:
    """A version above those of all tables that a rebuild replaces, whoever wrote them."""
    names = ["load_stats", RAW_LOG_TABLE, REBUILT_FILES, *(t for n in inp.registry for t in (n, f"{n}_state", f"{n}_changes", f"quarantine/{n}"))]
    return 1 + max((v for n in names if (v := store.latest_version(n)) is not None), default=-1)


def rebuild(spark: SparkSession, inp: Inputs, store: TableStore, version: int = 0) -> DataFrame:
    """Store the raw log, then rebuild every table from it; returns the load statistics."""
    publish_raw_log(inp, store, version)
    return rebuild_tables(spark, inp, store, version)


def repair_tables(spark: SparkSession, inp: Inputs, store: TableStore, log_path: str) -> DataFrame:
    """Rebuild all tables of a store from the live log that streams merge into it; returns the load statistics.

    The streams must be stopped meanwhile. They go on from their checkpoints
    afterwards: what the rebuild has read is left out, the rest is merged.
    """
    return rebuild_tables(spark, inp, store, next_version(inp, store), read_live_log(spark, log_path))


def stored_tables(inp: Inputs, store: TableStore) -> dict[str, DataFrame]:
    """Current tables as published by :func:`rebuild`."""
    out = {}
    for name, spec in inp.registry.items():
        if spec.keeps_history:
            out[name] = store.read(name)
        else:
            out[name] = live_rows(store.read(f"{name}_state"), spec)
    return out


def refresh_marts(spark: SparkSession, registry: Registry, store: TableStore, mart_folder: str | Path = BUILTIN_MARTS) -> DataFrame:
    """Store every mart anew from the current tables that ``store`` holds, whichever job wrote them; ``mart, rows``.

    Only tables that a mart reads are opened. If one of them is missing, the
    refresh fails before it stores anything.
    """
    names = tables_read(all_sql(mart_folder), registry)
    return materialize_marts(spark, {n: current_table(store, registry[n]) for n in names}, store, mart_folder)


def backfill(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Full rebuild of every current-state and history table; returns the statistics.

    In an existing store it replaces all tables, also those a stream has merged.
    """
    inp = Inputs(spark, folder)
    store = TableStore(spark, store_root or run_folder(spark, "backfill"))
    return rebuild(spark, inp, store, version=next_version(inp, store))


def quality_gate(spark: SparkSession, folder: str, threshold_pct: float = 5.0) -> DataFrame:
    """Gate verdict on the statistics of a full rebuild."""
    from strata.plans.changes import shared_log

    inp = Inputs(spark, folder)
    return gate(stats_frame(inp, shared_log(inp)), inp.registry, threshold_pct)


def sql_marts(spark: SparkSession, folder: str, store_root: str | None = None,
              mart_folder: str | Path = BUILTIN_MARTS) -> DataFrame:
    """Materialize every mart of ``mart_folder`` from the current tables; ``mart, rows``."""
    inp = Inputs(spark, folder, share_log=True)
    store = TableStore(spark, store_root or run_folder(spark, "marts"))
    return materialize_marts(spark, current_tables(inp, all_sql(mart_folder)), store, mart_folder)


def custom_mart(spark: SparkSession, folder: str, sql_file: str, store_root: str | None = None) -> DataFrame:
    """Run a user-supplied SQL mart file over the current-table views and store its result."""
    inp = Inputs(spark, folder, share_log=True)
    store = TableStore(spark, store_root or run_folder(spark, "custom-mart"))
    name = Path(sql_file).stem
    sql = Path(sql_file).read_text()
    df = run_mart(spark, current_tables(inp, sql), sql)
    store.write(name, df)
    return store.read(name)


def gated_refresh(spark: SparkSession, folder: str, threshold_pct: float = 5.0,
                  store_root: str | None = None, mart_folder: str | Path = BUILTIN_MARTS) -> DataFrame:
    """Rebuild, gate, and refresh the marts only on PASS.

    Returns ``status, worst_table, quarantine_pct, marts_refreshed``. On FAIL
    the stored marts are left exactly as they were; the rebuilt tables and
    the quarantine stay written.
    """
    inp = Inputs(spark, folder)
    store = TableStore(spark, store_root or run_folder(spark, "refresh"))
    stats = rebuild(spark, inp, store, version=next_version(inp, store))
    verdict = gate(stats, inp.registry, threshold_pct).first()
    passed = verdict["status"] == "PASS"
    if passed:
        materialize_marts(spark, stored_tables(inp, store), store, mart_folder)
    return spark.createDataFrame(
        [(verdict["status"], verdict["worst_table"], verdict["quarantine_pct"], passed)],
        "status string, worst_table string, quarantine_pct double, marts_refreshed boolean")
