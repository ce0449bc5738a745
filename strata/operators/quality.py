"""Declarative quality rules: tag, split, count, and gate.

A rule is a named SQL predicate over ``op`` and the payload columns that is
true when a row passes. A NULL result fails. Deletes pass every rule: a
delete must always be applied, whatever its image holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from strata.functions.money import ratio_half_up
from strata.spec import Registry, TableSpec, rule_column

DQ_FAILURES = "dq_failures"


def failed_rules(spec: TableSpec) -> Column:
    """Array of the names of rules a row violates, in declaration order; empty if none."""
    empty = F.array().cast(ArrayType(StringType()))
    if not spec.rules:
        return empty
    checks = [F.when(~F.coalesce(rule_column(r), F.lit(False)), F.lit(r.name)) for r in spec.rules]
    return F.when(F.col("op") == F.lit("d"), empty).otherwise(F.array_compact(F.array(*checks)))


def tag_failures(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``dq_failures`` to every typed change."""
    return changes.withColumn(DQ_FAILURES, failed_rules(spec))


def split_valid(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Disjoint and complete split of tagged changes into (valid, rejected).

    Only the rejected set keeps ``dq_failures``. Persist ``tagged`` when both
    sides are consumed by separate actions.
    """
    ok = F.size(F.col(DQ_FAILURES)) == 0
    return tagged.filter(ok).drop(DQ_FAILURES), tagged.filter(~ok)


def valid_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Changes that pass every rule (the valid side of :func:`split_valid`)."""
    return split_valid(tag_failures(changes, spec))[0]


def quarantine_rows(rejected: DataFrame, spec: TableSpec) -> DataFrame:
    """Rejected changes as dead-letter rows.

    ``table, op, ts_ms, lsn, id`` (the first key column as bigint),
    comma-joined ``dq_failures``, ``quarantined_at`` (time of the write) and
    the payload columns that do not repeat a header column.
    """
    key = spec.key_columns[0]
    return rejected.select(
        F.lit(spec.name).alias("table"), "op", "ts_ms", "lsn",
        F.col(key).cast("bigint").alias("id"),
        F.concat_ws(",", F.col(DQ_FAILURES)).alias(DQ_FAILURES),
        F.current_timestamp().alias("quarantined_at"),
        *[F.col(c) for c in spec.payload_columns if c not in _HEADER],
    )


_HEADER = {"table", "op", "ts_ms", "lsn", "id", DQ_FAILURES, "quarantined_at"}


def rule_failure_counts(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per rule: ``table, rule, position, failures, events``, in one pass.

    Every rule is evaluated on every change (not only up to the first
    failure); rules without failures appear with 0.
    """
    is_delete = F.coalesce(F.col("op") == F.lit("d"), F.lit(False))
    aggs = [F.count(F.lit(1)).alias("events")]
    for i, r in enumerate(spec.rules):
        fails = ~is_delete & ~F.coalesce(rule_column(r), F.lit(False))
        aggs.append(F.sum(fails.cast("long")).alias(f"r{i}"))
    totals = changes.agg(*aggs)
    if not spec.rules:
        return totals.select(F.lit(spec.name).alias("table"), F.lit(None).cast("string").alias("rule"),
                             F.lit(None).cast("int").alias("position"), F.lit(0).cast("long").alias("failures"),
                             "events").limit(0)
    entries = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.position).alias("position"),
                                 F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("long").alias("failures"))
                        for i, r in enumerate(spec.rules)])
    return (totals.select(F.explode(entries).alias("e"), "events")
            .select(F.lit(spec.name).alias("table"), "e.rule", F.col("e.position").cast("int").alias("position"),
                    "e.failures", F.col("events").cast("long").alias("events")))


def gate(stats: DataFrame, registry: Registry, threshold_pct: float = 5.0) -> DataFrame:
    """One-row verdict on the quarantine share of per-table statistics.

    ``pct = 100 * quarantined / max(events, 1)`` per table; the worst table
    wins, ties going to the table registered first. ``status`` is PASS when
    the unrounded worst share is at most ``threshold_pct``. Rows with a NULL
    table (unroutable entries) are ignored. Tables absent from ``stats``
    count as 0%.
    """
    order = {name: i for i, name in enumerate(registry)}
    per_table = (stats.filter(F.col("table").isNotNull())
                 .groupBy("table").agg(F.sum("events").alias("events"), F.sum("quarantined").alias("quarantined")))
    spark = stats.sparkSession
    all_tables = spark.createDataFrame([(n, i) for n, i in order.items()], "table string, reg_pos int")
    joined = all_tables.join(per_table, "table", "left")
    pct = (F.lit(100.0) * F.coalesce(F.col("quarantined"), F.lit(0)).cast("double")
           / F.greatest(F.coalesce(F.col("events"), F.lit(0)), F.lit(1)).cast("double"))
    ranked = joined.select("table", "reg_pos", pct.alias("pct"),
                           F.coalesce(F.col("quarantined"), F.lit(0)).cast("long").alias("q"),
                           F.greatest(F.coalesce(F.col("events"), F.lit(0)), F.lit(1)).cast("long").alias("e"))
    # One row per registered table: a handful of rows in a single partition.
    w = Window.orderBy(F.col("pct").desc(), F.col("reg_pos").asc())
    worst = ranked.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1)
    return worst.select(
        F.col("table").alias("worst_table"),
        (ratio_half_up(F.col("q") * F.lit(100_000), F.col("e")).cast("double") / F.lit(1000.0))
        .alias("quarantine_pct"),
        F.lit(float(threshold_pct)).alias("threshold_pct"),
        F.when(F.col("pct") <= F.lit(float(threshold_pct)), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )
