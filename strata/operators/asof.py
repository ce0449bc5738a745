"""As-of lookup: for each row the version of a key that is in force at the row's time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sequence import Order, drop_segments, last_known, with_segments


def as_of_join(facts: DataFrame, versions: DataFrame, key: Column, at: Column, version_key: str, values: list[str],
               out: str) -> DataFrame:
    """``facts`` with ``out``, a struct of the ``values`` that the version in force has.

    ``key`` and ``at`` (a timestamp) are expressions over ``facts``. A version
    of ``version_key`` is in force from ``effective_from`` until just before
    ``effective_to``, or for ever if that is NULL; one of no length never is.
    Without such a version, or without a key or time, ``out`` is NULL; every
    row of ``facts`` stays.

    No range join is needed: facts and versions are put on one timeline per
    key, and each fact carries forward the last version that started at or
    before it. Keys with very many rows are split into segments (see
    :mod:`strata.operators.sequence`).
    """
    fact = F.struct(*[F.col(c) for c in facts.columns])
    version = F.struct(*values, F.unix_millis("effective_to").alias("to_ms"))
    fact_rows = facts.select(key.cast("bigint").alias("k"), F.unix_millis(at).alias("t"), F.lit(1).alias("kind"), fact.alias("fact"))
    # A version that ended in the millisecond of its start would hide the one that was in force.
    lasting = F.col("effective_to").isNull() | (F.unix_millis("effective_from") < F.unix_millis("effective_to"))
    version_rows = versions.where(lasting).select(F.col(version_key).cast("bigint").alias("k"), F.unix_millis("effective_from").alias("t"),
                                                  F.lit(0).alias("kind"), version.alias("version"))
    timeline = fact_rows.unionByName(version_rows, allowMissingColumns=True)
    placed = F.col("k").isNotNull() & F.col("t").isNotNull()
    # Stored once: finding the ranges, the scan and the rows without a place all read it.
    timeline = timeline.checkpoint(eager=True)
    order = Order(("t", "kind"), "t")  # a version that starts at the fact's instant applies
    carried = drop_segments(last_known(with_segments(timeline.where(placed), ["k"], order), ["k"], order, F.col("version"), "found"))
    in_force = F.col("found.to_ms").isNull() | (F.col("t") < F.col("found.to_ms"))
    found = F.when(F.col("found").isNotNull() & in_force, F.struct(*[F.col("found")[v].alias(v) for v in values]))
    matched = carried.where("kind = 1").select("fact.*", found.alias(out))
    unplaced = timeline.where(~placed & (F.col("kind") == 1)).select("fact.*")
    return matched.unionByName(unplaced, allowMissingColumns=True)
