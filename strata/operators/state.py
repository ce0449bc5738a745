"""Current state from changes: latest per key, upserts and deletes, point-in-time state.

The state of a key is its greatest change in change order (``ts_ms`` then
``lsn``, NULLs oldest). Stored state keeps ``op, ts_ms, lsn`` and tombstones
(keys whose greatest change is a delete) so that a late, older change can
never overwrite newer data or revive a deleted key; readers see only the
live rows' payload columns.

``latest_per_key`` is a ``row_number() = 1`` window. Spark plans it with a
partial top-1 per key before the shuffle (``WindowGroupLimit``), so a hot key
sends at most one row per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.routing import CHANGE_COLUMNS
from strata.spec import TableSpec


def _not_null(keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _is_delete(op: Column) -> Column:
    return F.coalesce(op == F.lit("d"), F.lit(False))


def latest_per_key(changes: DataFrame, key_columns, order_columns=("ts_ms", "lsn")) -> DataFrame:
    """The greatest change of every non-NULL key, deletes included.

    Keys may be composite. Identical redelivered copies tie harmlessly.
    """
    keys = list(key_columns)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_columns])
    return (changes.filter(_not_null(keys))
            .withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1).drop("__rn"))


def state_with_tombstones(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored state: the newest valid change per key with ``op, ts_ms, lsn``, deletes kept."""
    return latest_per_key(valid, spec.key_columns, spec.order_columns)


def live_rows(state: DataFrame, spec: TableSpec) -> DataFrame:
    """Public view of stored state: live keys' payload columns only."""
    return state.filter(~_is_delete(F.col("op"))).select(*spec.payload_columns)


def snapshot(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Current rows of a table folded from all of its valid changes."""
    return live_rows(state_with_tombstones(valid, spec), spec)


def merge_changes(state: DataFrame | None, changes: DataFrame, spec: TableSpec, small_batch: bool = False) -> DataFrame:
    """Apply a batch of valid changes to stored state (upserts and deletes).

    A key's result is its greatest change among state and batch, so replays
    and late changes are harmless. Untouched keys keep their stored row.
    ``state`` without order columns (payload only) counts as oldest.
    ``small_batch`` says that the batch's keys fit into every task's memory:
    only stored rows of those keys are then shuffled.
    """
    cols = [*CHANGE_COLUMNS, *spec.payload_columns]
    batch = changes.select(*cols)
    if state is None:
        return state_with_tombstones(batch, spec)
    prior = state
    for c, t in (("op", "string"), ("ts_ms", "bigint"), ("lsn", "bigint")):
        if c not in prior.columns:
            prior = prior.withColumn(c, F.lit(None).cast(t))
    prior = prior.select(*cols)
    if not small_batch:
        return state_with_tombstones(prior.unionByName(batch), spec)
    keys = list(spec.key_columns)
    touched = F.broadcast(batch.select(*keys).distinct())
    folded = state_with_tombstones(prior.join(touched, keys, "left_semi").select(*cols).unionByName(batch), spec)
    return prior.join(touched, keys, "left_anti").select(*cols).unionByName(folded)


def state_as_of(valid: DataFrame, spec: TableSpec, as_of_ms: int) -> DataFrame:
    """Live rows as they stood at ``as_of_ms``: only changes with ``ts_ms <= as_of_ms``."""
    return snapshot(valid.filter(F.col("ts_ms") <= F.lit(as_of_ms)), spec)


def state_diff(before: DataFrame, after: DataFrame, spec: TableSpec,
               show: str | None = None) -> DataFrame:
    """Keys inserted, deleted or updated between two states (NULL equals NULL).

    Returns the key columns, ``change`` and, when ``show`` names a payload
    column, its value on each side as ``<show>_t1`` and ``<show>_t2``.
    """
    keys = list(spec.key_columns)
    payload = [c for c in spec.payload_columns if c not in keys]
    a = before.select(*keys, F.struct(*payload).alias("__a"), F.lit(True).alias("__in_a"))
    b = after.select(*keys, F.struct(*payload).alias("__b"), F.lit(True).alias("__in_b"))
    j = a.join(b, keys, "full_outer")
    change = (F.when(F.col("__in_a").isNull(), F.lit("inserted"))
              .when(F.col("__in_b").isNull(), F.lit("deleted"))
              .when(~F.col("__a").eqNullSafe(F.col("__b")), F.lit("updated")))
    out = j.withColumn("change", change).filter(F.col("change").isNotNull())
    extra = []
    if show:
        extra = [F.col("__a")[show].alias(f"{show}_t1"), F.col("__b")[show].alias(f"{show}_t2")]
    return out.select(*keys, "change", *extra)


def tombstones(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys whose greatest valid change is a delete, with its ``ts_ms`` and ``lsn``."""
    return state_with_tombstones(valid, spec).filter(_is_delete(F.col("op")))
