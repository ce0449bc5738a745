"""Type 2 history: one row per version of a key's tracked attributes.

Per key, in change order (``ts_ms`` then ``lsn``, NULLs oldest):

* a non-delete change whose tracked values equal those of the change just
  before it (NULL equal to NULL) is a no-op and is dropped, unless that
  previous change is a delete (a re-insert is always a new version); a key's
  first change always stays;
* every remaining non-delete change opens a version valid from its ``ts_ms``
  until the next remaining change (deletes included), open-ended if none;
* deletes close the version before them and open nothing.

The history is a pure function of the set of valid changes, so it does not
depend on batching or delivery order; an incremental merge recomputes the
keys a batch touches from all of their stored valid changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.envelope import millis_to_timestamp
from strata.operators.routing import CHANGE_COLUMNS
from strata.operators.sequence import (
    CHANGE_ORDER,
    Order,
    drop_segments,
    previous_values,
    with_segments,
)
from strata.spec import TableSpec

VERSION_COLUMNS = ["effective_from", "effective_to", "is_current"]


def _order(spec: TableSpec) -> Order:
    cols = tuple(spec.order_columns)
    return CHANGE_ORDER if cols == CHANGE_ORDER.columns else Order(cols, cols[0])


def _is_delete(op):
    return F.coalesce(op == F.lit("d"), F.lit(False))


def _collapse(segmented: DataFrame, keys: list[str], order: Order, tracked: list[str]) -> DataFrame:
    prev = previous_values(segmented, keys, order, ["op", *tracked], out="__prev")
    same = F.struct(*[F.col(c) for c in tracked]).eqNullSafe(
        F.struct(*[F.col("__prev")[c].alias(c) for c in tracked]))
    keep = (_is_delete(F.col("op")) | F.col("__prev").isNull()
            | _is_delete(F.col("__prev")["op"]) | ~same)
    return prev.filter(keep).drop("__prev")


def collapse_noops(valid: DataFrame, spec: TableSpec, tracked=None,
                   ranges: int | None = None) -> DataFrame:
    """Valid changes without no-op updates (every real change and every delete kept)."""
    keys = list(spec.key_columns)
    tracked = list(tracked if tracked is not None else spec.tracked_columns)
    order = _order(spec)
    seg = with_segments(valid.filter(_not_null(keys)), keys, order, ranges)
    return drop_segments(_collapse(seg, keys, order, tracked))


def _not_null(keys):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def scd2_history(valid: DataFrame, spec: TableSpec, tracked=None,
                 ranges: int | None = None) -> DataFrame:
    """Versions of every key: payload, ``effective_from``, ``effective_to``, ``is_current``.

    Both scans (previous change, then next remaining change) run over the
    same ``(key, segment)`` partitioning, so they share one shuffle.
    """
    keys = list(spec.key_columns)
    tracked = list(tracked if tracked is not None else spec.tracked_columns)
    order = _order(spec)
    seg = with_segments(valid.filter(_not_null(keys)), keys, order, ranges)
    kept = _collapse(seg, keys, order, tracked)
    nxt = previous_values(kept, keys, order, [order.time], out="__next", reverse=True)
    start = F.col(order.time)
    end = F.col("__next")[order.time]
    versions = nxt.filter(~_is_delete(F.col("op"))).select(
        *spec.payload_columns,
        millis_to_timestamp(start).alias("effective_from"),
        millis_to_timestamp(end).alias("effective_to"),
        F.col("__next").isNull().alias("is_current"),
    )
    return versions


def current_versions(history: DataFrame) -> DataFrame:
    """Rows of the history that are open-ended: one per live key."""
    return history.filter(F.col("is_current"))


def versions_as_of(history: DataFrame, as_of: F.Column) -> DataFrame:
    """Versions valid at an instant: ``effective_from <= as_of < effective_to`` (open end allowed)."""
    return history.filter((F.col("effective_from") <= as_of)
                          & (F.col("effective_to").isNull() | (as_of < F.col("effective_to"))))


def merge_history(stored_changes: DataFrame, history: DataFrame, batch: DataFrame,
                  spec: TableSpec, tracked=None,
                  ranges: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of valid changes into a history; returns (history, stored changes).

    Only keys the batch touches are recomputed, from all of their valid
    changes old and new, so a late change can split a version or turn an
    earlier no-op into a real version. Versions of untouched keys are kept
    as they are. The touched keys' changes are checkpointed into the
    session's checkpoint folder, which must be set. The stored changes gain
    the batch, without repeats of a change already stored.
    """
    keys = list(spec.key_columns)
    cols = [*CHANGE_COLUMNS, *spec.payload_columns]
    new = batch.select(*cols).filter(_not_null(keys))
    touched = new.select(*keys).distinct()
    old_touched = stored_changes.select(*cols).join(touched, keys, "left_semi").select(*cols)
    # Sampled for ranges before they are shuffled: checkpointed so that the
    # semi join against all stored changes runs once.
    touched_changes = old_touched.unionByName(new).checkpoint(eager=True)
    recomputed = scd2_history(touched_changes, spec, tracked, ranges)
    kept = history.join(touched, keys, "left_anti")
    merged = kept.unionByName(recomputed.select(*history.columns))
    fresh = new.subtract(old_touched)  # NULL equals NULL here
    return merged, stored_changes.select(*cols).unionByName(fresh)


def version_transitions(history: DataFrame, spec: TableSpec, column: str,
                        ranges: int | None = None) -> DataFrame:
    """Consecutive versions of a key (touching intervals) whose ``column`` differs.

    Returns the key, ``from_value``, ``to_value`` and ``at`` (the later
    version's ``effective_from``). NULL counts as a value.
    """
    keys = list(spec.key_columns)
    # Versions sort by start, then end with the open-ended one last, so a
    # zero-length version sorts before the one that starts when it ends.
    h = (history.withColumn("__from_ms", F.unix_millis(F.col("effective_from")))
         .withColumn("__to_ms", F.coalesce(F.unix_millis(F.col("effective_to")), F.lit(2 ** 63 - 1))))
    order = Order(("__from_ms", "__to_ms"), "__from_ms")
    seg = with_segments(h, keys, order, ranges)
    prev = previous_values(seg, keys, order, [column, "effective_to"], out="__prev")
    touching = F.col("__prev")["effective_to"] == F.col("effective_from")
    differs = ~F.col("__prev")[column].eqNullSafe(F.col(column))
    return (prev.filter(F.col("__prev").isNotNull() & touching & differs)
            .select(*keys, F.col("__prev")[column].alias("from_value"),
                    F.col(column).alias("to_value"), F.col("effective_from").alias("at")))
