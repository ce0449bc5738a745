"""Per-key ordered scans that survive hot keys.

Change semantics are mostly "look at the neighbouring change of the same key
in change order": the previous change (no-op detection), the next change
(end of a version), the greatest change seen so far (late arrivals), the last
version at or before an instant (as-of lookup). The direct form is a window
``PARTITION BY key ORDER BY ...``, which sends every row of a key to one
task. One key may hold a large share of a table (a bot repricing one product
all day, a guest account owning a tenth of the orders), so these scans are
computed in two levels, alike for every size of data and key:

1. Rows are range-partitioned by key and order. Ranges hold about equal
   numbers of rows, so a hot key spans several of them, however its changes
   are spread over time. The range is the row's segment.
2. The scan runs as a window over ``(key, segment)``, so no task holds more
   than about one range of rows.
3. For keys that span ranges, each segment's summary (its last value, or its
   maximum) is carried to the later segments by a small window over one row
   per segment. With n ranges there are fewer than n such keys and 2 n such
   segments, which bounds the broadcasts of both.

The result is exactly that of the single window, for any data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SEG = "__seg"
_SPLIT = "__split"  # whether the key spans several segments


@dataclass(frozen=True)
class Order:
    """A sort order: columns ascending with NULLs first (oldest first).

    ``time`` is the leading order column.
    """

    columns: tuple[str, ...]
    time: str

    def window_order(self, reverse: bool = False) -> list[Column]:
        if reverse:
            return [F.col(c).desc_nulls_last() for c in self.columns]
        return [F.col(c).asc_nulls_first() for c in self.columns]


CHANGE_ORDER = Order(("ts_ms", "lsn"), "ts_ms")


def with_segments(df: DataFrame, keys: list[str], order: Order, ranges: int | None = None) -> DataFrame:
    """Add the segment columns used by the scans below. Keys must not be NULL.

    ``ranges`` defaults to the session's number of shuffle partitions. The
    rows are stored in the session's checkpoint folder, so that all readers
    see the same segments. Finding the ranges samples ``df`` before it is
    shuffled; pass a stored frame if it is costly to compute.
    """
    by = [*(F.col(k).asc() for k in keys), *order.window_order()]
    placed = df.repartitionByRange(ranges, *by) if ranges else df.repartitionByRange(*by)
    placed = placed.withColumn(_SEG, F.spark_partition_id()).checkpoint(eager=True)
    split = (placed.groupBy(*keys).agg(F.min(_SEG).alias("__low"), F.max(_SEG).alias("__high"))
             .filter(F.col("__low") < F.col("__high"))
             .select(*keys, F.lit(True).alias(_SPLIT)).checkpoint(eager=True))
    return (placed.join(F.broadcast(split), keys, "left")
            .withColumn(_SPLIT, F.coalesce(F.col(_SPLIT), F.lit(False))))


def drop_segments(df: DataFrame) -> DataFrame:
    return df.drop(_SEG, _SPLIT)


def _scan(df: DataFrame, keys: list[str], order: Order, value: Column, out: str,
          how: str, inclusive: bool, reverse: bool) -> DataFrame:
    """Core two-level scan over a frame that already has segment columns.

    ``how`` is ``"last"`` (last non-NULL value) or ``"max"``; ``inclusive``
    includes the current row; ``reverse`` scans in descending order.
    """
    part = [*keys, _SEG, _SPLIT]
    w = Window.partitionBy(*part).orderBy(*order.window_order(reverse))
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    v = F.col("__v")
    valued = df.withColumn("__v", value)
    if how == "last":
        def agg(c):
            return F.last(c, ignorenulls=True)
        place = F.when(v.isNotNull(), F.struct(*order.columns))
        tail = F.min_by(v, place) if reverse else F.max_by(v, place)
    else:
        agg, tail = F.max, F.max(v)
    # One row per segment of a key that spans several; carry summaries across them.
    tails = valued.filter(F.col(_SPLIT)).groupBy(*part).agg(tail.alias("__tail"))
    w2 = Window.partitionBy(*keys).orderBy(F.col(_SEG).desc() if reverse else F.col(_SEG).asc())
    prior = w2.rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(*part, agg(F.col("__tail")).over(prior).alias("__carry"))
    joined = valued.withColumn("__in", agg(v).over(frame)).join(F.broadcast(carried), part, "left")
    merged = F.coalesce if how == "last" else F.greatest
    return joined.withColumn(out, merged(F.col("__in"), F.col("__carry"))).drop("__v", "__in", "__carry")


def previous_values(df: DataFrame, keys: list[str], order: Order, columns: list[str],
                    out: str = "prev", reverse: bool = False) -> DataFrame:
    """Add ``out``: struct of ``columns`` of the previous row of the key (NULL for the first).

    With ``reverse=True`` it is the next row instead. ``df`` must carry
    segment columns (:func:`with_segments`).
    """
    wrapped = F.struct(*[F.col(c) for c in columns])
    return _scan(df, keys, order, wrapped, out, "last", inclusive=False, reverse=reverse)


def running_max(df: DataFrame, keys: list[str], order: Order, value: Column, out: str,
                inclusive: bool = False) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the key (NULL if none)."""
    return _scan(df, keys, order, value, out, "max", inclusive=inclusive, reverse=False)


def last_known(df: DataFrame, keys: list[str], order: Order, value: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row of the key (as-of carry)."""
    return _scan(df, keys, order, value, out, "last", inclusive=True, reverse=False)
