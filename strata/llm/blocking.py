"""Bring items that share a key together in groups of bounded size, and keep other rows out of shuffles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored

#: Items of one key that meet in one group at most, about; larger keys are dealt into pairs of blocks.
BLOCK_ITEMS = 2048
#: Size of the table by which tasks tell rows to join from others, in bits.
FILTER_BITS = 2**26


def cells(members: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Split keys into cells such that any two items of a key meet in a cell.

    ``members`` has the columns ``key`` and ``item``, each pair once. Keys
    with one item are left out. A key with more than ``block_items`` items is
    dealt into blocks by a hash of the item, and each pair of blocks becomes
    a cell, so no task has to hold a large key. Returns ``key``, ``low``,
    ``high`` (these three name the cell) and ``item``.
    """
    shared = stored(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "keys")
    blocks = F.ceil(F.col("n") / F.lit(block_items)).cast("int")
    return (members.join(shared, "key")
            .withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("item", F.lit(7)), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "item"))


def likely_in(chosen: DataFrame, key: str) -> Column:
    """A condition that holds for every row whose ``key`` is in ``chosen``, and for few others.

    It lets a join shuffle little more than the rows that have a partner.
    Tasks get a table of bits of a fixed size; the more keys are chosen, the
    more of the other rows pass. A null key counts as a value.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    words = chosen.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    table = chosen.sparkSession.sparkContext.broadcast(table)

    def is_set(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy()
        return pa.array(table.value[at >> 6] >> (at & 63) & 1 == 1)

    return F.arrow_udf(is_set, "boolean")(slot)


def join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``few``, a written table with one row per ``key``; other rows are not shuffled."""
    near = likely_in(few, key)
    rest = rows.where(~near).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in few.schema if f.name != key])
    return rows.where(near).join(few, key, "left").select(*rest.columns).union(rest)
