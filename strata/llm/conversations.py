"""The prefix trie of a table of conversations: what they share, and what storing it once saves.

A conversation is a row of turn hashes, each of which stands for the whole
conversation up to that turn. Conversations are first grouped by blocks of
several turns. Only where a block has siblings, its turns are compared one by
one to find where the siblings part; all other turns take the members of
their block.

In the order of the conversations' hashes, the members of a node follow each
other, and so do the nodes of its subtree. Sums over a subtree are therefore
differences of running sums over all nodes, whatever the depth of the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

BLOCK_TURNS = 4
#: So many nodes at most, those with most children, are sent to all tasks.
MAX_WIDE = 10_000


def _turn_hashes(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """For each conversation ``conv``, the array ``turns`` of its prefixes: their hash and parent's hash, depth and last text's length."""
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    rows = turns.select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), F.char_length(content[1]).cast("long").alias("chars"),
                        *[F.xxhash64(F.lit(i), *content).alias(f"t{i}") for i in (1, 2)]).where("conv is not null")
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "t1", "t2", "chars")
    rows = rows.withColumn("depth", F.row_number().over(order))
    rows = rows.select("conv", "depth", "chars", *[F.xxhash64("depth", f"t{i}").alias(f"t{i}") for i in (1, 2)])
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *[F.bit_xor(f"t{i}").over(so_far).alias(f"h{i}") for i in (1, 2)])
    node = F.struct("depth", "h1", "h2", *[F.col(f"h{i}").bitwiseXOR(F.col(f"t{i}")).alias(f"p{i}") for i in (1, 2)], "chars")
    return rows.groupBy("conv").agg(F.sort_array(F.collect_list(node)).alias("turns"))


def _nodes(sequences: DataFrame, block_turns: int) -> DataFrame:
    """All nodes with their number of members ``n``, smallest member ``low`` and the places of the first and last one.

    ``sequences`` has each different conversation once, with its ``place`` in order.
    """
    size = F.size("turns")
    blocks = F.transform(F.sequence(F.lit(0), F.floor((size - 1) / block_turns).cast("int")),
                         lambda i: F.slice("turns", i * block_turns + 1, block_turns))
    members = [F.sum("n").alias("n"), F.min("low").alias("low"), F.min("first").alias("first"), F.max("last").alias("last")]
    blocks = (sequences.where(size > 0).select("n", "low", F.col("place").alias("first"), F.col("place").alias("last"), F.explode(blocks).alias("turns"))
              .select("*", *[F.element_at("turns", -1)[f"h{i}"].alias(f"h{i}") for i in (1, 2)],
                      *[F.col("turns")[0][f"p{i}"].alias(f"p{i}") for i in (1, 2)])
              .groupBy("h1", "h2", "p1", "p2").agg(*members, F.any_value("turns").alias("turns")))
    blocks = stored(blocks, "blocks")
    own = ["turns", "n", "low", "first", "last"]
    single = (blocks.groupBy("p1", "p2").agg(F.count("*").alias("siblings"), *[F.any_value(c).alias(c) for c in ("h1", "h2", *own)])
              .where("siblings = 1"))
    single = stored(single.select("h1", "h2", *own), "single-blocks")
    parting = blocks.join(single.select("h1", "h2"), ["h1", "h2"], "left_anti")
    columns = ["depth", "h1", "h2", "p1", "p2", "chars", "n", "low", "first", "last"]
    alone = single.select(F.inline("turns"), *own[1:]).select(*columns)
    compared = (parting.select(F.inline("turns"), *own[1:]).groupBy("h1", "h2")
                .agg(*[F.min(c).alias(c) for c in ("depth", "p1", "p2", "chars")], *members).select(*columns))
    none = F.lit(None).cast("long")
    root = (sequences.select("n", "low", F.col("place").alias("first"), F.col("place").alias("last")).agg(*members).where("low is not null")
            .select(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("h1"), F.lit(0).cast("long").alias("h2"), none.alias("p1"),
                    none.alias("p2"), F.lit(0).cast("long").alias("chars"), "n", "low", "first", "last"))
    return stored(alone.union(compared).union(root), "nodes")


def _segment(place: str) -> Column:
    """The part of the sorted sequences that holds a place."""
    return F.shiftright(place, 33)


def _with_subtrees(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``n_children``, and ``n_leaves`` and ``saved`` summed over each subtree."""
    children = (nodes.where("depth > 0").groupBy("p1", "p2").agg(F.count("*").alias("n_children"))
                .withColumnsRenamed({"p1": "h1", "p2": "h2"}))
    nodes = nodes.join(children, ["h1", "h2"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = nodes.select("*", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n") - 1) * F.col("chars")).alias("save"))
    # a node comes right before its subtree, in segments that follow each other
    before = Window.partitionBy(_segment("first")).orderBy("first", "depth").rowsBetween(Window.unboundedPreceding, 0)
    nodes = stored(nodes.select("*", *[F.sum(c).over(before).alias(f"{c}_sum") for c in ("leaf", "save")]), "running-sums")
    totals = nodes.groupBy(_segment("first").alias("segment")).agg(*[F.sum(c).alias(c) for c in ("leaf", "save")])
    earlier = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)  # one row per segment
    offsets = stored(totals.select("segment", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_offset") for c in ("leaf", "save")]), "offsets")

    def placed(df: DataFrame, place: str) -> DataFrame:
        joined = df.withColumn("segment", _segment(place)).join(F.broadcast(offsets), "segment")
        return joined.select(*df.columns, *[(F.col(f"{c}_sum") + F.col(f"{c}_offset")).alias(f"{c}_at") for c in ("leaf", "save")])

    ends = placed(nodes.groupBy("first").agg(*[F.max(f"{c}_sum").alias(f"{c}_sum") for c in ("leaf", "save")]), "first")
    ends = ends.select(F.col("first").alias("last"), F.col("leaf_at").alias("leaf_end"), F.col("save_at").alias("save_end"))
    found = placed(nodes, "first").join(ends, "last")
    return stored(found.select("depth", "h1", "h2", "p1", "p2", "n", "low", "n_children",
                               (F.col("leaf_end") - F.col("leaf_at") + F.col("leaf")).alias("n_leaves"),
                               (F.col("save_end") - F.col("save_at") + F.col("save")).alias("saved")), "subtrees")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent``, the smallest member of each node's parent."""
    parents = nodes.select(F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("low").alias("parent"), "n_children").where("n_children > 0")
    many = max(1000, nodes.count() // MAX_WIDE)
    wide = F.broadcast(parents.where(F.col("n_children") > many).drop("n_children"))
    rest = nodes.join(wide.select("p1", "p2"), ["p1", "p2"], "left_anti")
    narrow = parents.where(F.col("n_children") <= many).drop("n_children")
    return nodes.join(wide, ["p1", "p2"]).unionByName(rest.join(narrow, ["p1", "p2"], "left"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (h1, h2, conv) as few rows: for each node the first id and all ids joined by commas."""
    for batch in batches:
        rows = zip(*(c.to_pylist() for c in batch.columns))
        found = [(*key, ids[0], ",".join(map(str, ids))) for key, ids in
                 ((key, [r[2] for r in own]) for key, own in groupby(rows, lambda r: r[:2]))]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], batch.column(min(i, 2)).type if i < 3 else pa.string()) for i in range(4)],
                                         names=["h1", "h2", "conv", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each node, from rows sorted by node and first id."""
    def batch_of(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0][0] for r in rows], pa.int64()), pa.array([r[0][1] for r in rows], pa.int64()),
                                           pa.array([r[1].hexdigest() for r in rows], pa.string())], names=["h1", "h2", "ends_sha256"])

    node = digest = None
    for batch in batches:
        done = []
        for h1, h2, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (h1, h2) == node:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    done.append((node, digest))
                node, digest = (h1, h2), hashlib.sha256(ids.encode())
        yield batch_of(done)
    if digest:
        yield batch_of([(node, digest)])


def _ends(conversations: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids."""
    ids = conversations.select("h1", "h2", "conv")
    # ranges of ids of one node are joined in several tasks, and only these pieces come together
    pieces = ids.repartitionByRange("h1", "h2", "conv").sortWithinPartitions("h1", "h2", "conv").mapInArrow(
        _joined, ids.schema.add("ids", "string"))
    return pieces.repartition("h1", "h2").sortWithinPartitions("h1", "h2", "conv").mapInArrow(
        _digests, "h1 long, h2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each different beginning of a conversation, the empty one included.

    ``turns`` has a row per turn; ``conversations`` may name further ids that
    have no turn. Turns are ordered by ``turn``, null first, and ties by their
    content. A null role or text is empty, and rows with a null id are left
    out. A beginning of ``depth`` turns is a node, and the conversations that
    start with it are its members. Returns, as longs unless stated:

    * ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, that of
      the parent (null for the root);
    * ``n_convs``, ``n_children`` and ``n_leaves``, the nodes without
      children in its subtree, itself included;
    * ``saved_tokens``: characters that are saved when each turn in the
      subtree is stored once, not once for each member;
    * ``ends_sha256``: SHA-256 (hex) of the ids of the conversations that end
      here, in order and joined by commas.

    Without conversations there are no rows. The hashes of one conversation's
    turns, 44 bytes each, are held in one row.
    """
    found = _turn_hashes(turns, conv_id, turn, role, text)
    if conversations is not None:
        every = conversations.select(F.col(conv_id).alias("conv")).where("conv is not null").distinct()
        found = every.join(found, "conv", "left").withColumn(
            "turns", F.coalesce("turns", F.array().cast(found.schema["turns"].dataType)))
    last = F.try_element_at("turns", F.lit(-1))
    found = stored(found.select("conv", "turns", *[F.coalesce(last[f"h{i}"], F.lit(0)).alias(f"h{i}") for i in (1, 2)]), "conversations")
    different = found.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min("conv").alias("low"), F.any_value("turns").alias("turns"))
    # ids that grow along the ranges give each sequence its place in the order of all
    ordered = different.repartitionByRange("turns").sortWithinPartitions("turns").select("n", "low", "turns", F.monotonically_increasing_id().alias("place"))
    nodes = _with_parents(_with_subtrees(_nodes(stored(ordered, "sequences"), block_turns)))
    return nodes.join(_ends(found), ["h1", "h2"], "left").select(
        F.col("low").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"),
        F.col("n").alias("n_convs"), "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
