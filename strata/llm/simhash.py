"""Near-duplicate documents by SimHash fingerprints within a bit distance.

A fingerprint has 64 bits; each bit is the majority over the hashes of a
document's word shingles. Fingerprints within ``max_distance`` bits are
found by the generalised pigeonhole principle: with the bits in ``m``
partitions and thresholds ``t_1..t_m`` that sum to ``max_distance - m + 1``,
two close fingerprints differ by at most ``t_i`` bits in some partition
``i``. Correlated bits share a partition, and the thresholds are chosen by
dynamic programming on the candidates that a sample lets expect. Sampling
affects only the cost: every choice finds every pair.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.blocking import cells
from strata.llm.components import connected_components
from strata.llm.tables import map_batches, stored, with_row_key

BITS = 64
HASH_SEED = 42
#: Fingerprints at most from which the cost of each partition is estimated.
SAMPLE_ROWS = 1000
#: Cost of a row that is shuffled, in comparisons of two fingerprints.
ROW_COST = 500

#: Keys at most that one partition may give each fingerprint.
MAX_KEYS = 500

#: Entry b has a 1 in its i-th byte if bit i of b is set.
_SPREAD = np.array([sum(((b >> i) & 1) << (8 * i) for i in range(8)) for b in range(256)], np.uint64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as an unsigned number; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    # a byte of a counter holds up to 255 ones, so sum in runs of 255 before widening
    lanes = _SPREAD[hashes.view(np.uint8)].reshape(-1, 8)
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    ones = sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str, shingle_words: int) -> DataFrame:
    """``docs`` without its text column but with ``fingerprint``, the 64 bits as a signed long."""
    others = [c for c in docs.columns if c != text]
    schema = docs.select(*others).schema.add("fingerprint", "long")

    def compute(batch: pa.RecordBatch) -> list:
        bits = np.array([fingerprint(t, shingle_words) for t in batch.column(0).to_pylist()], np.uint64)
        return [*batch.columns[1:], pa.array(bits.view(np.int64))]

    return map_batches(docs.select(F.col(text).cast("binary").alias("utf8"), *others), schema, compute)


def _partitions(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into partitions of about equal width, each with bits that go together."""
    with np.errstate(all="ignore"):
        together = np.abs(np.nan_to_num(np.corrcoef(sample, rowvar=False)))
    left, found = list(range(BITS)), []
    for part in range(parts):
        group = [left.pop(0)]
        while len(group) < (BITS + part) // parts:
            group.append(left.pop(int(np.argmax(together[np.ix_(group, left)].sum(axis=0)))))
        found.append(group)
    found[-1] += left
    return found


def probe_masks(sample: list[int], rows: int, max_distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_distance`` agree on one of them at least.

    Fingerprints that differ by at most ``t`` bits of a partition agree on
    what is left of it after hiding some ``t`` of its bits. ``sample`` is
    used to estimate how many pairs each partition and threshold would bring
    together among ``rows`` fingerprints.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    bits = np.array([[(f >> i) & 1 for i in range(BITS)] for f in sample], np.int16).reshape(-1, BITS)
    best: tuple[float, list[list[int]], list[int]] = (float("inf"), [], [])
    for parts in range(1, max_distance + 2):
        groups = _partitions(bits, parts) if len(bits) > 1 else [list(range(i, BITS, parts)) for i in range(parts)]
        costs = []
        for group in groups:
            own = bits[:, group].astype(np.float32)
            apart = own @ (1 - own).T
            apart = np.rint(apart + apart.T)[np.triu_indices(len(bits), 1)]
            costs.append([0.0] + [float("inf") if comb(len(group), t) > MAX_KEYS else
                comb(len(group), t) * ROW_COST * rows
                + comb(len(group), t) * (float((apart <= t).mean()) if len(apart) else 0.0) * rows * rows / 2
                for t in range(max_distance + 1)])
        # table[s]: least cost at which the partitions so far take s of the max_distance + 1 steps
        table: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            nxt: dict[int, tuple[float, list[int]]] = {}
            for spent, (total, steps) in table.items():
                for step, extra in enumerate(cost[: max_distance + 2 - spent]):
                    if total + extra < nxt.get(spent + step, (float("inf"),))[0]:
                        nxt[spent + step] = (total + extra, [*steps, step])
            table = nxt
        total, steps = table.get(max_distance + 1, (float("inf"), []))
        best = min(best, (total, groups, steps), key=lambda x: x[0])
    return [sum(1 << b for b in group if b not in hidden)
            for group, step in zip(*best[1:]) if step for hidden in combinations(group, step - 1)]


def _forest(bits: list[int], max_distance: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints within ``max_distance`` of each other, without a cycle."""
    left, links = np.array(bits, np.int64).view(np.uint64), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = np.bitwise_count(left ^ at) <= max_distance
            links += [(int(at), int(x)) for x in left[close]]
            reached += list(left[close])
            left = left[~close]
    return links


def linked_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connected components among distinct ``fingerprint`` values, as ``fingerprint`` and ``root``.

    Fingerprints without a neighbour are left out.
    """
    rows = fingerprints.count()
    fraction = min(1.0, 2 * SAMPLE_ROWS / max(rows, 1))
    sample = [r[0] % 2**BITS for r in fingerprints.sample(fraction, seed=1).limit(SAMPLE_ROWS).collect()]
    masks = [m - 2**BITS if m >= 2**(BITS - 1) else m for m in probe_masks(sample, rows, max_distance)]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)])
    members = fingerprints.select(F.explode(keys).alias("key"), F.col("fingerprint").alias("item"))
    groups = cells(members).groupBy("key", "low", "high").agg(F.collect_list("item").alias("items")).select("items")

    def link(batch: pa.RecordBatch) -> list:
        links = [x for items in batch.column(0).to_pylist() for x in _forest(items, max_distance)]
        return [pa.array(np.array([x[side] for x in links], np.uint64).view(np.int64)) for side in (0, 1)]

    return (connected_components(map_batches(groups, "a long, b long", link))
            .withColumnRenamed("node", "fingerprint"))


def _classes(rows: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """For each ``fingerprint``, the least ``first`` of its component."""
    own = stored(rows.groupBy("fingerprint").agg(F.min(first).alias("first")), "fingerprints")
    roots = linked_fingerprints(own.select("fingerprint"), max_distance)
    joined = own.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = joined.groupBy("root").agg(F.min("first").alias("first"))
    return stored(joined.drop("first").join(least, "root").select("fingerprint", "first"), "classes")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id that can be reached.
    Letters A-Z count as lower case. A null or empty text has fingerprint
    zero, and such documents form a group like any other. A null id never
    names a group that has another id. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = stored(with_fingerprint(rows, "text", shingle_words), "rows")
    classes = _classes(rows, F.col("doc_id"), max_distance)
    return rows.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                         max_distance: int = 4) -> DataFrame:
    """Keep one row of each group of :func:`near_duplicates`: the one with the smallest id.

    Among rows with the same id, the first in the table stays. All columns
    of ``docs`` are returned unchanged.
    """
    keyed = with_row_key(docs, "__row_key__")
    rows = keyed.select("__row_key__", F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = stored(with_fingerprint(rows, "text", shingle_words), "rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row_key__")
    kept = _classes(rows, order, max_distance).select("first.__row_key__").distinct()
    extra = stored(rows.select("__row_key__").join(kept, "__row_key__", "left_anti"), "extra")
    return keyed.join(extra, "__row_key__", "left_anti").select(*docs.columns)
