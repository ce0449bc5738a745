"""Link documents whose sets of word shingles are similar, without missing a link.

Sets are joined by size. A small set emits its subsets of the sizes that a
similar set must share with it, so similar sets meet under an equal subset.
For large sets there are too many such subsets. Their shingles are dealt into
parts by hash, and each part is an inverted list of the sets that hold
exactly these shingles there. Two sets that differ in ``d`` shingles agree in
one of any ``d + 1`` parts, so it is enough to scan so many lists for each
set. Lists of single shingles would be as long as the most common passage;
lists of parts are not. The size from which sets count as large is where the
lists become cheaper than the subsets.

Sets that meet are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import combinations
from math import ceil, comb, floor, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.blocking import BLOCK_ITEMS, cells
from strata.llm.components import connected_components
from strata.llm.tables import map_batches, stored, with_row_key
from strata.llm.words import mixed, slices, word_hashes

SHINGLE_WORDS = 4
MIN_SIMILARITY = Fraction(85, 100)
#: Rows of the sample from which the number of sets of each size is estimated.
SAMPLE_ROWS = 2000
#: Cost of an entry of an inverted list in subsets: lists also bring sets together that are not similar.
LIST_COST = 3
#: Parts with so many shingles are preferred as keys.
PART_SHINGLES = 3
#: Size of the table by which tasks tell texts to compare from others, in bits.
FILTER_BITS = 2**25
#: No set of more shingles than this emits subsets.
MAX_SMALL = 40

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the different shingles of UTF-8 texts, one text after the other, and how many each has.

    A text with fewer words is one shingle.
    """
    hashes, sizes = word_hashes(texts)
    text, left = np.repeat(np.arange(len(texts)), sizes), np.repeat(np.cumsum(sizes), sizes) - np.arange(len(hashes))
    found, owner = [], []
    # all short texts of one length together, and all others
    for width in range(1, shingle_words + 1):
        at = np.flatnonzero((sizes[text] == width if width < shingle_words else sizes[text] >= width) & (left >= width))
        own = np.full(len(at), width, np.uint64)
        for i in range(width):
            own = mixed(own * _MIX + hashes[at + i], 1)
        found.append(own)
        owner.append(text[at])
    owner_all = np.concatenate(owner)
    order = np.argsort(owner_all, kind="stable")
    shingles, text = np.concatenate(found)[order], owner_all[order]
    ends = np.searchsorted(text, np.arange(len(texts)), "right").tolist()
    for a, b in zip([0, *ends], ends):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.bincount(text[new], minlength=len(texts))


def _common(a: int, b: int, least: Fraction) -> int:
    """Shingles that sets of ``a`` and ``b`` shingles share at least if they are similar."""
    return ceil(least * (a + b) / (1 + least))


@lru_cache(maxsize=None)
def subset_sizes(size: int, least: Fraction) -> tuple[int, ...]:
    """Sizes of the subsets that a set shares with a similar one."""
    partners = range(ceil(least * size), floor(size / least) + 1)
    return tuple(sorted({_common(size, n, least) for n in partners}))


def _subsets(size: int, least: Fraction) -> int:
    return sum(comb(size, n) for n in subset_sizes(size, least))


def _top(family: int) -> int:
    """The largest size in a family; it grows by the square root of two."""
    return isqrt(2**family)


@lru_cache(maxsize=None)
def part_families(size: int, least: Fraction) -> tuple[tuple[int, int, int], ...]:
    """Ways to deal a set into parts: (family, parts, parts that are enough).

    A family is for pairs whose larger set has a size in its range, so a set
    takes part in its own family and perhaps in the next.
    """
    found = []
    largest = floor(size / least)
    family = next(f for f in range(2 * size.bit_length() + 1) if _top(f) >= size)
    while _top(family - 1) < largest if family else True:
        top = _top(family)
        differ, most = (floor((1 - least) * (a + b) / (1 + least)) for a, b in ((size, min(largest, top)), (top, top)))
        found.append((family, most + 2 + 3 * most // 10, differ + 1))
        family += 1
    return tuple(found)


def small_limit(sizes: list[int], least: Fraction) -> int:
    """The size up to which sets emit subsets: where that costs least for sets of the given ``sizes``."""
    def cost(limit: int) -> int:
        return sum((_subsets(n, least) if n <= limit else 0)
                   + (LIST_COST * sum(x[2] for x in part_families(n, least)) if floor(n / least) > limit else 0)
                   for n in sizes if 0 < n <= 2 * MAX_SMALL)

    return min(range(MAX_SMALL + 1), key=cost)


def meeting_keys(shingles: np.ndarray, sizes: np.ndarray, limit: int, least: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that similar sets that are not equal share one, set after set, and how many each set has.

    ``shingles`` has the sets of the given ``sizes`` one after the other.
    """
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    starts = np.cumsum(sizes) - sizes
    for i in np.flatnonzero((sizes > 0) & (sizes <= limit)).tolist():
        own = mixed(shingles[starts[i]:starts[i] + sizes[i]], 2)
        for n in subset_sizes(int(sizes[i]), least):
            sums = [own[list(c)].sum(dtype=np.uint64) for c in combinations(range(len(own)), n)]
            keys.append(mixed(np.array(sums, np.uint64), 1000 + n))
            owners.append(np.full(len(sums), i))
    families = [part_families(n, least) if n and floor(n / least) > limit else () for n in sizes.tolist()]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for turn in range(max(map(len, families), default=0)):
        family, parts, enough = np.array([f[turn] if turn < len(f) else (0, 0, 0) for f in families]).T
        mine = parts[owner] > 0
        own, text = shingles[mine], owner[mine]
        ends = np.cumsum(parts)
        slot = (ends - parts)[text] + (mixed(own, 3) % parts[text].astype(np.uint64)).astype(np.int64)
        content = np.zeros(ends[-1], np.uint64)
        np.add.at(content, slot, mixed(own, 4))
        count = np.bincount(slot, minlength=len(content))
        short = np.ones(len(sizes), bool)
        # parts with several shingles are seldom equal by chance; sets with too few of them also use the others
        for least_held in (PART_SHINGLES, 1):
            used = np.flatnonzero(count >= least_held)
            text = np.searchsorted(ends, used, "right")
            used, text = used[short[text]], text[short[text]]
            held = np.bincount(text, minlength=len(sizes))
            nth = np.arange(len(used)) - (np.cumsum(held) - held)[text]
            used, text = used[nth < enough[text]], text[nth < enough[text]]
            place = (used - (ends - parts)[text]).astype(np.uint64) + (family[text].astype(np.uint64) << np.uint64(40))
            keys.append(mixed(content[used] + place * _MIX, 4 + least_held))
            owners.append(text)
            short &= held < enough
        # two such sets might only agree in parts without shingles
        few = np.flatnonzero(short)
        keys.append(mixed(family[few].astype(np.uint64), 4))
        owners.append(few)
    owner = np.concatenate(owners)
    return np.concatenate(keys)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``key`` and ``item``, those of keys with several items, with the key's first item."""
    key = first = None
    for batch in batches:
        keys, items = (c.to_numpy() for c in batch.columns)
        if not len(keys):
            continue
        starts = np.flatnonzero(np.concatenate([[keys[0] != key], keys[1:] != keys[:-1]]))
        firsts = items[starts]
        if not len(starts) or starts[0]:
            starts, firsts = np.append(0, starts), np.append(first, firsts)
        own = np.repeat(firsts, np.diff(starts, append=len(keys)))
        key, first = keys[-1], own[-1]
        other = own != items
        yield pa.RecordBatch.from_arrays([pa.array(x[other]) for x in (keys, items, own)], names=["key", "item", "first"])


def _forest(items: list[int], shingles: np.ndarray, sizes: np.ndarray, least: Fraction) -> list[tuple[int, int]]:
    """Links that connect the similar sets of a group, without a cycle; the sets are given as to :func:`meeting_keys`."""
    by = np.argsort(sizes, kind="stable")
    sets = np.split(shingles, np.cumsum(sizes)[:-1])
    sizes, items = sizes[by], [items[i] for i in by]
    _, flat = np.unique(np.concatenate([sets[i] for i in by]), return_inverse=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    mark = np.zeros(flat.max() + 1, np.int32)
    left, links = np.ones(len(items), bool), []
    up, down = least.numerator, least.denominator
    for seed in range(len(items)):
        reached = [seed] if left[seed] else []
        left[seed] = False
        while reached:
            at = reached.pop()
            n = int(sizes[at])
            low, high = np.searchsorted(sizes, [ceil(least * n), floor(n / least) + 1])
            near = low + np.flatnonzero(left[low:high])
            if not len(near):
                continue
            low, high = near[0], near[-1] + 1
            own = flat[starts[at]:ends[at]]
            mark[own] = 1
            common = np.add.reduceat(mark[flat[starts[low]:ends[high - 1]]], starts[low:high] - starts[low])
            mark[own] = 0
            found = low + np.flatnonzero(left[low:high] & (down * common >= up * (sizes[low:high] + n - common)))
            left[found] = False
            reached += found.tolist()
            links += [(items[at], items[i]) for i in found]
    return links


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                      min_similarity: Fraction = MIN_SIMILARITY) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``min_similarity`` or more.

    Compares the sets of different runs of ``shingle_words`` words, A-Z as
    lower case; a text with fewer words is one run, and a text without words
    is linked with nothing. Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that links reach,
    its own included. A null id never names a group that has another id.
    Other columns are ignored.
    """
    least = Fraction(min_similarity)
    keyed = with_row_key(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("utf8")), "row")
    sample = docs.select(F.size(F.split(F.col(text), r"[\x20\t-\r]+")).alias("n")).where("n > 0").limit(SAMPLE_ROWS).collect()
    limit = small_limit([max(1, r.n - shingle_words + 1) for r in sample], least)

    def summarise(batch: pa.RecordBatch) -> list:
        counts, items, keys, lengths = [], [], [], []
        for texts in slices(batch.column(2)):
            shingles, sizes = shingle_sets(texts, shingle_words)
            item = np.zeros(len(sizes), np.uint64)
            np.add.at(item, np.repeat(np.arange(len(sizes)), sizes), mixed(shingles, 7))
            for column, own in zip((counts, items, keys, lengths), (sizes, item, *meeting_keys(shingles, sizes, limit, least))):
                column.append(own.view(np.int64))
        ends = np.cumsum(np.concatenate([[0], *lengths]))
        return [batch.column(0), batch.column(1), pa.array(np.concatenate(counts)), pa.array(np.concatenate(items)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys)))]

    schema = StructType([*keyed.select("doc_id", "row").schema, *StructType.fromDDL("n_shingles long, item long, keys array<long>")])
    rows = stored(map_batches(keyed.select("doc_id", "row", "utf8"), schema, summarise), "sets")

    # copies of a set are one item; items that share a key meet
    members = rows.where("n_shingles > 0").groupBy("item").agg(F.any_value("keys").alias("keys")).select(F.explode("keys").alias("key"), "item")
    met = stored(members.repartition("key").sortWithinPartitions("key", "item")
                 .mapInArrow(_neighbours, "key long, item long, first long"), "met")
    links = _links(keyed, rows, _groups(met), shingle_words, least)
    roots = connected_components(links).withColumnRenamed("node", "item")
    own = rows.groupBy("item").agg(F.min("doc_id").alias("first"))
    joined = stored(own.join(roots, "item", "left").withColumn("root", F.coalesce("root", "item")), "roots")
    least_ids = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = joined.join(least_ids, "root").select("item", "component_id")
    return rows.join(classes, "item").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _groups(met: DataFrame) -> DataFrame:
    """Groups of bounded size in which all items that share a key meet, as ``key``, ``low``, ``high`` and ``item``.

    Items often share many keys. If a whole cluster of items that meet
    directly or through others takes fewer rows than its keys do, it is
    compared at once, otherwise key by key.
    """
    clusters = connected_components(met.select(F.col("item").alias("a"), F.col("first").alias("b")))
    sizes = clusters.groupBy("root").agg(F.count("*").alias("n"))
    shared = met.groupBy("first").agg(F.count("*").alias("shared")).withColumnRenamed("first", "node")
    shared = shared.join(clusters, "node").groupBy("root").agg(F.sum("shared").alias("shared"))
    whole = sizes.join(shared, "root").select(
        "root", (F.col("n") * F.ceil(F.col("n") / BLOCK_ITEMS) <= F.col("shared") + 1).alias("whole"))
    clusters = stored(clusters.join(whole, "root"), "clusters")
    by_key = met.join(clusters.where("not whole").select(F.col("node").alias("first")), "first", "left_semi")
    keys = by_key.select("key", "item").union(by_key.select("key", "first").distinct())
    members = clusters.where("whole").select(F.struct(F.lit(0).alias("kind"), F.col("root").alias("key")).alias("key"), F.col("node").alias("item"))
    return cells(members.union(keys.select(F.struct(F.lit(1).alias("kind"), "key").alias("key"), "item")))


def _likely(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``row`` is not in ``chosen``, so that few texts are shuffled to find them.

    Tasks get a table of bits of a fixed size. If very many rows are chosen, fewer of the others are left out.
    """
    slot = F.pmod(F.xxhash64("row"), F.lit(FILTER_BITS))
    words = chosen.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(row), {FILTER_BITS}) % 64 as int))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    table = rows.sparkSession.sparkContext.broadcast(table)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_numpy()
            yield batch.select([1, 2]).filter(pa.array(table.value[at >> 6] >> (at & 63) & 1 == 1))

    return rows.select(slot.alias("slot"), "row", "utf8").mapInArrow(keep, rows.schema)


def _links(keyed: DataFrame, rows: DataFrame, groups: DataFrame, shingle_words: int, least: Fraction) -> DataFrame:
    """Links between the similar items of each group, as ``a`` and ``b``."""
    groups = stored(groups, "groups")
    chosen = (rows.join(groups.select("item").distinct(), "item", "left_semi").groupBy("item").agg(F.min("row").alias("row")))
    chosen = stored(chosen, "chosen")
    wanted = stored(groups.join(chosen, "item"), "wanted")
    together = _likely(keyed.select("row", "utf8"), chosen).join(wanted, "row").groupBy("key", "low", "high").agg(F.collect_list(F.struct("item", "utf8")).alias("items"))

    def link(batch: pa.RecordBatch) -> list:
        found = []
        for i in range(len(batch)):
            group = batch.column(0)[i].values
            sets = [shingle_sets(texts, shingle_words) for texts in slices(group.field(1))]
            found += _forest(group.field(0).to_pylist(), *map(np.concatenate, zip(*sets)), least)
        return [[x[0] for x in found], [x[1] for x in found]]

    return map_batches(together.select("items"), "a long, b long", link)
