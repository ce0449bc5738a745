"""Remove fuzzy repeats of lines across documents.

Each line gets MinHash values over its character shingles. Lines that agree
on one band of these values meet in a group of bounded size, where the exact
Jaccard similarity of their shingle sets is checked. Of each connected
component of similar lines, only the first line stays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.blocking import cells, join_few, likely_in
from strata.llm.components import connected_components
from strata.llm.tables import map_batches, stored, with_row_key

SHINGLE_CHARS = 8
MIN_SIMILARITY = 0.8
#: At the least similarity, lines miss each other in all bands with a chance of 0.9 %.
BANDS, BAND_ROWS = 9, 4
#: Lines of a group from which numbered shingles in arrays are compared faster than sets.
ARRAY_LINES = 32
#: A line is common if it makes up more than one in so many of the places that hold repeated lines.
COMMON_LINES = 100_000
#: Keys that are compared at a time to find those of several lines, about.
RANGE_KEYS = 500_000

#: Lines are hashed together up to this many characters, so that the work stays in the processor's cache.
_CHUNK_CHARS = 60_000
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)


def shingles(line: str) -> set[str]:
    """Runs of eight characters from every position; those at the end are shorter."""
    return {line[i:i + SHINGLE_CHARS] for i in range(len(line))}


def band_keys(lines: list[str]) -> np.ndarray:
    """A 64-bit key for each line (not empty) and band."""
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    gap = SHINGLE_CHARS - 1
    chars = np.frombuffer(("\0" * gap).join([*lines, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    # hashes of 2, 4 and 8 characters from every position
    h = chars * np.uint32(0x9E3779B1)
    h ^= h >> np.uint32(15)
    for width, factor in ((1, 0x85EBCA77), (2, 0xC2B2AE3D), (4, 0x27D4EB2F)):
        h = h[:-width] * np.uint32(factor) + h[width:]
        h ^= h >> np.uint32(15)
    h = np.pad(h, (0, len(chars) - len(h)))
    in_line = np.ones(len(chars), bool)
    ends = np.cumsum(sizes + gap) - gap
    for i in range(gap):
        in_line[ends + i] = False
    h = h[in_line]
    starts = np.cumsum(sizes) - sizes
    keys = np.full((BANDS, len(lines)), 0xCBF29CE484222325, np.uint64)
    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        low = np.minimum.reduceat(h * factor + shift, starts).astype(np.uint64)
        band = keys[i // BAND_ROWS]
        band ^= low
        band *= np.uint64(0x9E3779B97F4A7C15)
        band ^= band >> np.uint64(29)
    return keys.T.view(np.int64)


def _signed(batch: pa.RecordBatch) -> list:
    """Columns ``line`` and ``place`` of a batch, and ``keys`` at the first of equal lines; ``text`` is the third column."""
    numbers = batch.column(0).to_numpy()
    _, firsts = np.unique(numbers, return_index=True)
    texts, keys, at = batch.column(2).take(pa.array(firsts)).to_pylist(), [np.zeros((0, BANDS), np.int64)], 0
    while at < len(texts):
        end, chars = at, 0
        while end < len(texts) and (end == at or chars + len(texts[end]) <= _CHUNK_CHARS):
            chars += len(texts[end])
            end += 1
        keys.append(band_keys(texts[at:end]))
        at = end
    flat = np.concatenate(keys).ravel()
    signatures = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS), pa.int32()), pa.array(flat))
    own = np.full(len(numbers), -1)
    own[firsts] = np.arange(len(firsts))
    return [batch.column(0), batch.column(1), signatures.take(pa.array(own, mask=own < 0))]


def shared_prefixes(signed: DataFrame, bits: int) -> DataFrame:
    """The first ``32 + bits`` bits that several of the ``keys`` have in common, as ``prefix``.

    Keys are dealt by their first ``bits`` into ranges and packed with the
    next 32, so that few bytes are shuffled for each.
    """
    def pack(batch: pa.RecordBatch) -> list:
        own, n = np.unique(batch.column(0).flatten().to_numpy().view(np.uint64) >> np.uint64(32 - bits), return_counts=True)
        own = np.repeat(own, np.minimum(n, 2))  # twice says as much as more often
        ranges, starts = np.unique(own >> np.uint64(32), return_index=True)
        return [ranges.astype(np.int64), [x.tobytes() for x in np.split(own.astype("<u4"), starts[1:])] if len(own) else []]

    def find(batch: pa.RecordBatch) -> list:
        found = [np.zeros(0, np.int64)]
        for first, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = np.sort(np.frombuffer(b"".join(packed.as_py()), "<u4"))
            found.append(np.unique(own[1:][own[1:] == own[:-1]]).astype(np.int64) | first << 32)
        return [np.concatenate(found)]

    packed = map_batches(signed.select("keys"), "first long, packed binary", pack)
    return map_batches(packed.groupBy("first").agg(F.collect_list("packed").alias("packed")), "prefix long", find)


def _meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``key``, those that share their key with another row."""
    last, passed = None, False
    for batch in batches:
        if len(batch):
            # the last row of a batch waits for the next one, if nothing before it has its key
            table = pa.Table.from_batches([batch] if last is None else [last, batch])
            keys = table["key"].to_numpy()
            same = keys[1:] == keys[:-1]
            shared = np.append(same, False) | np.append(False, same)
            shared[0] &= not passed
            yield from table.filter(pa.array(shared)).to_batches()
            last, passed = batch.slice(len(batch) - 1), bool(len(same) and same[-1])


def _forest(lines: list[dict], min_similarity: float) -> list[tuple[int, int]]:
    """Links that connect the similar lines of a group, without a cycle."""
    left = sorted(((x["line"], shingles(x["text"])) for x in lines), key=lambda x: len(x[1]))
    if len(left) >= ARRAY_LINES:
        return _array_forest(left, min_similarity)
    links = []
    while left:
        reached = [left.pop()]
        while reached and left:
            line, own = reached.pop()
            rest = []
            for other in left:
                a, b = sorted((len(own), len(other[1])))
                common = len(own & other[1]) if a >= min_similarity * b else 0
                if common >= min_similarity * (a + b - common):
                    links.append((line, other[0]))
                    reached.append(other)
                else:
                    rest.append(other)
            left = rest
    return links


def _array_forest(lines: list[tuple[int, set[str]]], min_similarity: float) -> list[tuple[int, int]]:
    """As :func:`_forest`, for many lines with their shingles, in order of the number of shingles."""
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__
    sizes = np.array([len(own) for _, own in lines])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    flat = np.fromiter((number[s] for _, own in lines for s in own), np.int64, ends[-1])
    mark = np.zeros(len(number), np.int32)
    left = np.ones(len(lines), bool)
    links = []
    for first in range(len(lines)):
        reached = [first] if left[first] else []
        left[first] = False
        while reached:
            at = reached.pop()
            n = sizes[at]
            low, high = np.searchsorted(sizes, [int(min_similarity * n), int(n / min_similarity) + 2])
            own = flat[starts[at]:ends[at]]
            mark[own] = 1
            common = np.add.reduceat(mark[flat[starts[low]:ends[high - 1]]], starts[low:high] - starts[low])
            mark[own] = 0
            found = low + np.flatnonzero(left[low:high] & (common >= min_similarity * (sizes[low:high] + n - common)))
            left[found] = False
            reached += found.tolist()
            links += [(lines[at][0], lines[i][0]) for i in found]
    return links


def similar_lines(signed: DataFrame, lines: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Components of similar lines, as ``node`` and ``root``.

    ``signed`` has each ``line``, a hash of the text, once with its ``keys``;
    ``lines`` has ``line`` and ``text``, not empty, and may repeat them. Lines
    like no other are left out.
    """
    bits = min(max(signed.count() * BANDS // RANGE_KEYS, 16).bit_length(), 31)
    prefixes = stored(shared_prefixes(signed, bits), "prefixes")
    members = signed.select(F.explode("keys").alias("key"), F.col("line").alias("item"))
    members = (members.withColumn("prefix", F.shiftrightunsigned("key", 32 - bits))
               .where(likely_in(prefixes, "prefix")).drop("prefix"))
    met = stored(members.repartition("key").sortWithinPartitions("key").mapInArrow(_meeting, members.schema), "met")
    # Similar lines meet in most bands; each set of lines is compared once. Sets are of bounded size.
    sets = (cells(met).groupBy("key", "low", "high").agg(F.sort_array(F.collect_list("item")).alias("items"))
            .select("items").distinct())
    sets = stored(sets.withColumn("set", F.monotonically_increasing_id()), "sets")
    met = sets.select("set", F.explode("items").alias("line"))
    wanted = stored(met.select("line").distinct(), "wanted")
    texts = lines.select("line", "text").where(likely_in(wanted, "line")).groupBy("line").agg(F.min("text").alias("text"))
    groups = (met.join(stored(texts, "texts"), "line").groupBy("set")
              .agg(F.collect_list(F.struct("line", "text")).alias("items")).select("items"))

    def link(batch: pa.RecordBatch) -> list:
        links = [x for i in range(len(batch)) for x in _forest(batch.column(0)[i].as_py(), min_similarity)]
        return [[x[0] for x in links], [x[1] for x in links]]

    return connected_components(map_batches(groups, "a long, b long", link))


def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the lines at the ``removed`` positions, if any."""
    found = []
    for text, own in zip(texts.to_pylist(), removed.to_pylist()):
        own = set(own or ())
        found.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in own) if own else text)
    return pa.array(found, pa.string())


def _shortened(text: str, common: DataFrame, hashes: Column, row: str, rare: str) -> Column:
    """Each text without its ``rare`` and ``common`` repeated lines, as a struct of ``text`` and ``removed``, their number.

    ``rare`` has positions to remove. ``common`` has fewer than ``COMMON_LINES``
    rows of ``line`` and ``first``: each task looks its lines up in them, so
    texts that repeat no other lines need no join.
    """
    found = common.select("line", "first.row.file", "first.row.row", "first.at").orderBy("line").toArrow()
    known = common.sparkSession.sparkContext.broadcast([c.to_numpy() for c in found.columns])

    def shorten(texts: pa.Array, lines: pa.Array, file: pa.Array, row: pa.Array, rare: pa.Array) -> pa.Array:
        line, *first = known.value
        sizes = lines.value_lengths().fill_null(0).to_numpy()
        flat, owner = lines.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
        hits = np.flatnonzero(np.isin(flat, line))
        owner, at = owner[hits], hits - (np.cumsum(sizes) - sizes)[owner[hits]]
        own = (file.to_numpy()[owner], row.to_numpy()[owner], at)
        i = np.searchsorted(line, flat[hits])
        later = np.any([a[i] != b for a, b in zip(first, own)], axis=0)
        removed = {i: x.as_py() for i, x in enumerate(rare) if x.is_valid}
        for i, x in zip(owner[later].tolist(), at[later].tolist()):
            removed.setdefault(i, []).append(x)
        changed, counts = sorted(removed), np.zeros(len(texts), np.int64)
        mask = np.zeros(len(texts), bool)
        mask[changed] = True
        counts[changed] = [len(removed[i]) for i in changed]
        short = _without(texts.take(pa.array(changed, pa.int64())), pa.array([removed[i] for i in changed], pa.list_(pa.int32())))
        return pa.StructArray.from_arrays([pc.replace_with_mask(texts, pa.array(mask), short.cast(texts.type)), pa.array(counts)],
                                          names=["text", "removed"])

    return F.arrow_udf(shorten, "text string, removed long")(text, hashes, f"{row}.file", f"{row}.row", rare)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_similarity: float = MIN_SIMILARITY, count: str = "removed_lines") -> DataFrame:
    """``docs`` with only the first of all similar lines, and in the last column the number of ``removed_lines``.

    Lines are compared without spaces at their ends. The first line is that
    in the document with the smallest id, and there the topmost. Lines
    without characters stay, as do null and empty texts and all rows; a text
    can become empty. Other columns are returned unchanged; if one of them is
    named as ``count``, the number's name gets underscores at its end.
    """
    while count.lower() in map(str.lower, docs.columns):
        count += "_"
    keyed = with_row_key(docs, "__row_key__")
    raw_lines, spaces = F.split(F.col(text), "\n"), F.lit(" \t\r\f\v")
    lines = (keyed.select("__row_key__", F.col(doc_id).alias("doc_id"),
                          F.posexplode(raw_lines).alias("at", "raw"))
             .select("__row_key__", "doc_id", "at", F.btrim("raw", spaces).alias("text")).where("text <> ''")
             .withColumn("line", F.xxhash64("text")))
    place: Column = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("__row_key__").alias("row"), "at")
    placed = lines.select("line", place.alias("place"), "text")
    schema = StructType([*placed.schema.fields[:2], *StructType.fromDDL("keys array<long>")])
    own = stored(map_batches(placed, schema, _signed).groupBy("line").agg(
        F.min("place").alias("place"), F.count("*").alias("n"), F.any_value("keys", True).alias("keys")), "lines")
    roots = similar_lines(own, lines, min_similarity)
    roots = roots.withColumnRenamed("node", "line")
    joined = stored(own.select("line", "place", "n").where((F.col("n") > 1) | likely_in(roots, "line")).join(roots, "line", "left")
                    .where("n > 1 or root is not null").withColumn("root", F.coalesce("root", "line")), "shared")
    firsts = joined.groupBy("root").agg(F.min("place").alias("first"))
    repeated = stored(joined.join(firsts, "root").select("line", "n", "first"), "repeated")

    is_common = F.col("n") * COMMON_LINES > (repeated.agg(F.sum("n")).first()[0] or 0)
    common, rare = (stored(repeated.where(x).select("line", "first"), "lines") for x in (is_common, ~is_common))
    places = lines.select("line", "__row_key__", "at").where(likely_in(rare, "line")).join(rare, "line")
    removed = (places.where((F.col("first.row") != F.col("__row_key__")) | (F.col("first.at") != F.col("at")))
               .groupBy("__row_key__").agg(F.collect_list("at").alias("__rare__")))
    joined = join_few(keyed, stored(removed, "removed"), "__row_key__")
    hashes = F.transform(raw_lines, lambda x: F.xxhash64(F.btrim(x, spaces)))
    joined = joined.withColumn("__short__", _shortened(text, common, hashes, "__row_key__", "__rare__"))
    return joined.select(*[F.col("__short__.text").alias(c) if c == text else c for c in docs.columns], F.col("__short__.removed").alias(count))
