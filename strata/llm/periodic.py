"""Find stretches of words that repeat with a short period, and collapse them.

The suffixes of a text are united into classes by descending length of their
common prefixes, as Kruskal's algorithm takes edges. Each class keeps its
positions in order. When two classes meet at a common prefix of ``l`` words,
positions that become neighbours at a distance ``d`` of at most ``l`` lie in a
stretch of period ``d``, which ends exactly ``d + l`` words after the first of
them. If the word before breaks the period, that is the whole stretch, and
every stretch is found this way once, with its smallest period.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.tables import map_batches
from strata.llm.words import mixed, slices, word_hashes

MIN_WORDS = 6
MIN_REPEATS = 4
RUN = "struct<start: long, length: long, period: long>"


def _least_prefix(min_words: int, min_repeats: int) -> int:
    """Words that the first two periods' suffixes share at least in any run."""
    return min(max(min_words, min_repeats * p) - p for p in range(1, max(min_words, 1) + 1))


def _suffixes(symbols: np.ndarray, least: int) -> np.ndarray:
    """Positions whose next ``least`` symbols (or somewhat fewer) occur again, in the order of their suffixes."""
    n = len(symbols)
    rank = np.zeros(n + 1, np.int64)  # the end of the symbols sorts first
    order = np.argsort(symbols, kind="stable")
    fresh = np.diff(symbols[order], prepend=-1) != 0
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0)) + 1
    shared, step = order, 1
    while True:
        alone = fresh & np.append(fresh[1:], True)
        order = order[~alone]
        if step <= least:
            shared = order
        if not len(order):
            break
        after = rank[np.minimum(order + step, n)]
        by = np.lexsort((after, rank[order]))
        order, after = order[by], after[by]
        own, at = rank[order], np.arange(len(order))
        group = np.diff(own, prepend=-1) != 0
        fresh = group | (np.diff(after, prepend=-1) != 0)
        rank[order] = own + np.maximum.accumulate(np.where(fresh, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        step *= 2
    return shared[np.argsort(rank[shared])]


def _common_prefixes(symbols: list[int], suffixes: list[int], least: int) -> list[int]:
    """For each of the sorted ``suffixes`` the symbols it shares with the one before; below ``least`` it may be less."""
    before = dict(zip(suffixes[1:], suffixes))
    place = {x: i for i, x in enumerate(suffixes)}
    symbols = [*symbols, -1]
    found, shared, last = [0] * len(suffixes), 0, -2
    for x in sorted(before):
        other = before[x]
        # a suffix shares at most one symbol less than the one that starts before it
        shared = shared - 1 if x == last + 1 and shared > least else 0
        while symbols[x + shared] == symbols[other + shared]:
            shared += 1
        found[place[x]], last = shared, x
    return found


def runs(symbols: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """All runs in a sequence of numbers as (start, length, period), in this order.

    A run is a stretch with a smallest period ``p`` that no neighbour extends
    and that has at least ``min_words`` symbols and ``min_repeats * p``.
    ``min_repeats`` must be 2 or more.
    """
    least = _least_prefix(min_words, min_repeats)
    suffixes = _suffixes(symbols, least).tolist()
    symbols = symbols.tolist()
    shared = _common_prefixes(symbols, suffixes, least)
    root = list(range(len(suffixes)))
    classes = [[x] for x in suffixes]
    found = []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for i in sorted((i for i, n in enumerate(shared) if n >= least), key=shared.__getitem__, reverse=True):
        n, a, b = shared[i], find(i - 1), find(i)
        if len(classes[a]) < len(classes[b]):
            a, b = b, a
        large, small = classes[a], classes[b]
        for k, x in enumerate(small):
            at = bisect_left(large, x)
            pairs = []
            if at and (k == 0 or large[at - 1] != small[k - 1]):
                pairs.append((large[at - 1], x))
            if at < len(large) and (k + 1 == len(small) or large[at] < small[k + 1]):
                pairs.append((x, large[at]))
            for first, second in pairs:
                period = second - first
                if (period + n >= max(min_words, min_repeats * period)
                        and (first == 0 or symbols[first - 1] != symbols[second - 1])):
                    found.append((first, period + n, period))
            large.insert(at, x)
        root[b], classes[b] = a, []
    return sorted(found, key=lambda r: (r[0], r[2]))


def text_runs(texts: list[bytes], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[list[tuple[int, int, int]]]:
    """The runs of words of each UTF-8 text."""
    least = _least_prefix(min_words, min_repeats)
    result: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    words, sizes = word_hashes(texts, fold_case=False)
    if sizes.max(initial=0) <= least:
        return result
    text = np.repeat(np.arange(len(texts)), sizes)
    codes = mixed(words + text.astype(np.uint64), 1)  # no text shares a word with another
    # only texts in which `least` words in a row occur twice can have runs
    grams = codes[:len(codes) - least + 1].copy()
    for i in range(1, least):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(codes) - least + 1 + i]
    ordered = np.sort(grams)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return result
    repetitive = np.zeros(len(texts), bool)
    repetitive[text[:len(grams)][np.isin(grams, again)]] = True
    starts = np.cumsum(np.where(repetitive, sizes, 0)) - np.where(repetitive, sizes, 0)
    chosen = np.flatnonzero(repetitive)
    symbols = np.unique(codes[repetitive[text]], return_inverse=True)[1]
    for start, length, period in runs(symbols, min_words, min_repeats):
        own = chosen[np.searchsorted(starts[chosen], start, "right") - 1]
        result[own].append((start - int(starts[own]), length, period))
    return result


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, of each run only the first period."""
    if found:
        dropped = np.zeros(len(words) + 1, np.int64)
        for start, length, period in found:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [w for w, n in zip(words, np.cumsum(dropped).tolist()) if not n]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Runs of each text and the text without their repeats.

    Returns for each row of ``docs``: ``doc_id``; ``runs``, an array of
    ``start`` (word number from 0), ``length`` and ``period`` in words, by
    start and period; and ``collapsed``, the words that are left, joined by
    single spaces. Words are separated by ASCII white space. Of a run, the
    first period stays, unless another run drops it. A null or empty text has
    no runs and collapses to an empty one. Repeated rows and ids are treated
    like any others; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("utf8"))
    schema = StructType([*rows.select("doc_id").schema, *StructType.fromDDL(f"runs array<{RUN}>, collapsed string")])

    def compute(batch: pa.RecordBatch) -> list:
        found, collapsed = [], []
        for texts in slices(batch.column(1)):
            own = text_runs(texts, min_words, min_repeats)
            found += [[dict(zip(("start", "length", "period"), r)) for r in x] for x in own]
            collapsed += [collapse(t.split(), r).decode() for t, r in zip(texts, own)]
        return [batch.column(0), found, collapsed]

    return map_batches(rows, schema, compute)
