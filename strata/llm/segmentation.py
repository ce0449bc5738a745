"""Encode texts with a SentencePiece vocabulary in several sampled ways, and decode them.

All ways to cut a text into pieces form a lattice, in which each way has a
probability. Samples without replacement are the ways with the highest
log-probability after Gumbel noise. An A* search finds them in order: the
noise of a set of ways is drawn as its maximum, so the search follows the
best way first and keeps the sets it passed by with their maxima as exact
bounds.

No piece crosses the start of a word, so a text's lattice is the chain of its
words' lattices. These are flat arrays, built and walked for many texts at
once.

The vocabulary stores ranks of merges instead of probabilities. As piece
frequencies fall about as 1 / rank, that is used in their place.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

SPACE = "▁"
#: Characters of the texts that a task works on at once; a longer text is worked on alone.
BATCH_CHARS = 1_000_000


class Lattices(NamedTuple):
    """Steps between the positions of different words; a position's steps lie side by side."""

    first: np.ndarray  # of each position: its first step
    upto: np.ndarray  # of each step: position number plus the share of the steps up to it; infinite for the last
    log: np.ndarray  # log share
    other: np.ndarray  # log share of the position's other steps
    target: np.ndarray  # the position it leads to, -1 at the end of the word
    piece: np.ndarray  # its id, or -1 - c for the bytes of a character c that is no piece

    def follow(self, position: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Walk from every position to the end of its word: number of the start and step, in order of the starts."""
        start, length, taken = np.arange(len(position)), np.zeros(len(position), np.int64), []
        while len(position):
            key = key + np.uint64(0x9E3779B97F4A7C15)
            at = position + _uniform(key)
            step = self.first[position]
            low = np.flatnonzero(self.upto[step] <= at)
            while len(low):
                step[low] += 1
                low = low[self.upto[step[low]] <= at[low]]
            taken.append((start, step))
            length[start] += 1
            position = self.target[step]
            going = np.flatnonzero(position >= 0)
            position, start, key = position[going], start[going], key[going]
        place = np.cumsum(length) - length
        steps = np.empty(length.sum(), np.int64)
        for n, (start, step) in enumerate(taken):
            steps[place[start] + n] = step
        return np.repeat(np.arange(len(length)), length), steps


def _uniform(key: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 that look random, by the SplitMix64 mixing function."""
    key = (key ^ (key >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ (key >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((key ^ (key >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


class Vocabulary:
    """Pieces of a model with byte fallback, and the lattices of words over them."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        self.names = [self.processor.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (self.processor.is_control(i) or self.processor.is_unknown(i)
                                                or self.processor.is_byte(i) or self.processor.is_unused(i))]
        # No piece crosses the start of a run of spaces or, in most vocabularies, a line break.
        line_break = "" if any("\n" in self.names[i] for i in plain) else "\n"
        self.word = re.compile(f"{SPACE}+[^{SPACE}{line_break}]*|[^{SPACE}{line_break}]+|\n+")
        total = math.log(sum(1 / r for r in range(1, len(plain) + 1)))
        self.bytes = np.array([self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.byte_score = -math.log(len(plain)) - total
        # The beginnings of pieces are numbered from 1; each is known by the one before it and its last character.
        beginnings: dict[int, int] = {}
        ends = {}
        for rank, i in enumerate(plain, 1):
            at = 0
            for c in self.names[i]:
                at = beginnings.setdefault(at << 21 | ord(c), len(beginnings) + 1)
            ends[at] = (i, -math.log(rank) - total)
        self.beginnings = pa.array(beginnings, pa.int64())
        self.piece = np.full(len(beginnings) + 1, -1, np.int32)
        self.score = np.zeros(len(beginnings) + 1)
        for at, (i, score) in ends.items():
            self.piece[at], self.score[at] = i, score

    def _steps(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, piece, score and number at their start of all pieces in the words.

        ``left`` counts the characters to a word's end.
        """
        at, place, length = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0
        number = np.zeros(len(codes), np.int64)
        found = []
        while len(at):
            keys = pa.array(place << 21 | codes[at + length])
            place = pc.fill_null(pc.index_in(keys, value_set=self.beginnings), -1).to_numpy().astype(np.int64) + 1
            at, place, length = at[place > 0], place[place > 0], length + 1
            whole = np.flatnonzero(self.piece[place] >= 0)
            start, piece = at[whole], place[whole]
            found.append((start, np.full(len(whole), length), self.piece[piece], self.score[piece], number[start]))
            number[start] += 1
            if length == 1:  # a character that is no piece is given by its bytes
                other = np.flatnonzero(number == 0)
                found.append((other, np.ones(len(other), np.int64), -1 - codes[other],
                              self.byte_score * _utf8_length(codes[other]), number[other]))
                number[other] = 1
            more = left[at] > length
            at, place = at[more], place[more]
        return tuple(map(np.concatenate, zip(*found)))

    def lattices(self, texts: Sequence[str]) -> tuple[Lattices, list[np.ndarray]]:
        """The lattices of all different words, and the first position of each word of each text."""
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        words = []
        for text in texts:
            found = self.word.findall(SPACE + text.replace(" ", SPACE)) if text else []
            words.append(np.fromiter(map(number.__getitem__, found), np.int64, len(found)))
        codes = np.frombuffer("".join(number).encode("utf-32-le"), np.int32).astype(np.int64)
        sizes = np.fromiter(map(len, number), np.int64, len(number))
        ends = np.cumsum(sizes)
        left = np.repeat(ends, sizes) - np.arange(len(codes))
        # Positions are numbered from the ends of the words, so that each depends on lower ones only.
        order = np.argsort(left, kind="stable")
        position = np.empty(len(codes) + 1, np.int64)
        position[order] = np.arange(len(codes))
        if not number:
            return Lattices(*[np.zeros(0, np.int64)] * 6), words
        start, length, pieces, scores, nth = self._steps(codes, left)
        count = np.bincount(position[start], minlength=len(codes))
        first = np.concatenate([[0], np.cumsum(count)])
        place = first[position[start]] + nth
        target, piece, log = np.empty_like(start), np.empty_like(pieces), np.empty_like(scores)
        target[place] = np.where(left[start] == length, -1, position[start + length])
        piece[place], log[place] = pieces, scores
        after = np.zeros(len(codes) + 1)
        layers = np.cumsum(np.bincount(left))
        for low, high in zip(layers, layers[1:]):
            own = slice(first[low], first[high])
            log[own] += after[target[own]]
            groups = first[low:high] - first[low]
            top = np.maximum.reduceat(log[own], groups)
            share = np.exp(log[own] - np.repeat(top, count[low:high]))
            after[low:high] = top + np.log(np.add.reduceat(share, groups))
            log[own] -= np.repeat(after[low:high], count[low:high])
        starts = position[ends - sizes]
        share = np.exp(log)
        upto = np.cumsum(share)
        upto[first[1:] - 1] = np.inf
        with np.errstate(divide="ignore"):
            other = np.log(np.where(share < 1 - 1e-12, 1 - share, 0))
        return Lattices(first, upto, log, other, target, piece), [starts[w] for w in words]

    def ids(self, pieces: np.ndarray) -> np.ndarray:
        """The ids of pieces as the lattices hold them, with several for a character given by its bytes."""
        other = pieces < 0
        if not other.any():
            return pieces.astype(np.int32)
        codes = -1 - pieces[other]
        sizes = np.ones(len(pieces), np.int64)
        sizes[other] = _utf8_length(codes)
        ids = np.repeat(pieces, sizes).astype(np.int32)
        raw = codes.astype(np.uint32).tobytes().decode("utf-32-le").encode()
        ids[np.repeat(other, sizes)] = self.bytes[np.frombuffer(raw, np.uint8)]
        return ids


def _utf8_length(codes: np.ndarray) -> np.ndarray:
    return 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)


@lru_cache(maxsize=1)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class Way(NamedTuple):
    """A segmentation, or the start of one that is still to be followed to its end."""

    steps: np.ndarray
    words: np.ndarray  # the number of each step's word
    reached: np.ndarray  # log-probability before each step and at the end
    passed: np.ndarray  # for each step, the highest noisy value of the ways that part from this one there
    parted: int = -1  # the step at which this way parted from an earlier one
    taken: frozenset = frozenset()  # the steps that earlier ways took there


def _bounded(place: np.ndarray | float, top: float, noise: np.ndarray | float) -> np.ndarray | float:
    """Gumbel values at ``place`` given that they are below ``top``."""
    return place - np.log(np.exp(np.minimum(place - top, 700)) - np.log(noise))


def _complete(head: Way, words: np.ndarray, steps: np.ndarray, lattices: Lattices, top: float,
              random: np.random.Generator) -> Way:
    """``head`` with the steps that follow it; ``top`` is the noisy value of the whole way."""
    logs = lattices.log[steps]
    reached = head.reached[-1] + np.cumsum(logs)
    passed = _bounded(reached - logs + lattices.other[steps], top, 1 - random.random(len(steps)))
    return head._replace(steps=np.concatenate([head.steps, steps]), words=np.concatenate([head.words, words]),
                         reached=np.concatenate([head.reached, reached]), passed=np.concatenate([head.passed, passed]))


def _part(way: Way, lattices: Lattices, random: np.random.Generator) -> Way:
    """The start of the best way among those that ``way`` passed by; these are then counted to the new way."""
    at = int(np.argmax(way.passed))
    top, old = float(way.passed[at]), int(way.steps[at])
    way.passed[at] = -np.inf
    taken = (way.taken if at == way.parted else frozenset()) | {old}
    position = np.searchsorted(lattices.first, old, "right") - 1
    free = [s for s in range(lattices.first[position], lattices.first[position + 1]) if s not in taken]
    shares = np.exp(lattices.log[free])
    new = min(int(np.searchsorted(np.cumsum(shares), random.random() * shares.sum(), "right")), len(free) - 1)
    left = float(shares.sum() - shares[new]) if len(free) > 1 else 0.0
    here = _bounded(way.reached[at] + math.log(left), top, 1 - random.random()) if left > 1e-12 else -np.inf
    return Way(np.append(way.steps[:at], free[new]), way.words[:at + 1],
               np.append(way.reached[:at + 1], way.reached[at] + lattices.log[free[new]]),
               np.append(np.full(at, -np.inf), here), at, taken)


def sample(texts: Sequence[str], k: int, vocab: Vocabulary,
           seeds: Sequence[int]) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` different segmentations, best first.

    Each is (ids, log-probability, chance to be among the sampled). An empty
    text has one empty segmentation.
    """
    lattices, starts = vocab.lattices(texts)
    randoms = [np.random.default_rng(s) for s in seeds]
    tops = [-math.log(-math.log(1 - r.random())) for r in randoms]
    none = np.zeros(0, np.int64)
    ways: list[list[Way]] = [[] for _ in texts]
    heads = {i: (Way(none, none, np.zeros(1), np.zeros(0)), 0, s) for i, s in enumerate(starts)}
    while heads:
        # all texts' open words in one walk
        sizes = np.cumsum([0, *(len(s) for _, _, s in heads.values())])
        keys = [randoms[i].integers(2 ** 64, size=len(s), dtype=np.uint64) for i, (_, _, s) in heads.items()]
        start, steps = lattices.follow(np.concatenate([s for _, _, s in heads.values()]), np.concatenate(keys))
        cuts = np.searchsorted(start, sizes)
        following = {}
        for n, (i, (head, word, _)) in enumerate(heads.items()):
            own = slice(cuts[n], cuts[n + 1])
            ways[i].append(_complete(head, start[own] - sizes[n] + word, steps[own], lattices, tops[i], randoms[i]))
            best = max(ways[i], key=lambda w: w.passed.max(initial=-np.inf))
            tops[i] = float(best.passed.max(initial=-np.inf))
            if len(ways[i]) < k and tops[i] > -np.inf:
                head = _part(best, lattices, randoms[i])
                word, inside = int(head.words[-1]), lattices.target[head.steps[-1]]
                later = starts[i][word + 1:]
                following[i] = (head, word, np.append(inside, later)) if inside >= 0 else (head, word + 1, later)
        heads = following

    def result(way: Way, top: float) -> tuple[np.ndarray, float, float]:
        log = float(way.reached[-1])
        chance = 1.0 if top == -np.inf else -math.expm1(-math.exp(min(700.0, log - top)))
        return vocab.ids(lattices.piece[way.steps]), log, chance

    return [[result(w, top) for w in own] for own, top in zip(ways, tops)]


def sampled_segmentations(docs: DataFrame, model_file: str, k: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``k`` different segmentations of each text, or all if there are fewer.

    Returns ``doc_id``, ``sample`` from 1, ``ids``, ``log_probability`` and
    ``inclusion``, the chance of the segmentation to be sampled given the
    noise of the first one left out. The noise depends only on the id and
    the text, so equal rows get equal samples. A null or empty text has one
    empty segmentation. ``model_file`` must be readable by the driver.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.col(doc_id).cast("string").alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model.value)
        for batch in batches:
            group = np.cumsum(pc.utf8_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64) // BATCH_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                texts = part.column(1).to_pylist()
                seeds = [xxhash.xxh64_intdigest(f"{key}\n{t}") for key, t in zip(part.column(2).to_pylist(), texts)]
                found = [(i, n, *s) for i, own in enumerate(sample(texts, k, vocab, seeds)) for n, s in enumerate(own, 1)]
                if not found:
                    continue
                sizes = np.cumsum([0, *(len(r[2]) for r in found)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array([r[0] for r in found])), pa.array([r[1] for r in found], pa.int32()),
                     pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate([r[2] for r in found]))),
                     pa.array([r[3] for r in found], pa.float64()), pa.array([r[4] for r in found], pa.float64())],
                    names=["doc_id", "sample", "ids", "log_probability", "inclusion"])

    schema = (rows.select("doc_id").schema.add("sample", "integer").add("ids", ArrayType(IntegerType()))
              .add("log_probability", "double").add("inclusion", "double"))
    return rows.mapInArrow(run, schema)


def decode(ids: Sequence[int], vocab: Vocabulary) -> str:
    """The text of a segmentation."""
    out = bytearray()
    for i in map(int, ids):
        out += bytes([int(vocab.names[i][3:5], 16)]) if vocab.processor.is_byte(i) else vocab.names[i].encode()
    return out.decode("utf-8", "replace").replace(SPACE, " ")[1:]
