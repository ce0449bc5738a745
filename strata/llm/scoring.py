"""Score texts with a byte model of the corpus (prediction by partial matching).

The model is a trie of contexts of up to five bytes. In a context, a byte
seen there ``n`` times has the probability ``n / (t + d)``, where ``t``
counts all bytes seen and ``d`` the different ones; ``d / (t + d)`` is left
for an escape to the context without its first byte, in which the bytes seen
before are excluded. Below the empty context all remaining bytes are equally
likely. All contexts of all training texts count, however rare.

The probability of a byte depends only on the five bytes before it, so it is
worked out once for each different sequence of six bytes, in a table that
grows with the corpus. Tasks hold the most used sequences in memory and join
the others.

Texts end with a byte that no UTF-8 text holds, which the model predicts as
well. A-Z count as lower case.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.tables import map_batches, stored

ORDER = 5
#: So many of the most used byte sequences are known to all tasks; the others are joined.
COMMON_GRAMS = 2**20
#: A word is known to all tasks if it makes up one part in this of the training tokens, so there are no more than that.
COMMON_PARTS = 2**17
END = 255
#: Stands for the end of a text among its words.
END_WORD = b""

_BUFFER = 1_500_000


def _buffers(texts: list[bytes | None]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Texts from one position to another as one buffer, each with its end byte."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size < _BUFFER):
            size += len(texts[end] or b"") + 1
            end += 1
        joined = b"".join((t or b"").lower() + b"\xff" for t in texts[at:end])
        yield at, end, np.frombuffer(joined, np.uint8)
        at = end


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts whose texts, in the last column, are of bounded size or alone."""
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch.columns[-1]), 0).to_numpy(), dtype=np.int64) // _BUFFER
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it in its text as one number; END fills the start."""
    codes = data.astype(np.uint64)
    started = np.concatenate([[True], data[:-1] == END])
    for back in range(1, ORDER + 1):
        before = np.concatenate([np.full(back, END, np.uint8), data[:-back]])[: len(data)].astype(np.uint64)
        before[started] = END
        codes |= before << np.uint64(8 * back)
        started = started | np.concatenate([[True], started[:-1]])
    return codes


def count_grams(texts: DataFrame) -> DataFrame:
    """All byte sequences of ``ORDER + 1`` in the binary column ``utf8``.

    Returns ``gram``, ``n`` (how often texts that are not ``held_out`` hold it) and ``uses`` (how often all texts do).
    """
    held = 8 * (ORDER + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, flags = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), np.uint64)
            for at, end, data in _buffers(texts):
                sizes = np.diff(np.flatnonzero(data == END), prepend=-1)
                grams, n = np.unique(_grams(data) | np.repeat(flags[at:end] << np.uint64(held), sizes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64))], names=["gram", "n"])

    return (texts.select("utf8", "held_out").mapInArrow(count, "gram long, n long")
            .groupBy(F.col("gram").bitwiseAND(F.lit(2**held - 1)).alias("gram"))
            .agg(F.sum(F.when(F.col("gram") < 2**held, F.col("n")).otherwise(0)).alias("n"), F.sum("n").alias("uses")))


def gram_scores(grams: DataFrame) -> DataFrame:
    """Log10 probability of the last byte of each ``gram`` after the bytes before it, as ``gram``, ``uses`` and ``score``.

    ``grams`` has the columns of ``count_grams``. From the empty context up,
    each context needs only the one without its first byte: ``rest`` is the
    probability of a byte there once the bytes seen in the context are excluded.
    """
    shorter = None
    for k in range(ORDER + 1):
        seen = grams.groupBy(F.col("gram").bitwiseAND(F.lit(256 ** (k + 1) - 1)).alias("gram")).agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
        context = Window.partitionBy(F.shiftright("gram", 8))
        counted = [F.sum("n").over(context).alias("total"), F.count(F.when(F.col("n") > 0, 1)).over(context).alias("kinds")]
        if shorter is None:
            rest = 1 / F.greatest(F.lit(1), 256 - F.col("kinds"))
            found = seen.select("gram", "n", "uses", *counted)
        else:
            # what is left of the shorter context without the bytes seen in this one
            left = F.col("upper_total") - F.col("excluded") + F.col("upper_kinds") - F.col("kinds")
            rest = (F.when(left == 0, F.col("upper_rest")).when(F.col("upper_n") > 0, F.col("upper_n") / left)
                    .otherwise((F.col("upper_kinds") - F.col("kinds")) / left * F.col("upper_rest")))
            found = (seen.withColumn("upper", F.col("gram").bitwiseAND(F.lit(256**k - 1))).join(shorter, "upper")
                     .select("gram", "n", "uses", *counted, F.sum(F.when(F.col("n") > 0, F.col("upper_n")).otherwise(0)).over(context).alias("excluded"),
                             "upper_n", "upper_total", "upper_kinds", "upper_rest"))
        found = found.select("gram", "n", "uses", "total", "kinds", rest.alias("rest"))
        shorter = found.select(F.col("gram").alias("upper"), *[F.col(c).alias(f"upper_{c}") for c in ("n", "total", "kinds", "rest")])
    escape = F.when(F.col("kinds") < 256, F.col("kinds")).otherwise(0)
    return found.select("gram", "uses", F.log10(
        F.when(F.col("n") > 0, F.col("n") / (F.col("total") + escape))
        .when(F.col("total") > 0, escape / (F.col("total") + escape) * F.col("rest")).otherwise(F.col("rest"))).alias("score"))


class CommonGrams:
    """Scores of the most used byte sequences in a hash table without chains: of two in one place the more used one stays."""

    def __init__(self, grams: np.ndarray, scores: np.ndarray):
        """Both from the least to the most used."""
        self.grams, self.scores, self.table = grams.astype(np.uint64), scores, None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "table": None}

    def _place(self, grams: np.ndarray) -> np.ndarray:
        bits = (2 * len(self.grams) + 1).bit_length()
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each of ``grams``, 0 if it is not here, and whether it is here."""
        if self.table is None:
            size = 1 << (2 * len(self.grams) + 1).bit_length()
            self.table = np.full(size, 2**64 - 1, np.uint64), np.zeros(size)
            place = self._place(self.grams)
            self.table[0][place], self.table[1][place] = self.grams, self.scores
        place = self._place(grams)
        known = self.table[0][place] == grams
        return np.where(known, self.table[1][place], 0), known

    def score(self, texts: list[bytes | None]) -> tuple[np.ndarray, pa.Array]:
        """For each text the sum of the scores that are here, and the other sequences as a list of ``gram`` and ``n``."""
        found, offsets, grams, counts = np.zeros(len(texts)), [0], [], []
        for at, end, data in _buffers(texts):
            own = _grams(data)
            scores, known = self.find(own)
            ends = np.flatnonzero(data == END) + 1
            found[at:end] = np.add.reduceat(scores, np.concatenate([[0], ends[:-1]]))
            others = own[~known]
            cuts = np.concatenate([[0], np.cumsum(~known)[ends - 1]])
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a < b:
                    gram, n = np.unique(others[a:b], return_counts=True)
                    grams.append(gram)
                    counts.append(n)
                offsets.append(offsets[-1] + (len(gram) if a < b else 0))
        items = [pa.array(np.concatenate([np.zeros(0, np.int64), *[x.astype(np.int64) for x in own]])) for own in (grams, counts)]
        return found, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(items, ["gram", "n"]))


def common_grams(scores: DataFrame, most: int = COMMON_GRAMS) -> CommonGrams:
    """The up to ``most`` most used rows of ``gram_scores``."""
    level = F.floor(4 * F.log2("uses"))
    least, held = None, 0
    for at, n in sorted(scores.groupBy(level).count().collect(), reverse=True):
        held += n
        if held > most:
            break
        least = at
    table = scores.where(level >= least if least is not None else F.lit(False)).toArrow()
    order = np.argsort(table["uses"].to_numpy(), kind="stable")
    return CommonGrams(table["gram"].to_numpy()[order], table["score"].to_numpy()[order])


def _tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END_WORD]


def count_words(texts: DataFrame) -> DataFrame:
    """Counts of all words of the binary column ``utf8``, as ``word`` and ``n``; each text's end is an empty word."""
    def count(batch: pa.RecordBatch) -> list:
        counts: Counter = Counter()
        for t in batch.column(0).to_pylist():
            counts.update(_tokens(t))
        return [list(counts), list(counts.values())]

    return map_batches(texts.select("utf8"), "word binary, n long", count).groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all documents with models of those that are not ``held_out``.

    Returns for each row ``doc_id``, ``held_out``, ``n_tokens`` (words and the
    end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts) and ``score``
    (log10 probability by the byte model). A null text is empty; a null
    ``held_out`` counts as false. Without training texts all bytes are
    equally likely.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).cast("binary").alias("utf8"))
    training = rows.where("not held_out")
    words = stored(count_words(training), "words")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    space = tokens + 0.5 * (kinds + 1)
    frequent = words.where(F.col("n") >= max(1, tokens / COMMON_PARTS)).toArrow()
    context = docs.sparkSession.sparkContext
    grams = stored(gram_scores(stored(count_grams(rows), "grams")), "gram-scores")
    model, common = context.broadcast(common_grams(grams)), context.broadcast(
        dict(zip(frequent["word"].to_pylist(), np.log10((frequent["n"].to_numpy() + 0.5) / space).tolist())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in _slices(batches):
            texts = batch.column(2).to_pylist()
            sizes, base, rare = [], [], []
            for t in texts:
                own = _tokens(t)
                logs = [common.value.get(w) for w in own]
                sizes.append(len(own))
                base.append(sum(x for x in logs if x is not None))
                rare.append([w for w, x in zip(own, logs) if x is None])
            scores, others = model.value.score(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(range(row, row + len(batch)), pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(base, pa.float64()), pa.array(rare, pa.list_(pa.binary())),
                 pa.array(scores), others],
                names=["doc_id", "held_out", "row", "n_tokens", "base", "rare", "score", "others"])
            row += len(batch)

    schema = StructType([*rows.select("doc_id", "held_out").schema, *StructType.fromDDL(
        "row long, n_tokens long, base double, rare array<binary>, score double, others array<struct<gram: long, n: long>>")])
    scored = stored(rows.mapInArrow(score, schema), "scored")
    tail = (scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row")
            .agg(F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / space)).alias("tail"), F.count("n").alias("known"),
                 F.count("*").alias("rare")))
    others = (scored.select("row", F.inline("others")).join(grams.select("gram", F.col("score").alias("each")), "gram").groupBy("row")
              .agg(F.sum(F.col("n") * F.col("each")).alias("others")))
    rest = F.coalesce(tail.rare, F.lit(0))
    return scored.drop("rare", "others").join(tail, "row", "left").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - rest + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("tail", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("others", F.lit(0.0))).alias("score"))
