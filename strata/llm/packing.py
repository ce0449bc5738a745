"""Pack tokenised documents into training sequences by concatenation and cuts.

Every task tokenises its documents and notes where each starts within the
task. The tasks' totals then give each task its place in one endless row of
tokens, which is cut at every ``sequence_tokens``. Only the last sequence
can have room left.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

END_ID = 0
SEQUENCE_TOKENS = 1024

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL = "<|endoftext|>"
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{2000,}")


@lru_cache(maxsize=1)
def _encoding(ranks: str):
    import tiktoken
    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=table, special_tokens={SPECIAL: len(table)})


def encode(text: str | None, ranks: str) -> np.ndarray:
    """Token ids of a text, with the end id after them.

    The pattern can't split very long stretches of white space, so these are
    encoded apart: as one piece, but for the last character before a word.
    """
    encoding, ids, at = _encoding(ranks), [], 0
    for space in LONG_SPACE.finditer(text or ""):
        end = space.end()
        if end < len(text) and not text.startswith(SPECIAL, end):
            end -= 1
        ids += encoding.encode(text[at:space.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[space.start():end])
        at = end
    if text:
        ids += encoding.encode(text[at:], allowed_special="all")
    return np.array([*ids, END_ID], "<u4")


def pack(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text",
         sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the concatenated documents into sequences of ``sequence_tokens`` ids.

    ``rank_file`` is a byte-level BPE vocabulary as ranks (base64 token and
    rank on each line), readable by the driver. Returns one row per piece of
    a document: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence. A null or empty text
    is the end id alone. Repeated rows and ids are packed like any others.
    """
    with open(rank_file, encoding="ascii") as f:
        ranks = f.read()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [encode(t, ranks) for t in part.column(1).to_pylist()]
                sizes = np.array([len(x) for x in ids], np.int64)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([task] * len(part), pa.int32()), pa.array(starts), pa.array(sizes),
                     pa.array([x.tobytes() for x in ids], pa.binary())],
                    names=["doc_id", "task", "before", "doc_tokens", "ids"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = rows.select("doc_id").schema.add("task", "integer").add("before", "long").add("doc_tokens", "long").add("ids", "binary")
    tokens = stored(rows.mapInArrow(tokenise, schema), "tokens")
    # one row per task that read the documents, whatever their number
    totals = tokens.groupBy("task").agg(F.sum("doc_tokens").alias("total"))
    places = totals.select("task", (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias("place"))
    n = sequence_tokens
    placed = (tokens.join(F.broadcast(places), "task")
              .withColumn("first", F.col("place") + F.col("before")).withColumn("last", F.expr("first + doc_tokens")))
    pieces = F.expr(f"""
        transform(sequence(first div {n}, (last - 1) div {n}), s -> named_struct(
            'start', greatest(first, s * {n}) - first,
            'length', least(last, (s + 1) * {n}) - greatest(first, s * {n}),
            'ids', substring(ids, cast(4 * (greatest(first, s * {n}) - first) as int) + 1,
                             cast(4 * (least(last, (s + 1) * {n}) - greatest(first, s * {n})) as int)),
            'sequence_id', s,
            'offset', greatest(first, s * {n}) - s * {n}))""")
    return placed.select("doc_id", "doc_tokens", F.explode(pieces).alias("p")).select(
        "doc_id", "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset")
