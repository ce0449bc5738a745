"""Quality rules on documents, among them lines that a host repeats over many documents.

A line counts as boilerplate of a host if enough different documents of that
host hold it. Lines are compared in lower case, with single spaces and with
every digit as 0. Exact copies of a text count as one document, so copying a
document does not turn its own lines into boilerplate.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.blocking import join_few
from strata.llm.tables import map_batches, stored, with_row_key

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Documents of a host above which a line is boilerplate.
MIN_DOCUMENTS = 20
#: Share of its words that a document must keep when boilerplate is gone.
MIN_LEFT = 0.3

_FOLD = bytes(48 if 48 <= b < 58 else b + 32 if 65 <= b < 91 else b for b in range(256))


def line_hash(line: bytes) -> int | None:
    """Signed hash of the normalised line; None for a line without words."""
    words = line.translate(_FOLD).split()
    if not words:
        return None
    h = xxhash.xxh64_intdigest(b" ".join(words))
    return h - 2**64 if h >= 2**63 else h


def boilerplate(docs: DataFrame, host: str = "source", text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Hashes of the boilerplate lines that each text holds, as ``host``, ``doc`` (the text's hash) and array ``lines``.

    A line is boilerplate if over ``min_documents`` different documents of
    the host hold it. Texts without such a line are left out.
    """
    rows = docs.select(F.col(host).cast("string").alias("host"), F.xxhash64(text).alias("doc"),
                       F.col(text).cast("binary").alias("utf8")).where("utf8 is not null")

    def hashes(batch: pa.RecordBatch) -> list:
        return [batch.column(0), batch.column(1),
                [list({line_hash(x) for x in t.split(b"\n")} - {None}) for t in batch.column(2).to_pylist()]]

    lines = stored(map_batches(rows, "host string, doc long, lines array<long>", hashes), "lines")
    held = lines.select("host", "doc", F.explode("lines").alias("line")).distinct()
    common = stored(held.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > min_documents)
                    .select(F.col("host").alias("common_host"), F.col("line").alias("common_line")), "common-lines")
    found = held.join(common, F.col("host").eqNullSafe(F.col("common_host")) & (F.col("line") == F.col("common_line")))
    return stored(found.groupBy("host", "doc").agg(F.collect_list("line").alias("lines")), "boilerplate")


def measures(text: str | None, common: set[int], min_left: float = MIN_LEFT) -> tuple:
    """Figures and verdict for one text, then the text without the lines in ``common``."""
    text = text or ""
    utf8 = text.encode()
    words = utf8.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated: set[int] = set()
    counts = Counter(windows)
    if len(counts) < len(windows):
        for i, w in enumerate(windows):
            if counts[w] > 1:
                repeated.update((i, i + 1, i + 2))
    lines = utf8.split(b"\n")
    full = [x for x in lines if x.strip()]
    left, chars = len(words), len(text) - sum(map(text.count, SPACES))
    if common:
        kept = [x for x in lines if line_hash(x) not in common]
        if len(kept) < len(lines):
            left = sum(len(x.split()) for x in kept)
            text = b"\n".join(kept).decode()
    failed = len(words) < MIN_WORDS or 100 * len(repeated) > 50 * len(words)
    return (len(words), chars, sum(map(utf8.count, SYMBOLS.encode())), len(full) - len(set(full)), len(repeated), failed,
            not failed and left >= min_left * len(words), text)


FIGURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
           "base_failed": "boolean", "kept": "boolean"}


def line_words(text: str | None) -> dict[int, int]:
    """For the hash of each normalised line of a text, the words that such lines hold in it."""
    found: Counter = Counter()
    for line in (text or "").encode().split(b"\n"):
        h = line_hash(line)
        if h is not None:
            found[h] += len(line.split())
    return found


def quality_report(docs: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text",
                   min_documents: int = MIN_DOCUMENTS, min_left: float = MIN_LEFT) -> DataFrame:
    """Figures and verdict for each row of ``docs``.

    ``n_words`` words between ASCII white space; ``word_chars`` their code
    points; ``n_symbols`` characters of ``#*$%&|<>``; ``n_dup_lines`` lines
    equal to an earlier one; ``n_repeat_words`` words in three-word windows
    that occur twice or more. ``base_failed`` for fewer than 50 words or over
    half of them repeated. ``kept`` is false if that failed or if less than
    30 % of the words are left without the host's boilerplate. A null text
    is empty and fails; rows with a null host share one host.

    Texts are read once. What boilerplate takes from them is summed from the
    hashes and sizes of their lines, so no text is shuffled.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).cast("string").alias("host"), F.xxhash64(text).alias("doc"), F.col(text).alias("text"))
    figures = [(name, kind) for name, kind in FIGURES.items() if name != "kept"]
    schema = StructType([*rows.schema.fields[:3], *StructType.fromDDL(
        ", ".join(f"{name} {kind}" for name, kind in figures) + ", lines array<struct<line: long, words: long>>")])

    def scan(batch: pa.RecordBatch) -> list:
        texts = batch.column(3).to_pylist()
        found = [measures(t, set()) for t in texts]
        lines = [[{"line": h, "words": n} for h, n in line_words(t).items()] for t in texts]
        return [*batch.columns[:3], *[[row[i] for row in found] for i in range(len(figures))], lines]

    scanned = stored(map_batches(rows, schema, scan), "scanned")
    # copies of a text count once
    lines = stored(scanned.groupBy("host", "doc").agg(F.any_value("lines").alias("lines")).select("host", "doc", F.inline("lines")), "lines")
    common = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > min_documents)
    common = stored(common.select(F.col("host").alias("common_host"), F.col("line").alias("common_line")), "common-lines")
    removed = (lines.join(common, F.col("host").eqNullSafe(F.col("common_host")) & (F.col("line") == F.col("common_line")))
               .groupBy(F.col("host").alias("own_host"), F.col("doc").alias("own_doc")).agg(F.sum("words").alias("removed")))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return (scanned.join(stored(removed, "removed"), F.col("host").eqNullSafe(F.col("own_host")) & (F.col("doc") == F.col("own_doc")), "left")
            .select("doc_id", *[name for name, _ in figures], (~F.col("base_failed") & (left >= min_left * F.col("n_words"))).alias("kept")))


def clean_documents(docs: DataFrame, host: str = "source", text: str = "text", **limits) -> DataFrame:
    """The documents that pass, without their host's boilerplate lines; other columns stay.

    A null or empty text has too few words, so its document goes. Only texts
    that hold boilerplate are shuffled.
    """
    columns, at = docs.columns, docs.columns.index(text)
    keyed = with_row_key(docs)
    common = boilerplate(docs, host, text, **limits).withColumnsRenamed({"host": "common_host", "doc": "common_doc"})
    own = keyed.select("__row_key__", F.col(host).cast("string").alias("own_host"), F.xxhash64(text).alias("own_doc"))
    held = own.join(common, F.col("own_host").eqNullSafe(F.col("common_host")) & (F.col("own_doc") == F.col("common_doc")))
    held = stored(held.select("__row_key__", F.col("lines").alias("__common__")), "held")
    joined = join_few(keyed, held, "__row_key__").select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)], "__common__")
    schema = StructType(joined.schema.fields[:-1]).add("kept", "boolean").add("clean_text", "string")

    def compute(batch: pa.RecordBatch) -> list:
        found = [measures(t, set(c or ())) for t, c in zip(batch.column(at).to_pylist(), batch.column(len(columns)).to_pylist())]
        return [*batch.columns[:-1], *[[row[i] for row in found] for i in (-2, -1)]]

    found = map_batches(joined, schema, compute).where("kept")
    return found.select(*[F.col("clean_text" if i == at else f"c{i}").alias(c) for i, c in enumerate(columns)])
