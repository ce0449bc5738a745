"""Write captured pages to WARC archives and read them back whole.

Archives are gzip files of WARC/1.1 records. A page equal to an earlier one
is written as a revisit, which only names that page. A large record is cut
into segments: the first has the number 1, the others are continuations that
name the first one's id, and the last gives the total length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored, with_row_key

#: Payloads below this size are always written in full.
REVISIT_BYTES = 100
SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4096

BREAK = b"\r\n"
GAP = b"\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
RECORD = ("record_id string, record_type string, refers_to string, segment_number int, origin_id string, "
          "total_length long, block binary, complete boolean")


def to_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> tuple[bytes, bool]:
    """The payload within chunked transfer framing, and whether the framing is whole."""
    parts, at = [], 0
    while True:
        end = body.find(BREAK, at)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return b"".join(parts), False
        n = int(size, 16)
        if n == 0:
            return b"".join(parts), True
        parts.append(body[end + 2:end + 2 + n])
        at = end + 2 + n + 2
        if body[at - 2:at] != BREAK:
            return b"".join(parts), False


def payload_of(block: bytes) -> tuple[bytes, bool]:
    """The payload of an HTTP response and whether it is whole."""
    head, gap, body = block.partition(GAP)
    if not gap:
        return b"", False
    if re.search(rb"(?im)^transfer-encoding:.*\bchunked\s*$", head):
        return from_chunks(body)
    return body, True


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"Content-Length: %d" % len(block) + GAP + block


def to_records(record_id: str, url: str | None, payload: bytes | None, refers_to: str | None, digest: str,
               segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The archive records of one page; a revisit if ``refers_to`` is given."""
    uri = re.sub(r"[\r\n]", " ", url) if url else None
    common = [("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if refers_to is not None:
        return [_record([("WARC-Type", "revisit"), ("WARC-Record-ID", f"<{record_id}>"),
                         ("WARC-Refers-To", f"<{refers_to}>"), *common], HTTP)]
    block = HTTP + to_chunks(payload or b"")
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        return [_record([("WARC-Type", "response"), ("WARC-Record-ID", f"<{record_id}>"), *common], block)]
    first = [("WARC-Type", "response"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Segment-Number", 1), *common]
    return [_record(first, parts[0])] + [
        _record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{record_id}:{i}>"), ("WARC-Segment-Number", i),
                 ("WARC-Segment-Origin-ID", f"<{record_id}>"),
                 ("WARC-Segment-Total-Length", len(block) if i == len(parts) else None)], part)
        for i, part in enumerate(parts[1:], 2)]


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record for each row of ``pages`` to gzip archives in the new folder ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is written in full and the others as revisits of it. A null
    payload is empty; repeated ids and rows each get a record of their own.
    """
    keyed = with_row_key(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html")))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"),
                    F.hex("__row_key__.file"), F.lit("-"), F.col("__row_key__.row").cast("string"))
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = keyed.select("page_id", "url", payload.alias("payload"), name.alias("name")).withColumn("digest", F.sha2("payload", 256))
    order = F.struct(F.col("page_id").isNull(), "page_id", "name")
    firsts = (rows.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.min(order)["name"].alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    joined = rows.join(stored(firsts, "payloads"), "digest", "left").select(
        "name", "url", F.when(F.col("first").isNull() | (F.col("first") == F.col("name")), F.col("payload")).alias("payload"),
        F.when(F.col("first") != F.col("name"), F.col("first")).alias("first"), "digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                columns = [c.to_pylist() for c in batch.slice(at, 200).columns]
                yield pa.RecordBatch.from_arrays([pa.array([r for row in zip(*columns) for r in to_records(*row)], pa.binary())], names=["value"])

    # records are bytes; the text writer puts the gap that ends a record after each
    (joined.mapInArrow(write, "value binary").select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", GAP.decode()).option("compression", "gzip").text(path))


class _Parser:
    """Takes an archive's bytes piece by piece and gives its records."""

    def __init__(self) -> None:
        self.data, self.need = bytearray(), 0

    def feed(self, piece: bytes) -> Iterator[tuple]:
        self.data += piece
        while len(self.data) >= self.need:
            start = _VERSION.search(self.data)
            end = self.data.find(GAP, start.start()) if start else -1
            if end < 0:
                self.need = len(self.data) + 1
                return
            fields = {}
            for line in bytes(self.data[start.end():end]).decode("utf-8", "replace").split("\r\n"):
                k, _, v = line.partition(":")
                fields[k.strip().lower()] = v.strip()
            size = int(fields.get("content-length") or 0)
            self.need = end + 4 + size
            if len(self.data) < self.need:
                self.fields, self.at = fields, end + 4
                return
            yield self._row(fields, bytes(self.data[end + 4:self.need]), True)
            del self.data[:self.need]
            self.need = 1

    def close(self) -> Iterator[tuple]:
        """The record that the archive breaks off in, if any."""
        if self.data.strip() and getattr(self, "fields", None) and self.need > len(self.data):
            yield self._row(self.fields, bytes(self.data[self.at:]), False)

    @staticmethod
    def _row(f: dict[str, str], block: bytes, complete: bool) -> tuple:
        number, total = f.get("warc-segment-number"), f.get("warc-segment-total-length")
        own, origin = f.get("warc-record-id", "").strip("<>"), f.get("warc-segment-origin-id", "").strip("<>")
        return (own, f.get("warc-type"), f["warc-refers-to"].strip("<>") if "warc-refers-to" in f else None,
                int(number) if number else None, (origin or own) if number else None, int(total) if total else None, block, complete)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``, segments apart; the last record of a broken archive is not ``complete``."""
    pieces = spark.read.option("lineSep", GAP.decode()).text(path).select("_metadata.file_path", F.col("value").cast("binary"))

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.string(), pa.int64(), pa.binary(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], k) for i, k in enumerate(kinds)],
                                          names=[c.split()[0] for c in RECORD.split(", ")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, parser, found, size = None, _Parser(), [], 0
        for batch in batches:
            for own, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if own != file:
                    found += parser.close()
                    file, parser = own, _Parser()
                for r in parser.feed(piece + GAP):
                    found.append(r)
                    size += len(r[6])
                if size > 4_000_000:
                    yield rows(found)
                    found, size = [], 0
        yield rows([*found, *parser.close()])

    return pieces.mapInArrow(parse, RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """Payloads of all records but continuations, as ``record_id``, ``record_type``, ``refers_to``, ``payload``, ``complete``.

    Segments are brought together by the id of the first, ordered by number
    and checked for gaps and total length. Transfer framing is removed. A
    record with a missing or surplus segment or broken framing is returned
    with what could be read and is not ``complete``. A repeated segment
    counts once. Only segmented records are shuffled.
    """
    schema = "record_id string, record_type string, refers_to string, payload binary, complete boolean"

    def row(parts: list[dict]) -> tuple:
        parts = list({p["segment_number"]: p for p in reversed(parts)}.values())[::-1]
        block = b"".join(p["block"] for p in parts)
        # a revisit repeats the headers only
        payload, whole = (b"", True) if parts[0]["record_type"] == "revisit" else payload_of(block)
        if parts[0]["segment_number"] is not None:
            whole &= [p["segment_number"] for p in parts] == list(range(1, len(parts) + 1)) and parts[-1]["total_length"] == len(block)
        return (parts[0]["origin_id"] or parts[0]["record_id"], parts[0]["record_type"], parts[0]["refers_to"], payload,
                whole and all(p["complete"] for p in parts))

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], k) for i, k in enumerate(kinds)],
                                          names=[c.split()[0] for c in schema.split(", ")])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        for batch in batches:
            found = []
            for at in range(len(batch)):
                part = {n: c[at].as_py() for n, c in zip(batch.schema.names, batch.columns)}
                if waiting and (part["origin_id"] is None or part["origin_id"] != waiting[0]["origin_id"]):
                    found.append(row(waiting))
                    waiting = []
                waiting.append(part)
            yield batch_of(found)
        if waiting:
            yield batch_of([row(waiting)])

    whole = records.where("segment_number is null")
    segments = records.where("segment_number is not null").repartition("origin_id").sortWithinPartitions("origin_id", "segment_number")
    return whole.mapInArrow(join, schema).union(segments.mapInArrow(join, schema))
