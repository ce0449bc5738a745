"""Column expressions for change envelopes.

An envelope is one JSON object per row change::

    {"before": {...}|null, "after": {...}|null,
     "source": {"table": ..., "lsn": ..., ...}, "op": "c|r|u|d", "ts_ms": N}

Decoding parses the text once with :func:`pyspark.sql.functions.from_json`.
``before`` and ``after`` are declared as strings, which makes Spark keep each
row image as JSON text (schema-on-read: a new source column never breaks the
log). ``ts_ms`` and ``lsn`` are declared as strings and cast with
``try_cast`` so that a number sent as a quoted string is still accepted and
anything else becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Header fields read from every envelope; row images stay JSON text.
ENVELOPE_HEADER = StructType([
    StructField("op", StringType()),
    StructField("ts_ms", StringType()),
    StructField("before", StringType()),
    StructField("after", StringType()),
    StructField("source", StringType()),
])
_SOURCE = StructType([StructField("table", StringType()), StructField("lsn", StringType())])

# Column order of the raw change log.
RAW_LOG_COLUMNS = [
    "topic", "partition", "offset", "kafka_ts",
    "op", "ts_ms", "table", "lsn", "before_json", "after_json", "ingest_date",
]

RAW_LOG_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("kafka_ts", TimestampType()),
    StructField("op", StringType()),
    StructField("ts_ms", LongType()),
    StructField("table", StringType()),
    StructField("lsn", LongType()),
    StructField("before_json", StringType()),
    StructField("after_json", StringType()),
    StructField("ingest_date", DateType()),
])

MS_PER_DAY = 86_400_000


CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = StructType([StructField("envelope", ENVELOPE_HEADER), StructField(CORRUPT, StringType())])


def parse_envelope(value: Column) -> Column:
    """Struct of the envelope's header fields, plus ``_corrupt_record`` holding text that did not parse.

    A truncated line keeps whatever fields were read before the break, so
    :func:`header_fields` uses the corrupt-record column to null them all.
    The text is parsed as the field of an object: alone, the parser would
    stop at the end of a first object and accept any text behind it. It must
    also be the only item of a list, so that it cannot add fields of its own.
    """
    text = value.cast("string")
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(single, F.from_json(F.concat(F.lit('{"envelope":'), text, F.lit("}")), _PARSE_SCHEMA,
                                      {"columnNameOfCorruptRecord": CORRUPT}))


def may_name(value: Column, table: str) -> Column:
    """Whether the text of an envelope may name ``table``; it takes no parse.

    Letters, digits and underscores stand in JSON text as they are or as
    ``\\u`` escapes. A table with other characters in its name may be named anywhere.
    """
    if not table.isidentifier():
        return F.lit(True)
    text = value.cast("string")
    return F.contains(text, F.lit(table)) | F.contains(text, F.lit("\\u"))


def parsed_once(parsed: Column) -> Column:
    """``parsed``, computed once per row however many later columns and filters read it.

    Spark moves a filter below the projection it reads from and then repeats
    the parse for each field that the filter names. It moves none below an
    exploded array. Like any exploded column, select it once per projection.
    """
    return F.explode(F.array(parsed))


def long_or_null(text: Column) -> Column:
    """A whole number written as a JSON number or a quoted string, else NULL."""
    return text.try_cast("bigint")


def in_calendar(ms: Column) -> Column:
    """Whether an epoch-millisecond instant lies in the years 1 to 9999."""
    return ms.between(-62_135_596_800_000, 253_402_300_799_999)


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond instant, independent of the session zone.

    NULL outside the years 1 to 9999, as for a time sent in nanoseconds.
    """
    return F.when(in_calendar(ms), F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).try_cast("int")))


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp (exact, unlike dividing by 1000 and casting); NULL outside years 1 to 9999."""
    return F.timestamp_millis(F.when(in_calendar(ms), ms))


def decoded_columns(value: Column) -> list[Column]:
    """The seven decoded header columns of the raw log for an envelope column.

    Every column refers to the parse of ``value``; when selecting them from a
    DataFrame prefer :func:`header_fields` over a parsed struct column, so the
    text is parsed once per row rather than once per field.
    """
    e = parse_envelope(value)
    return header_fields(e, parse_source(e))


def whole_field(e: Column, name: str) -> Column:
    """A header field of a parsed envelope; NULL when the text is not a whole JSON object."""
    return F.when(e[CORRUPT].isNull(), e["envelope"][name])


def parse_source(e: Column) -> Column:
    """Struct of the table and lsn that the ``source`` of a parsed envelope names.

    Spark parses the text again for each field read from here, so like the
    envelope it belongs into a column of its own (:func:`parsed_once`).
    """
    return F.from_json(whole_field(e, "source"), _SOURCE)


def header_fields(e: Column, source: Column) -> list[Column]:
    """The seven decoded header columns from a parsed envelope (:func:`parse_envelope`) and its source (:func:`parse_source`).

    Every column is NULL when the text is not a whole JSON object. A
    ``source`` that is no object leaves only table and lsn NULL.
    """
    ts = long_or_null(whole_field(e, "ts_ms"))
    return [
        whole_field(e, "op").alias("op"),
        ts.alias("ts_ms"),
        source["table"].alias("table"),
        long_or_null(source["lsn"]).alias("lsn"),
        whole_field(e, "before").alias("before_json"),
        whole_field(e, "after").alias("after_json"),
        utc_date_of_millis(ts).alias("ingest_date"),
    ]


def chosen_image(op: Column, before_json: Column, after_json: Column) -> Column:
    """The row image that describes a change: ``before`` for a delete, else ``after``."""
    return F.when(op == F.lit("d"), before_json).otherwise(after_json)


def encode_envelope(table: str, op: Column, after: Column | None, before: Column | None,
                    ts_ms: Column, lsn: Column) -> Column:
    """JSON text of one envelope; the inverse of decoding.

    ``after`` and ``before`` are struct columns (row images) or None for an
    absent image. NULL fields are written as JSON ``null``.
    """
    null_image = F.lit(None)
    body = F.struct(
        (before if before is not None else null_image).alias("before"),
        (after if after is not None else null_image).alias("after"),
        F.struct(F.lit(table).alias("table"), lsn.cast("bigint").alias("lsn")).alias("source"),
        op.alias("op"),
        ts_ms.cast("bigint").alias("ts_ms"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})
