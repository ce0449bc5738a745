"""Decode bus records and archive lines into the raw change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.envelope import RAW_LOG_COLUMNS, RAW_LOG_SCHEMA, header_fields, parse_envelope, parse_source, parsed_once

# Transport columns of a bus record and their names in the log.
_TRANSPORT = [("topic", "topic"), ("partition", "partition"), ("offset", "offset"), ("timestamp", "kafka_ts")]


def decode_records(records: DataFrame, value_col: str = "value", keep=()) -> DataFrame:
    """Decode envelopes, keeping whichever transport columns the input has.

    ``value`` may be binary (a Kafka read) or string (a text file). One row
    out per row in; a value that is not a JSON object keeps its row with
    NULL header fields. Columns named in ``keep`` are carried along first.
    """
    present = set(records.columns)
    carried = [*keep, *[dst for src, dst in _TRANSPORT if src in present]]
    transport = [F.col(src).alias(dst) for src, dst in _TRANSPORT if src in present]
    parsed = records.select(*[F.col(c) for c in keep], *transport, parsed_once(parse_envelope(F.col(value_col))).alias("__e"))
    parsed = parsed.select(*carried, "__e", parsed_once(parse_source(F.col("__e"))).alias("__source"))
    return parsed.select(*carried, *header_fields(F.col("__e"), F.col("__source")))


def as_raw_log(decoded: DataFrame) -> DataFrame:
    """Conform a decoded frame to the raw-log schema, missing transport columns as NULL."""
    cols = []
    for f in RAW_LOG_SCHEMA.fields:
        if f.name in decoded.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return decoded.select(*cols)


def change_log(bus_records: DataFrame | None, archive_lines: DataFrame | None,
               topic_pattern: str) -> DataFrame:
    """The decoded log of both inputs: subscribed bus records plus every archive line."""
    parts = []
    if bus_records is not None:
        parts.append(as_raw_log(decode_records(bus_records.filter(F.col("topic").rlike(topic_pattern)))))
    if archive_lines is not None:
        parts.append(as_raw_log(decode_records(archive_lines.select("value"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*RAW_LOG_COLUMNS)
