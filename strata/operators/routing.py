"""Route one table out of the multiplexed log and type its row images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.envelope import chosen_image, parsed_once
from strata.spec import Registry, TableSpec

CHANGE_COLUMNS = ["op", "ts_ms", "lsn"]


def typed_changes(log: DataFrame, spec: TableSpec) -> DataFrame:
    """``op, ts_ms, lsn`` and the payload columns of one table's changes.

    Routing is by ``source.table``. The image is ``before`` for a delete and
    ``after`` otherwise, read by the declared payload schema: unknown fields
    are ignored, and a missing, quoted or mistyped value becomes NULL while
    its siblings survive. One row per envelope; repeated envelopes repeat.
    """
    image = chosen_image(F.col("op"), F.col("before_json"), F.col("after_json"))
    return typed_images(log.filter(F.col("table") == F.lit(spec.name)), image, spec)


def typed_images(rows: DataFrame, image: Column, spec: TableSpec, keep=()) -> DataFrame:
    """``rows`` with the payload columns of a row image; columns named in ``keep`` stay behind them."""
    parsed = rows.select(*CHANGE_COLUMNS, *keep, parsed_once(F.from_json(image, spec.schema, {"allowNonNumericNumbers": "false"})).alias("__row"))
    return parsed.select(*CHANGE_COLUMNS, *[F.col("__row")[c].alias(c) for c in spec.payload_columns], *keep)


def unroutable(log: DataFrame, registry: Registry) -> DataFrame:
    """Log entries no table takes: ``reason`` 'malformed' (no table) or 'unknown_table'."""
    known = list(registry.keys())
    reason = (F.when(F.col("table").isNull(), F.lit("malformed"))
              .when(~F.col("table").isin(known), F.lit("unknown_table")))
    return log.withColumn("reason", reason).filter(F.col("reason").isNotNull())
