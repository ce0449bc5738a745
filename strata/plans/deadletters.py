"""Repair quarantined changes, check them again and merge those that now pass.

The quarantine keeps the image of a rejected change as it was sent, so a
repair starts from the original text, and a change that still fails stays as
it was.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.envelope import chosen_image
from strata.operators.quality import DQ_FAILURES, split_valid, tag_failures
from strata.operators.routing import CHANGE_COLUMNS, typed_images
from strata.operators.state import live_rows, merge_changes, state_with_tombstones
from strata.plans.inputs import Inputs
from strata.sources.store import TableStore, run_folder
from strata.spec import TableSpec

IMAGE = "image"
REPAIRED = "repaired"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def unquoted_numbers(image: Column, fields: list[str]) -> Column:
    """A row image in which numbers sent as text are numbers in the given fields."""
    return F.regexp_replace(image, rf'"({"|".join(fields)})"\s*:\s*"({_NUMBER})"', '"$1":$2')


def repaired_orders(rejected: DataFrame, spec: TableSpec) -> DataFrame:
    """Rejected orders changes read again with unquoted numbers, and statuses in lower case without outer spaces."""
    images = rejected.select(*CHANGE_COLUMNS, IMAGE, unquoted_numbers(F.col(IMAGE), ["customer_id", "total_amount"]).alias("mended"))
    typed = typed_images(images, F.col("mended"), spec, keep=[IMAGE])
    return typed.withColumn("status", F.translate(F.btrim("status", F.lit(" ")), _UPPER, _LOWER))


def store_with_origin(log: DataFrame, store: TableStore, spec: TableSpec) -> None:
    """Fold a table's changes into stored state, and quarantine the rejected ones with their images."""
    image = chosen_image(F.col("op"), F.col("before_json"), F.col("after_json"))
    rows = log.where(F.col("table") == spec.name).select(*CHANGE_COLUMNS, image.alias(IMAGE))
    valid, rejected = split_valid(tag_failures(typed_images(rows, F.col(IMAGE), spec, keep=[IMAGE]), spec))
    store.write(f"{spec.name}_state", state_with_tombstones(valid.drop(IMAGE), spec).withColumn(REPAIRED, F.lit(False)))
    store.write(f"dead_letters/{spec.name}", rejected.select(*CHANGE_COLUMNS, IMAGE, F.concat_ws(",", DQ_FAILURES).alias(DQ_FAILURES)))


def replay_dead_letters(store: TableStore, spec: TableSpec, repair) -> None:
    """Merge quarantined changes that pass once repaired; the others stay quarantined as they were sent.

    Changes are merged by change order, so they never overwrite a newer one
    or revive a deleted row. The state is stored first: after a failure in
    between, a further run merges the same changes again and alters nothing.
    """
    name = f"dead_letters/{spec.name}"
    letters = store.read(name)
    passed, failed = split_valid(tag_failures(repair(letters, spec), spec))
    with_origin = replace(spec, payload_ddl=f"{spec.payload_ddl}, {REPAIRED} BOOLEAN")
    state = store.read(f"{spec.name}_state")
    store.write(f"{spec.name}_state", merge_changes(state, passed.withColumn(REPAIRED, F.lit(True)), with_origin))
    store.write(name, failed.select(*CHANGE_COLUMNS, IMAGE, F.concat_ws(",", DQ_FAILURES).alias(DQ_FAILURES)))


def replayed_orders(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Current orders after the quarantined changes are repaired and replayed, and which rows come from one."""
    inp = Inputs(spark, folder)
    spec = inp.registry["orders"]
    store = TableStore(spark, store_root or run_folder(spark, "dead-letters"))
    store_with_origin(inp.log(), store, spec)
    replay_dead_letters(store, spec, repaired_orders)
    return live_rows(store.read("orders_state"), replace(spec, payload_ddl=f"{spec.payload_ddl}, {REPAIRED} BOOLEAN"))
