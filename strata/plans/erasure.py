"""Erase the personal data of deleted customers from the change log and all tables made from it.

The erased log and tables are written to a new store that has no older
versions. Nothing is deleted here: whoever runs the old store removes it once
readers have moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.quality import valid_changes
from strata.operators.routing import typed_changes
from strata.operators.state import tombstones
from strata.plans.inputs import Inputs, keep_result
from strata.plans.reporting import rebuild
from strata.sources.raw_log import read_raw_log, write_raw_log
from strata.sources.store import TableStore, run_folder
from strata.spec import TableSpec

PERSONAL = ("name", "email", "phone")
_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
#: A JSON value: text, an object or a list without further levels, or a number or word.
_VALUE = rf'(?:{_TEXT}|\{{[^{{}}]*+\}}|\[[^\[\]]*+\]|[^\s",{{}}\[\]]++)'


def without_fields(image: Column, fields=PERSONAL) -> Column:
    """A row image as it was sent, but with null in the given fields; absent fields stay absent."""
    return F.regexp_replace(image, rf'"({"|".join(fields)})"\s*:\s*{_VALUE}', '"$1":null')


def erased_log(log: DataFrame, spec: TableSpec, due: DataFrame, fields=PERSONAL) -> DataFrame:
    """The log with ``fields`` null in both images of each of the table's records that has a key of ``due`` in either."""
    key = spec.key_columns[0]
    own, others = log.where(F.col("table") == spec.name), log.where(~F.col("table").eqNullSafe(spec.name))
    ids = [F.from_json(c, StructType([spec.schema[key]]))[key] for c in ("before_json", "after_json")]
    own = own.select("*", F.coalesce(*ids).alias("__id0"), F.coalesce(*reversed(ids)).alias("__id1"))
    for i in (0, 1):
        own = own.join(due.select(F.col(key).alias(f"__id{i}"), F.lit(True).alias(f"__due{i}")), f"__id{i}", "left")
    hit = F.col("__due0").isNotNull() | F.col("__due1").isNotNull()
    erased = [F.when(hit, without_fields(F.col(c), fields)).otherwise(F.col(c)).alias(c) if c in ("before_json", "after_json") else F.col(c)
              for c in log.columns]
    return own.select(*erased).unionByName(others)


def erased_rows(rows: DataFrame, key: str, due: DataFrame, fields=PERSONAL) -> DataFrame:
    """Stored rows with ``fields`` NULL where the key is in ``due``."""
    marked = rows.join(due.select(F.col(due.columns[0]).alias(key), F.lit(True).alias("__due")), key, "left")
    return marked.select(*[F.when(F.col("__due").isNull(), F.col(c)).alias(c) if c in fields else F.col(c) for c in rows.columns])


def erase_deleted(source: TableStore, target: TableStore, inp: Inputs, table: str = "customers", fields=PERSONAL) -> None:
    """Copy a store, without the personal data of the table's deleted keys.

    A key is due if its newest valid change is a delete. Copying an erased
    store again changes nothing.
    """
    log = read_raw_log(source)
    spec = inp.registry[table]
    key = spec.key_columns[0]
    due = keep_result(tombstones(valid_changes(typed_changes(log, spec), spec), spec).select(key))
    write_raw_log(target, erased_log(log, spec, due, fields))
    personal = {spec.name, f"{spec.name}_state", f"{spec.name}_changes", f"quarantine/{spec.name}"}
    names = ["load_stats", *(t for n in inp.registry for t in (n, f"{n}_state", f"{n}_changes", f"quarantine/{n}"))]
    for name in names:
        stored = source.read(name)
        if stored is not None:
            target.write(name, erased_rows(stored, key, due, fields) if name in personal else stored)


def customer_images(log: DataFrame) -> DataFrame:
    """Each image of the customers records in a log, text as it was sent."""
    fields = "id int, name string, email string, city string, tier string, phone string"
    images = F.explode(F.array(*[F.struct(F.lit(side).alias("image"), F.col(f"{side}_json").alias("json")) for side in ("before", "after")]))
    rows = log.where(F.col("table") == "customers").select("op", "ts_ms", "lsn", images.alias("i")).where("i.json IS NOT NULL")
    return rows.select("op", "ts_ms", "lsn", "i.image", F.from_json("i.json", fields).alias("row")).select("op", "ts_ms", "lsn", "image", "row.*")


def personal_data_erasure(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The customers images that are left in the log after the deleted customers' personal data is erased."""
    inp = Inputs(spark, folder)
    root = store_root or run_folder(spark, "erasure")
    source, target = TableStore(spark, f"{root}/before"), TableStore(spark, f"{root}/after")
    rebuild(spark, inp, source)
    erase_deleted(source, target, inp)
    return customer_images(read_raw_log(target))
