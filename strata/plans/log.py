"""Jobs on the raw change log: decode, land, store, deduplicate, compact, profile, encode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.functions.envelope import RAW_LOG_COLUMNS, chosen_image, encode_envelope
from strata.operators.decode import as_raw_log, decode_records
from strata.operators.state import snapshot
from strata.plans.inputs import Inputs
from strata.sources.archive import read_archive_text
from strata.sources.raw_log import compact_raw_log, read_raw_log, write_raw_log
from strata.sources.store import TableStore, run_folder
from strata.spec import Registry

NUMERIC_TYPES = ("int", "bigint", "smallint", "tinyint", "double", "float")


def bus_record_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribed bus records decoded into header fields with their transport metadata."""
    inp = Inputs(spark, folder)
    return inp.decoded_bus().select(*RAW_LOG_COLUMNS)


def archive_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive line decoded, keyed by file name and line number."""
    inp = Inputs(spark, folder)
    lines = inp.archive_lines()
    return decode_records(lines, keep=("file_name", "line_no")).select(
        "file_name", "line_no",
        *[c for c in RAW_LOG_COLUMNS if c not in ("topic", "partition", "offset", "kafka_ts")])


def land_archive_text(spark: SparkSession, archive_path: str, store_root: str | None = None,
                      glob: str | None = "*.jsonl") -> DataFrame:
    """Text scan of a JSON-lines archive into the raw log; returns the stored log.

    One row per line, empty and broken lines included; transport columns
    are NULL. The log is published as a new version (an overwrite for
    readers) partitioned by table and day.
    """
    store = TableStore(spark, store_root or run_folder(spark, "landing"))
    lines = read_archive_text(spark, archive_path, glob)
    write_raw_log(store, as_raw_log(decode_records(lines)))
    return read_raw_log(store)


def raw_log_roundtrip(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Write the decoded log of both sources partitioned by table and day; read it back."""
    inp = Inputs(spark, folder)
    store = TableStore(spark, store_root or run_folder(spark, "raw-log"))
    write_raw_log(store, inp.log())
    return read_raw_log(store)


def canonical_json(text: Column) -> Column:
    """A comparable form of a JSON object's text: its fields sorted by name.

    Two images with the same fields and values compare equal whatever their
    field order; a number and its quoted form differ. Text that does not
    parse stands for itself.
    """
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def raw_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct change of the decoded log, with the number of copies.

    Copies agree on ``op, ts_ms, table, lsn`` and on the parsed images. The
    grouping is partially aggregated before its shuffle, so a change
    delivered many times costs one row per map task.
    """
    log = Inputs(spark, folder).log()
    keyed = log.withColumn("__b", canonical_json(F.col("before_json"))).withColumn(
        "__a", canonical_json(F.col("after_json")))
    return (keyed.groupBy("table", "op", "ts_ms", "lsn", "__b", "__a")
            .agg(F.first("before_json").alias("before_json"), F.first("after_json").alias("after_json"),
                 F.first("ingest_date").alias("ingest_date"), F.count(F.lit(1)).alias("copies"))
            .select("table", "op", "ts_ms", "lsn", "before_json", "after_json", "ingest_date", "copies"))


def raw_log_compact(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Land the log as arriving batches do (many small files), then compact it; read back."""
    inp = Inputs(spark, folder)
    store = TableStore(spark, store_root or run_folder(spark, "compact"))
    log = inp.log()
    # As batches land: files split by source and arrival, not by partition.
    write_raw_log(store, log, version=0, rebalance=False)
    compact_raw_log(store)
    return read_raw_log(store)


def _key_value(registry: Registry, image: Column, table: Column) -> Column:
    """The first key column of the image, read by each table's declared type, as bigint."""
    out = None
    for spec in registry.values():
        key = spec.key_columns[0]
        field = spec.schema[key]
        parsed = F.from_json(image, StructType([field]))[key].cast("bigint")
        out = (F.when(table == F.lit(spec.name), parsed) if out is None
               else out.when(table == F.lit(spec.name), parsed))
    return out


def routable_with_ids(inp: Inputs, log: DataFrame | None = None) -> DataFrame:
    """Routable log entries of registry tables with the key of their chosen image as ``id``."""
    log = log if log is not None else inp.log()
    image = chosen_image(F.col("op"), F.col("before_json"), F.col("after_json"))
    return (log.filter(F.col("table").isin(list(inp.registry)))
            .withColumn("id", _key_value(inp.registry, image, F.col("table"))))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Payload fields the registry does not declare, or whose values do not fit the declared type.

    ``undeclared``: the image has a field absent from the table's schema
    (names compare case-sensitively). ``mistyped``: a declared numeric field
    holds a non-NULL value that does not read as a number of that type (a
    quoted number counts). ``events`` is the number of entries showing it.
    """
    inp = Inputs(spark, folder, share_log=True)
    log = inp.log()
    image = chosen_image(F.col("op"), F.col("before_json"), F.col("after_json"))
    parts = []
    for spec in inp.registry.values():
        declared = F.array(*[F.lit(c) for c in spec.payload_columns])
        rows = log.filter(F.col("table") == F.lit(spec.name)).select(image.alias("img"))
        extra = (rows.select(F.explode(F.array_except(F.json_object_keys("img"), declared)).alias("field"))
                 .groupBy("field").agg(F.count(F.lit(1)).alias("events"))
                 .select(F.lit(spec.name).alias("table"), "field", F.lit("undeclared").alias("kind"), "events"))
        parts.append(extra)
        numeric = [f for f in spec.schema.fields if f.dataType.simpleString() in NUMERIC_TYPES]
        if numeric:
            as_text = StructType([StructField(f.name, StringType()) for f in numeric])
            typed = StructType(numeric)
            probe = rows.select(F.from_json("img", as_text).alias("t"), F.from_json("img", typed, {"allowNonNumericNumbers": "false"}).alias("v"))
            counts = probe.agg(*[
                F.count_if(F.col("t")[f.name].isNotNull() & F.col("v")[f.name].isNull()).alias(f.name)
                for f in numeric])
            entries = F.array(*[F.struct(F.lit(f.name).alias("field"), F.col(f.name).alias("events"))
                                for f in numeric])
            parts.append(counts.select(F.explode(entries).alias("e"))
                         .filter(F.col("e.events") > 0)
                         .select(F.lit(spec.name).alias("table"), "e.field", F.lit("mistyped").alias("kind"),
                                 "e.events"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode_snapshot(spark: SparkSession, folder: str, table: str = "products",
                    ts_ms: int = 1748736000000, lsn: int = 0) -> DataFrame:
    """Current rows of a table as snapshot envelopes (``op`` 'r'); ``id, value``."""
    inp = Inputs(spark, folder)
    spec = inp.registry[table]
    rows = snapshot(inp.valid(table), spec)
    key = spec.key_columns[0]
    after = F.struct(*[F.col(c) for c in spec.payload_columns])
    value = encode_envelope(spec.name, F.lit("r"), after, None, F.lit(ts_ms), F.lit(lsn))
    return rows.select(F.col(key).alias("id"), value.alias("value"))


def encode_products(spark: SparkSession, folder: str) -> DataFrame:
    """Current products as snapshot envelopes."""
    return encode_snapshot(spark, folder, "products")



def bus_offsets_check(spark: SparkSession, folder: str, starting_offsets: str = "earliest",
                      fail_on_data_loss: bool = True) -> DataFrame:
    """Offsets the bus still holds per topic partition against those an ingest would request.

    ``starting_offsets`` is ``earliest``, ``latest`` or a JSON object in the
    bus's own form, ``{"topic": {"partition": offset}}`` (-2 earliest, -1
    latest). With ``fail_on_data_loss`` (the default) requested offsets that
    were already removed stop the job with
    :class:`strata.sources.bus.DataLossError`; otherwise the gap is reported.
    """
    import json

    from strata.sources.bus import check_data_loss, offset_availability

    inp = Inputs(spark, folder)
    records = inp.subscribed_records()
    requested = None
    if starting_offsets not in ("earliest", "latest"):
        rows = [(t, int(p), int(o)) for t, parts in json.loads(starting_offsets).items()
                for p, o in parts.items() if int(o) >= 0]
        requested = spark.createDataFrame(rows, "topic string, `partition` int, requested bigint")
    avail = offset_availability(records, requested)
    if starting_offsets == "latest":
        avail = avail.withColumn("requested", F.col("latest") + F.lit(1))
    return check_data_loss(avail, fail_on_data_loss)
