"""Decoding envelopes into the raw log and typing row images."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from strata.functions.envelope import decoded_columns, encode_envelope, may_name
from strata.operators.decode import as_raw_log, decode_records
from strata.operators.routing import typed_changes, unroutable
from tests.conftest import CUSTOMERS


def envelope(op, ts, lsn, table="customers", after=None, before=None):
    return json.dumps({"before": before, "after": after, "source": {"table": table, "lsn": lsn},
                       "op": op, "ts_ms": ts})


def test_only_a_delete_reads_the_image_before(spark):
    # Each record has both images, so that a wrong choice shows.
    old, new = {"id": 64, "tier": "silver"}, {"id": 64, "tier": "gold"}
    lines = [envelope(op, 500, n, after=new, before=old) for n, op in enumerate("rcud")]
    log = decode_records(spark.createDataFrame([(v,) for v in lines], "value string"))
    rows = typed_changes(log, CUSTOMERS).orderBy("lsn").collect()
    assert [(r.op, r.id, r.tier) for r in rows] == [("r", 64, "gold"), ("c", 64, "gold"), ("u", 64, "gold"), ("d", 64, "silver")]


def test_only_a_single_whole_object_is_an_envelope(spark):
    # Made-up records: a source that is text, then values that are no object or more than one.
    whole = envelope("u", 9, 3, after={"id": 1})
    odd = json.dumps({"op": "u", "ts_ms": 9, "source": "shop", "after": {"id": 2}})
    lines = [whole, f" {whole}\n", odd, whole + '{"op":', whole + whole, f"[{whole}]", '"text"', "7", "null", None]
    rows = decode_records(spark.createDataFrame([(n, v) for n, v in enumerate(lines)], "offset int, value string")).collect()
    found = [(r.op, r.ts_ms, r.table, r.lsn, r.after_json) for r in sorted(rows, key=lambda r: r.offset)]
    assert found[:3] == [("u", 9, "customers", 3, '{"id":1}')] * 2 + [("u", 9, None, None, '{"id":2}')]
    assert found[3:] == [(None,) * 5] * 7


def test_malformed_and_quoted_values(spark):
    # Made-up envelopes: a truncated line, an empty line, a quoted ts_ms, a quoted id.
    lines = ['{"before":null,"aft', "",
             '{"op":"c","ts_ms":"1700","source":{"table":"customers","lsn":5},"after":{"id":"7","email":"a@b.co"}}',
             '{"op":"c","ts_ms":12.5,"source":{"table":"carts","lsn":1},"after":{"id":1}}']
    log = as_raw_log(decode_records(spark.createDataFrame([(v,) for v in lines], "value string")))
    rows = log.collect()
    assert len(rows) == 4
    assert rows[0].op is None and rows[0].table is None and rows[0].ts_ms is None
    assert rows[1].table is None
    assert rows[2].ts_ms == 1700 and rows[2].lsn == 5
    typed = typed_changes(log, CUSTOMERS).collect()
    assert len(typed) == 1 and typed[0].id is None and typed[0].email == "a@b.co"
    from strata.spec import Registry
    reg = Registry({"customers": CUSTOMERS})
    reasons = sorted((r.reason, r.table) for r in unroutable(log, reg).collect())
    assert reasons == [("malformed", None), ("malformed", None), ("unknown_table", "carts")]


def test_binary_values_and_missing_metadata(spark):
    value = envelope("c", 5, 1, after={"id": 3}).encode()
    df = spark.createDataFrame([(bytearray(value), "t", 0)], "value binary, topic string, partition int")
    out = decode_records(df)
    assert out.columns[:2] == ["topic", "partition"] and "offset" not in out.columns
    assert out.first().ts_ms == 5


def test_encode_then_decode_round_trip(spark):
    rows = spark.createDataFrame(
        [(1, "Ann O'Neil", None, "Pune", "gold", "2024-01-01T00:00:00Z", None),
         (2, "Zoë \"Q\"", "z@x.org", None, None, None, None)], CUSTOMERS.schema)
    after = F.struct(*[F.col(c) for c in CUSTOMERS.payload_columns])
    enc = rows.select(encode_envelope("customers", F.lit("r"), after, None, F.lit(9), F.lit(0)).alias("value"))
    back = typed_changes(decode_records(enc), CUSTOMERS).select(*CUSTOMERS.payload_columns)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_line_cut_after_complete_images_decodes_to_nulls(spark):
    # Made-up line cut short inside "source", after both images were written in full.
    line = ('{"before":{"id":1,"status":"placed"},"after":{"id":1,"status":"paid"},'
            '"source":{"version":"2","table":"ord')
    row = decode_records(spark.createDataFrame([(line,)], "value string")).first()
    assert (row.op, row.ts_ms, row.table, row.lsn, row.before_json, row.after_json, row.ingest_date) == (None,) * 7


def test_text_behind_an_object_makes_the_envelope_malformed(spark):
    # made-up envelopes with deliberately corrupted ends
    good = '{"op":"u","ts_ms":5,"source":{"table":"orders"},"after":{"id":1}}'
    ends = ["", " \n", ',"x":1', ',"envelope":{"op":"d"}', '],"envelope":[{"op":"d"}', "}", "," + good, "x"]
    rows = spark.createDataFrame([(i, good + e) for i, e in enumerate(ends)], "i int, value string")
    found = rows.select("i", *decoded_columns(F.col("value"))).orderBy("i").collect()
    assert [r.op for r in found[:6]] == ["u", "u", None, None, None, None] and found[6].op is None


def test_only_envelopes_that_may_name_a_table_are_decoded_for_it(spark):
    # Made-up envelopes; connectors write escaped quotes into every source, so these must not count.
    other = envelope("u", 1, 1, table="orders", after={"id": 1, "customer_id": 2, "note": 'a "b"'})
    own = envelope("u", 2, 2)
    escaped = own.replace('"customers"', '"\\u0063ustomers"')
    rows = spark.createDataFrame([(1, other), (2, own), (3, escaped), (4, None)], "i int, value string")
    found = rows.where(may_name(F.col("value"), "customers"))
    assert sorted(r.i for r in found.collect()) == [2, 3]
    assert [r.table for r in decode_records(found).collect()] == ["customers"] * 2
    assert rows.where(may_name(F.col("value"), "a/b")).count() == 4


def test_decoding_parses_each_text_once(spark):
    decoded = decode_records(spark.createDataFrame([("{}",)], "value string"))
    # one parse of the envelope, one of its source
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2
