"""Quality rules: tagging, splitting, counting and the gate."""

from __future__ import annotations

from strata.operators.decode import decode_records
from strata.operators.quality import gate, rule_failure_counts, split_valid, tag_failures, valid_changes
from strata.operators.routing import typed_changes
from strata.spec import whole_value_regex
from tests.conftest import CUSTOMERS, ORDERS

CUST = "op string, ts_ms bigint, lsn bigint, id int, name string, email string, city string, tier string, " \
       "created_at string, updated_at string"
ORD = "op string, ts_ms bigint, lsn bigint, id bigint, customer_id int, status string, total_amount double, " \
      "created_at string, updated_at string"


def test_bad_email_rejected_except_on_delete(spark):
    # Customers made up for the test: a tagged address, one with a space, one without a domain, and its deletion.
    df = spark.createDataFrame([("r", 5, 1, 21, "Ida", "ida+shop@mail.example.org", None, None, None, None),
                                ("u", 6, 2, 22, "Jon", "jon smith@example.org", None, None, None, None),
                                ("u", 7, 3, 23, "Kai", "kai@", None, None, None, None),
                                ("d", 8, 4, 23, "Kai", "kai@", None, None, None, None)], CUST)
    valid, rejected = split_valid(tag_failures(df, CUSTOMERS))
    assert sorted((r.op, r.id) for r in valid.collect()) == [("d", 23), ("r", 21)]
    assert "dq_failures" not in valid.columns
    assert sorted((r.id, r.dq_failures) for r in rejected.collect()) == [(22, ["email_format"]), (23, ["email_format"])]


def test_every_violated_rule_is_recorded_in_order(spark):
    df = spark.createDataFrame([("u", 31, 1, 700, 9, "Shipped ", -0.01, None, None),
                                ("u", 32, 2, 701, 9, "refunded", 0.0, None, None),
                                ("t", 33, 3, 702, None, "placed", 12.5, None, None),
                                (None, 34, 4, 703, 9, None, None, None, None)], ORD)
    tagged = {r.id: r.dq_failures for r in tag_failures(df, ORDERS).collect()}
    assert tagged == {700: ["amount_non_negative", "status_known"], 701: [], 702: ["customer_fk_present", "op_known"],
                      703: ["amount_non_negative", "status_known", "op_known"]}


def test_null_rule_input_fails_and_boundaries(spark):
    df = spark.createDataFrame([("c", 1, 1, 1, "n", None, None, None, None, None),
                                ("c", 1, 1, 2, "n", "a@b.co\n", None, None, None, None),
                                ("c", 1, 1, 3, "n", "a@b.c", None, None, None, None)], CUST)
    tagged = {r.id: r.dq_failures for r in tag_failures(df, CUSTOMERS).collect()}
    assert tagged == {1: ["email_format"], 2: ["email_format"], 3: ["email_format"]}


def test_closing_anchor_means_end_of_value():
    assert whole_value_regex("email RLIKE '^a+$'") == "email RLIKE '^a+\\\\z'"
    assert whole_value_regex("price > 0") == "price > 0"


def test_rule_counts_include_rules_without_failures(spark):
    df = spark.createDataFrame([("c", 1, 1, 10, None, "paid", 1.0, "t", "t"),
                                ("d", 2, 2, None, None, None, None, None, None)], ORD)
    counts = {r.rule: (r.failures, r.events) for r in rule_failure_counts(df, ORDERS).collect()}
    assert counts["customer_fk_present"] == (1, 2) and counts["id_not_null"] == (0, 2)
    assert len(counts) == len(ORDERS.rules)


def test_gate_boundaries_and_ties(spark, registry):
    stats = spark.createDataFrame([("customers", 100, 5, 0), ("orders", 0, 0, 0), (None, 7, 0, 0)],
                                  "`table` string, events bigint, quarantined bigint, rows bigint")
    row = gate(stats, registry, 5.0).first()
    assert (row.worst_table, row.quarantine_pct, row.status) == ("customers", 5.0, "PASS")
    assert gate(stats, registry, 4.999).first().status == "FAIL"
    tie = spark.createDataFrame([("orders", 10, 1, 0), ("customers", 20, 2, 0)],
                                "`table` string, events bigint, quarantined bigint, rows bigint")
    assert gate(tie, registry).first().worst_table == "customers"
    empty = spark.createDataFrame([], "`table` string, events bigint, quarantined bigint, rows bigint")
    assert gate(empty, registry).first().quarantine_pct == 0.0


def test_rules_do_not_parse_the_row_again(spark):
    # An order change and a line cut short, both made up for the test.
    text = '{"before": null, "after": {"id": 7, "customer_id": 1, "status": "paid", "total_amount": 2.5}, "source": {"table": "orders", "lsn": 1}, "op": "c", "ts_ms": 5}'
    records = spark.createDataFrame([(text,), ("{",)], "value string")
    valid = valid_changes(typed_changes(decode_records(records), ORDERS), ORDERS)
    assert [r.id for r in valid.collect()] == [7]
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    # the envelope, its source (once to route it, once to read it) and the row image
    assert plan.count("from_json(") <= 5
