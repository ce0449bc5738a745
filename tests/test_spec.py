"""Registry loading and bus subscription options."""

from __future__ import annotations

import re

from strata.sources.bus import BusOptions
from strata.spec import Rule, load_registry


def test_registry_orders_rules_and_drops_repeated_copies(spark):
    registry = spark.createDataFrame(
        [("orders", "shop.public.orders", "id BIGINT, status STRING", ["id"], ["ts_ms", "lsn"], [], False),
         ("customers", "shop.public.customers", "id INT, city STRING", ["id"], ["ts_ms", "lsn"], ["city"], True)],
        "table_name string, topic string, payload_schema string, key_columns array<string>, "
        "order_columns array<string>, tracked_columns array<string>, keeps_history boolean")
    rules = spark.createDataFrame(
        [("orders", "status_known", 2, "status IN ('paid')"), ("orders", "id_not_null", 1, "id IS NOT NULL"),
         ("orders", "status_known", 2, "status IN ('paid')")],
        "table_name string, rule_name string, position int, predicate string")
    reg = load_registry(registry, rules)
    assert list(reg) == ["orders", "customers"]
    assert [r.name for r in reg["orders"].rules] == ["id_not_null", "status_known"]
    assert reg["customers"].rules == () and reg["customers"].tracked_columns == ("city",)
    assert reg["orders"].payload_columns == ["id", "status"]
    pattern = re.compile(reg.topic_pattern())
    assert pattern.match("shop.public.orders") and not pattern.match("shop.public.orders_archive")
    assert not pattern.match("shop.public.carts")


def test_bus_options_cap_records_and_fail_on_loss():
    opts = BusOptions(bootstrap_servers="broker:9092").kafka_options()
    assert opts["subscribePattern"].startswith("^shop")
    assert opts["maxOffsetsPerTrigger"] == "50000"
    assert opts["failOnDataLoss"] == "true" and opts["startingOffsets"] == "earliest"
    relaxed = BusOptions(max_offsets_per_trigger=None, fail_on_data_loss=False).kafka_options()
    assert "maxOffsetsPerTrigger" not in relaxed and relaxed["failOnDataLoss"] == "false"


def test_a_closing_dollar_means_the_end_of_the_value_however_it_is_written(spark):
    from strata.spec import rule_column

    rows = spark.createDataFrame([("ab",), ("ab\n",), ("abc$",)], "x string")
    for text in ["x RLIKE '^ab$'", 'x REGEXP "^ab$"', "x RLIKE r'^ab$'", "regexp_like(x, '^ab$')", 'rlike(lower(x), r"^ab$")', "regexp(x, '^a(b)$')"]:
        assert [r.x for r in rows.where(rule_column(Rule("ends", text))).collect()] == ["ab"], text
    assert [r.x for r in rows.where(rule_column(Rule("money", "x = 'abc$' OR x RLIKE 'c\\\\$'"))).collect()] == ["abc$"]
