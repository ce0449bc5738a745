"""Jobs over the sample tables against independent DuckDB statements, and plan checks."""

from __future__ import annotations

import datetime
import decimal
import json
import math
import os

import duckdb
import pytest

from strata.plans import changes, current, deadletters, erasure, log, profiles, reporting, sales

JOBS = {
    "kafka_record_decode": log.bus_record_decode,
    "envelope_decode": log.archive_decode,
    "raw_log_roundtrip": log.raw_log_roundtrip,
    "raw_log_compact": log.raw_log_compact,
    "schema_drift_report": log.schema_drift,
    "kafka_data_loss": log.bus_offsets_check,
    "unroutable_events": changes.unroutable_counts,
    "typed_customer_changes": changes.typed_customer_changes,
    "typed_product_changes": changes.typed_product_changes,
    "typed_order_changes": changes.typed_order_changes,
    "typed_order_item_changes": changes.typed_order_item_changes,
    "dq_tag_failures": changes.tagged_order_changes,
    "dq_split": changes.split_counts,
    "dq_rule_counts": changes.rule_counts,
    "load_stats": changes.load_stats,
    "dq_gate": reporting.quality_gate,
    "latest_per_key": current.newest_order_changes,
    "product_snapshot": current.product_snapshot,
    "order_snapshot": current.order_snapshot,
    "order_item_snapshot": current.order_item_snapshot,
    "cdc_merge": current.merged_orders,
    "table_replace": current.replace_orders_table,
    "replay_in_batches": current.replay_orders_in_batches,
    "tombstones": current.tombstone_keys,
    "state_as_of": current.orders_as_of,
    "state_diff": current.orders_diff,
    "scd2_history": current.customer_history,
    "scd2_collapse_noops": current.customer_changes_without_noops,
    "scd2_current": current.current_customers,
    "scd2_merge": current.merged_customer_history,
    "customer_as_of": current.customers_as_of,
    "orders_customer_asof": current.orders_with_customer_as_of,
    "orders_customer_asof_latest": current.orders_with_customer_as_of_update,
    "revenue_restatement": sales.revenue_restatement,
    "dead_letter_replay": deadletters.replayed_orders,
    "personal_data_erasure": erasure.personal_data_erasure,
    "bought_together": sales.bought_together,
    "sales_fact": sales.sales_fact,
    "tier_transitions": current.tier_moves,
    "product_price_history": current.product_price_versions,
    "order_status_transitions": profiles.order_status_transitions,
    "order_lifecycle": profiles.order_lifecycle,
    "hot_keys": profiles.hot_keys,
    "referential_orphans": profiles.referential_orphans,
    "late_events": profiles.late_arrivals,
    "envelope_encode": log.encode_products,
    "raw_log_dedup": log.raw_log_dedup,
    "daily_revenue": reporting.daily_revenue,
    "product_sales": reporting.product_sales,
    "top_products": reporting.top_products,
    "customer_ltv": reporting.customer_ltv,
    "sql_marts": reporting.sql_marts,
    "backfill": reporting.backfill,
    "gated_refresh": reporting.gated_refresh,
}


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, str) and v[:1] == "{":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(sample):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ["change_feed", "envelope_files", "table_registry", "quality_rules"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sample}/{t}.parquet'")
    return con


def test_approximate_jobs_are_close(spark, sample, duck):
    from strata.plans.oracles import SHARED, STATEMENTS

    shared = "WITH\n" + (STATEMENTS / f"{SHARED}.sql").read_text().strip() + "\n"
    exact_keys = {(t, str(d)): (k, e) for t, d, k, e in duck.sql(shared + """,
        ids AS (
          SELECT "table", ts_ms,
            CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.id') AS BIGINT) END AS id
          FROM images WHERE "table" IN (SELECT table_name FROM table_registry) AND ts_ms IS NOT NULL)
        SELECT "table", DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER), count(DISTINCT id), count(*)
        FROM ids WHERE id IS NOT NULL GROUP BY ALL""").fetchall()}
    approx = {(r.table, str(r.day)): (r.keys, r.events) for r in profiles.distinct_keys_daily(spark, sample).collect()}
    assert set(approx) == set(exact_keys)
    within = sum(abs(approx[k][0] - exact_keys[k][0]) <= 0.05 * exact_keys[k][0] for k in approx)
    assert within >= 0.99 * len(approx)
    assert all(approx[k][1] == exact_keys[k][1] and approx[k][0] <= approx[k][1] for k in approx)

    lag = {(r.table, str(r.day)): r for r in profiles.ingest_lag(spark, sample).collect()}
    exact = duck.sql(shared + """
        SELECT "table", CAST(timezone('UTC', kafka_ts) AS DATE), list(epoch_ms(kafka_ts) - ts_ms ORDER BY epoch_ms(kafka_ts) - ts_ms)
        FROM log WHERE topic IS NOT NULL AND "table" IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL""").fetchall()
    for table, day, lags in exact:
        row = lag[(table, str(day))]
        assert row.events == len(lags)
        for p, got in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            lo = lags[max(0, int((p - 0.01) * len(lags)) - 1)]
            hi = lags[min(len(lags) - 1, int((p + 0.01) * len(lags)) + 1)]
            assert lo <= got <= hi


def test_fulfilment_percentiles_within_one_percent(spark, sample, duck):
    from strata.plans.oracles import statement

    lifecycle = statement("order_lifecycle")
    exact = duck.sql(f"""
        WITH life AS ({lifecycle})
        SELECT CAST(placed_at AS DATE) - CAST((dayofweek(placed_at) + 6) % 7 AS INTEGER) AS week,
               list((epoch_ms(delivered_at) - epoch_ms(placed_at)) / 3600000.0
                    ORDER BY epoch_ms(delivered_at) - epoch_ms(placed_at))
        FROM life WHERE placed_at IS NOT NULL AND delivered_at IS NOT NULL GROUP BY ALL""").fetchall()
    got = {str(r.week): r for r in profiles.fulfilment_latency(spark, sample).collect()}
    assert set(got) == {str(w) for w, _ in exact}
    for week, hours in exact:
        row = got[str(week)]
        assert row.orders == len(hours)
        for p, value in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            lo = hours[max(0, int((p - 0.01) * len(hours)) - 1)]
            hi = hours[min(len(hours) - 1, int((p + 0.01) * len(hours)) + 1)]
            assert lo - 1e-9 <= value <= hi + 1e-9


def test_latest_per_key_plans_a_partial_top_one(spark, sample):
    plan = current.newest_order_changes(spark, sample)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_marts_plans_stay_in_the_jvm(spark, sample):
    for name in ["daily_revenue", "top_products", "customer_ltv"]:
        plan = reporting.mart(spark, sample, name)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan
