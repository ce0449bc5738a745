"""Marts: populations, ties, exact money, deciles against a brute-force NTILE."""

from __future__ import annotations

import random
from decimal import Decimal

from strata.plans.marts import mart_sql, run_mart

HISTORY = ("id int, name string, email string, city string, tier string, created_at string, updated_at string, "
           "effective_from timestamp, effective_to timestamp, is_current boolean")
ORDERS = "id bigint, customer_id int, status string, total_amount double, created_at string, updated_at string"


def customers(spark, n):
    return spark.createDataFrame([(i, f"c{i}", None, "X", "gold", None, None, None, None, True)
                                  for i in range(1, n + 1)], HISTORY)


def brute_ntile(values):
    """Reference NTILE(10) over (value desc, id asc)."""
    order = sorted(values, key=lambda kv: (-kv[1], kv[0]))
    n = len(order)
    q, r = divmod(n, 10)
    tiles, pos = {}, 0
    for t in range(1, 11):
        size = q + (1 if t <= r else 0)
        for cid, _ in order[pos:pos + size]:
            tiles[cid] = t
        pos += size
    return tiles


def test_deciles_match_ntile_with_ties(spark):
    rnd = random.Random(3)
    n = 537
    orders = [(i, rnd.randint(1, n), "paid", float(rnd.choice([10, 20, 30, 12.5])), "2025-01-01", None)
              for i in range(4000)]
    tables = {"customers": customers(spark, n), "orders": spark.createDataFrame(orders, ORDERS)}
    out = run_mart(spark, tables, mart_sql("customer_ltv")).collect()
    values = [(r.customer_id, r.lifetime_value) for r in out]
    assert {r.customer_id: r.value_decile for r in out} == brute_ntile(values)


def test_populations_and_exact_money(spark):
    orders = [(1, 1, "refunded", 10.005, "2025-01-01T00:00:00Z", None),
              (2, 1, "cancelled", 99.0, "2025-01-01T10:00:00Z", None),
              (3, 2, "paid", 0.1, "2025-01-02", None), (4, 2, "paid", 0.2, "2025-01-02", None),
              (5, 2, "paid", 0.0, "not a date", None)]
    tables = {"customers": customers(spark, 2), "orders": spark.createDataFrame(orders, ORDERS)}
    ltv = {r.customer_id: (r.orders, r.lifetime_value, r.avg_order_value)
           for r in run_mart(spark, tables, mart_sql("customer_ltv")).collect()}
    assert ltv == {1: (1, Decimal("10.01"), Decimal("10.01")), 2: (3, Decimal("0.30"), Decimal("0.10"))}
    daily = {(str(r.order_date), r.status): (r.orders, r.revenue)
             for r in run_mart(spark, tables, mart_sql("daily_revenue")).collect()}
    assert daily[("2025-01-01", "cancelled")] == (1, Decimal("99.00"))
    assert daily[("None", "paid")] == (1, Decimal("0.00"))


def test_equal_revenue_shares_a_rank(spark):
    products = spark.createDataFrame([(1, "a", "k", 5.0, None), (2, "b", "k", 5.0, None), (3, "c", "k", 1.0, None),
                                      (4, "a", "k", 9.0, None)],
                                     "id int, name string, category string, price double, created_at string")
    items = spark.createDataFrame([(1, 1, 1, 2, 5.0), (2, 1, 2, 2, 5.0), (3, 1, 3, 1, 1.0), (4, 1, 4, 1, 0.0)],
                                  "id bigint, order_id bigint, product_id int, quantity int, unit_price double")
    out = {r.product: (r.units, r.gross_revenue, r.rank_in_category, r.category_share_pct)
           for r in run_mart(spark, {"products": products, "order_items": items}, mart_sql("top_products")).collect()}
    assert out["a"] == (3, Decimal("10.00"), 1, Decimal("47.62"))
    assert out["b"][2] == 1 and out["c"][2] == 2
