"""Jobs on sales: restated revenue, products bought together, and the sales fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.envelope import utc_date_of_millis
from strata.functions.money import cents_to_money, to_cents
from strata.operators.asof import as_of_join
from strata.operators.history import scd2_history
from strata.operators.state import latest_per_key, snapshot
from strata.plans.inputs import Inputs, keep_result

#: Products of one basket that one task pairs with the basket's others.
BASKET_PART = 1000


def written_date(text: Column) -> Column:
    """The date in the first ten characters of a text, whatever its zone; NULL if there is none."""
    return F.substring(text, 1, 10).try_cast("date")


def restatements(valid: DataFrame, keys: list[str], order_columns: list[str]) -> DataFrame:
    """How often and by how much the revenue of each order date changed, per day of the change.

    Every order counts at the end of each day on which it changed. Where that
    differs from the end of its day before, the old amount is taken back and
    the new one added, so a day's figures are the sum of all changes up to
    it. An order has at most one row a day and an order date one sum a day,
    so no order or date is too large for a task.
    """
    daily = latest_per_key(valid.withColumn("day", utc_date_of_millis(F.col("ts_ms"))), [*keys, "day"], order_columns)
    counts = ~F.coalesce((F.col("op") == "d") | (F.col("status") == "cancelled"), F.lit(False))
    entry = F.when(counts, F.struct(written_date(F.col("created_at")).alias("order_date"),
                                    F.coalesce(to_cents(F.col("total_amount")), F.lit(0)).alias("cents")))
    daily = daily.select(*keys, "day", entry.alias("new"))
    daily = daily.withColumn("old", F.lag("new").over(Window.partitionBy(*keys).orderBy("day")))

    def part(side: str, sign: int) -> DataFrame:
        return daily.where(F.col(side).isNotNull()).select(f"{side}.order_date", "day", F.lit(sign).alias("orders"),
                                                           (F.col(f"{side}.cents") * sign).alias("cents"))

    deltas = part("new", 1).union(part("old", -1)).groupBy("order_date", "day").agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))
    so_far = Window.partitionBy("order_date").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (deltas.where("orders <> 0 OR cents <> 0")
            .select("order_date", "day", F.sum("orders").over(so_far).alias("orders"), cents_to_money(F.sum("cents").over(so_far)).alias("revenue")))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue of each order date as they stood after each day that changed them."""
    inp = Inputs(spark, folder)
    spec = inp.registry["orders"]
    return restatements(keep_result(inp.valid("orders")), list(spec.key_columns), list(spec.order_columns))


def pair_counts(baskets: DataFrame, basket: str, item: str, part: int = BASKET_PART) -> DataFrame:
    """How often two items share a basket: ``item_a``, ``item_b``, ``baskets``, ``baskets_a``, ``baskets_b`` and ``lift``.

    ``lift`` is how many times more often the two meet than items dealt by
    chance would. Repeated rows count once and NULLs not at all. A basket of
    many items is paired part by part in several tasks.
    """
    held = keep_result(baskets.select(F.col(basket).alias("basket"), F.col(item).alias("item")).where("basket IS NOT NULL AND item IS NOT NULL").distinct())
    sizes = held.groupBy("basket").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    sized = held.join(sizes, "basket")
    left = sized.select("basket", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int").alias("part"), F.col("item").alias("item_a"))
    right = sized.select("basket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("item").alias("item_b"))
    pairs = left.join(right, ["basket", "part"]).where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))
    single = held.groupBy("item").agg(F.count("*").alias("n"))
    every = held.select("basket").distinct().count()
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"baskets_{side}")), f"item_{side}")
    lift = (F.col("baskets") * F.lit(every)).cast("double") / (F.col("baskets_a") * F.col("baskets_b")).cast("double")
    return pairs.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance they meet."""
    inp = Inputs(spark, folder)
    items = snapshot(inp.valid("order_items"), inp.registry["order_items"])
    return pair_counts(items, "order_id", "product_id").withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Each sold item with its order, and the customer's attributes and the product's list price when it was ordered."""
    inp = Inputs(spark, folder, share_log=True)
    items, orders, products = (snapshot(inp.valid(t), inp.registry[t]) for t in ("order_items", "orders", "products"))
    sold = items.select(F.col("id").alias("item_id"), "order_id", "product_id", "quantity", "unit_price",
                        cents_to_money(to_cents(F.col("quantity") * F.col("unit_price"))).alias("amount"))
    placed = orders.select(F.col("id").alias("order_id"), F.try_to_timestamp("created_at").alias("order_time"), "status", "customer_id")
    facts = sold.join(placed, "order_id").join(products.select(F.col("id").alias("product_id"), "category"), "product_id", "left")
    customers = scd2_history(inp.valid("customers", keep=True), inp.registry["customers"])
    prices = scd2_history(inp.valid("products", keep=True), inp.registry["products"], tracked=["price"])
    facts = as_of_join(facts, customers, F.col("customer_id"), F.col("order_time"), "id", ["city", "tier"], "customer")
    facts = as_of_join(facts, prices, F.col("product_id"), F.col("order_time"), "id", ["price"], "listed")
    return facts.select("item_id", "order_id", "order_time", "status", "customer_id", "customer.city", "customer.tier", "product_id", "category",
                        "quantity", "unit_price", F.col("listed.price").alias("list_price"), "amount")
