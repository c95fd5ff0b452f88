"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import materialize

#: Products of an order that one task pairs with all others of the order.
PART = 1_000


def products_bought_together(order_lines: DataFrame, part: int = PART) -> DataFrame:
    """Pairs of SKUs in the same order, with the orders of both and of each, confidences and lift.

    Every pair counts, however rare. An order of more than ``part`` products is
    paired in parts by several tasks; pairs are added up before they are shuffled.
    """
    bought = materialize(order_lines.where("order_id is not null and sku is not null")
                         .select("order_id", "sku").distinct(), "bought")
    orders = bought.groupBy("order_id").agg(F.count("*").alias("size"))
    n = orders.count()
    # Orders of one product have no pairs, but count in n and in their product's orders.
    several = bought.join(orders.where("size > 1").withColumn("parts", F.ceil(F.col("size") / part).cast("int")), "order_id")
    left = several.select("order_id", F.pmod(F.xxhash64("sku"), F.col("parts")).cast("int").alias("part"),
                          F.col("sku").alias("sku_a"))
    right = several.select("order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                           F.col("sku").alias("sku_b"))
    pairs = (left.join(right, ["order_id", "part"]).where("sku_a < sku_b")
             .groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders_both")))
    each = bought.groupBy("sku").agg(F.count("*").alias("orders"))
    both = F.col("orders_both")
    return (pairs.join(each.toDF("sku_a", "orders_a"), "sku_a").join(each.toDF("sku_b", "orders_b"), "sku_b")
            .select("sku_a", "sku_b", "orders_both", "orders_a", "orders_b",
                    (both / F.col("orders_a")).alias("confidence_ab"), (both / F.col("orders_b")).alias("confidence_ba"),
                    (both.cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT order_id, sku FROM order_lines WHERE order_id IS NOT NULL AND sku IS NOT NULL),
each AS (SELECT sku, count(*) AS orders FROM bought GROUP BY sku),
pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_both
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY ALL)
SELECT sku_a, sku_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
       orders_both / a.orders AS confidence_ab, orders_both / b.orders AS confidence_ba,
       orders_both * (SELECT count(DISTINCT order_id)::DOUBLE FROM bought) / (a.orders * b.orders) AS lift
FROM pairs JOIN each a ON a.sku = sku_a JOIN each b ON b.sku = sku_b
"""
