"""Products bought in the same order: support, confidence and lift of every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.sources.landed import read_latest

SLICE = 1000  # products of a basket that one task pairs with the rest


def product_pairs(lines: DataFrame, order: str = "SalesOrderID", product: str = "ProductID") -> DataFrame:
    """Every pair of products that share a basket, ``product_a`` being the smaller id.

    A basket is an order's set of products.  Pairs are made where a basket's
    products meet: a large basket is cut into slices that are paired with the
    whole basket in different tasks.  Counts are combined before they are
    shuffled, so what is shuffled grows with the pairs, not with the orders.
    """
    items = lines.select(F.col(order).alias("_order"), F.col(product).alias("_product")).distinct()
    slices = items.groupBy("_order").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("_slices"))
    sized = items.join(slices, "_order")
    first = sized.select("_order", F.pmod(F.xxhash64("_product"), F.col("_slices")).cast("int").alias("_slice"), F.col("_product").alias("product_a"))
    second = sized.select("_order", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"), F.col("_product").alias("product_b"))
    together = (first.join(second, ["_order", "_slice"]).where("product_a < product_b")
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    bought = items.groupBy("_product").agg(F.count(F.lit(1)).alias("_n"))
    baskets = slices.agg(F.count(F.lit(1)).alias("_baskets"))  # one row
    pairs = (together.join(bought.select(F.col("_product").alias("product_a"), F.col("_n").alias("orders_a")), "product_a")
             .join(bought.select(F.col("_product").alias("product_b"), F.col("_n").alias("orders_b")), "product_b").join(F.broadcast(baskets)))
    both, all_baskets = F.col("orders_together").cast("double"), F.col("_baskets").cast("double")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (both / all_baskets).alias("support"), (both / F.col("orders_a")).alias("confidence_a_b"), (both / F.col("orders_b")).alias("confidence_b_a"),
        (both * all_baskets / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return product_pairs(read_latest(spark, root, specs.ORDER_DETAIL))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT SalesOrderID, ProductID FROM src_order_detail
               WHERE extracted_at = (SELECT max(extracted_at) FROM src_order_detail)),
     bought AS (SELECT ProductID, count(*) AS n FROM items GROUP BY ProductID),
     pairs AS (SELECT a.ProductID AS product_a, b.ProductID AS product_b, count(*) AS orders_together
               FROM items a JOIN items b ON a.SalesOrderID = b.SalesOrderID AND a.ProductID < b.ProductID GROUP BY ALL),
     total AS (SELECT count(DISTINCT SalesOrderID)::DOUBLE AS baskets FROM items)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b, orders_together / baskets AS support,
       orders_together / a.n AS confidence_a_b, orders_together / b.n AS confidence_b_a, orders_together * baskets / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN bought a ON a.ProductID = product_a JOIN bought b ON b.ProductID = product_b CROSS JOIN total
"""
