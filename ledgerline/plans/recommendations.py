"""Products to recommend to each customer, from what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.spread import join_spread
from ledgerline.plans.baskets import product_pairs
from ledgerline.plans.reports import bronze, latest_sql
from ledgerline.session import scratch_path


def recommend_products(lines: DataFrame, headers: DataFrame, products: DataFrame, best: int = 5) -> DataFrame:
    """The ``best`` products on sale that a customer does not own, by summed confidence; the smaller id wins a tie.

    Confidence is the share of an owned product's baskets that also hold the
    other one, in whole millionths, so that sums are exact.  Each product's
    partners form one row, no longer than the catalogue, which the owners of a
    popular product look up in several tasks.  They are written first, so that
    Spark knows their size: while it can broadcast them, a customer's products stay
    together and their many offers are summed where they arise.
    """
    bought = lines.join(headers.select("SalesOrderID", "CustomerID"), "SalesOrderID").select("SalesOrderID", "CustomerID", "ProductID")
    pairs = product_pairs(bought)
    direction = lambda owned, other, n: F.struct(F.col(owned).alias("owned"), F.col(other).alias("product_id"), F.col(n).alias("baskets"))
    both = pairs.select("orders_together", F.explode(F.array(direction("product_a", "product_b", "orders_a"), direction("product_b", "product_a", "orders_b"))).alias("d"))
    on_sale = products.where("SellEndDate is null and DiscontinuedDate is null").select(F.col("ProductID").alias("product_id")).distinct()
    partners = both.select("orders_together", "d.*").join(on_sale, "product_id").groupBy("owned").agg(F.collect_list(F.struct(
        "product_id", F.expr("(2000000 * orders_together + baskets) div (2 * baskets)").alias("millionths"))).alias("partners"))
    spark, path = lines.sparkSession, scratch_path(lines.sparkSession, "partners")
    partners.write.parquet(path)
    owns = bought.where("CustomerID is not null").select(F.col("CustomerID").alias("customer_id"), F.col("ProductID").alias("owned")).distinct().repartition("customer_id")
    # An owned product adds a row without a score, which rules it out.
    itself = F.array(F.struct(F.col("owned").alias("product_id"), F.lit(None).cast("long").alias("millionths")))
    offers = join_spread(owns, spark.read.parquet(path), "owned", "customer_id").select("customer_id", F.inline(F.concat(itself, F.coalesce("partners", F.array()))))
    scored = offers.groupBy("customer_id", "product_id").agg(F.sum("millionths").alias("millionths"), F.max(F.col("millionths").isNull()).alias("owned")).where("not owned")
    by_score = Window.partitionBy("customer_id").orderBy(F.desc("millionths"), "product_id")
    return scored.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= best).select(
        "customer_id", "rank", "product_id", (F.col("millionths").cast("decimal(20,0)") * F.expr("0.000001BD")).cast("decimal(38,6)").alias("score"))


def run_customer_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommend_products(*bronze(spark, root, "order_detail", "order_header", "product"))


CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH items AS (SELECT DISTINCT SalesOrderID AS basket, h.CustomerID AS customer_id, d.ProductID AS product_id
               FROM {latest_sql('src_order_detail')} d JOIN {latest_sql('src_order_header')} h USING (SalesOrderID)),
     baskets AS (SELECT product_id, count(*) AS n FROM items GROUP BY ALL),
     pairs AS (SELECT q.product_id AS q, p.product_id AS p, count(*) AS n FROM items q JOIN items p ON q.basket = p.basket AND q.product_id <> p.product_id GROUP BY ALL),
     confidence AS (SELECT q, p, CAST((2000000 * pairs.n + b.n) // (2 * b.n) AS DECIMAL(38,6)) / 1000000 AS c FROM pairs JOIN baskets b ON b.product_id = q),
     owned AS (SELECT DISTINCT customer_id, product_id FROM items),
     scored AS (SELECT customer_id, p AS product_id, sum(CAST(c AS DECIMAL(18,6))) AS score FROM owned JOIN confidence ON q = product_id
                WHERE p IN (SELECT ProductID FROM {latest_sql('src_product')} WHERE SellEndDate IS NULL AND DiscontinuedDate IS NULL) GROUP BY ALL),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank FROM scored ANTI JOIN owned USING (customer_id, product_id))
SELECT customer_id, CAST(rank AS INT) AS rank, product_id, CAST(score AS DECIMAL(38,6)) AS score FROM ranked WHERE rank <= 5
"""
