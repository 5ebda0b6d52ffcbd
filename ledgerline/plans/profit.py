"""Gross profit per product and month, at the cost that was valid on the day of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.gold import FACT_PRODUCT_SQL, run_fact_product
from ledgerline.plans.reports import bronze, latest_sql


def gross_profit(lines: DataFrame, headers: DataFrame, prices: DataFrame) -> DataFrame:
    """Sum quantity, revenue, cost and list value of lines with a header per product and order month.

    Lines are summed per product and day first, so a product that is in most
    orders meets its prices with one row a day.  A price holds until the next
    one; the first also covers the days before it.  Without any price, cost,
    list value and profit are NULL.
    """
    dated = lines.join(headers.select("SalesOrderID", F.to_date("OrderDate").alias("day")), "SalesOrderID")
    daily = dated.groupBy(F.col("ProductID").cast("long").alias("product_id"), "day").agg(
        F.sum("OrderQty").cast("long").alias("quantity"), F.sum("LineTotal").cast("decimal(38,6)").alias("revenue"))
    by_day = Window.partitionBy("product_id").orderBy("_tf_dim_calendar_id")
    valid = prices.select("product_id", "product_standard_cost", "product_list_price",
                          F.when(F.row_number().over(by_day) > 1, F.col("_tf_dim_calendar_id")).otherwise(0).alias("since"),
                          F.coalesce(F.lead("_tf_dim_calendar_id").over(by_day), F.lit(99999999)).alias("until"))
    key = F.coalesce(F.date_format("day", "yyyyMMdd").cast("int"), F.lit(0))
    priced = daily.withColumn("key", key).join(valid.withColumnRenamed("product_id", "priced"), (F.col("product_id") == F.col("priced")) & (F.col("key") >= F.col("since")) & (F.col("key") < F.col("until")), "left")
    value = lambda price: F.sum(F.col("quantity").cast("decimal(18,0)") * F.col(price).cast("decimal(19,4)")).cast("decimal(38,4)")
    monthly = priced.groupBy("product_id", F.trunc("day", "month").alias("order_month")).agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
        value("product_standard_cost").alias("cost"), value("product_list_price").alias("list_value"))
    return monthly.withColumn("profit", (F.col("revenue") - F.col("cost")).cast("decimal(38,6)"))


def run_gross_profit_by_product(spark: SparkSession, root: str) -> DataFrame:
    return gross_profit(*bronze(spark, root, "order_detail", "order_header"), run_fact_product(spark, root))


GROSS_PROFIT_BY_PRODUCT_SQL = f"""
WITH prices AS ({FACT_PRODUCT_SQL}),
     lines AS (SELECT d.*, CAST(h.OrderDate AS DATE) AS day, CAST(strftime(h.OrderDate, '%Y%m%d') AS INT) AS k
               FROM {latest_sql('src_order_detail')} d JOIN {latest_sql('src_order_header')} h USING (SalesOrderID)),
     priced AS (SELECT l.*, coalesce((SELECT max(_tf_dim_calendar_id) FROM prices p WHERE p.product_id = l.ProductID AND p._tf_dim_calendar_id <= l.k),
                                     (SELECT min(_tf_dim_calendar_id) FROM prices p WHERE p.product_id = l.ProductID)) AS at FROM lines l)
SELECT CAST(l.ProductID AS BIGINT) AS product_id, CAST(date_trunc('month', l.day) AS DATE) AS order_month,
       CAST(sum(l.OrderQty) AS BIGINT) AS quantity, CAST(sum(l.LineTotal) AS DECIMAL(38,6)) AS revenue,
       CAST(sum(l.OrderQty * p.product_standard_cost) AS DECIMAL(38,4)) AS cost, CAST(sum(l.OrderQty * p.product_list_price) AS DECIMAL(38,4)) AS list_value,
       CAST(sum(l.LineTotal) - sum(l.OrderQty * p.product_standard_cost) AS DECIMAL(38,6)) AS profit
FROM priced l LEFT JOIN prices p ON p.product_id = l.ProductID AND p._tf_dim_calendar_id = l.at
GROUP BY 1, 2
"""
