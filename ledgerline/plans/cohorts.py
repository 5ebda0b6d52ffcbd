"""Customers followed by the month of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.sources.landed import read_latest


def cohort_retention(headers: DataFrame) -> DataFrame:
    """Per cohort and month since its first: customers who ordered, their share, and what they ordered for.

    Every cohort has a row for each month up to the table's last order, months
    without orders included.  Orders are summed up by customer and month first, so
    a customer with very many orders is a few rows in what follows.
    """
    month = F.trunc("OrderDate", "month")
    active = headers.groupBy("CustomerID", month.alias("month")).agg(F.sum("TotalDue").alias("due"))
    dated = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("CustomerID")))
    since = F.months_between("month", "cohort_month").cast("int")
    found = dated.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active"), F.sum("due").alias("due"))
    last = headers.agg(F.max(month).alias("last"))  # one row
    sizes = found.where("months_since = 0").select("cohort_month", F.col("active").alias("cohort_size")).join(F.broadcast(last))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since"))
    customers = F.coalesce("active", F.lit(0))
    return grid.join(found, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", customers.alias("active_customers"), (customers / F.col("cohort_size")).alias("retention"),
        F.coalesce("due", F.lit(0)).cast("decimal(38,4)").alias("total_due"))


def run_customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(read_latest(spark, root, specs.ORDER_HEADER))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT SalesOrderID, CustomerID, CAST(date_trunc('month', OrderDate) AS DATE) AS m, TotalDue FROM src_order_header
           WHERE extracted_at = (SELECT max(extracted_at) FROM src_order_header)),
     c AS (SELECT CustomerID, min(m) AS cohort_month FROM o GROUP BY CustomerID),
     size AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
     grid AS (SELECT cohort_month, cohort_size, unnest(range(0, date_diff('month', cohort_month, (SELECT max(m) FROM o)) + 1)) AS k FROM size),
     used AS (SELECT cohort_month, date_diff('month', cohort_month, m) AS k, count(DISTINCT CustomerID) AS active, sum(TotalDue) AS due
              FROM o JOIN c USING (CustomerID) GROUP BY ALL)
SELECT cohort_month, CAST(k AS INT) AS months_since, cohort_size, coalesce(active, 0) AS active_customers,
       coalesce(active, 0) / cohort_size AS retention, CAST(coalesce(due, 0) AS DECIMAL(38,4)) AS total_due
FROM grid LEFT JOIN used USING (cohort_month, k)
"""
