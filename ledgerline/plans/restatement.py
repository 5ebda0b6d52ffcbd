"""How each order month's revenue was restated from one extract to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.operators.history import extract_calendar
from ledgerline.sources.landed import read_all_extracts
from ledgerline.specs import EXTRACTED_AT

PARTS = ["previous_revenue", "added", "changed", "removed", "revenue"]


def restate_revenue(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split the change of each month's revenue between consecutive extracts into added, changed and removed lines.

    A line belongs to the month of its order's date in the same extract, and is
    absent without a header there.  A line whose order moves to another month is
    removed from one and added to the other.  Each line is compared with itself
    in the neighbouring extracts by one window over its own few rows; sums are
    exact decimals, so ``revenue = previous_revenue + added + changed + removed``.
    """
    calendar = extract_calendar(lines)  # of all lines: one without a header still marks an extract
    months = headers.select("SalesOrderID", EXTRACTED_AT, F.trunc("OrderDate", "month").alias("month"))
    dated = lines.select(*specs.ORDER_DETAIL.keys, EXTRACTED_AT, F.col("LineTotal").alias("total")).join(months, ["SalesOrderID", EXTRACTED_AT]).join(calendar, EXTRACTED_AT)
    by_line = Window.partitionBy(*specs.ORDER_DETAIL.keys).orderBy("_idx")
    beside = dated.withColumn("before", F.lag(F.struct("_idx", "month", "total")).over(by_line)).withColumn("after", F.lead(F.struct("_idx", "month")).over(by_line))
    stayed = (F.col("before._idx") == F.col("_idx") - 1) & (F.col("before.month") == F.col("month"))
    stays = (F.col("after._idx") == F.col("_idx") + 1) & (F.col("after.month") == F.col("month"))

    zero = F.lit(0).cast("decimal(38,6)")

    def part(at, **sums):
        return F.struct(at.alias(EXTRACTED_AT), *[sums.get(name, zero).cast("decimal(38,6)").alias(name) for name in PARTS])

    total, old = F.col("total"), F.col("before.total")
    here = F.when(F.coalesce(stayed, F.lit(False)), part(F.col(EXTRACTED_AT), previous_revenue=old, changed=total - old, revenue=total)).otherwise(
        part(F.col(EXTRACTED_AT), added=total, revenue=total))
    # A line that is not in its month at the next extract is removed there; after the last extract there is none.
    gone = F.when(F.col("_next_t").isNotNull() & ~F.coalesce(stays, F.lit(False)), part(F.col("_next_t"), previous_revenue=total, removed=-total))
    split = beside.select(F.col("month").alias("order_month"), F.inline(F.filter(F.array(here, gone), lambda p: p.isNotNull())))
    return split.groupBy("order_month", EXTRACTED_AT).agg(*[F.sum(name).cast("decimal(38,6)").alias(name) for name in PARTS])


def run_revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    return restate_revenue(read_all_extracts(spark, root, specs.ORDER_DETAIL), read_all_extracts(spark, root, specs.ORDER_HEADER))


REVENUE_RESTATEMENT_SQL = """
WITH times AS (SELECT extracted_at AS t, lag(extracted_at) OVER (ORDER BY extracted_at) AS p FROM (SELECT DISTINCT extracted_at FROM src_order_detail)),
     lines AS (SELECT DISTINCT d.SalesOrderID, d.SalesOrderDetailID, d.LineTotal, d.extracted_at, CAST(date_trunc('month', h.OrderDate) AS DATE) AS m
               FROM src_order_detail d JOIN src_order_header h ON h.SalesOrderID = d.SalesOrderID AND h.extracted_at = d.extracted_at),
     now AS (SELECT t, l.* FROM times JOIN lines l ON l.extracted_at = t),
     was AS (SELECT t, l.* FROM times JOIN lines l ON l.extracted_at = p)
SELECT coalesce(n.m, w.m) AS order_month, coalesce(n.t, w.t) AS extracted_at,
       CAST(coalesce(sum(w.LineTotal), 0) AS DECIMAL(38,6)) AS previous_revenue,
       CAST(coalesce(sum(n.LineTotal) FILTER (w.m IS NULL), 0) AS DECIMAL(38,6)) AS added,
       CAST(coalesce(sum(n.LineTotal - w.LineTotal) FILTER (n.m IS NOT NULL AND w.m IS NOT NULL), 0) AS DECIMAL(38,6)) AS changed,
       CAST(coalesce(-sum(w.LineTotal) FILTER (n.m IS NULL), 0) AS DECIMAL(38,6)) AS removed,
       CAST(coalesce(sum(n.LineTotal), 0) AS DECIMAL(38,6)) AS revenue
FROM now n FULL JOIN was w ON n.t = w.t AND n.m = w.m AND n.SalesOrderID = w.SalesOrderID AND n.SalesOrderDetailID = w.SalesOrderDetailID
GROUP BY 1, 2
"""
