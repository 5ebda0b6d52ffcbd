"""Judge whole orders before they are loaded: sound ones pass, the others wait in quarantine with their reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.spread import join_spread
from ledgerline.plans.reports import bronze, latest_sql
from ledgerline.session import run_concurrently, scratch_path
from ledgerline.sources.files import write_table

RULES = ["no_header", "no_lines", "customer", "address", "product", "subtotal", "total"]


def _unknown_parties(headers: DataFrame, customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Orders whose customer or addresses do not exist, with a flag for each.

    A few customers and addresses hold many orders, so the references are spread.
    """
    party = lambda kind, key: F.struct(F.lit(kind).alias("kind"), F.col(key).alias("id"))
    named = headers.select("SalesOrderID", F.explode(F.array(
        party("customer", "CustomerID"), party("address", "BillToAddressID"), party("address", "ShipToAddressID"))).alias("party")).where("party.id is not null")
    known = customers.select(party("customer", "CustomerID").alias("party")).unionByName(addresses.select(party("address", "AddressID").alias("party")))
    found = join_spread(named, known.distinct().withColumn("known", F.lit(True)), "party", "SalesOrderID").where("known is null")
    return found.groupBy("SalesOrderID").agg(*[F.max(F.col("party.kind") == kind).alias(f"no_{kind}") for kind in ("customer", "address")])


def judge_orders(headers: DataFrame, lines: DataFrame, customers: DataFrame, addresses: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order id of the headers or the lines: ``line_count``, ``accepted`` and the ``broken_rules`` by name.

    Lines are summed per order before they meet the headers.  An order without a
    header can only lack that and products; one without lines has no sum to compare.
    """
    listed = products.select("ProductID").distinct().withColumn("listed", F.lit(True))
    sums = lines.join(listed, "ProductID", "left").groupBy("SalesOrderID").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("LineTotal").alias("line_sum"), F.max(F.col("listed").isNull()).alias("no_product"))
    heads = headers.select("SalesOrderID", "CustomerID", "SubTotal", "TaxAmt", "Freight", "TotalDue", F.lit(True).alias("headed"))
    orders = heads.join(_unknown_parties(headers, customers, addresses), "SalesOrderID", "left").join(sums, "SalesOrderID", "full")
    broken = {
        "no_header": F.col("headed").isNull(),
        "no_lines": F.col("line_count").isNull(),
        "customer": F.col("headed") & (F.col("CustomerID").isNull() | F.col("no_customer")),
        "address": F.col("no_address"),
        "product": F.col("no_product"),
        "subtotal": F.col("headed") & F.col("line_count").isNotNull() & ~F.col("SubTotal").eqNullSafe(F.round("line_sum", 4)),
        "total": F.col("headed") & ~F.col("TotalDue").eqNullSafe(F.col("SubTotal") + F.col("TaxAmt") + F.col("Freight")),
    }
    names = F.concat_ws(",", *[F.when(broken[rule], F.lit(rule)) for rule in RULES])
    return orders.select(F.col("SalesOrderID").alias("sales_order_id"), F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                         (names == "").alias("accepted"), names.alias("broken_rules"))


def split_orders(headers: DataFrame, lines: DataFrame, verdicts: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write headers and lines to ``accepted_*`` or, with ``broken_rules``, ``quarantined_*`` below ``out``."""
    def part(rows: DataFrame, accepted: bool) -> DataFrame:
        chosen = verdicts.where(F.col("accepted") == accepted).select(F.col("sales_order_id").alias("SalesOrderID"), "broken_rules")
        joined = rows.join(chosen, "SalesOrderID").select(*rows.columns, "broken_rules")
        return joined.drop("broken_rules") if accepted else joined

    return run_concurrently({
        f"{state}_{name}": lambda state=state, name=name, rows=rows: write_table(part(rows, state == "accepted"), f"{out}/{state}_{name}")
        for state in ("accepted", "quarantined") for name, rows in (("headers", headers), ("lines", lines))})


def gate_orders(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Judge the newest extract, write its four parts below ``out``, and return the verdicts, which are kept there too."""
    headers, lines, customers, addresses, products = bronze(spark, root, "order_header", "order_detail", "customer", "address", "product")
    verdicts = write_table(judge_orders(headers, lines, customers, addresses, products), f"{out}/verdicts")
    split_orders(headers, lines, verdicts, out)
    return verdicts


def run_order_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return gate_orders(spark, root, scratch_path(spark, "order-gate"))


ORDER_QUALITY_GATE_SQL = f"""
WITH h AS {latest_sql('src_order_header')}, d AS {latest_sql('src_order_detail')},
     ids AS (SELECT SalesOrderID, count(ProductID) AS n FROM (SELECT SalesOrderID, NULL AS ProductID FROM h UNION ALL SELECT SalesOrderID, ProductID FROM d) GROUP BY ALL),
     judged AS (
       SELECT i.SalesOrderID, n,
              concat_ws(',',
                CASE WHEN h.SalesOrderID IS NULL THEN 'no_header' END,
                CASE WHEN n = 0 THEN 'no_lines' END,
                CASE WHEN h.SalesOrderID IS NOT NULL AND NOT EXISTS (FROM {latest_sql('src_customer')} c WHERE c.CustomerID = h.CustomerID) THEN 'customer' END,
                CASE WHEN EXISTS (SELECT 1 FROM (VALUES (h.BillToAddressID), (h.ShipToAddressID)) a(id)
                                  WHERE a.id IS NOT NULL AND a.id NOT IN (SELECT AddressID FROM {latest_sql('src_address')})) THEN 'address' END,
                CASE WHEN i.SalesOrderID IN (SELECT SalesOrderID FROM d WHERE ProductID NOT IN (SELECT ProductID FROM {latest_sql('src_product')})) THEN 'product' END,
                CASE WHEN h.SalesOrderID IS NOT NULL AND n > 0 AND h.SubTotal <> round((SELECT sum(LineTotal) FROM d WHERE d.SalesOrderID = i.SalesOrderID), 4) THEN 'subtotal' END,
                CASE WHEN h.TotalDue <> h.SubTotal + h.TaxAmt + h.Freight THEN 'total' END) AS broken
       FROM ids i LEFT JOIN h ON h.SalesOrderID = i.SalesOrderID)
SELECT SalesOrderID AS sales_order_id, n AS line_count, broken = '' AS accepted, broken AS broken_rules FROM judged
"""
