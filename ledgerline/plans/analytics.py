"""Analytical queries over the newest extracts: cubes, roll-ups, sketches, rankings, hierarchies.

All aggregates are partial before their shuffle; the product catalogue is
broadcast by Spark while it is small; the approximate queries use Spark's
mergeable sketches (HyperLogLog++ and the Greenwald-Khanna quantile summary),
so the per-group state stays small however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions.columns import ntz
from ledgerline.plans import gold
from ledgerline.sources.landed import latest_extract, read_landed
from ledgerline.specs import EXTRACTED_AT


def newest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Newest extract of a source table, deduplicated, keeping ``extracted_at``."""
    return latest_extract(read_landed(spark, root, specs.BY_NAME[name]), specs.BY_NAME[name].keys)


def _category_names(product: DataFrame, category: DataFrame) -> DataFrame:
    """Product -> own category name (l2) and its parent's name (l1), 'N/A' where missing."""
    cat = category.select("ProductCategoryID", F.col("Name").alias("_l2"), F.col("ParentProductCategoryID").alias("_parent"))
    parent = category.select(F.col("ProductCategoryID").alias("_parent"), F.col("Name").alias("_l1"))
    return (
        product.select("ProductID", "ProductCategoryID")
        .join(cat, "ProductCategoryID", "left")
        .join(parent, "_parent", "left")
        .select("ProductID", F.coalesce("_l1", F.lit("N/A")).alias("category_l1"), F.coalesce("_l2", F.lit("N/A")).alias("category_l2"))
    )


# ---------------------------------------------------------------- monthly sales cube
def monthly_sales_by_category(detail: DataFrame, header: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    names = _category_names(product, category)
    lines = (
        detail.select("SalesOrderID", "ProductID", "LineTotal", "OrderQty")
        .join(header.select("SalesOrderID", F.trunc(F.col("OrderDate").cast("date"), "month").alias("order_month")), "SalesOrderID")
        .join(names, "ProductID", "left")
        .select("order_month", F.coalesce("category_l1", F.lit("N/A")).alias("category_l1"),
                F.coalesce("category_l2", F.lit("N/A")).alias("category_l2"), "SalesOrderID", "LineTotal", "OrderQty")
    )
    return lines.groupBy("order_month", "category_l1", "category_l2").agg(
        F.sum("LineTotal").cast("decimal(38,6)").alias("revenue"),
        F.sum("OrderQty").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("SalesOrderID").alias("orders"),
    )


def run_monthly_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales_by_category(*(newest(spark, root, n) for n in ("order_detail", "order_header", "product", "product_category")))


MONTHLY_SALES_BY_CATEGORY_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_detail WHERE extracted_at = (SELECT max(extracted_at) FROM src_order_detail)),
h AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_header WHERE extracted_at = (SELECT max(extracted_at) FROM src_order_header)),
p AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_product WHERE extracted_at = (SELECT max(extracted_at) FROM src_product)),
c AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_product_category WHERE extracted_at = (SELECT max(extracted_at) FROM src_product_category))
SELECT CAST(date_trunc('month', h.OrderDate) AS DATE) AS order_month, coalesce(pc.Name, 'N/A') AS category_l1,
       coalesce(c2.Name, 'N/A') AS category_l2, CAST(sum(d.LineTotal) AS DECIMAL(38,6)) AS revenue,
       CAST(sum(d.OrderQty) AS BIGINT) AS quantity, count(*) AS lines, count(DISTINCT d.SalesOrderID) AS orders
FROM d JOIN h ON d.SalesOrderID = h.SalesOrderID
LEFT JOIN p ON d.ProductID = p.ProductID
LEFT JOIN c c2 ON p.ProductCategoryID = c2.ProductCategoryID
LEFT JOIN c pc ON c2.ParentProductCategoryID = pc.ProductCategoryID
GROUP BY ALL
"""


# ---------------------------------------------------------------- geography roll-up
def sales_rollup_by_geography(header: DataFrame, address: DataFrame) -> DataFrame:
    addr = address.select(F.col("AddressID").alias("BillToAddressID"), "CountryRegion", "StateProvince", "City")
    per_address = header.groupBy("BillToAddressID").agg(F.count(F.lit(1)).alias("_orders"), F.sum("TotalDue").alias("_due"))
    rolled = per_address.join(addr, "BillToAddressID").rollup("CountryRegion", "StateProvince", "City").agg(
        F.grouping_id().alias("_gid"), F.sum("_orders").alias("orders"), F.sum("_due").cast("decimal(29,4)").alias("total_due"))
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"), F.col("CountryRegion").alias("country_region"),
        F.col("StateProvince").alias("state_province"), F.col("City").alias("city"), "orders", "total_due",
    )


def run_sales_rollup_by_geography(spark: SparkSession, root: str) -> DataFrame:
    return sales_rollup_by_geography(newest(spark, root, "order_header"), newest(spark, root, "address"))


SALES_ROLLUP_BY_GEOGRAPHY_SQL = """
WITH h AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_header WHERE extracted_at = (SELECT max(extracted_at) FROM src_order_header)),
a AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_address WHERE extracted_at = (SELECT max(extracted_at) FROM src_address)),
j AS (SELECT a.CountryRegion, a.StateProvince, a.City, h.TotalDue FROM h JOIN a ON h.BillToAddressID = a.AddressID)
SELECT CAST(3 - (grouping(CountryRegion) + grouping(StateProvince) + grouping(City)) AS INTEGER) AS level,
       CountryRegion AS country_region, StateProvince AS state_province, City AS city,
       count(*) AS orders, CAST(sum(TotalDue) AS DECIMAL(29,4)) AS total_due
FROM j GROUP BY ROLLUP (CountryRegion, StateProvince, City)
"""


# ---------------------------------------------------------------- customer summary
def customer_order_summary(header: DataFrame, customer: DataFrame) -> DataFrame:
    """Per-customer order summary; days since the last order count to the header extract's date."""
    per = header.groupBy("CustomerID").agg(
        F.min("OrderDate").alias("first_order_date"), F.max("OrderDate").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"), F.sum("TotalDue").cast("decimal(29,4)").alias("total_due"),
    )
    known = customer.select("CustomerID", F.lit(True).alias("_known")).distinct()
    extract_day = F.to_date(ntz(header.agg(F.max(EXTRACTED_AT)).first()[0]))
    return per.join(known, "CustomerID", "left").select(
        F.col("CustomerID").alias("customer_id"), F.coalesce("_known", F.lit(False)).alias("in_customer_table"),
        "first_order_date", "last_order_date", "orders", "total_due",
        F.round(F.col("total_due") / F.col("orders"), 4).cast("decimal(19,4)").alias("avg_due"),
        F.datediff(extract_day, F.to_date("last_order_date")).cast("int").alias("days_since_last"),
    )


def run_customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return customer_order_summary(newest(spark, root, "order_header"), newest(spark, root, "customer"))


CUSTOMER_ORDER_SUMMARY_SQL = """
WITH h AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_header WHERE extracted_at = (SELECT max(extracted_at) FROM src_order_header)),
c AS (SELECT DISTINCT CustomerID FROM src_customer WHERE extracted_at = (SELECT max(extracted_at) FROM src_customer)),
s AS (SELECT CustomerID, min(OrderDate) AS f, max(OrderDate) AS l, count(*) AS n, CAST(sum(TotalDue) AS DECIMAL(29,4)) AS t,
             max(extracted_at) AS e FROM h GROUP BY 1)
SELECT s.CustomerID AS customer_id, c.CustomerID IS NOT NULL AS in_customer_table, f AS first_order_date, l AS last_order_date,
       n AS orders, t AS total_due,
       CAST(CAST((2 * CAST(t * 10000 AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,4)) * 0.0001 AS DECIMAL(19,4)) AS avg_due,
       CAST(date_diff('day', CAST(l AS DATE), CAST(e AS DATE)) AS INTEGER) AS days_since_last
FROM s LEFT JOIN c ON s.CustomerID = c.CustomerID
"""


# ---------------------------------------------------------------- approximate distinct customers
def approx_distinct_customers_by_month(header: DataFrame, rsd: float = 0.01) -> DataFrame:
    return header.groupBy(F.trunc(F.col("OrderDate").cast("date"), "month").alias("order_month")).agg(
        F.approx_count_distinct("CustomerID", rsd).alias("approx_customers"))


def run_approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_by_month(newest(spark, root, "order_header"))


# ---------------------------------------------------------------- approximate quantiles
def approx_line_total_quantiles(detail: DataFrame, product: DataFrame, accuracy: int = 10_000) -> DataFrame:
    prod = product.select("ProductID", F.col("ProductCategoryID").alias("product_category_id"))
    q = F.percentile_approx("LineTotal", [0.5, 0.9], accuracy)
    return (
        detail.select("ProductID", "LineTotal").join(prod, "ProductID")
        .groupBy("product_category_id")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("product_category_id", "lines", F.col("_q")[0].cast("decimal(38,6)").alias("p50"),
                F.col("_q")[1].cast("decimal(38,6)").alias("p90"))
    )


def run_approx_line_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_line_total_quantiles(newest(spark, root, "order_detail"), newest(spark, root, "product"))


# ---------------------------------------------------------------- top products per category
def top_products_per_category(detail: DataFrame, product: DataFrame, k: int = 3) -> DataFrame:
    revenue = detail.groupBy("ProductID").agg(F.sum("LineTotal").alias("revenue"))
    prod = product.select("ProductID", F.col("ProductCategoryID").alias("product_category_id"), F.col("Name").alias("product_name"))
    ranked = revenue.join(prod, "ProductID").withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("product_category_id").orderBy(F.col("revenue").desc(), F.col("ProductID").asc())),
    )
    return ranked.filter(F.col("rank") <= k).select(
        "product_category_id", F.col("rank").cast("int"), F.col("ProductID").alias("product_id"), "product_name",
        F.col("revenue").cast("decimal(38,6)"))


def run_top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return top_products_per_category(newest(spark, root, "order_detail"), newest(spark, root, "product"))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_detail WHERE extracted_at = (SELECT max(extracted_at) FROM src_order_detail)),
p AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_product WHERE extracted_at = (SELECT max(extracted_at) FROM src_product)),
r AS (SELECT p.ProductCategoryID, p.ProductID, p.Name, sum(d.LineTotal) AS revenue FROM d JOIN p ON d.ProductID = p.ProductID GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY ProductCategoryID ORDER BY revenue DESC, ProductID) AS rk FROM r)
SELECT ProductCategoryID AS product_category_id, CAST(rk AS INTEGER) AS rank, ProductID AS product_id, Name AS product_name,
       CAST(revenue AS DECIMAL(38,6)) AS revenue FROM k WHERE rk <= 3
"""


# ---------------------------------------------------------------- shipping performance
def shipping_duration_by_method(header: DataFrame) -> DataFrame:
    shipped = header.filter(F.col("ShipDate").isNotNull()).select(
        "ShipMethod", F.datediff(F.to_date("ShipDate"), F.to_date("OrderDate")).alias("_days"),
        (F.col("ShipDate") > F.col("DueDate")).alias("_late"))
    return shipped.groupBy(F.col("ShipMethod").alias("ship_method")).agg(
        F.count(F.lit(1)).alias("shipped_orders"), F.avg("_days").cast("double").alias("avg_days"),
        F.max("_days").cast("int").alias("max_days"), F.sum(F.col("_late").cast("long")).alias("late_orders"))


def run_shipping_duration_by_method(spark: SparkSession, root: str) -> DataFrame:
    return shipping_duration_by_method(newest(spark, root, "order_header"))


SHIPPING_DURATION_BY_METHOD_SQL = """
WITH h AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_header WHERE extracted_at = (SELECT max(extracted_at) FROM src_order_header))
SELECT ShipMethod AS ship_method, count(*) AS shipped_orders,
       avg(date_diff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE)))::DOUBLE AS avg_days,
       CAST(max(date_diff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE))) AS INTEGER) AS max_days,
       CAST(sum(CASE WHEN ShipDate > DueDate THEN 1 ELSE 0 END) AS BIGINT) AS late_orders
FROM h WHERE ShipDate IS NOT NULL GROUP BY ShipMethod
"""


# ---------------------------------------------------------------- category hierarchy
def category_hierarchy_paths(category: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Walk parent pointers to the root, one join per level.

    The category tree is a small catalogue; the walk stops when every chain
    has ended, reached a missing parent or revisited a category (a cycle).
    Each step's state is checkpointed so the plan stays one join deep.
    """
    nodes = category.select(F.col("ProductCategoryID").alias("_id"), F.col("ParentProductCategoryID").alias("_pid"),
                            F.col("Name").alias("_name"))
    state = category.select(
        F.col("ProductCategoryID").alias("product_category_id"),
        F.col("ParentProductCategoryID").alias("_head"),
        F.array(F.col("ProductCategoryID")).alias("_seen"),
        F.array(F.col("Name")).alias("_names"),
        F.lit(0).alias("_depth"),
        F.lit("open").alias("_status"),
    ).withColumn("_status", F.when(F.col("_head").isNull(), "root").otherwise("open"))
    limit = max_steps if max_steps is not None else nodes.count() + 1
    for _ in range(limit):
        if state.filter(F.col("_status") == "open").limit(1).count() == 0:
            break
        stepped = state.join(nodes, F.col("_head") == F.col("_id"), "left")
        is_open = F.col("_status") == "open"
        missing = is_open & F.col("_id").isNull()
        cycle = is_open & ~missing & F.array_contains("_seen", F.col("_id"))
        advance = is_open & ~missing & ~cycle
        state = stepped.select(
            "product_category_id",
            F.when(advance, F.col("_pid")).otherwise(F.col("_head")).alias("_head"),
            F.when(advance, F.concat(F.col("_seen"), F.array("_id"))).otherwise(F.col("_seen")).alias("_seen"),
            F.when(advance, F.concat(F.array("_name"), F.col("_names"))).otherwise(F.col("_names")).alias("_names"),
            F.when(advance, F.col("_depth") + 1).otherwise(F.col("_depth")).alias("_depth"),
            F.when(missing | cycle, "broken").when(advance & F.col("_pid").isNull(), "root").otherwise(F.col("_status")).alias("_status"),
        ).checkpoint()
    ok = F.col("_status") == "root"
    return state.select(
        "product_category_id",
        F.when(ok, F.element_at("_seen", -1)).cast("bigint").alias("root_id"),
        F.when(ok, F.col("_depth")).cast("int").alias("depth"),
        F.when(ok, F.array_join("_names", " > ")).alias("path"),
    )


def run_category_hierarchy_paths(spark: SparkSession, root: str) -> DataFrame:
    return category_hierarchy_paths(newest(spark, root, "product_category"))


# ---------------------------------------------------------------- customer lifetime value (star schema)
def customer_lifetime_value(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer member of the star: orders, lines, revenue, first and last order day, active months.

    Built from the sales fact after all loads, so deleted lines that gold keeps
    still count, and lines whose customer was unresolved land on the unknown
    member (natural key 0).  The fact is aggregated per dimension key before
    the join, so the house account's many lines never meet in one join task.
    """
    per_key = fact_sales.groupBy("_tf_dim_customer_id").agg(
        F.countDistinct("sales_order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_line_total").cast("decimal(38,6)").alias("revenue"),
        F.min("_tf_dim_calendar_id").alias("first_order_day"),
        F.max("_tf_dim_calendar_id").alias("last_order_day"),
        F.countDistinct(F.floor(F.col("_tf_dim_calendar_id") / 100)).alias("active_months"),
    )
    members = dim_customer.select("_tf_dim_customer_id", "cust_customer_id")
    return per_key.join(members, "_tf_dim_customer_id").select(
        "cust_customer_id", "_tf_dim_customer_id", "orders", "lines", "revenue", "first_order_day", "last_order_day",
        "active_months",
    )


def run_customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    loads = gold.Loads(spark, root)
    customers = gold.dim_customer(loads)
    return customer_lifetime_value(gold.fact_sales(loads, customers, gold.dim_geography(loads)), customers)
