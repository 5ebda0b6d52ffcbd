"""Sales reports over bronze: the newest extract of each source table.

Every report uses inner joins, so rows without a match drop out, and groups
text exactly as stored.  Money stays decimal end to end; sums are exact and
rounding is half up, applied once after the sum.

Scale notes: Spark broadcasts the product and category tables while their size
in bytes allows it; order headers and lines grow with the data and are counted
or summed per key before they meet the table that the key points at.  Every aggregate is partial
(map-side) before its shuffle, and top-k reports use a bounded top-k sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.sources.landed import read_latest


def bronze(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Bronze views (newest extract, deduplicated) of the named source tables."""
    return [read_latest(spark, root, specs.BY_NAME[n]) for n in names]


def latest_sql(table: str) -> str:
    """DuckDB text of a table's bronze view, used by the reference SQL below."""
    return (
        f"(SELECT DISTINCT * EXCLUDE (extracted_at, landed_at) FROM {table} "
        f"WHERE extracted_at = (SELECT max(extracted_at) FROM {table}))"
    )


# ---------------------------------------------------------------- product price list
def product_price_list(product: DataFrame, category: DataFrame) -> DataFrame:
    cat = category.select("ProductCategoryID", F.col("Name").alias("CategoryName"))
    return (
        product.join(cat, "ProductCategoryID")
        .select(F.col("Name").alias("ProductName"), F.col("ListPrice").alias("ProductPrice"), "CategoryName")
        .orderBy("ProductPrice")
    )


def run_product_price_list(spark: SparkSession, root: str) -> DataFrame:
    return product_price_list(*bronze(spark, root, "product", "product_category"))


PRODUCT_PRICE_LIST_SQL = f"""
SELECT p.Name AS ProductName, p.ListPrice AS ProductPrice, c.Name AS CategoryName
FROM {latest_sql('src_product')} p JOIN {latest_sql('src_product_category')} c
  ON p.ProductCategoryID = c.ProductCategoryID
ORDER BY ProductPrice
"""


# ---------------------------------------------------------------- orders per customer
def orders_per_customer(customer: DataFrame, header: DataFrame) -> DataFrame:
    per_customer = header.groupBy("CustomerID").agg(F.count("SalesOrderID").alias("NumberOfOrder"))
    return (
        customer.select("CustomerID", "FirstName", "LastName")
        .join(per_customer, "CustomerID")
        .select("CustomerID", "FirstName", "LastName", "NumberOfOrder")
        .orderBy("CustomerID")
    )


def run_orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return orders_per_customer(*bronze(spark, root, "customer", "order_header"))


ORDERS_PER_CUSTOMER_SQL = f"""
SELECT c.CustomerID, c.FirstName, c.LastName, count(h.SalesOrderID) AS NumberOfOrder
FROM {latest_sql('src_customer')} c JOIN {latest_sql('src_order_header')} h ON c.CustomerID = h.CustomerID
GROUP BY c.CustomerID, c.FirstName, c.LastName
ORDER BY c.CustomerID
"""


# ---------------------------------------------------------------- top priced products
def top_priced_products(product: DataFrame, k: int = 5) -> DataFrame:
    return (
        product.select("ProductID", F.col("Name").alias("name"), "ProductNumber", "ListPrice")
        .orderBy(F.col("ListPrice").desc(), F.col("ProductID").asc())
        .limit(k)
    )


def run_top_priced_products(spark: SparkSession, root: str) -> DataFrame:
    return top_priced_products(*bronze(spark, root, "product"))


TOP_PRICED_PRODUCTS_SQL = f"""
SELECT ProductID, Name AS name, ProductNumber, ListPrice FROM {latest_sql('src_product')}
ORDER BY ListPrice DESC, ProductID LIMIT 5
"""


# ---------------------------------------------------------------- products on sale
def products_on_sale(product: DataFrame) -> DataFrame:
    return (
        product.filter(F.col("SellEndDate").isNull())
        .select(F.col("ProductID").alias("productID"), F.col("Name").alias("name"), "ProductNumber", "ListPrice")
        .orderBy(F.col("ListPrice").desc(), F.col("productID").asc())
    )


def run_products_on_sale(spark: SparkSession, root: str) -> DataFrame:
    return products_on_sale(*bronze(spark, root, "product"))


PRODUCTS_ON_SALE_SQL = f"""
SELECT ProductID AS productID, Name AS name, ProductNumber, ListPrice FROM {latest_sql('src_product')}
WHERE SellEndDate IS NULL ORDER BY ListPrice DESC, productID
"""


# ---------------------------------------------------------------- total revenue
def total_revenue(header: DataFrame) -> DataFrame:
    return header.agg(F.sum("TotalDue").cast("decimal(29,4)").alias("FormattedTotalDue"))


def run_total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return total_revenue(*bronze(spark, root, "order_header"))


TOTAL_REVENUE_SQL = f"""
SELECT CAST(sum(TotalDue) AS DECIMAL(29,4)) AS FormattedTotalDue FROM {latest_sql('src_order_header')}
"""


# ---------------------------------------------------------------- orders per state
def orders_per_state(header: DataFrame, address: DataFrame) -> DataFrame:
    addr = address.select(F.col("AddressID").alias("BillToAddressID"), "StateProvince")
    per_address = header.groupBy("BillToAddressID").agg(F.count(F.lit(1)).alias("orders"))  # one row even for the busiest address
    return (
        per_address.join(addr, "BillToAddressID")
        .groupBy("StateProvince")
        .agg(F.sum("orders").alias("NumberOfCommand"))
        .orderBy("StateProvince")
    )


def run_orders_per_state(spark: SparkSession, root: str) -> DataFrame:
    return orders_per_state(*bronze(spark, root, "order_header", "address"))


ORDERS_PER_STATE_SQL = f"""
SELECT a.StateProvince, count(*) AS NumberOfCommand
FROM {latest_sql('src_order_header')} h JOIN {latest_sql('src_address')} a ON h.BillToAddressID = a.AddressID
GROUP BY a.StateProvince ORDER BY a.StateProvince
"""


# ---------------------------------------------------------------- products per category
def products_per_category(product: DataFrame, category: DataFrame) -> DataFrame:
    per_category = product.groupBy("ProductCategoryID").agg(F.count("ProductID").alias("NumberOfProduct"))
    return (
        category.select("ProductCategoryID", F.col("Name").alias("ProductCategoryName"))
        .join(per_category, "ProductCategoryID")
        .orderBy("ProductCategoryID")
    )


def run_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return products_per_category(*bronze(spark, root, "product", "product_category"))


PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT c.ProductCategoryID, c.Name AS ProductCategoryName, count(p.ProductID) AS NumberOfProduct
FROM {latest_sql('src_product')} p JOIN {latest_sql('src_product_category')} c
  ON p.ProductCategoryID = c.ProductCategoryID
GROUP BY c.ProductCategoryID, c.Name ORDER BY c.ProductCategoryID
"""


# ---------------------------------------------------------------- top customers
def top_customers(customer: DataFrame, header: DataFrame, k: int = 3) -> DataFrame:
    # Aggregate headers per customer before the join: the join then sees one
    # row per customer, and the house account's orders never meet in one task.
    per_customer = header.groupBy("CustomerID").agg(F.sum("TotalDue").alias("_due"))
    return (
        customer.select("CustomerID", "FirstName", "LastName")
        .join(per_customer, "CustomerID")
        .select(
            "CustomerID", "FirstName", "LastName",
            F.round("_due", 2).cast("decimal(28,2)").alias("TotalSales"),
        )
        .orderBy(F.col("TotalSales").desc(), F.col("CustomerID").asc())
        .limit(k)
    )


def run_top_customers(spark: SparkSession, root: str) -> DataFrame:
    return top_customers(*bronze(spark, root, "customer", "order_header"))


TOP_CUSTOMERS_SQL = f"""
SELECT c.CustomerID, c.FirstName, c.LastName, CAST(round(sum(h.TotalDue), 2) AS DECIMAL(28,2)) AS TotalSales
FROM {latest_sql('src_customer')} c JOIN {latest_sql('src_order_header')} h ON c.CustomerID = h.CustomerID
GROUP BY c.CustomerID, c.FirstName, c.LastName
ORDER BY TotalSales DESC, c.CustomerID LIMIT 3
"""


# ---------------------------------------------------------------- revenue by category
def revenue_by_category(detail: DataFrame, header: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    prod = product.select("ProductID", "ProductCategoryID")
    cat = category.select("ProductCategoryID", F.col("Name").alias("ProductCategoryName"))
    orders = header.select("SalesOrderID")
    return (
        detail.select("SalesOrderID", "ProductID", "LineTotal")
        .join(orders, "SalesOrderID", "left_semi")
        .join(prod, "ProductID")
        .join(cat, "ProductCategoryID")
        .groupBy("ProductCategoryID", "ProductCategoryName")
        .agg(F.round(F.sum("LineTotal"), 2).cast("decimal(35,2)").alias("TotalSales"))
        .orderBy(F.col("TotalSales").desc(), F.col("ProductCategoryID").asc())
    )


def run_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_category(*bronze(spark, root, "order_detail", "order_header", "product", "product_category"))


REVENUE_BY_CATEGORY_SQL = f"""
SELECT c.ProductCategoryID, c.Name AS ProductCategoryName,
       CAST(round(sum(d.LineTotal), 2) AS DECIMAL(35,2)) AS TotalSales
FROM {latest_sql('src_order_detail')} d
JOIN {latest_sql('src_order_header')} h ON d.SalesOrderID = h.SalesOrderID
JOIN {latest_sql('src_product')} p ON d.ProductID = p.ProductID
JOIN {latest_sql('src_product_category')} c ON p.ProductCategoryID = c.ProductCategoryID
GROUP BY c.ProductCategoryID, c.Name
ORDER BY TotalSales DESC, c.ProductCategoryID
"""


# ---------------------------------------------------------------- discount by product
def line_discount(detail: DataFrame) -> F.Column:
    """OrderQty x UnitPrice x UnitPriceDiscount, exact.

    The discount is a rate, so decimal(9,4) holds it; that keeps the product
    at decimal(35,8), inside Spark's 38 digits, so no digit is rounded away.
    """
    return F.col("OrderQty").cast("decimal(5,0)") * F.col("UnitPrice") * F.col("UnitPriceDiscount").cast("decimal(9,4)")


def discount_by_product(detail: DataFrame, product: DataFrame) -> DataFrame:
    per_product = detail.groupBy("ProductID").agg(F.sum(line_discount(detail)).alias("_discount"))
    return (
        per_product.join(product.select("ProductID", F.col("Name").alias("ProductName")), "ProductID")
        .select("ProductID", "ProductName", F.round("_discount", 2).cast("decimal(35,2)").alias("TotalDiscount"))
        .orderBy(F.col("TotalDiscount").desc(), F.col("ProductID").asc())
    )


def run_discount_by_product(spark: SparkSession, root: str) -> DataFrame:
    return discount_by_product(*bronze(spark, root, "order_detail", "product"))


DISCOUNT_BY_PRODUCT_SQL = f"""
SELECT p.ProductID, p.Name AS ProductName,
       CAST(round(sum(CAST(d.OrderQty AS DECIMAL(5,0)) * d.UnitPrice * d.UnitPriceDiscount), 2) AS DECIMAL(35,2)) AS TotalDiscount
FROM {latest_sql('src_order_detail')} d JOIN {latest_sql('src_product')} p ON d.ProductID = p.ProductID
GROUP BY p.ProductID, p.Name
ORDER BY TotalDiscount DESC, p.ProductID
"""
