"""The star published as one wide table: every order line with the attributes its keys point at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions.columns import UNKNOWN_TEXT
from ledgerline.operators.spread import join_spread
from ledgerline.operators.type1 import UNKNOWN_KEY
from ledgerline.plans import gold
from ledgerline.session import run_concurrently, scratch_path
from ledgerline.sources.files import write_table
from ledgerline.sources.landed import latest_extract_time, read_landed

COLUMNS = ["sales_order_id", "sales_order_detail_id", "cal_date", "cal_fiscal_year", "cal_fiscal_quarter", "cust_customer_id", "cust_company_name",
           "geo_city", "geo_state_province", "geo_country_region", "order_status", "order_ship_method", "prod_product_id", "prod_name",
           "prod_category_name_l1", "prod_category_name_l2", "sales_order_qty", "sales_line_total"]


def sales_mart(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per row of ``fact`` (the detailed sales fact), whatever its keys resolve to.

    Each dimension is joined on its surrogate key, so an unknown key takes the
    unknown member's values even if the source has a real id 0.  A few customers,
    addresses and products hold many lines; their lines are spread over tasks.
    """
    category = dims["dim_product_category"].select("prod_product_id", "prod_category_name_l1", "prod_category_name_l2", F.lit(False).alias("_unknown"))
    # The category table has no unknown member: only real products look their names up there.
    products = dims["dim_product"].withColumn("_unknown", F.col("_tf_dim_product_id") == UNKNOWN_KEY).join(category, ["prod_product_id", "_unknown"], "left")
    named = [F.coalesce(c, F.lit(UNKNOWN_TEXT)).alias(c) for c in ("prod_category_name_l1", "prod_category_name_l2")]
    lookups = {
        "_tf_dim_calendar_id": dims["dim_calendar"].select("_tf_dim_calendar_id", "cal_date", "cal_fiscal_year", "cal_fiscal_quarter"),
        "_tf_dim_product_id": products.select("_tf_dim_product_id", "prod_product_id", "prod_name", *named),
        "_tf_dim_customer_id": dims["dim_customer"].select("_tf_dim_customer_id", "cust_customer_id", "cust_company_name"),
        "_tf_dim_geography_id": dims["dim_geography"].select("_tf_dim_geography_id", "geo_city", "geo_state_province", "geo_country_region"),
        "_tf_dim_order_id": dims["dim_order"].select("_tf_dim_order_id", "order_status", "order_ship_method"),
    }
    # Rows are counted per key to find the hot ones: only the fact's own columns take part in that.
    keys = fact.select("sales_order_id", "sales_order_detail_id", *lookups, "sales_order_qty", "sales_line_total")
    wide = keys
    for key, lookup in lookups.items():
        wide = join_spread(wide, lookup, key, "sales_order_detail_id", counted=keys)
    return wide.select(*COLUMNS)


def run_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    loads = gold.Loads(spark, root)
    for spec in specs.SOURCES:
        loads.rows(spec.name)  # build the shared row definitions before threads use them
    store = scratch_path(spark, "sales_mart")
    written = run_concurrently({name: lambda name=name, build=build: write_table(build(loads), f"{store}/{name}") for name, build in gold.DIMENSIONS.items()})
    written["dim_calendar"] = gold.dim_calendar(spark, latest_extract_time(read_landed(spark, root, specs.ORDER_HEADER)))
    dims = gold.Dims(*(written[f"dim_{name}"] for name in ("customer", "geography", "address", "order", "product")))
    fact = write_table(gold.fact_sales_detail(loads, dims), f"{store}/fact_sales_detail")
    return write_table(sales_mart(fact, written), f"{store}/sales_mart")


SALES_MART_SQL = f"""
WITH f AS ({gold.FACT_SALES_DETAIL_SQL}), c AS ({gold.DIM_CUSTOMER_SQL}), g AS ({gold.DIM_GEOGRAPHY_SQL}), o AS ({gold.DIM_ORDER_SQL}),
     p AS ({gold.DIM_PRODUCT_SQL}), k AS ({gold.DIM_PRODUCT_CATEGORY_SQL}),
     dated AS (SELECT *, CAST(strptime(CAST(_tf_dim_calendar_id AS VARCHAR), '%Y%m%d') AS DATE) AS cal_date FROM f)
SELECT sales_order_id, sales_order_detail_id, cal_date, CAST(year(cal_date + 89) AS INT) AS cal_fiscal_year, CAST(quarter(cal_date) AS INT) AS cal_fiscal_quarter,
       cust_customer_id, cust_company_name, geo_city, geo_state_province, geo_country_region, order_status, order_ship_method,
       p.prod_product_id, p.prod_name, coalesce(k.prod_category_name_l1, 'N/A') AS prod_category_name_l1,
       coalesce(k.prod_category_name_l2, 'N/A') AS prod_category_name_l2, sales_order_qty, sales_line_total
FROM dated LEFT JOIN c USING (_tf_dim_customer_id) LEFT JOIN g USING (_tf_dim_geography_id) LEFT JOIN o USING (_tf_dim_order_id)
LEFT JOIN p ON p._tf_dim_product_id = dated._tf_dim_product_id LEFT JOIN k ON k.prod_product_id = p.prod_product_id AND p._tf_dim_product_id <> -9
"""
