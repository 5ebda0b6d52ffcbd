import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from ledgerline.plans import sales_mart
from ledgerline.plans.gold import Loads, dim_product, dim_product_category


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_wide_table_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(sales_mart.run_sales_mart(spark, root), root, sales_mart.SALES_MART_SQL)


def test_a_real_product_zero_is_not_the_unknown_one(spark, tiny):
    loads = Loads(spark, tiny)
    zero = lambda dim: dim.withColumn("prod_product_id", F.when(F.col("_tf_dim_product_id") == 1, 0).otherwise(F.col("prod_product_id")).cast("long"))
    row = lambda schema, *values: spark.createDataFrame([values], schema)
    dims = {
        "dim_product": zero(dim_product(loads)), "dim_product_category": zero(dim_product_category(loads)),
        "dim_calendar": row("_tf_dim_calendar_id int, cal_date date, cal_fiscal_year int, cal_fiscal_quarter int", 1, None, 1, 1),
        "dim_customer": row("_tf_dim_customer_id long, cust_customer_id long, cust_company_name string", -9, 0, "N/A"),
        "dim_geography": row("_tf_dim_geography_id long, geo_city string, geo_state_province string, geo_country_region string", -9, "N/A", "N/A", "N/A"),
        "dim_order": row("_tf_dim_order_id long, order_status string, order_ship_method string", -9, "N/A", "N/A"),
    }
    fact = spark.createDataFrame([(1, 1, None, -9, -9, -9, 1, 1, 2), (1, 2, None, -9, -9, -9, -9, 1, 2)],
                                 "sales_order_id long, sales_order_detail_id long, _tf_dim_calendar_id int, _tf_dim_customer_id long, _tf_dim_geography_id long, "
                                 "_tf_dim_order_id long, _tf_dim_product_id long, sales_order_qty int, sales_line_total int")
    got = {r.sales_order_detail_id: r for r in sales_mart.sales_mart(fact, dims).collect()}
    assert len(got) == 2 and got[1].prod_product_id == got[2].prod_product_id == 0
    assert got[1].prod_category_name_l2 != "N/A" and got[1].prod_name != "N/A"
    assert (got[2].prod_name, got[2].prod_category_name_l1, got[2].prod_category_name_l2) == ("N/A", "N/A", "N/A")
