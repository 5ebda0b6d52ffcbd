import datetime as dt

import pytest
from oracle import assert_same

from ledgerline.plans import gold


@pytest.mark.parametrize("job,sql", [
    (gold.run_dim_customer, gold.DIM_CUSTOMER_SQL),
    (gold.run_dim_geography, gold.DIM_GEOGRAPHY_SQL),
    (gold.run_dim_address, gold.DIM_ADDRESS_SQL),
    (gold.run_dim_order, gold.DIM_ORDER_SQL),
    (gold.run_fact_sales, gold.FACT_SALES_SQL),
    (gold.run_fact_shipping, gold.FACT_SHIPPING_SQL),
    (gold.run_dim_product, gold.DIM_PRODUCT_SQL),
    (gold.run_dim_product_category, gold.DIM_PRODUCT_CATEGORY_SQL),
    (gold.run_fact_product, gold.FACT_PRODUCT_SQL),
    (gold.run_fact_sales_detail, gold.FACT_SALES_DETAIL_SQL),
], ids=["customer", "geography", "address", "order", "fact_sales", "fact_shipping", "product", "product_category",
        "fact_product", "fact_sales_detail"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dimensions_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_customer_lifetime_value_matches_sql(spark, request, which):
    from ledgerline.plans import analytics

    root = request.getfixturevalue(which)
    out = analytics.run_customer_lifetime_value(spark, root)
    assert_same(out, root, gold.CUSTOMER_LIFETIME_VALUE_SQL)


def test_calendar_days(spark, tiny):
    days = {r.cal_date: r for r in gold.run_dim_calendar(spark, tiny).collect()}
    assert len(days) == 10959 and min(days) == dt.date(2000, 1, 1) and max(days) == dt.date(2030, 1, 1)
    leap = days[dt.date(2024, 2, 29)]
    assert (leap._tf_dim_calendar_id, leap.cal_date_full, leap.cal_week_start, leap.cal_week_end, leap.cal_week_day) == (
        20240229, "Thursday February 29 2024", dt.date(2024, 2, 26), dt.date(2024, 3, 3), 4)
    assert (leap.cal_week_of_year, leap.cal_last_day_of_month, leap.cal_fiscal_quarter, leap.cal_fiscal_year) == (9, dt.date(2024, 2, 29), 1, 2024)
    assert days[dt.date(2024, 10, 4)].cal_fiscal_year == 2025 and days[dt.date(2024, 10, 3)].cal_fiscal_year == 2024
