import pytest
from oracle import assert_same

from ledgerline.plans import reports as R

CASES = [
    (R.run_product_price_list, R.PRODUCT_PRICE_LIST_SQL, False),
    (R.run_orders_per_customer, R.ORDERS_PER_CUSTOMER_SQL, True),
    (R.run_top_priced_products, R.TOP_PRICED_PRODUCTS_SQL, True),
    (R.run_products_on_sale, R.PRODUCTS_ON_SALE_SQL, True),
    (R.run_total_revenue, R.TOTAL_REVENUE_SQL, True),
    (R.run_orders_per_state, R.ORDERS_PER_STATE_SQL, True),
    (R.run_products_per_category, R.PRODUCTS_PER_CATEGORY_SQL, True),
    (R.run_top_customers, R.TOP_CUSTOMERS_SQL, True),
    (R.run_revenue_by_category, R.REVENUE_BY_CATEGORY_SQL, True),
    (R.run_discount_by_product, R.DISCOUNT_BY_PRODUCT_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql, ordered=ordered)


def test_price_list_order_is_ascending(spark, sf001):
    prices = [r.ProductPrice for r in R.run_product_price_list(spark, sf001).collect()]
    assert prices == sorted(prices)


def test_latest_extract_filter_reaches_the_scan(spark, sf001):
    plan = R.run_total_revenue(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "extracted_at" in plan
