import math

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from ledgerline.plans import analytics as A

CASES = [
    (A.run_monthly_sales_by_category, A.MONTHLY_SALES_BY_CATEGORY_SQL),
    (A.run_sales_rollup_by_geography, A.SALES_ROLLUP_BY_GEOGRAPHY_SQL),
    (A.run_customer_order_summary, A.CUSTOMER_ORDER_SUMMARY_SQL),
    (A.run_top_products_per_category, A.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (A.run_shipping_duration_by_method, A.SHIPPING_DURATION_BY_METHOD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_analytics_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_approx_distinct_within_error(spark, sf001):
    got = {r.order_month: r.approx_customers for r in A.run_approx_distinct_customers_by_month(spark, sf001).collect()}
    exact = dict(duck(sf001).sql("""
        WITH h AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_header
                   WHERE extracted_at = (SELECT max(extracted_at) FROM src_order_header))
        SELECT CAST(date_trunc('month', OrderDate) AS DATE), count(DISTINCT CustomerID) FROM h GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= max(0.05 * n, 1 if n < 20 else 0)


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r.product_category_id: r for r in A.run_approx_line_total_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.sql("""
        WITH d AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_detail
                   WHERE extracted_at = (SELECT max(extracted_at) FROM src_order_detail)),
        p AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_product WHERE extracted_at = (SELECT max(extracted_at) FROM src_product))
        SELECT p.ProductCategoryID, list(d.LineTotal ORDER BY d.LineTotal) FROM d JOIN p USING (ProductID) GROUP BY 1""").fetchall()
    assert set(got) == {r[0] for r in rows}
    for cat, values in rows:
        n = len(values)
        assert got[cat].lines == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_hierarchy_paths(spark):
    # made-up category tree with a missing parent and a cycle
    cats = spark.createDataFrame(
        [(1, None, "Bikes"), (2, 1, "Road"), (3, 2, "Race"), (4, 99, "Orphan"), (5, 6, "A"), (6, 5, "B"), (7, None, "Gear")],
        "ProductCategoryID bigint, ParentProductCategoryID bigint, Name string")
    got = {r.product_category_id: (r.root_id, r.depth, r.path) for r in A.category_hierarchy_paths(cats).collect()}
    assert got[1] == (1, 0, "Bikes")
    assert got[3] == (1, 2, "Bikes > Road > Race")
    assert got[4] == (None, None, None)
    assert got[5] == (None, None, None) and got[6] == (None, None, None)
    assert got[7] == (7, 0, "Gear")


def test_rollup_levels_sum_to_total(spark, sf001):
    out = A.run_sales_rollup_by_geography(spark, sf001)
    per_level = {r.level: r.t for r in out.groupBy("level").agg(F.sum("total_due").alias("t")).collect()}
    assert len(set(per_level.values())) == 1 and set(per_level) == {0, 1, 2, 3}
