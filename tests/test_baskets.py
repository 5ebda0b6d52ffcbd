import pytest
from oracle import assert_same

from ledgerline.plans import baskets


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pairs_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(baskets.run_products_bought_together(spark, root), root, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_sliced_baskets_lose_and_double_no_pair(spark, monkeypatch):
    monkeypatch.setattr(baskets, "SLICE", 7)
    lines = [(1, p) for p in range(60)] + [(1, 3)] * 5 + [(2, 3), (2, 59), (3, 8)]
    got = {(r.product_a, r.product_b): r for r in baskets.product_pairs(spark.createDataFrame(lines, "SalesOrderID long, ProductID long")).collect()}
    assert set(got) == {(a, b) for a in range(60) for b in range(a + 1, 60)}
    pair = got[3, 59]
    assert (pair.orders_together, pair.orders_a, pair.orders_b) == (2, 2, 2)
    assert (pair.support, pair.confidence_a_b, pair.lift) == (2 / 3, 1.0, 1.5)
    assert all(r.orders_together == 1 for key, r in got.items() if key != (3, 59))
