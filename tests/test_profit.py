import pytest
from oracle import assert_same

from ledgerline.plans import profit


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_gross_profit_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(profit.run_gross_profit_by_product(spark, root), root, profit.GROSS_PROFIT_BY_PRODUCT_SQL)
