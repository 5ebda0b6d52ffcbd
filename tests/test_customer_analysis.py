import random

import pytest
from oracle import assert_same

from ledgerline.operators.components import connected_components
from ledgerline.plans import account_groups, recommendations


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_account_groups_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(account_groups.run_customer_account_groups(spark, root), root, account_groups.CUSTOMER_ACCOUNT_GROUPS_SQL)


def test_accounts_link_through_former_contacts(spark):
    # Made-up contact data: 5 shares a phone with 3, which once had the email of 9; 7 and 8 have nothing left to compare.
    customers = spark.createDataFrame(
        [(3, "a@x.org", "555-01"), (3, None, "(555) 02"), (9, " A@X.org ", None), (5, "b@x.org", "55502"), (7, "  ", "none"), (8, "", "-")],
        "CustomerID long, EmailAddress string, Phone string")
    headers = spark.createDataFrame([(1, 5, 2), (2, 5, 3), (3, 9, 4), (4, 1, 9)], "SalesOrderID long, CustomerID long, TotalDue long")
    got = {r.customer_id: tuple(r)[1:4] + (int(r.group_total_due),) for r in account_groups.account_groups(customers, headers).collect()}
    assert got == {3: (3, 3, 3, 9), 9: (3, 3, 3, 9), 5: (3, 3, 3, 9), 7: (7, 1, 0, 0), 8: (8, 1, 0, 0)}


def test_components_of_chains_and_stars(spark):
    chain = list(range(100, 140))
    random.Random(1).shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(7, n) for n in range(8, 30)] + [(50, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {n: 100 for n in range(101, 140)} | {n: 7 for n in range(8, 30)}


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_recommendations_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(recommendations.run_customer_recommendations(spark, root), root, recommendations.CUSTOMER_RECOMMENDATIONS_SQL)


def test_offers_are_summed_where_a_customer_is(spark, tiny):
    plan = recommendations.run_customer_recommendations(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate inline")]
