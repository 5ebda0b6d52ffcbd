from decimal import Decimal

import pytest
from oracle import assert_same

from ledgerline.plans import order_gate
from ledgerline.plans.reports import bronze


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_verdicts_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(order_gate.run_order_quality_gate(spark, root), root, order_gate.ORDER_QUALITY_GATE_SQL)


def test_every_rule(spark):
    # Made-up orders; each breaks the rules it is expected to.
    header = lambda order, customer=1, bill=1, ship=None, sub="10", due="12": (order, customer, bill, ship, Decimal(sub), Decimal(1), Decimal(1), Decimal(due))
    headers = spark.createDataFrame(
        [header(1), header(2, customer=5), header(3, ship=9), header(4, sub="10.0001", due="12.0001"), header(5, due="13"), header(6), header(7, customer=5, bill=9, due="9")],
        "SalesOrderID long, CustomerID long, BillToAddressID long, ShipToAddressID long, SubTotal decimal(19,4), TaxAmt decimal(19,4), Freight decimal(19,4), TotalDue decimal(19,4)")
    lines = spark.createDataFrame([(order, 1, Decimal("5.00002")) for order in (1, 2, 3, 4, 5, 7) for _ in range(2)] + [(7, 8, Decimal(1)), (8, 1, Decimal(1)), (9, 8, Decimal(1))],
                                  "SalesOrderID long, ProductID long, LineTotal decimal(38,6)")
    one = lambda key: spark.createDataFrame([(1,)], f"{key} long")
    got = {r.sales_order_id: r.broken_rules for r in order_gate.judge_orders(headers, lines, one("CustomerID"), one("AddressID"), one("ProductID")).collect()}
    assert got == {1: "", 2: "customer", 3: "address", 4: "subtotal", 5: "total", 6: "no_lines",
                   7: "customer,address,product,subtotal,total", 8: "no_header", 9: "no_header,product"}


def test_orders_stay_whole(spark, tiny, workdir):
    verdicts = order_gate.gate_orders(spark, tiny, f"{workdir}/gate")
    passed = {r[0] for r in verdicts.where("accepted").select("sales_order_id").collect()}
    for name, rows in zip(("headers", "lines"), bronze(spark, tiny, "order_header", "order_detail")):
        accepted, held = (spark.read.parquet(f"{workdir}/gate/{state}_{name}") for state in ("accepted", "quarantined"))
        assert held.count() > 0 and held.where("broken_rules = ''").count() == 0
        assert accepted.unionByName(held.drop("broken_rules")).exceptAll(rows).count() == 0
        assert accepted.count() + held.count() == rows.count()
        assert {r[0] for r in accepted.select("SalesOrderID").distinct().collect()} <= passed
        assert not {r[0] for r in held.select("SalesOrderID").distinct().collect()} & passed
