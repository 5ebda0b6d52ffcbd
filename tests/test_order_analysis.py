"""Address repair, revenue restatement and cohorts against their SQL, and cases of their own."""
import datetime as dt
from decimal import Decimal

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from ledgerline.operators import spread
from ledgerline.plans import address_repair, cohorts, restatement

JOBS = {
    "addresses": (address_repair.run_order_address_repair, address_repair.ORDER_ADDRESS_REPAIR_SQL),
    "restatement": (restatement.run_revenue_restatement, restatement.REVENUE_RESTATEMENT_SQL),
    "cohorts": (cohorts.run_customer_cohort_retention, cohorts.CUSTOMER_COHORT_RETENTION_SQL),
}
SEP, OCT, NOV = (dt.datetime(2024, m, 1, 3) for m in (9, 10, 11))


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    job, sql = JOBS[name]
    assert_same(job(spark, root), root, sql)


def test_all_four_address_states(spark):
    addresses = spark.createDataFrame(
        [(1, "a", SEP), (1, "a", NOV), (2, "b", SEP), (5, "b", NOV), (6, "b", NOV), (3, "c", SEP), (4, "x", SEP), (4, "a", OCT)],
        "AddressID long, rowguid string, extracted_at timestamp_ntz")
    orders = spark.createDataFrame([(10, 1, 2), (11, 3, None), (12, 4, 99)], "SalesOrderID long, BillToAddressID long, ShipToAddressID long")
    got = {(r.sales_order_id, r.role): (r.stored_address_id, r.state, r.current_address_id) for r in address_repair.repair_order_addresses(orders, addresses).collect()}
    assert got == {(10, "bill_to"): (1, "current", 1), (10, "ship_to"): (2, "rekeyed", 5), (11, "bill_to"): (3, "deleted", None),
                   (12, "bill_to"): (4, "rekeyed", 1), (12, "ship_to"): (99, "unknown", None)}


def test_spread_join_equals_a_left_join(spark, monkeypatch):
    monkeypatch.setattr(spread, "MOST_HOT_KEYS", 4)
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, 7).when(F.col("id") % 9 > 0, F.col("id") % 50).cast("long").alias("k"))
    lookup = spark.range(20).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    got = spread.join_spread(rows, lookup, "k", "id").select("id", "k", "v")
    assert sorted(got.collect(), key=str) == sorted(rows.join(lookup, "k", "left").select("id", "k", "v").collect(), key=str)


def test_spread_join_of_keys_with_fields_and_of_unequal_types(spark):
    rows = spark.range(90).select("id", F.struct(F.lit("a").alias("kind"), (F.col("id") % 3).alias("n")).alias("k"), (F.col("id") % 3).cast("int").alias("i"))
    lookup = spark.range(2).select(F.struct(F.lit("a").alias("kind"), F.col("id").alias("n")).alias("k"), F.col("id").alias("i"), (F.col("id") * 2).alias("v"))
    want = {i: i % 3 * 2 if i % 3 < 2 else None for i in range(90)}
    for key in ("k", "i"):
        got = spread.join_spread(rows.select("id", key), lookup.select(key, "v"), key, "id").collect()
        assert len(got) == 90 and {r.id: r.v for r in got} == want


def test_a_line_that_changes_month_is_removed_and_added(spark):
    line = lambda t, detail, total: (1, detail, Decimal(total), t)
    lines = spark.createDataFrame([line(SEP, 1, "10"), line(OCT, 1, "12"), line(NOV, 1, "12"), line(SEP, 2, "5"), line(NOV, 2, "6"), line(NOV, 3, "1")],
                                  "SalesOrderID long, SalesOrderDetailID long, LineTotal decimal(38,6), extracted_at timestamp_ntz")
    headers = spark.createDataFrame([(1, dt.datetime(2024, 8, 31), SEP), (1, dt.datetime(2024, 8, 30), OCT), (1, dt.datetime(2024, 7, 1), NOV)],
                                    "SalesOrderID long, OrderDate timestamp_ntz, extracted_at timestamp_ntz")
    got = {(r.order_month.month, r.extracted_at.month): tuple(int(v) for v in r[2:]) for r in restatement.restate_revenue(lines, headers).collect()}
    assert got == {(8, 9): (0, 15, 0, 0, 15), (8, 10): (15, 0, 2, -5, 12), (8, 11): (12, 0, 0, -12, 0), (7, 11): (0, 19, 0, 0, 19)}
