import datetime as dt

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.plans import changes as C
from ledgerline.plans import silver

CASES = [
    (C.run_snapshot_diff, C.SNAPSHOT_DIFF_SQL),
    (C.run_price_change_log, C.PRICE_CHANGE_LOG_SQL),
    (C.run_order_status_transitions, C.ORDER_STATUS_TRANSITIONS_SQL),
    (C.run_late_arriving_orders, C.LATE_ARRIVING_ORDERS_SQL),
    (C.run_header_detail_reconciliation, C.HEADER_DETAIL_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_change_queries_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_load_change_summary_law(spark, sf001):
    out = C.run_load_change_summary(spark, sf001)
    rows = {(r.table_name, r.load_time): r.current_rows for r in out.collect()}
    assert len(rows) == 40
    for spec in specs.SOURCES:
        ex = silver.conformed_extracts(spark, sf001, spec)
        per_t = ex.groupBy("extracted_at").agg(F.countDistinct(*spec.silver_keys).alias("n")).collect()
        for r in per_t:
            assert rows[(spec.silver, r.extracted_at)] == r.n


def test_as_of_after_last_extract_equals_last_extract(spark, sf001):
    late = C.run_customers_as_of(spark, sf001, dt.datetime(2030, 1, 1))
    ex = silver.conformed_extracts(spark, sf001, specs.CUSTOMER)
    last = ex.filter(F.col("extracted_at") == ex.agg(F.max("extracted_at")).first()[0])
    assert late.count() == last.count()
    assert late.select("customer_id").subtract(last.select("customer_id")).count() == 0


def test_versions_lookup_ignores_repeats_and_unknown_keys(spark, sf001):
    out = C.run_scd2_versions(spark, sf001, [1, 1, 30002, -5])
    ids = [r.customer_id for r in out.collect()]
    assert set(ids) <= {1, 30002} and ids == sorted(ids)


def test_customer_at_order_time(spark):
    # made-up customer versions and orders for the test
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)
    hist = spark.createDataFrame(
        [(1, t1, t2, "A", "a@x"), (1, t2, None, "B", "b@x"), (2, t2, dt.datetime(2024, 4, 1), "C", None)],
        "customer_id bigint, _tf_valid_from timestamp_ntz, _tf_valid_to timestamp_ntz, company_name string, email_address string")
    headers = spark.createDataFrame(
        [(10, dt.datetime(2023, 6, 1), 1), (11, dt.datetime(2024, 3, 5), 1), (12, dt.datetime(2024, 5, 1), 2), (13, t1, 9)],
        "sales_order_id bigint, order_date timestamp_ntz, customer_id bigint")
    lines = spark.createDataFrame([(10, 1, 1.0), (11, 2, 2.0), (12, 3, 3.0), (13, 4, 4.0), (99, 5, 5.0)],
                                  "sales_order_id bigint, sales_order_detail_id bigint, line_total double")
    got = {r.sales_order_id: (r.company_name, r.customer_version_from) for r in C.customer_at_order_time(lines, headers, hist).collect()}
    assert got == {10: ("A", t1), 11: ("B", t2), 12: (None, None), 13: (None, None)}
