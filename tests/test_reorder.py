import datetime as dt
from decimal import Decimal

import pytest
from oracle import assert_same
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.ml import registry, reorder
from ledgerline.plans.reports import latest_sql
from ledgerline.sources.landed import read_latest

HISTORY_SQL = f"""
SELECT CustomerID, count(*), CAST(sum(TotalDue) AS DECIMAL(38,4)), date_diff('day', CAST(min(OrderDate) AS DATE), DATE '2024-12-01'),
       date_diff('day', CAST(max(OrderDate) AS DATE), DATE '2024-12-01'), avg(OnlineOrderFlag::INT)
FROM {latest_sql('src_order_header')} WHERE OrderDate < DATE '2024-12-01' GROUP BY CustomerID
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_leaf_shares(spark, request, workdir, which):
    root, today = request.getfixturevalue(which), dt.date(2024, 12, 1)
    headers = read_latest(spark, root, specs.ORDER_HEADER)
    scores = reorder.predict_reorders(headers, today, workdir)
    assert_same(scores.drop("reorder_probability"), root, HISTORY_SQL)
    assert 1 <= scores.select("reorder_probability").distinct().count() <= 8
    training = reorder._features(reorder.customer_histories(headers, today), "then_")
    learnt = registry.load(spark, workdir, reorder.MODEL_NAME).transform(training).select("label", vector_to_array("probability")[1].alias("p"))
    for leaf in learnt.groupBy("p").agg(F.avg("label").alias("share")).collect():
        assert leaf.p == pytest.approx(leaf.share)


def test_later_orders_never_reach_training_features(spark, workdir):
    order = lambda customer, day: (customer, dt.datetime(2024, *day, 23, 59), Decimal(5), True)
    schema = "CustomerID long, OrderDate timestamp_ntz, TotalDue decimal(19,4), OnlineOrderFlag boolean"
    rows = [order(1, (8, 1)), order(1, (9, 2)), order(2, (9, 1)), order(3, (9, 2)), order(4, (12, 1)), order(2, (12, 1))]
    got = {r.customer_id: r for r in reorder.customer_histories(spark.createDataFrame(rows, schema), dt.date(2024, 12, 1)).collect()}
    assert {c: (r.then_orders, r.label, r.now_orders) for c, r in got.items()} == {1: (1, 1, 2), 2: (1, 0, 1), 3: (0, 1, 1), 4: (0, 0, 0)}
    assert got[1].then_days_since_last == 32
    new = reorder.predict_reorders(spark.createDataFrame(rows[3:4], schema), dt.date(2024, 12, 1), workdir).collect()
    assert [(r.customer_id, r.reorder_probability) for r in new] == [(3, None)]
