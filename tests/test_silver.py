import datetime as dt

import pytest
from oracle import assert_same, rows_of
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.operators.history import current, scd2_merge
from ledgerline.plans import silver


@pytest.mark.parametrize("spec", specs.SOURCES, ids=[s.silver for s in specs.SOURCES])
def test_silver_matches_sql(spark, sf001, spec):
    df = silver.build_silver(spark, sf001, spec)
    assert_same(df, sf001, silver.SILVER_SQL[spec.silver])


@pytest.mark.parametrize("spec", [specs.CUSTOMER, specs.ORDER_DETAIL, specs.MODEL_DESCRIPTION], ids=lambda s: s.name)
def test_silver_on_odd_rows(spark, odd, spec):
    df = silver.build_silver(spark, odd, spec)
    assert_same(df, odd, silver.SILVER_SQL[spec.silver])


def test_laws_hold(spark, sf001):
    spec = specs.ORDER_HEADER
    h = silver.build_silver(spark, sf001, spec)
    assert h.groupBy("sales_order_id").agg(F.sum(F.col("_tf_valid_to").isNull().cast("int")).alias("o")).filter("o > 1").count() == 0
    a, b = h.alias("a"), h.alias("b")
    overlap = a.join(b, (F.col("a.sales_order_id") == F.col("b.sales_order_id")) & (F.col("a._tf_id") != F.col("b._tf_id"))
                     & (F.col("a._tf_valid_from") < F.coalesce(F.col("b._tf_valid_to"), F.lit(dt.datetime(9999, 1, 1))))
                     & (F.col("b._tf_valid_from") < F.coalesce(F.col("a._tf_valid_to"), F.lit(dt.datetime(9999, 1, 1)))))
    assert overlap.count() == 0
    assert h.select("_tf_id").distinct().count() == h.count()
    assert h.agg(F.min("_tf_id")).first()[0] == 1


def test_bulk_history_equals_load_by_load_merges(spark, sf001):
    spec = specs.CUSTOMER
    rows = silver.conformed_extracts(spark, sf001, spec)
    times = sorted(r[0] for r in rows.select("extracted_at").distinct().collect())
    history = spark.createDataFrame([], silver.silver_history(rows.limit(0), spec).schema)
    for t in times:
        snap = rows.filter(F.col("extracted_at") == F.lit(t)).drop("extracted_at")
        history = scd2_merge(history, snap, spec.silver_keys, spec.silver_values, t).checkpoint()
    # re-applying the newest extract changes nothing
    again = scd2_merge(history, snap, spec.silver_keys, spec.silver_values, times[-1])
    bulk = silver.silver_history(rows, spec)
    assert sorted(rows_of(history)) == sorted(rows_of(bulk))
    assert sorted(rows_of(again)) == sorted(rows_of(bulk))
    with pytest.raises(ValueError):
        scd2_merge(history, snap, spec.silver_keys, spec.silver_values, times[0])


def test_merge_scenarios(spark):
    # made-up addresses for the test
    schema = "address_id bigint, city string, postal_code string"
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    first = spark.createDataFrame([(1, "Bothell", "98011"), (2, "Surrey", "V3T"), (3, "Kent", None)], schema)
    second = spark.createDataFrame([(1, "Bothell", "12345"), (3, "Kent", "98032"), (4, "Kent", "98032")], schema)
    empty = spark.createDataFrame([], silver.silver_history(
        first.withColumn("extracted_at", F.lit(t1).cast("timestamp_ntz")), specs.SourceSpec(
            "x", (("AddressID", specs.BIGINT), ("City", specs.STRING), ("PostalCode", specs.STRING)), ("AddressID",), "s")).schema)
    h1 = scd2_merge(empty, first, ["address_id"], ["city", "postal_code"], t1).checkpoint()
    h2 = scd2_merge(h1, second, ["address_id"], ["city", "postal_code"], t2).checkpoint()
    got = {(r.address_id, r._tf_valid_from, r._tf_valid_to) for r in h2.collect()}
    assert got == {(1, t1, t2), (1, t2, None), (2, t1, t2), (3, t1, t2), (3, t2, None), (4, t2, None)}
    # without null safety a NULL-to-value change goes unnoticed
    h2_loose = scd2_merge(h1, second, ["address_id"], ["city", "postal_code"], t2, null_safe=False)
    assert h2_loose.filter("address_id = 3").count() == 1
    assert current(h2).count() == 3
