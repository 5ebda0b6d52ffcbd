import pytest
from oracle import rows_of
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.plans import gold, silver, warehouse


def test_incremental_load_equals_replay_of_every_table(spark, tiny, workdir):
    root = f"{workdir}/wh"
    first = warehouse.incremental_load(spark, tiny, root, stop_after=2)  # stop after two loads ...
    assert len(warehouse.committed_loads(spark, root)) == 2
    counts = {r.table_name: r.row_count for r in warehouse.incremental_load(spark, tiny, root).collect()}  # ... and resume
    assert len(warehouse.committed_loads(spark, root)) == 4
    again = {r.table_name: r.row_count for r in warehouse.incremental_load(spark, tiny, root).collect()}
    assert again == counts and len(warehouse.committed_loads(spark, root)) == 4  # rerun applies nothing
    tables = warehouse.load_tables(spark, root)
    for spec in specs.SOURCES:
        bulk = silver.build_silver(spark, tiny, spec)
        assert sorted(rows_of(tables[spec.silver].select(*bulk.columns))) == sorted(rows_of(bulk)), spec.silver
    loads = gold.Loads(spark, tiny)
    dims = gold.build_dims(loads)
    expected = {
        "dim_customer": dims.customer, "dim_geography": dims.geography, "dim_address": dims.address,
        "dim_order": dims.order, "dim_product": dims.product, "dim_product_category": gold.dim_product_category(loads),
        "fact_sales": gold.fact_sales(loads, dims.customer, dims.geography),
        "fact_sales_detail": gold.fact_sales_detail(loads, dims),
        "fact_shipping": gold.fact_shipping(loads, dims.order, dims.address),
        "fact_product": gold.fact_product(loads, dims.product),
    }
    for name, df in expected.items():
        assert sorted(rows_of(tables[name].select(*df.columns))) == sorted(rows_of(df)), name
        assert counts[name] == df.count()
    assert counts["dim_calendar"] == 10959
    del first


def test_initial_load_counts(spark, tiny, workdir):
    out = {r.table_name: r.row_count for r in warehouse.initial_load(spark, tiny, f"{workdir}/init").collect()}
    assert len(out) == 21 and out["dim_calendar"] == 10959
    assert "dim_product_category" in out
    latest = {}
    for spec in specs.SOURCES:
        rows = silver.conformed_extracts(spark, tiny, spec)
        t = rows.agg(F.max("extracted_at")).first()[0]
        latest[spec.silver] = rows.filter(F.col("extracted_at") == t).count()
        assert out[spec.silver] == latest[spec.silver]
    assert out["dim_customer"] == latest["silver_customer"] + 1
    assert out["fact_sales"] == latest["silver_sales_order_detail"]


def test_older_extract_is_refused(spark, tiny, workdir):
    import datetime as dt
    root = f"{workdir}/wh2"
    warehouse.incremental_load(spark, tiny, root)
    log = spark.read.parquet(f"{root}/_load_log")
    # pretend one earlier load was never committed: it is now older than the last committed load
    kept = log.filter(F.col("load_number") != 2)
    kept.write.mode("overwrite").parquet(f"{workdir}/log_copy")
    spark.read.parquet(f"{workdir}/log_copy").write.mode("overwrite").parquet(f"{root}/_load_log")
    with pytest.raises(ValueError):
        warehouse.incremental_load(spark, tiny, root)
    del dt
