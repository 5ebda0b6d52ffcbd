"""Loads that run while extracts are still landing, models that outlive a session, and kept tables."""
import datetime as dt

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.ml import registry
from ledgerline.plans import bronze, warehouse


def landed_before(spark, source, target, moment):
    for spec in specs.SOURCES:
        table = spark.read.parquet(f"{source}/{spec.landed}.parquet")
        table.where(F.col("landed_at") < F.lit(moment)).write.parquet(f"{target}/{spec.landed}.parquet")
    return target


def test_load_waits_for_tables_that_land_late(spark, tiny, workdir):
    early = landed_before(spark, tiny, f"{workdir}/early", dt.datetime(2024, 11, 15))
    warehouse.incremental_load(spark, early, f"{workdir}/twice")
    assert [r.load_time.month for r in warehouse.committed_loads(spark, f"{workdir}/twice")] == [9, 10]
    twice = warehouse.incremental_load(spark, tiny, f"{workdir}/twice").collect()
    once = warehouse.incremental_load(spark, tiny, f"{workdir}/once").collect()
    assert sorted(twice) == sorted(once)


def test_a_stopped_save_does_not_block_the_next_version(spark, workdir):
    model = Pipeline(stages=[]).fit(spark.range(1))
    model.write().save(registry.model_path(workdir, "m", 1))  # stopped before its facts were written
    assert registry.versions(spark, workdir, "m") == []
    assert registry.register(spark, model, workdir, "m", {}).first().model_version == 2
    assert registry.versions(spark, workdir, "m") == [2]


def test_existing_layer_tables_survive(spark, tiny):
    spark.sql("CREATE DATABASE IF NOT EXISTS silver")
    spark.sql("DROP TABLE IF EXISTS silver.own_table")
    spark.range(3).write.saveAsTable("silver.own_table")
    bronze.run_init_warehouse_layers(spark, tiny).count()
    assert spark.table("silver.own_table").count() == 3
    spark.sql("DROP TABLE silver.own_table")


def test_duplicate_and_dangling_keys_stop_a_load(spark):
    twice = spark.createDataFrame([(1,), (1,)], "k long")
    with pytest.raises(ValueError, match="not unique"):
        warehouse.check_unique(twice, ["k"], "dim")
    with pytest.raises(ValueError, match="points at no row"):
        warehouse.check_resolvable(spark.createDataFrame([(2,)], "k long"), "k", twice, "k", "fact")


def half_landed(spark, source, target):
    """One extract time of every table, with half of the order lines."""
    for spec in specs.SOURCES:
        table = spark.read.parquet(f"{source}/{spec.landed}.parquet").where(F.col("extracted_at") == F.lit(dt.datetime(2024, 9, 1, 3)))
        half = table.where("SalesOrderDetailID % 2 = 0") if spec is specs.ORDER_DETAIL else table
        half.write.parquet(f"{target}/{spec.landed}.parquet")


def test_rows_that_land_after_their_load_stop_the_next_one(spark, tiny, workdir):
    landed, store = f"{workdir}/landed", f"{workdir}/store"
    half_landed(spark, tiny, landed)
    warehouse.incremental_load(spark, landed, store)
    lines = spark.read.parquet(f"{tiny}/src_order_detail.parquet").where(F.col("extracted_at") == F.lit(dt.datetime(2024, 9, 1, 3)))
    path = f"{landed}/src_order_detail.parquet"
    lines.where("SalesOrderDetailID % 2 = 0").limit(5).write.mode("append").parquet(path)  # copies change nothing
    warehouse.incremental_load(spark, landed, store)
    lines.where("SalesOrderDetailID % 2 = 1").write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="src_order_detail: the extract of 2024-09-01"):
        warehouse.incremental_load(spark, landed, store)


def test_loads_run_as_soon_as_all_tables_have_landed(spark, tiny, workdir):
    stopped = f"{workdir}/stopped"
    warehouse.apply_landed(spark, tiny, stopped, stop_after=1)
    got = warehouse.load_while_landing(spark, tiny, stopped).collect()
    landed = warehouse.landings(spark, tiny)
    for row in got:
        assert row.complete_at == max(r.landed_at for r in landed if r.extracted_at == row.load_time)
        assert row.loaded_at == max(r.landed_at for r in landed if r.extracted_at <= row.load_time)
    assert got[2].complete_at > got[3].complete_at and got[3].loaded_at == got[2].complete_at  # November came last
    once = warehouse.incremental_load(spark, tiny, f"{workdir}/once").collect()
    assert sorted(once) == sorted(warehouse.incremental_load(spark, tiny, stopped).collect())
    last = warehouse.load_tables(spark, stopped)
    assert got[3].fact_rows == last["fact_sales"].count()
    assert got[3].open_versions == sum(last[s.silver].where("_tf_valid_to is null").count() for s in specs.SOURCES)


def test_a_time_without_one_table_holds_back_all_later_ones():
    row = lambda source, day, landed: type("R", (), {"source": source, "extracted_at": dt.datetime(2024, 1, day), "landed_at": dt.datetime(2024, 1, landed), "rows": 1})
    names = [s.name for s in specs.SOURCES]
    landed = [row(n, 1, 2) for n in names] + [row(n, 3, 4) for n in names[1:]] + [row(n, 5, 6 + i) for i, n in enumerate(names)]
    day = lambda d: dt.datetime(2024, 1, d)
    assert warehouse.loading_schedule(landed) == [(day(1), day(2), day(2)), (day(3), None, None), (day(5), day(15), None)]
