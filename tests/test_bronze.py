from oracle import assert_same
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.plans import bronze
from ledgerline.sources.files import publish, read_csv, write_csv


def test_ingest_bronze_matches_sql_and_replaces(spark, sf001, workdir):
    out = bronze.ingest_bronze(spark, sf001, f"{workdir}/bronze")
    assert_same(out, sf001, bronze.INGEST_BRONZE_SQL)
    again = bronze.ingest_bronze(spark, sf001, f"{workdir}/bronze")  # a rerun replaces, not appends
    assert sorted(again.collect()) == sorted(out.collect())
    cust = spark.read.parquet(f"{workdir}/bronze/customer")
    assert cust.columns == specs.CUSTOMER.source_columns
    assert cust.count() == [r.row_count for r in out.collect() if r.table_name == "customer"][0]


def test_layers_catalogue_and_keep_without_reset(spark, tiny, workdir):
    root = f"{workdir}/layers"
    cat = bronze.init_layers(spark, tiny, root, reset=True)
    rows = cat.collect()
    tables = {(r.layer, r.table_name) for r in rows}
    assert len([t for t in tables if t[0] == "bronze"]) == 10
    assert len([t for t in tables if t[0] == "silver"]) == 10
    assert len([t for t in tables if t[0] == "gold"]) == 11
    cols = {(r.table_name, r.column_name): (r.position, r.data_type) for r in rows if r.layer == "silver"}
    assert cols[("silver_sales_order_detail", "line_total")][1] == "decimal(38,6)"
    assert cols[("silver_customer", "_tf_id")] == (1, "bigint")
    # a row added to an existing table survives a second init without reset
    spark.createDataFrame([(1,)], "x int")  # session warm-up
    spark.table("silver.silver_product_model").limit(0).unionByName(
        spark.createDataFrame([(1, 7, "M", None, "g", None, None, None, None, None)],
                              spark.table("silver.silver_product_model").schema)
    ).write.mode("append").parquet(f"{root}/silver/silver_product_model")
    bronze.init_layers(spark, tiny, root, reset=False)
    spark.catalog.refreshTable("silver.silver_product_model")
    assert spark.table("silver.silver_product_model").count() == 1
    bronze.init_layers(spark, tiny, root, reset=True)
    spark.catalog.refreshTable("silver.silver_product_model")
    assert spark.table("silver.silver_product_model").count() == 0


def test_csv_round_trip_and_views(spark, workdir):
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    write_csv(df, f"{workdir}/csv")
    back = read_csv(spark, f"{workdir}/csv", "k string, v int")
    assert sorted(back.collect()) == sorted(df.collect())
    view = publish(df.filter(F.col("v").isNotNull()), "only_set")
    assert spark.table("only_set").count() == view.count() == 1
