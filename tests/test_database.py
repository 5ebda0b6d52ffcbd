from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.sources import database
from ledgerline.sources.landed import read_latest

TABLES = ["Customer", "Address", "CustomerAddress", "SalesOrderHeader", "SalesOrderDetail", "Product", "ProductCategory", "ProductModel",
          "ProductDescription", "ProductModelProductDescription"]


def test_database_tables_land_where_jobs_read_them():
    assert [database.landed_name(t) for t in TABLES] == [s.name for s in specs.SOURCES]


def test_driver_types_become_declared_types(spark, tiny):
    rows = read_latest(spark, tiny, specs.ORDER_DETAIL)
    from_driver = rows.withColumns({"SalesOrderID": F.col("SalesOrderID").cast("int"), "OrderQty": F.col("OrderQty").cast("int"), "ModifiedDate": F.col("ModifiedDate").cast("timestamp")})
    assert database.with_declared_types(from_driver, "SalesOrderDetail").exceptAll(rows).count() == 0
    assert database.with_declared_types(from_driver, "SalesOrderDetail").dtypes == rows.dtypes
    assert database.with_declared_types(from_driver, "SomethingElse").dtypes == from_driver.dtypes
