"""Relational sources over JDBC: one table, a pushed-down query, or a whole database.

Reads of large tables are split into ``num_partitions`` range reads on a
numeric column, so each executor pulls its own slice over its own connection
instead of one task reading the whole table.  Connection details (URL, user,
password, driver) are always passed in by the caller.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions.columns import ntz
from ledgerline.specs import EXTRACTED_AT, LANDED_AT

DEFAULT_EXCLUDED = ("ErrorLog", "BuildVersion")
# Database tables that land under a shorter name.
SHORT_NAMES = {"SalesOrderHeader": "order_header", "SalesOrderDetail": "order_detail", "ProductModelProductDescription": "model_description"}


@dataclass(frozen=True)
class Connection:
    url: str
    properties: dict = field(default_factory=dict)  # user, password, driver, fetchsize, ...


@dataclass(frozen=True)
class Partitioning:
    column: str
    lower: int
    upper: int
    num_partitions: int


def read_jdbc(spark: SparkSession, conn: Connection, table: str, partition: Partitioning | None = None) -> DataFrame:
    """One remote table; with ``partition``, read as parallel range slices of a numeric column."""
    reader = spark.read.format("jdbc").option("url", conn.url).option("dbtable", table)
    for k, v in conn.properties.items():
        reader = reader.option(k, v)
    if partition is not None:
        reader = (reader.option("partitionColumn", partition.column).option("lowerBound", partition.lower)
                  .option("upperBound", partition.upper).option("numPartitions", partition.num_partitions))
    return reader.load()


def read_jdbc_query(spark: SparkSession, conn: Connection, sql: str) -> DataFrame:
    """The result of a query run inside the source database."""
    reader = spark.read.format("jdbc").option("url", conn.url).option("query", sql)
    for k, v in conn.properties.items():
        reader = reader.option(k, v)
    return reader.load()


def key_bounds(spark: SparkSession, conn: Connection, table: str, column: str) -> tuple[int, int] | None:
    row = read_jdbc_query(spark, conn, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def landed_name(table: str) -> str:
    """``SalesOrderHeader`` -> ``order_header``, the name under which the other jobs read it."""
    return SHORT_NAMES.get(table, specs.snake_case(table))


def with_declared_types(rows: DataFrame, table: str) -> DataFrame:
    """Cast the columns that the landed table declares, as drivers return other integer and time types."""
    spec = specs.BY_NAME.get(landed_name(table))
    return rows if spec is None else rows.withColumns({c: F.col(c).cast(t) for c, t in spec.columns if c in rows.columns})


def ingest_database(
    spark: SparkSession,
    conn: Connection,
    dest_root: str,
    listing_sql: str,
    exclude: tuple[str, ...] = DEFAULT_EXCLUDED,
    split_columns: dict[str, str] | None = None,
    num_partitions: int = 8,
    extracted_at: dt.datetime | None = None,
) -> DataFrame:
    """Copy every listed base table (but ``exclude``) into a landed extract ``src_<table>``.

    ``listing_sql`` returns (schema_name, table_name) rows of the base tables;
    the schema name is dropped from the destination name, and two tables
    with the same name in different schemas are refused.  Tables named in
    ``split_columns`` are read in ``num_partitions`` parallel slices of that
    column.  Each extract is appended with its ``extracted_at`` and
    ``landed_at``, so earlier extracts stay.  Returns (table, rows).
    """
    when = extracted_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    listed = [(r[0], r[1]) for r in read_jdbc_query(spark, conn, listing_sql).collect()]
    wanted = [(s, t) for s, t in listed if t not in exclude]
    names = [t for _, t in wanted]
    clash = {t for t in names if names.count(t) > 1}
    if clash:
        raise ValueError(f"tables with the same name in several schemas: {sorted(clash)}")
    report = []
    for schema, table in wanted:
        qualified = f"{schema}.{table}" if schema else table
        part = None
        column = (split_columns or {}).get(table)
        if column:
            bounds = key_bounds(spark, conn, qualified, column)
            if bounds:
                part = Partitioning(column, bounds[0], bounds[1] + 1, num_partitions)
        landed = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = with_declared_types(read_jdbc(spark, conn, qualified, part), table)
        path = f"{dest_root.rstrip('/')}/src_{landed_name(table)}.parquet"
        rows.withColumn(EXTRACTED_AT, ntz(when)).withColumn(LANDED_AT, ntz(landed)).write.mode("append").parquet(path)
        report.append((table, spark.read.parquet(path).filter(F.col(EXTRACTED_AT) == ntz(when)).count()))
    return spark.createDataFrame(report, "table_name string, row_count bigint")
