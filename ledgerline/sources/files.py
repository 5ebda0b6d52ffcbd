"""File sinks and sources: Parquet tables, CSV import and export, views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a Parquet table whole and return it read back (which also cuts the lineage)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """CSV with a header; a declared schema is used when given, else types are inferred."""
    reader = spark.read.option("header", True)
    return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV folder with a header line, replacing an earlier export at the same path."""
    df.write.mode("overwrite").option("header", True).csv(path)


def publish(df: DataFrame, name: str, kind: str = "temp_view", path: str | None = None) -> DataFrame:
    """Expose a result as a temporary view, a global temporary view or a Parquet table."""
    if kind == "temp_view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "global_view":
        df.createOrReplaceGlobalTempView(name)
        return df.sparkSession.table(f"global_temp.{name}")
    if kind == "table":
        if path is None:
            raise ValueError("a table needs a path")
        return write_table(df, path)
    raise ValueError(f"unknown kind {kind!r}")
