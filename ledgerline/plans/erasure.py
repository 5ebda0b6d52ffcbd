"""Erase the personal data of customers that the source has deleted.

A history keeps every version of a customer for good, and the dimension keeps
the last one, so a deletion at the source hides a person but forgets nothing.
Erasure overwrites what identifies the person in all versions and leaves ids,
dates and row counts alone: orders still resolve and older reports still add up.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.operators.history import VALID_TO
from ledgerline.operators.rows import update_where
from ledgerline.operators.type1 import UNKNOWN_KEY
from ledgerline.plans import gold, warehouse
from ledgerline.plans.silver import SILVER_CUSTOMER_SQL, build_silver
from ledgerline.session import scratch_path
from ledgerline.sources.files import write_table

ERASED = "REDACTED"
UNKNOWN_TEXT = "N/A"
OVERWRITTEN = ["first_name", "last_name", "email_address", "password_hash", "password_salt"]
CLEARED = ["title", "middle_name", "suffix", "company_name", "phone"]


def _erased_values(table: DataFrame, prefix: str = "", cleared: str | None = None) -> dict[str, Column]:
    """What the personal columns of ``table`` read after erasure."""
    values = dict.fromkeys(OVERWRITTEN, ERASED) | dict.fromkeys(CLEARED, cleared)
    return {prefix + name: F.lit(value).cast("string") for name, value in values.items() if prefix + name in table.columns}


def _erase(marked: DataFrame, values: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """The table with rows marked ``_gone`` erased, and those rows that were not erased before."""
    fresh = reduce(or_, [~F.col(name).eqNullSafe(value) for name, value in values.items()])
    return update_where(marked, F.col("_gone"), values).drop("_gone"), marked.where(F.col("_gone") & fresh)


def erase_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Erase every version of the customers without an open one; also return the rows that this changes.

    A customer who vanished and came back has an open version and stays whole.
    """
    is_open = F.max(F.col(VALID_TO).isNull()).over(Window.partitionBy("customer_id"))
    return _erase(history.withColumn("_gone", ~is_open), _erased_values(history))


def erase_dimension(dimension: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Erase the same customers in ``dim_customer``; keys, stamps and the unknown member stay."""
    gone = history.groupBy(F.col("customer_id").alias("cust_customer_id")).agg((~F.max(F.col(VALID_TO).isNull())).alias("_gone")).where("_gone")
    marked = dimension.join(gone, "cust_customer_id", "left").select(
        *dimension.columns, (F.coalesce("_gone", F.lit(False)) & (F.col("_tf_dim_customer_id") != UNKNOWN_KEY)).alias("_gone"))
    return _erase(marked, _erased_values(dimension, "cust_", UNKNOWN_TEXT))


def erase_deleted_customers(spark: SparkSession, warehouse_root: str) -> bool:
    """Erase deleted customers from the stored history and dimension; False when nothing was left to erase.

    Both tables are written beside the old ones and take their place together,
    so a run that stops half-way changes nothing and can be repeated.  Later
    loads build on the erased tables.  The files of earlier loads, replaced
    tables and landed extracts still hold the data until their retention ends.
    """
    tables = warehouse.load_tables(spark, warehouse_root)
    history, old_versions = erase_history(tables["silver_customer"])
    dimension, old_members = erase_dimension(tables["dim_customer"], tables["silver_customer"])
    if old_versions.isEmpty() and old_members.isEmpty():
        return False
    warehouse.replace_tables(spark, warehouse_root, {"silver_customer": history, "dim_customer": dimension})
    return True


def run_customer_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Build customer history and dimension from all extracts, rewrite both erased, and return the history."""
    stored = build_silver(spark, root, specs.CUSTOMER)
    members = write_table(gold.dim_customer(gold.Loads(spark, root)), scratch_path(spark, "dim_customer"))
    write_table(erase_dimension(members, stored)[0], scratch_path(spark, "dim_customer_erased"))
    return write_table(erase_history(stored)[0], scratch_path(spark, "silver_customer_erased"))


CUSTOMER_ERASURE_SQL = f"""
WITH history AS ({SILVER_CUSTOMER_SQL}),
     newest AS (SELECT CustomerID FROM src_customer WHERE extracted_at = (SELECT max(extracted_at) FROM src_customer)),
     marked AS (SELECT *, customer_id NOT IN (SELECT CustomerID FROM newest) AS gone FROM history)
SELECT * EXCLUDE (gone) REPLACE (
    {", ".join(f"CASE WHEN gone THEN '{ERASED}' ELSE {name} END AS {name}" for name in OVERWRITTEN)},
    {", ".join(f"CASE WHEN NOT gone THEN {name} END AS {name}" for name in CLEARED)})
FROM marked
"""
