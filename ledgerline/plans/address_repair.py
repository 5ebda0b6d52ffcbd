"""Find the address that an order's stored address id stands for today.

The source sometimes deletes an address and enters it again under a new id.  The
row keeps its ``rowguid``, so an id that is gone is followed through the last
``rowguid`` it had to the address that has it now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions.columns import ntz
from ledgerline.operators.spread import join_spread
from ledgerline.sources.landed import latest_extract_time, read_landed, read_latest
from ledgerline.specs import EXTRACTED_AT


def address_states(addresses: DataFrame) -> DataFrame:
    """What became of every address id in any extract: ``stored_address_id``, ``state`` and ``current_address_id``.

    An id of the newest extract is 'current'.  Any other is 'rekeyed' if an address
    of today has the ``rowguid`` it had last (the smallest such id counts), else 'deleted'.
    """
    today = latest_extract_time(addresses)
    last = addresses.groupBy(F.col("AddressID").alias("stored_address_id")).agg(F.max(EXTRACTED_AT).alias("_seen"), F.max_by("rowguid", EXTRACTED_AT).alias("rowguid"))
    present = F.col("_seen") == ntz(today)
    now = last.where(present).groupBy("rowguid").agg(F.min("stored_address_id").alias("_moved_to"))
    return last.join(now, "rowguid", "left").select(
        "stored_address_id",
        F.when(present, "current").when(F.col("_moved_to").isNotNull(), "rekeyed").otherwise("deleted").alias("state"),
        F.when(present, F.col("stored_address_id")).otherwise(F.col("_moved_to")).alias("current_address_id"))


def repair_order_addresses(headers: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per order and role ('bill_to', 'ship_to') with an address id; ids that no extract ever held are 'unknown'."""
    role = lambda name, column: F.struct(F.lit(name).alias("role"), F.col(column).alias("stored_address_id"))
    stored = headers.select(F.col("SalesOrderID").alias("sales_order_id"), F.inline(F.array(role("bill_to", "BillToAddressID"), role("ship_to", "ShipToAddressID"))))
    found = join_spread(stored.where("stored_address_id is not null"), address_states(addresses), "stored_address_id", "sales_order_id")
    return found.select("sales_order_id", "role", "stored_address_id", F.coalesce("state", F.lit("unknown")).alias("state"), "current_address_id")


def run_order_address_repair(spark: SparkSession, root: str) -> DataFrame:
    return repair_order_addresses(read_latest(spark, root, specs.ORDER_HEADER), read_landed(spark, root, specs.ADDRESS))


ORDER_ADDRESS_REPAIR_SQL = """
WITH h AS (SELECT DISTINCT SalesOrderID, BillToAddressID, ShipToAddressID FROM src_order_header
           WHERE extracted_at = (SELECT max(extracted_at) FROM src_order_header)),
     stored AS (SELECT SalesOrderID, 'bill_to' AS role, BillToAddressID AS id FROM h WHERE BillToAddressID IS NOT NULL
                UNION ALL SELECT SalesOrderID, 'ship_to', ShipToAddressID FROM h WHERE ShipToAddressID IS NOT NULL),
     today AS (SELECT DISTINCT AddressID, rowguid FROM src_address WHERE extracted_at = (SELECT max(extracted_at) FROM src_address)),
     last AS (SELECT AddressID, arg_max(rowguid, extracted_at) AS rowguid FROM src_address GROUP BY AddressID)
SELECT s.SalesOrderID AS sales_order_id, role, id AS stored_address_id,
       CASE WHEN id IN (SELECT AddressID FROM today) THEN 'current'
            WHEN EXISTS (SELECT 1 FROM last l JOIN today t USING (rowguid) WHERE l.AddressID = id) THEN 'rekeyed'
            WHEN id IN (SELECT AddressID FROM last) THEN 'deleted' ELSE 'unknown' END AS state,
       CASE WHEN id IN (SELECT AddressID FROM today) THEN id
            ELSE (SELECT min(t.AddressID) FROM last l JOIN today t USING (rowguid) WHERE l.AddressID = id) END AS current_address_id
FROM stored s
"""
