"""Accounts that belong together because they share an email address or a phone, with the orders of each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.operators.components import connected_components
from ledgerline.operators.spread import join_spread
from ledgerline.plans.reports import latest_sql
from ledgerline.sources.landed import read_landed, read_latest


def shared_contacts(customers: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) from every account to the smallest one with the same email or phone.

    That joins all accounts of a contact with one link each, however many share it.
    """
    contact = lambda kind, value: F.struct(F.lit(kind).alias("kind"), F.nullif(value, F.lit("")).alias("value"))
    contacts = customers.select(F.col("CustomerID").alias("a"), F.explode(F.array(
        contact("email", F.lower(F.trim("EmailAddress"))), contact("phone", F.regexp_replace("Phone", "[^0-9]", "")))).alias("contact")
    ).where("contact.value is not null").distinct()
    first = contacts.groupBy("contact").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return join_spread(contacts, first, "contact", "a").where("a <> b").select("a", "b")


def account_groups(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per account of ``customers``, which may hold many states of each: its group and the group's orders.

    Orders are summed per account, then per group, before they return to the accounts.
    """
    groups = connected_components(shared_contacts(customers), "a", "b")
    accounts = customers.select(F.col("CustomerID").alias("customer_id")).distinct()
    grouped = accounts.join(groups, F.col("customer_id") == F.col("node"), "left").select("customer_id", F.coalesce("component", "customer_id").alias("group_id"))
    spent = headers.groupBy(F.col("CustomerID").alias("customer_id")).agg(F.count(F.lit(1)).alias("orders"), F.sum("TotalDue").alias("due"))
    totals = grouped.join(spent, "customer_id", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("group_orders"),
        F.coalesce(F.sum("due"), F.lit(0)).cast("decimal(38,4)").alias("group_total_due"))
    return join_spread(grouped, totals, "group_id", "customer_id").select("customer_id", "group_id", "accounts", "group_orders", "group_total_due")


def run_customer_account_groups(spark: SparkSession, root: str) -> DataFrame:
    return account_groups(read_landed(spark, root, specs.CUSTOMER), read_latest(spark, root, specs.ORDER_HEADER))


CUSTOMER_ACCOUNT_GROUPS_SQL = f"""
WITH RECURSIVE contacts AS (
       SELECT DISTINCT CustomerID AS id, 'e' || lower(trim(EmailAddress)) AS contact FROM src_customer WHERE trim(EmailAddress) <> ''
       UNION SELECT CustomerID, 'p' || regexp_replace(Phone, '[^0-9]', '', 'g') FROM src_customer WHERE regexp_matches(Phone, '[0-9]')),
     links AS (SELECT DISTINCT x.id AS a, y.id AS b FROM contacts x JOIN contacts y USING (contact) WHERE x.id <> y.id),
     reach AS (SELECT DISTINCT CustomerID AS id, CustomerID AS other FROM src_customer
               UNION SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other),
     grouped AS (SELECT id, min(other) AS group_id FROM reach GROUP BY id),
     totals AS (SELECT group_id, count(DISTINCT id) AS accounts, count(h.SalesOrderID) AS orders, coalesce(sum(h.TotalDue), 0) AS due
                FROM grouped LEFT JOIN {latest_sql('src_order_header')} h ON h.CustomerID = id GROUP BY group_id)
SELECT id AS customer_id, group_id, accounts, orders AS group_orders, CAST(due AS DECIMAL(38,4)) AS group_total_due FROM grouped JOIN totals USING (group_id)
"""
