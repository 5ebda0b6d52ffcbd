"""What changed between extracts, and history lookups.

Consecutive extracts are compared with one full outer join: each row of
extract ``p`` is shifted to the time of the next extract and joined on
(key, time) with the rows of that extract.  The join key includes the natural
key, so work spreads evenly whatever the number of extracts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions.columns import conform, differs_cols, ntz
from ledgerline.operators.history import (
    VALID_FROM, VALID_TO, as_of, extract_calendar, extract_times, times_array, versions_of,
)
from ledgerline.plans import silver
from ledgerline.sources.landed import latest_extract, read_all_extracts, read_landed
from ledgerline.specs import EXTRACTED_AT

PRESENT_NEW = "_in_new"
PRESENT_OLD = "_in_old"


def consecutive(rows: DataFrame, keys: list[str], values: list[str], time_col: str = EXTRACTED_AT) -> DataFrame:
    """Pair each key's row at extract ``t`` with its row at the previous extract.

    Returns keys, ``time_col`` (= t), ``_o_<value>`` (at the previous extract),
    ``_n_<value>`` (at t) and two presence flags.  Rows of the last extract are
    not carried forward, so no pair points past it.
    """
    cal = extract_calendar(rows, time_col)
    new = rows.select(*keys, time_col, *[F.col(v).alias(f"_n_{v}") for v in values], F.lit(True).alias(PRESENT_NEW))
    old = (
        rows.join(cal, time_col)
        .filter(F.col("_next_t").isNotNull())
        .select(*keys, F.col("_next_t").alias(time_col), *[F.col(v).alias(f"_o_{v}") for v in values],
                F.lit(True).alias(PRESENT_OLD))
    )
    return new.join(old, [*keys, time_col], "full_outer").select(
        *keys, time_col,
        *[F.col(f"_o_{v}") for v in values], *[F.col(f"_n_{v}") for v in values],
        F.coalesce(F.col(PRESENT_OLD), F.lit(False)).alias(PRESENT_OLD),
        F.coalesce(F.col(PRESENT_NEW), F.lit(False)).alias(PRESENT_NEW),
    )


def classify(pairs: DataFrame, values: list[str]) -> F.Column:
    old, new = F.col(PRESENT_OLD), F.col(PRESENT_NEW)
    return (
        F.when(new & ~old, "new")
        .when(old & ~new, "deleted")
        .when(differs_cols(values, "_o_", "_n_"), "changed")
        .otherwise("unchanged")
    )


# ---------------------------------------------------------------- snapshot diff
def snapshot_diff(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    pairs = consecutive(rows, keys, values)
    return pairs.select(*keys, EXTRACTED_AT, classify(pairs, values).alias("change"))


def run_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    spec = specs.ORDER_HEADER
    rows = conform(read_all_extracts(spark, root, spec), spec)
    return snapshot_diff(rows, spec.silver_keys, spec.silver_values)


# ---------------------------------------------------------------- price change log
def price_change_log(product_rows: DataFrame) -> DataFrame:
    pairs = consecutive(product_rows, ["product_id"], ["list_price"])
    both = pairs.filter(F.col(PRESENT_OLD) & F.col(PRESENT_NEW) & ~F.col("_o_list_price").eqNullSafe(F.col("_n_list_price")))
    old, new = F.col("_o_list_price"), F.col("_n_list_price")
    return both.select(
        "product_id", EXTRACTED_AT, old.alias("old_price"), new.alias("new_price"),
        F.when(old == 0, F.lit(None)).otherwise(F.lit(100.0) * (new - old).cast("double") / old.cast("double")).alias("change_pct"),
    )


def run_price_change_log(spark: SparkSession, root: str) -> DataFrame:
    spec = specs.PRODUCT
    return price_change_log(conform(read_all_extracts(spark, root, spec), spec))


# ---------------------------------------------------------------- status transitions
def order_status_transitions(header_rows: DataFrame) -> DataFrame:
    pairs = consecutive(header_rows, ["sales_order_id"], ["status"])
    moved = pairs.filter(F.col(PRESENT_OLD) & F.col(PRESENT_NEW) & ~F.col("_o_status").eqNullSafe(F.col("_n_status")))
    return moved.groupBy(
        EXTRACTED_AT, F.col("_o_status").alias("from_status"), F.col("_n_status").alias("to_status")
    ).agg(F.count(F.lit(1)).alias("order_count"))


def run_order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    spec = specs.ORDER_HEADER
    return order_status_transitions(conform(read_all_extracts(spark, root, spec), spec))


# ---------------------------------------------------------------- late arriving orders
def late_arriving_orders(header_rows: DataFrame) -> DataFrame:
    """Orders first seen after the first extract taken after their order date.

    The extract times are a short sorted array literal, so the expected extract
    and the number of extracts missed are array lookups, not a join.
    """
    times = times_array(extract_times(header_rows))
    first = header_rows.groupBy("sales_order_id").agg(
        F.min_by(F.struct(EXTRACTED_AT, "order_date"), EXTRACTED_AT).alias("_first")
    )
    od = F.col("_first.order_date")
    fa = F.col("_first.extracted_at")
    expected = F.array_min(F.filter(times, lambda t: t > od))
    staged = first.select("sales_order_id", od.alias("order_date"), expected.alias("expected_extracted_at"),
                          fa.alias("first_extracted_at"))
    late = staged.filter(F.col("first_extracted_at") > F.col("expected_extracted_at"))
    return late.withColumn(
        "extracts_late",
        F.size(F.filter(times, lambda t: (t >= F.col("expected_extracted_at")) & (t < F.col("first_extracted_at")))).cast("int"),
    )


def run_late_arriving_orders(spark: SparkSession, root: str) -> DataFrame:
    spec = specs.ORDER_HEADER
    return late_arriving_orders(conform(read_all_extracts(spark, root, spec), spec))


# ---------------------------------------------------------------- load change summary
def load_change_summary(history: DataFrame, table_name: str, times: list) -> DataFrame:
    """Versions opened and closed at each load, and rows current after it.

    current(t) = opened up to t - closed up to t, a running sum over one small
    row per load time, so the history is never fanned out over the loads.
    """
    spark = history.sparkSession
    loads = spark.createDataFrame([(t,) for t in times], "load_time timestamp_ntz")
    opened = history.groupBy(F.col(VALID_FROM).alias("load_time")).agg(F.count(F.lit(1)).alias("opened"))
    closed = (history.filter(F.col(VALID_TO).isNotNull())
              .groupBy(F.col(VALID_TO).alias("load_time")).agg(F.count(F.lit(1)).alias("closed")))
    per_load = (
        loads.join(opened, "load_time", "left").join(closed, "load_time", "left")
        .fillna(0, ["opened", "closed"])
    )
    running = Window.orderBy("load_time").rowsBetween(Window.unboundedPreceding, 0)  # one row per load
    return per_load.select(
        F.lit(table_name).alias("table_name"), "load_time",
        F.col("opened").cast("bigint").alias("opened"), F.col("closed").cast("bigint").alias("closed"),
        (F.sum("opened").over(running) - F.sum("closed").over(running)).cast("bigint").alias("current_rows"),
    )


def run_load_change_summary(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for spec in specs.SOURCES:
        rows = silver.conformed_extracts(spark, root, spec)
        history = silver.build_silver(spark, root, spec)
        parts.append(load_change_summary(history, spec.silver, extract_times(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- history lookups
DEFAULT_CUSTOMERS = [1, 30000, 30001, 30002, 30003, 30004, 30005]
DEFAULT_AS_OF = dt.datetime(2024, 11, 15)


def run_scd2_versions(spark: SparkSession, root: str, keys: list | None = None) -> DataFrame:
    history = silver.build_silver(spark, root, specs.CUSTOMER)
    return versions_of(history, "customer_id", DEFAULT_CUSTOMERS if keys is None else keys)


def run_customers_as_of(spark: SparkSession, root: str, when: dt.datetime | None = None) -> DataFrame:
    history = silver.build_silver(spark, root, specs.CUSTOMER)
    return as_of(history, when or DEFAULT_AS_OF)


def customer_at_order_time(lines: DataFrame, headers: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Attach to each line the customer version valid at the order date (an as-of join).

    The first version of a customer also covers earlier dates.  Orders are
    matched first (one row per order), then lines; per customer only its few
    versions are candidates, so the range condition never fans out.
    """
    first_from = F.min(VALID_FROM).over(Window.partitionBy("customer_id"))
    versions = customer_history.select(
        F.col("customer_id").alias("_cid"),
        F.when(F.col(VALID_FROM) == first_from, ntz(dt.datetime(1, 1, 1)))
        .otherwise(F.col(VALID_FROM)).alias("_eff_from"),
        F.col(VALID_FROM).alias("customer_version_from"),
        F.col(VALID_TO).alias("_to"), "company_name", "email_address",
    )
    orders = headers.select("sales_order_id", "order_date", "customer_id")
    matched = orders.join(
        versions,
        (orders.customer_id == versions._cid) & (versions._eff_from <= orders.order_date)
        & (versions._to.isNull() | (orders.order_date < versions._to)),
        "left",
    ).select("sales_order_id", "order_date", "customer_id", "customer_version_from", "company_name", "email_address")
    return lines.select("sales_order_id", "sales_order_detail_id", "line_total").join(matched, "sales_order_id").select(
        "sales_order_id", "sales_order_detail_id", "order_date", "customer_id", "line_total",
        "customer_version_from", "company_name", "email_address",
    )


def run_sales_with_customer_at_order_time(spark: SparkSession, root: str) -> DataFrame:
    det, hdr = specs.ORDER_DETAIL, specs.ORDER_HEADER
    lines = conform(latest_extract(read_landed(spark, root, det), det.keys), det)
    headers = conform(latest_extract(read_landed(spark, root, hdr), hdr.keys), hdr)
    history = silver.build_silver(spark, root, specs.CUSTOMER)
    return customer_at_order_time(lines, headers, history)


# ---------------------------------------------------------------- header and line totals
def header_detail_reconciliation(headers: DataFrame, lines: DataFrame) -> DataFrame:
    sums = lines.groupBy("SalesOrderID").agg(F.sum("LineTotal").alias("_sum"), F.count(F.lit(1)).alias("line_count"))
    joined = headers.select("SalesOrderID", "SubTotal").join(sums, "SalesOrderID", "left")
    line_sum = F.round(F.coalesce(F.col("_sum"), F.lit(0)), 4).cast("decimal(19,4)")
    out = joined.select(
        F.col("SalesOrderID").alias("sales_order_id"), F.col("SubTotal").alias("sub_total"),
        line_sum.alias("line_sum"), F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
    )
    return out.filter(~F.col("sub_total").eqNullSafe(F.col("line_sum"))).withColumn(
        "difference", (F.col("sub_total") - F.col("line_sum")).cast("decimal(19,4)")
    )


def run_header_detail_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    headers = latest_extract(read_landed(spark, root, specs.ORDER_HEADER), specs.ORDER_HEADER.keys)
    lines = latest_extract(read_landed(spark, root, specs.ORDER_DETAIL), specs.ORDER_DETAIL.keys)
    return header_detail_reconciliation(headers, lines)


# ---------------------------------------------------------------- reference SQL
def _pairs_sql(src: str, key: str, cols: str) -> str:
    return f"""
WITH x AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM {src}),
cal AS (SELECT extracted_at, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_t
        FROM (SELECT DISTINCT extracted_at FROM {src})),
o AS (SELECT x.* EXCLUDE (extracted_at), cal.next_t AS extracted_at FROM x JOIN cal USING (extracted_at)
      WHERE cal.next_t IS NOT NULL),
p AS (SELECT {key} AS k, extracted_at, {cols} FROM o),
n AS (SELECT {key} AS k, extracted_at, {cols} FROM x)
"""


ORDER_STATUS_TRANSITIONS_SQL = _pairs_sql("src_order_header", "SalesOrderID", "Status") + """
SELECT n.extracted_at, p.Status AS from_status, n.Status AS to_status, count(*) AS order_count
FROM n JOIN p USING (k, extracted_at) WHERE p.Status IS DISTINCT FROM n.Status GROUP BY ALL
"""

PRICE_CHANGE_LOG_SQL = _pairs_sql("src_product", "ProductID", "ListPrice") + """
SELECT k AS product_id, n.extracted_at, p.ListPrice AS old_price, n.ListPrice AS new_price,
       CASE WHEN p.ListPrice = 0 THEN NULL
            ELSE 100.0 * CAST(n.ListPrice - p.ListPrice AS DOUBLE) / CAST(p.ListPrice AS DOUBLE) END AS change_pct
FROM n JOIN p USING (k, extracted_at) WHERE p.ListPrice IS DISTINCT FROM n.ListPrice
"""

SNAPSHOT_DIFF_SQL = """
WITH x AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_header),
cal AS (SELECT extracted_at, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_t
        FROM (SELECT DISTINCT extracted_at FROM src_order_header)),
o AS (SELECT x.* EXCLUDE (extracted_at), cal.next_t AS extracted_at FROM x JOIN cal USING (extracted_at)
      WHERE cal.next_t IS NOT NULL)
SELECT coalesce(n.SalesOrderID, o.SalesOrderID) AS sales_order_id,
       coalesce(n.extracted_at, o.extracted_at) AS extracted_at,
       CASE WHEN o.SalesOrderID IS NULL THEN 'new' WHEN n.SalesOrderID IS NULL THEN 'deleted'
            WHEN """ + " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in specs.ORDER_HEADER.value_columns) + """
            THEN 'changed' ELSE 'unchanged' END AS change
FROM x n FULL OUTER JOIN o ON n.SalesOrderID = o.SalesOrderID AND n.extracted_at = o.extracted_at
"""

LATE_ARRIVING_ORDERS_SQL = """
WITH x AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_header),
t AS (SELECT DISTINCT extracted_at AS t FROM src_order_header),
f AS (SELECT SalesOrderID, min(extracted_at) AS fa, arg_min(OrderDate, extracted_at) AS od FROM x GROUP BY 1),
e AS (SELECT f.*, (SELECT min(t) FROM t WHERE t > f.od) AS ea FROM f)
SELECT SalesOrderID AS sales_order_id, od AS order_date, ea AS expected_extracted_at, fa AS first_extracted_at,
       CAST((SELECT count(*) FROM t WHERE t >= e.ea AND t < e.fa) AS INTEGER) AS extracts_late
FROM e WHERE fa > ea
"""

HEADER_DETAIL_RECONCILIATION_SQL = """
WITH h AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_header
           WHERE extracted_at = (SELECT max(extracted_at) FROM src_order_header)),
d AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_detail
      WHERE extracted_at = (SELECT max(extracted_at) FROM src_order_detail)),
s AS (SELECT SalesOrderID, sum(LineTotal) AS s, count(*) AS n FROM d GROUP BY 1),
r AS (SELECT h.SalesOrderID AS sales_order_id, h.SubTotal AS sub_total,
             CAST(round(coalesce(s.s, 0), 4) AS DECIMAL(19,4)) AS line_sum, coalesce(s.n, 0) AS line_count
      FROM h LEFT JOIN s USING (SalesOrderID))
SELECT *, CAST(sub_total - line_sum AS DECIMAL(19,4)) AS difference FROM r WHERE sub_total IS DISTINCT FROM line_sum
"""
