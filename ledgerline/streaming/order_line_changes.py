"""Change feed of order lines between consecutive extracts, from a stream of landed extracts.

The feed is a keyed table (line key, extract time) rebuilt after every batch
from the extract store, so a restart or a late extract never emits a change
twice and the final feed does not depend on the landing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions.columns import conform, ntz
from ledgerline.plans.changes import PRESENT_NEW, classify, consecutive
from ledgerline.session import scratch_path
from ledgerline.specs import EXTRACTED_AT
from ledgerline.streaming.extract_stream import publish_version, read_pointer, read_published, run_extract_stream

SPEC = specs.ORDER_DETAIL


def line_changes(rows: DataFrame) -> DataFrame:
    """New, changed and deleted lines per extract (unchanged lines give no row)."""
    keys, values = SPEC.silver_keys, SPEC.silver_values
    pairs = consecutive(rows, keys, values)
    feed = pairs.select(
        *keys, EXTRACTED_AT, classify(pairs, values).alias("change"),
        F.when(F.col(PRESENT_NEW), F.col("_n_order_qty")).alias("order_qty"),
        F.when(F.col(PRESENT_NEW), F.col("_n_line_total")).alias("line_total"),
    )
    return feed.filter(F.col("change") != "unchanged")


def stream_line_changes(spark: SparkSession, root: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream until the landed input is consumed; return the change feed.

    A batch of extracts newer than all stored ones only appends their changes
    (pairs with the previous extract); anything else rebuilds the whole feed.
    """
    table = f"{state_dir}/feed"

    def rebuild(stored: DataFrame, times: list, batch_id: int) -> None:
        if not times:
            return
        rows = conform(stored, SPEC)
        pointer = read_pointer(spark, table)
        if pointer is not None and pointer.max_t is not None and times[0] > pointer.max_t:
            window = rows.filter(F.col(EXTRACTED_AT).isin([pointer.max_t, *times]))
            added = line_changes(window).filter(F.col(EXTRACTED_AT) > ntz(pointer.max_t))
            feed = spark.read.parquet(f"{table}/v={pointer.batch_id}").unionByName(added)
            publish_version(spark, table, feed, batch_id, times[-1])
            return
        newest = rows.agg(F.max(EXTRACTED_AT)).first()[0]
        publish_version(spark, table, line_changes(rows), batch_id, newest)

    run_extract_stream(spark, root, SPEC, state_dir, rebuild, max_files_per_trigger)
    return read_published(spark, table)


def run_stream_order_line_changes(spark: SparkSession, root: str) -> DataFrame:
    return stream_line_changes(spark, root, scratch_path(spark, "line-change-stream"))


ORDER_LINE_CHANGES_SQL = """
WITH x AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_detail),
cal AS (SELECT extracted_at, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_t
        FROM (SELECT DISTINCT extracted_at FROM src_order_detail)),
o AS (SELECT x.* EXCLUDE (extracted_at), cal.next_t AS extracted_at FROM x JOIN cal USING (extracted_at)
      WHERE cal.next_t IS NOT NULL),
j AS (SELECT coalesce(n.SalesOrderID, o.SalesOrderID) AS sales_order_id,
             coalesce(n.SalesOrderDetailID, o.SalesOrderDetailID) AS sales_order_detail_id,
             coalesce(n.extracted_at, o.extracted_at) AS extracted_at,
             CASE WHEN o.SalesOrderID IS NULL THEN 'new' WHEN n.SalesOrderID IS NULL THEN 'deleted'
                  WHEN """ + " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in SPEC.value_columns) + """
                  THEN 'changed' ELSE 'unchanged' END AS change,
             n.OrderQty AS order_qty, n.LineTotal AS line_total
      FROM x n FULL OUTER JOIN o ON n.SalesOrderID = o.SalesOrderID AND n.SalesOrderDetailID = o.SalesOrderDetailID
                                 AND n.extracted_at = o.extracted_at)
SELECT * FROM j WHERE change <> 'unchanged'
"""
