"""Revenue per product category kept current as detail extracts land.

The figures always reflect the newest extract time seen so far (by
``extracted_at``); an extract that lands after a newer one changes nothing.
Headers, products and categories are read as of that same extract time with
a literal filter that reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions.columns import ntz
from ledgerline.plans.reports import revenue_by_category
from ledgerline.session import scratch_path
from ledgerline.sources.landed import extract_rows, read_landed
from ledgerline.specs import EXTRACTED_AT
from ledgerline.streaming.extract_stream import publish_version, read_pointer, read_published, run_extract_stream

SPEC = specs.ORDER_DETAIL


def revenue_as_of(spark: SparkSession, root: str, lines: DataFrame, t) -> DataFrame:
    at = ntz(t)

    def extract(spec):
        return extract_rows(read_landed(spark, root, spec).filter(F.col(EXTRACTED_AT) == at), spec.keys).drop(EXTRACTED_AT)

    out = revenue_by_category(lines.drop(EXTRACTED_AT), extract(specs.ORDER_HEADER), extract(specs.PRODUCT),
                              extract(specs.PRODUCT_CATEGORY))
    return out.withColumn(EXTRACTED_AT, at)


def stream_revenue(spark: SparkSession, root: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream until the landed input is consumed; return the figures of the newest extract."""
    table = f"{state_dir}/revenue"

    def rebuild(stored: DataFrame, times: list, batch_id: int) -> None:
        pointer = read_pointer(spark, table)
        newest = stored.agg(F.max(EXTRACTED_AT)).first()[0]
        if newest is None or (pointer is not None and newest < pointer.max_t):
            return  # a late, older extract changes nothing
        if pointer is not None and newest == pointer.max_t and newest not in times:
            return  # nothing new for the newest extract
        lines = stored.filter(F.col(EXTRACTED_AT) == ntz(newest))
        publish_version(spark, table, revenue_as_of(spark, root, lines, newest), batch_id, newest)

    run_extract_stream(spark, root, SPEC, state_dir, rebuild, max_files_per_trigger)
    return read_published(spark, table)


def run_stream_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return stream_revenue(spark, root, scratch_path(spark, "revenue-stream"))


STREAM_REVENUE_BY_CATEGORY_SQL = """
WITH t AS (SELECT max(extracted_at) AS t FROM src_order_detail),
d AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_detail WHERE extracted_at = (SELECT t FROM t)),
h AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_header WHERE extracted_at = (SELECT t FROM t)),
p AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_product WHERE extracted_at = (SELECT t FROM t)),
c AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_product_category WHERE extracted_at = (SELECT t FROM t))
SELECT c.ProductCategoryID, c.Name AS ProductCategoryName, CAST(round(sum(d.LineTotal), 2) AS DECIMAL(35,2)) AS TotalSales,
       (SELECT t FROM t) AS extracted_at
FROM d JOIN h ON d.SalesOrderID = h.SalesOrderID JOIN p ON d.ProductID = p.ProductID
JOIN c ON p.ProductCategoryID = c.ProductCategoryID
GROUP BY c.ProductCategoryID, c.Name
"""
