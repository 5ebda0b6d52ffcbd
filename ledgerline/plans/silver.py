"""Silver: the full type-2 history of each source table over all landed extracts.

Every extract is one load at ``t = extracted_at`` in extract order, whatever
the landing order.  The history is built in a single pass
(:func:`ledgerline.operators.history.scd2_from_extracts`), which equals
applying the extracts one by one with :func:`scd2_merge`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import specs
from ledgerline.functions.columns import conform
from ledgerline.operators.history import scd2_from_extracts, with_history_ids
from ledgerline.session import scratch_path
from ledgerline.sources.files import write_table
from ledgerline.sources.landed import read_all_extracts
from ledgerline.specs import EXTRACTED_AT, SourceSpec


def conformed_extracts(spark: SparkSession, root: str, spec: SourceSpec) -> DataFrame:
    """All extracts of a source table, deduplicated, in silver names and types, with ``extracted_at``."""
    return conform(read_all_extracts(spark, root, spec), spec)


def silver_history(rows: DataFrame, spec: SourceSpec) -> DataFrame:
    """History of conformed extract rows (silver columns plus ``extracted_at``)."""
    versions = scd2_from_extracts(rows, spec.silver_keys, spec.silver_values, EXTRACTED_AT)
    return with_history_ids(versions, spec.silver_keys)


def build_silver(spark: SparkSession, root: str, spec: SourceSpec, out: str | None = None) -> DataFrame:
    """Build one silver table from every landed extract and write it to ``out``."""
    history = silver_history(conformed_extracts(spark, root, spec), spec)
    return write_table(history, out or scratch_path(spark, spec.silver))


def run_silver_address(spark: SparkSession, root: str) -> DataFrame:
    return build_silver(spark, root, specs.ADDRESS)


def run_silver_customer(spark: SparkSession, root: str) -> DataFrame:
    return build_silver(spark, root, specs.CUSTOMER)


def run_silver_customer_address(spark: SparkSession, root: str) -> DataFrame:
    return build_silver(spark, root, specs.CUSTOMER_ADDRESS)


def run_silver_sales_order_header(spark: SparkSession, root: str) -> DataFrame:
    return build_silver(spark, root, specs.ORDER_HEADER)


def run_silver_sales_order_detail(spark: SparkSession, root: str) -> DataFrame:
    return build_silver(spark, root, specs.ORDER_DETAIL)


def run_silver_product(spark: SparkSession, root: str) -> DataFrame:
    return build_silver(spark, root, specs.PRODUCT)


def run_silver_product_category(spark: SparkSession, root: str) -> DataFrame:
    return build_silver(spark, root, specs.PRODUCT_CATEGORY)


def run_silver_product_model(spark: SparkSession, root: str) -> DataFrame:
    return build_silver(spark, root, specs.PRODUCT_MODEL)


def run_silver_product_description(spark: SparkSession, root: str) -> DataFrame:
    return build_silver(spark, root, specs.PRODUCT_DESCRIPTION)


def run_silver_model_description(spark: SparkSession, root: str) -> DataFrame:
    return build_silver(spark, root, specs.MODEL_DESCRIPTION)


def silver_history_sql(spec: SourceSpec) -> str:
    """Reference SQL (DuckDB) of a silver table over its landed table ``src_<name>``."""
    src = spec.landed
    keys = spec.silver_keys
    vals = spec.silver_values
    conformed = ", ".join(
        (f"trim({c}) AS {specs.snake_case(c)}" if c in spec.trimmed else f"{c} AS {specs.snake_case(c)}")
        for c in spec.source_columns
    )
    k = ", ".join(keys)
    lags = ", ".join(f"lag({v}) OVER w AS p_{v}" for v in vals)
    changed = " OR ".join(f"p_{v} IS DISTINCT FROM {v}" for v in vals)
    firsts = ", ".join(f"first({v}) AS {v}" for v in vals)
    return f"""
WITH x AS (SELECT {conformed}, extracted_at FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM {src})),
cal AS (SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) - 1 AS idx,
               lead(extracted_at) OVER (ORDER BY extracted_at) AS next_t
        FROM (SELECT DISTINCT extracted_at FROM {src})),
s AS (SELECT x.*, cal.idx, lag(cal.idx) OVER w AS pidx, {lags}
      FROM x JOIN cal USING (extracted_at) WINDOW w AS (PARTITION BY {k} ORDER BY cal.idx)),
f AS (SELECT *, CASE WHEN pidx IS NULL OR pidx <> idx - 1 OR {changed} THEN 1 ELSE 0 END AS st FROM s),
g AS (SELECT *, sum(st) OVER (PARTITION BY {k} ORDER BY idx ROWS UNBOUNDED PRECEDING) AS ver FROM f),
v AS (SELECT {k}, ver, {firsts}, min(extracted_at) AS vf, max(idx) AS last_idx FROM g GROUP BY {k}, ver),
h AS (SELECT v.*, cal.next_t AS vt FROM v JOIN cal ON cal.idx = v.last_idx)
SELECT row_number() OVER (ORDER BY vf, {k}) AS _tf_id, {k}, {", ".join(vals)},
       vf AS _tf_valid_from, vt AS _tf_valid_to, vf AS _tf_create_date, coalesce(vt, vf) AS _tf_update_date
FROM h
"""


SILVER_SQL = {spec.silver: silver_history_sql(spec) for spec in specs.SOURCES}
SILVER_ADDRESS_SQL = SILVER_SQL["silver_address"]
SILVER_CUSTOMER_SQL = SILVER_SQL["silver_customer"]
SILVER_CUSTOMER_ADDRESS_SQL = SILVER_SQL["silver_customer_address"]
SILVER_SALES_ORDER_HEADER_SQL = SILVER_SQL["silver_sales_order_header"]
SILVER_SALES_ORDER_DETAIL_SQL = SILVER_SQL["silver_sales_order_detail"]
SILVER_PRODUCT_SQL = SILVER_SQL["silver_product"]
SILVER_PRODUCT_CATEGORY_SQL = SILVER_SQL["silver_product_category"]
SILVER_PRODUCT_MODEL_SQL = SILVER_SQL["silver_product_model"]
SILVER_PRODUCT_DESCRIPTION_SQL = SILVER_SQL["silver_product_description"]
SILVER_MODEL_DESCRIPTION_SQL = SILVER_SQL["silver_model_description"]
