"""Gold: a star of type-1 dimensions and upserted facts, replayed over every load.

A load happens at each extract time ``t`` and sees every source table's
extract at ``t``.  Instead of looping over loads, each job stages the rows
every load would merge (all loads at once, tagged with ``_load_t``) and folds
them per key (:func:`ledgerline.operators.type1.type1_fold`): the values of the
key's last load, the first load as create date, the last load that changed a
value as update date.  Surrogate keys follow (first load, natural key), the
order in which successive loads insert them, so a key never changes.

Dimension lookups resolve a natural key at load ``t`` only if the referenced
row is in that load's extract (the current silver row), otherwise to the
unknown member -9.  Lookups join on (natural key, load time); the catalogue
tables (products, models, categories, descriptions) are small and fixed, the
customer, address, order and line tables grow with the data and shuffle on
their keys, with adaptive execution splitting the house-account hot key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions.columns import amount_or_zero, conform, date_key, ntz, text_or_unknown
from ledgerline.operators.history import CREATED, UPDATED, extract_times
from ledgerline.operators.type1 import LOAD_TIME, UNKNOWN_KEY, type1_fold, with_table_ids, with_unknown
from ledgerline.session import scratch_path
from ledgerline.sources.files import write_table
from ledgerline.sources.landed import extract_rows, latest_extract, latest_extract_time, read_all_extracts, read_landed
from ledgerline.specs import EXTRACTED_AT


@dataclass
class Loads:
    """Conformed source rows of every load, tagged with ``_load_t``."""

    spark: SparkSession
    root: str
    latest_only: bool = False
    at: object = None  # one extract time: the rows of that load only
    first_load: object = None  # time of the warehouse's first load, when known
    snapshots: dict | None = None  # source name -> one already materialised extract (bronze), loaded at ``at``
    _cache: dict = field(default_factory=dict)

    def load_time(self):
        """With ``latest_only``, the one load time: the newest extract time over all tables."""
        if "_t" not in self._cache:
            times = [extract_times(read_landed(self.spark, self.root, s))[-1:] for s in specs.SOURCES]
            self._cache["_t"] = max(t[0] for t in times if t)
        return self._cache["_t"]

    def rows(self, name: str) -> DataFrame:
        if name not in self._cache:
            spec = specs.BY_NAME[name]
            if self.snapshots is not None:
                df = conform(self.snapshots[name], spec, keep=()).withColumn(LOAD_TIME, ntz(self.at))
            elif self.at is not None:
                raw = read_landed(self.spark, self.root, spec).filter(F.col(EXTRACTED_AT) == ntz(self.at))
                df = conform(extract_rows(raw, spec.keys), spec).withColumnRenamed(EXTRACTED_AT, LOAD_TIME)
            elif self.latest_only:
                raw = latest_extract(read_landed(self.spark, self.root, spec), spec.keys)
                df = conform(raw, spec).drop(EXTRACTED_AT).withColumn(LOAD_TIME, ntz(self.load_time()))
            else:
                df = conform(read_all_extracts(self.spark, self.root, spec), spec).withColumnRenamed(EXTRACTED_AT, LOAD_TIME)
            self._cache[name] = df
        return self._cache[name]

    def first_time(self, name: str):
        if self.first_load is not None:
            return self.first_load
        if self.latest_only:
            return self.load_time()
        key = f"_first_{name}"
        if key not in self._cache:
            self._cache[key] = extract_times(self.rows(name), LOAD_TIME)[0]
        return self._cache[key]


def _finish(staged: DataFrame, keys: list[str], values: list[str], id_col: str, finish=None) -> DataFrame:
    """Fold all loads (the default), or hand one load's staged rows to ``finish`` (an upsert)."""
    if finish is not None:
        return finish(staged, keys, values, id_col)
    folded = type1_fold(staged, keys, values, LOAD_TIME)
    return with_table_ids(folded, keys, id_col)


# ---------------------------------------------------------------- dimensions
def dim_customer(loads: Loads, finish=None) -> DataFrame:
    attrs = ["title", "first_name", "middle_name", "last_name", "suffix", "company_name", "sales_person",
             "email_address", "phone"]
    staged = loads.rows("customer").select(
        F.col("customer_id").alias("cust_customer_id"),
        *[text_or_unknown(a).alias(f"cust_{a}") for a in attrs], LOAD_TIME,
    )
    dim = _finish(staged, ["cust_customer_id"], [f"cust_{a}" for a in attrs], "_tf_dim_customer_id", finish)
    return with_unknown(dim, "_tf_dim_customer_id", "cust_customer_id", loads.first_time("customer"))


ADDRESS_ATTRS = ["address_line1", "address_line2", "city", "state_province", "country_region", "postal_code"]


def dim_geography(loads: Loads, finish=None) -> DataFrame:
    names = ["geo_address_line_1", "geo_address_line_2", "geo_city", "geo_state_province", "geo_country_region",
             "geo_postal_code"]
    staged = loads.rows("address").select(
        F.col("address_id").alias("geo_address_id"),
        *[text_or_unknown(a).alias(n) for a, n in zip(ADDRESS_ATTRS, names)], LOAD_TIME,
    )
    dim = _finish(staged, ["geo_address_id"], names, "_tf_dim_geography_id", finish)
    return with_unknown(dim, "_tf_dim_geography_id", "geo_address_id", loads.first_time("address"))


def dim_address(loads: Loads, finish=None) -> DataFrame:
    names = ["addr_line1", "addr_line2", "addr_city", "addr_state_province", "addr_country_region", "addr_postal_code"]
    staged = loads.rows("address").select(
        F.col("address_id").alias("addr_address_id"),
        *[text_or_unknown(a).alias(n) for a, n in zip(ADDRESS_ATTRS, names)], LOAD_TIME,
    )
    dim = _finish(staged, ["addr_address_id"], names, "_tf_dim_address_id", finish)
    return with_unknown(dim, "_tf_dim_address_id", "addr_address_id", loads.first_time("address"))


def dim_order(loads: Loads, finish=None) -> DataFrame:
    staged = loads.rows("order_header").select(
        F.col("sales_order_id").alias("order_order_id"),
        F.to_date("order_date").alias("order_date"),
        F.to_date("due_date").alias("order_due_date"),
        F.to_date("ship_date").alias("order_ship_date"),
        text_or_unknown("status").alias("order_status"),
        F.coalesce(F.col("online_order_flag"), F.lit(False)).alias("order_online_flag"),
        text_or_unknown("ship_method").alias("order_ship_method"),
        amount_or_zero("tax_amt").alias("order_tax_amount"),
        amount_or_zero("freight").alias("order_freight"),
        amount_or_zero("sub_total").alias("order_subtotal"),
        amount_or_zero("total_due").alias("order_total_due"),
        LOAD_TIME,
    )
    values = [c for c in staged.columns if c not in ("order_order_id", LOAD_TIME)]
    dim = _finish(staged, ["order_order_id"], values, "_tf_dim_order_id", finish)
    return with_unknown(dim, "_tf_dim_order_id", "order_order_id", loads.first_time("order_header"))


def _product_staging(loads: Loads, with_parent: bool) -> DataFrame:
    """Products of each load with model, category (and parent) names and the English description.

    Products whose model has no English bridge row in that load are skipped.
    """
    bridge = (
        loads.rows("model_description").filter(F.col("culture") == "en")
        .groupBy("product_model_id", LOAD_TIME).agg(F.min("product_description_id").alias("_desc_id"))
    )
    model = loads.rows("product_model").select("product_model_id", LOAD_TIME, F.col("name").alias("_model_name"))
    cat = loads.rows("product_category").select(
        "product_category_id", LOAD_TIME, F.col("name").alias("_cat_name"), F.col("parent_product_category_id").alias("_parent")
    )
    desc = loads.rows("product_description").select(
        F.col("product_description_id").alias("_desc_id"), LOAD_TIME, F.col("description").alias("_desc")
    )
    p = (
        loads.rows("product")
        .join(bridge, ["product_model_id", LOAD_TIME])
        .join(model, ["product_model_id", LOAD_TIME], "left")
        .join(cat, ["product_category_id", LOAD_TIME], "left")
        .join(desc, ["_desc_id", LOAD_TIME], "left")
    )
    if with_parent:
        parent = loads.rows("product_category").select(
            F.col("product_category_id").alias("_parent"), LOAD_TIME, F.col("name").alias("_parent_name")
        )
        p = p.join(parent, ["_parent", LOAD_TIME], "left")
    cats = (
        [text_or_unknown("_parent_name").alias("prod_category_name_l1"), text_or_unknown("_cat_name").alias("prod_category_name_l2")]
        if with_parent else [text_or_unknown("_cat_name").alias("prod_category_name")]
    )
    return p.select(
        F.col("product_id").alias("prod_product_id"),
        text_or_unknown("name").alias("prod_name"),
        text_or_unknown("product_number").alias("prod_product_number"),
        text_or_unknown("color").alias("prod_color"),
        text_or_unknown("size").alias("prod_size"),
        amount_or_zero("standard_cost").alias("prod_standard_cost"),
        amount_or_zero("list_price").alias("prod_list_price"),
        amount_or_zero("weight").alias("prod_weight"),
        text_or_unknown("_model_name").alias("prod_model_name"),
        *cats,
        F.coalesce(F.hex("thumbnail_photo"), F.lit("N/A")).alias("prod_thumbnail_photo"),
        text_or_unknown("_desc").alias("prod_description"),
        LOAD_TIME,
    )


def dim_product(loads: Loads, finish=None) -> DataFrame:
    staged = _product_staging(loads, with_parent=False)
    values = [c for c in staged.columns if c not in ("prod_product_id", LOAD_TIME)]
    dim = _finish(staged, ["prod_product_id"], values, "_tf_dim_product_id", finish)
    return with_unknown(dim, "_tf_dim_product_id", "prod_product_id", loads.first_time("product"))


def dim_product_category(loads: Loads, finish=None) -> DataFrame:
    staged = _product_staging(loads, with_parent=True)
    values = [c for c in staged.columns if c not in ("prod_product_id", LOAD_TIME)]
    return _finish(staged, ["prod_product_id"], values, "_tf_dim_product_id", finish)


DIMENSIONS = {
    "dim_customer": dim_customer, "dim_geography": dim_geography, "dim_address": dim_address, "dim_order": dim_order,
    "dim_product": dim_product, "dim_product_category": dim_product_category,
}


def dimension_staging(loads: Loads) -> dict[str, tuple[DataFrame, list[str], list[str]]]:
    """Per dimension: the rows each load stages (key, values, ``_load_t``) and the key and value columns.

    The dimensions' own builders are run lazily with a capturing ``finish``,
    so the staging is exactly what the folds and upserts consume.
    """
    captured = {}

    def capture(name):
        def keep(staged, keys, values, id_col):
            captured[name] = (staged, list(keys), list(values))
            return type1_fold(staged, keys, values, LOAD_TIME).withColumn(id_col, F.lit(0).cast("bigint"))
        return keep

    for name, build in DIMENSIONS.items():
        build(loads, capture(name))
    return captured


# ---------------------------------------------------------------- calendar
def dim_calendar(spark: SparkSession, load_ts, start: dt.date = dt.date(2000, 1, 1), end: dt.date = dt.date(2030, 1, 1),
                 fiscal_shift_days: int = 89) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, keyed by yyyymmdd.

    The fiscal year is the year of the day shifted by ``fiscal_shift_days``.
    Days are generated by ``spark.range`` over the day count, so the rows are
    spread over tasks instead of one exploded array.
    """
    n_days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    ts = ntz(load_ts)
    days = spark.range(n_days).select(d.alias("cal_date"))
    c = F.col("cal_date")
    week_start = F.date_sub(c, F.weekday(c))
    return days.select(
        date_key(c).alias("_tf_dim_calendar_id"),
        c,
        F.year(c).alias("cal_year"),
        F.month(c).alias("cal_month"),
        F.dayofmonth(c).alias("calendar_day_of_month"),
        F.date_format(c, "EEEE MMMM dd yyyy").alias("cal_date_full"),
        F.date_format(c, "EEEE").alias("cal_day_name"),
        week_start.alias("cal_week_start"),
        F.date_add(week_start, 6).alias("cal_week_end"),
        (F.weekday(c) + 1).alias("cal_week_day"),
        F.weekofyear(c).alias("cal_week_of_year"),
        F.date_format(c, "MMMM yyyy").alias("cal_month_year"),
        F.date_format(c, "MMMM").alias("cal_month_name"),
        F.trunc(c, "month").alias("cal_first_day_of_month"),
        F.last_day(c).alias("cal_last_day_of_month"),
        F.quarter(c).alias("cal_fiscal_quarter"),
        F.year(F.date_add(c, fiscal_shift_days)).alias("cal_fiscal_year"),
        ts.alias(CREATED),
        ts.alias(UPDATED),
    )


# ---------------------------------------------------------------- facts
def _key_map(dim: DataFrame, id_col: str, natural: str) -> DataFrame:
    return dim.filter(F.col(id_col) != UNKNOWN_KEY).select(F.col(natural).alias("_nk"), F.col(id_col).alias("_dk"), F.col(CREATED).alias("_dk_from"))


def _present_keys(rows: DataFrame, natural: str, key_map: DataFrame, as_col: str, key_name: str) -> DataFrame:
    """(natural key, load) -> dimension key, for rows present in that load's extract and in the dimension.

    ``rows`` are one load's extract rows deduplicated on their natural key, so
    (key, load) is already unique and needs no second distinct.
    """
    return (
        rows.select(F.col(natural).alias(key_name), LOAD_TIME)
        .join(key_map, F.col(key_name) == F.col("_nk"))
        .filter(F.col("_dk_from") <= F.col(LOAD_TIME))
        .select(key_name, LOAD_TIME, F.col("_dk").alias(as_col))
    )


@dataclass
class Dims:
    customer: DataFrame
    geography: DataFrame
    address: DataFrame
    order: DataFrame
    product: DataFrame


def build_dims(loads: Loads) -> Dims:
    return Dims(dim_customer(loads), dim_geography(loads), dim_address(loads), dim_order(loads), dim_product(loads))


def _sales_staging(loads: Loads, dims_customer: DataFrame, dims_geography: DataFrame, order_keys: DataFrame | None = None) -> DataFrame:
    """Order lines of every load with their header's keys; ``order_keys`` adds ``_order_key``.

    All keys meet the headers first, so the lines are shuffled for one join only.
    """
    cust = _present_keys(loads.rows("customer"), "customer_id", _key_map(dims_customer, "_tf_dim_customer_id", "cust_customer_id"),
                         "_cust_key", "customer_id")
    geo = _present_keys(loads.rows("address"), "address_id", _key_map(dims_geography, "_tf_dim_geography_id", "geo_address_id"),
                        "_geo_key", "bill_to_address_id")
    headers = (
        loads.rows("order_header").select("sales_order_id", "customer_id", "bill_to_address_id", "order_date", LOAD_TIME,
                                          F.lit(True).alias("_has_header"))
        .join(cust, ["customer_id", LOAD_TIME], "left")
        .join(geo, ["bill_to_address_id", LOAD_TIME], "left")
        .select("sales_order_id", LOAD_TIME, "order_date", "_cust_key", "_geo_key", "_has_header")
    )
    extra = []
    if order_keys is not None:
        headers, extra = headers.join(order_keys, "sales_order_id", "left"), ["_order_key"]
    lines = loads.rows("order_detail").join(headers, ["sales_order_id", LOAD_TIME], "left")
    return lines.select(
        "sales_order_id", "sales_order_detail_id", "product_id", LOAD_TIME, "_has_header", *extra,
        date_key("order_date").alias("_tf_dim_calendar_id"),
        F.coalesce("_cust_key", F.lit(UNKNOWN_KEY)).cast("bigint").alias("_tf_dim_customer_id"),
        F.coalesce("_geo_key", F.lit(UNKNOWN_KEY)).cast("bigint").alias("_tf_dim_geography_id"),
        amount_or_zero("order_qty", "smallint", None).alias("sales_order_qty"),
        amount_or_zero("unit_price", "decimal(19,4)", None).alias("sales_unit_price"),
        amount_or_zero("unit_price_discount", "decimal(19,4)", None).alias("sales_unit_price_discount"),
        amount_or_zero("line_total", "decimal(38,6)", None).alias("sales_line_total"),
    )


SALES_VALUES = ["_tf_dim_calendar_id", "_tf_dim_customer_id", "_tf_dim_geography_id", "sales_order_qty", "sales_unit_price",
                "sales_unit_price_discount", "sales_line_total"]
LINE_KEYS = ["sales_order_id", "sales_order_detail_id"]


def order_lines(loads: Loads, dims: Dims) -> DataFrame:
    """Order lines with the keys of their header; both sales facts can be built from them."""
    orders = _key_map(dims.order, "_tf_dim_order_id", "order_order_id").select(
        F.col("_nk").alias("sales_order_id"), F.col("_dk").alias("_order_key"))
    return _sales_staging(loads, dims.customer, dims.geography, orders)


def fact_sales(loads: Loads, customer: DataFrame, geography: DataFrame, finish=None, lines: DataFrame | None = None) -> DataFrame:
    staged = _sales_staging(loads, customer, geography) if lines is None else lines
    return _finish(staged, LINE_KEYS, SALES_VALUES, "_tf_fact_sales_id", finish)


def fact_sales_detail(loads: Loads, dims: Dims, finish=None, lines: DataFrame | None = None) -> DataFrame:
    products = _present_keys(loads.rows("product"), "product_id", _key_map(dims.product, "_tf_dim_product_id", "prod_product_id"),
                             "_prod_key", "product_id")
    # Written first, the product keys have a known size: Spark broadcasts them while they are small, and the lines stay in place.
    products = write_table(products, scratch_path(loads.spark, "product_keys"))
    staged = (
        (order_lines(loads, dims) if lines is None else lines)
        .join(products, ["product_id", LOAD_TIME], "left")
        .withColumn("_tf_dim_order_id", F.when(F.col("_has_header"), F.col("_order_key")).otherwise(F.lit(UNKNOWN_KEY)).cast("bigint"))
        .withColumn("_tf_dim_product_id", F.coalesce("_prod_key", F.lit(UNKNOWN_KEY)).cast("bigint"))
    )
    values = SALES_VALUES + ["_tf_dim_order_id", "_tf_dim_product_id"]
    return _finish(staged, LINE_KEYS, values, "_tf_fact_sales_detail_id", finish).select(
        "_tf_fact_sales_detail_id", *LINE_KEYS, *SALES_VALUES, CREATED, UPDATED, "_tf_dim_order_id", "_tf_dim_product_id"
    )


def fact_shipping(loads: Loads, order: DataFrame, address: DataFrame, finish=None) -> DataFrame:
    orders = _key_map(order, "_tf_dim_order_id", "order_order_id").select(
        F.col("_nk").alias("sales_order_id"), F.col("_dk").alias("_tf_dim_order_id"))
    addr = _present_keys(loads.rows("address"), "address_id", _key_map(address, "_tf_dim_address_id", "addr_address_id"),
                         "_addr_key", "ship_to_address_id")
    h = loads.rows("order_header").join(orders, "sales_order_id", "left").join(addr, ["ship_to_address_id", LOAD_TIME], "left")
    staged = h.select(
        "sales_order_id", LOAD_TIME,
        F.col("_tf_dim_order_id").cast("bigint").alias("_tf_dim_order_id"),
        F.coalesce("_addr_key", F.lit(UNKNOWN_KEY)).cast("bigint").alias("_tf_dim_address_id"),
        date_key("ship_date").alias("_tf_dim_calendar_id"),
        F.col("freight").alias("shipping_freight"),
        F.col("tax_amt").alias("shipping_tax_amount"),
        F.coalesce(F.col("freight") + F.col("tax_amt"), F.lit(0)).cast("decimal(19,4)").alias("shipping_total"),
        F.datediff(F.to_date("ship_date"), F.to_date("order_date")).cast("int").alias("shipping_duration_days"),
    )
    values = [c for c in staged.columns if c not in ("sales_order_id", LOAD_TIME)]
    return _finish(staged, ["sales_order_id"], values, "_tf_fact_shipping_id", finish)


def fact_product(loads: Loads, product: DataFrame, finish=None) -> DataFrame:
    prod = _key_map(product, "_tf_dim_product_id", "prod_product_id")
    p = loads.rows("product").join(prod, F.col("product_id") == F.col("_nk"), "left")
    staged = p.select(
        "product_id", LOAD_TIME,
        F.when(F.col("_dk_from") <= F.col(LOAD_TIME), F.col("_dk")).otherwise(F.lit(UNKNOWN_KEY)).cast("bigint").alias("_tf_dim_product_id"),
        date_key("modified_date").alias("_tf_dim_calendar_id"),
        amount_or_zero("standard_cost", "decimal(19,4)", None).alias("product_standard_cost"),
        amount_or_zero("list_price", "decimal(19,4)", None).alias("product_list_price"),
        amount_or_zero("weight", "decimal(19,4)", None).alias("product_weight"),
        F.lit(None).cast("int").alias("product_inventory_quantity"),
        F.col("discontinued_date").isNotNull().alias("product_discontinued"),
    )
    keys = ["product_id", "_tf_dim_calendar_id"]
    values = ["_tf_dim_product_id", "product_standard_cost", "product_list_price", "product_weight",
              "product_inventory_quantity", "product_discontinued"]
    return _finish(staged, keys, values, "_tf_fact_product_id", finish).select(
        "_tf_fact_product_id", "product_id", "_tf_dim_product_id", "_tf_dim_calendar_id", *values[1:], CREATED, UPDATED
    )


# ---------------------------------------------------------------- jobs
def _write(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_table(df, scratch_path(spark, name))


def run_dim_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The calendar, stamped with the newest order extract."""
    return _write(spark, dim_calendar(spark, latest_extract_time(read_landed(spark, root, specs.ORDER_HEADER))), "dim_calendar")


def run_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, dim_customer(Loads(spark, root)), "dim_customer")


def run_dim_geography(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, dim_geography(Loads(spark, root)), "dim_geography")


def run_dim_address(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, dim_address(Loads(spark, root)), "dim_address")


def run_dim_order(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, dim_order(Loads(spark, root)), "dim_order")


def run_dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, dim_product(Loads(spark, root)), "dim_product")


def run_dim_product_category(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, dim_product_category(Loads(spark, root)), "dim_product_category")


def run_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    return _write(spark, fact_sales(loads, dim_customer(loads), dim_geography(loads)), "fact_sales")


def run_fact_sales_detail(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    return _write(spark, fact_sales_detail(loads, build_dims(loads)), "fact_sales_detail")


def run_fact_shipping(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    return _write(spark, fact_shipping(loads, dim_order(loads), dim_address(loads)), "fact_shipping")


def run_fact_product(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    return _write(spark, fact_product(loads, dim_product(loads)), "fact_product")


# ---------------------------------------------------------------- reference SQL
def type1_sql(staged: str, key: str, values: list[str], id_col: str, unknown: str | None, first_from: str) -> str:
    """DuckDB text folding per-load rows ``staged`` (key, values, t) into a type-1 table with ids."""
    lags = ", ".join(f"lag({v}) OVER w AS p_{v}" for v in values)
    changed = " OR ".join(f"p_{v} IS DISTINCT FROM {v}" for v in values)
    lasts = ", ".join(f"arg_max_null({v}, t) AS {v}" for v in values)
    body = f"""
WITH s AS ({staged}),
l AS (SELECT *, row_number() OVER w AS rn, {lags} FROM s WINDOW w AS (PARTITION BY {key} ORDER BY t)),
f AS (SELECT {key}, {lasts}, min(t) AS c, max(CASE WHEN rn > 1 AND ({changed}) THEN t END) AS u FROM l GROUP BY {key})
SELECT row_number() OVER (ORDER BY c, {key}) AS {id_col}, {key}, {", ".join(values)}, c AS _tf_create_date,
       coalesce(u, c) AS _tf_update_date FROM f"""
    if unknown:
        body += f"\nUNION ALL SELECT {unknown}, (SELECT min(extracted_at) FROM {first_from}), (SELECT min(extracted_at) FROM {first_from})"
    return body


_CUSTOMER_ATTRS = ["Title", "FirstName", "MiddleName", "LastName", "Suffix", "CompanyName", "SalesPerson", "EmailAddress", "Phone"]
_CUSTOMER_NAMES = ["cust_title", "cust_first_name", "cust_middle_name", "cust_last_name", "cust_suffix", "cust_company_name",
                   "cust_sales_person", "cust_email_address", "cust_phone"]
DIM_CUSTOMER_SQL = type1_sql(
    "SELECT CustomerID AS cust_customer_id, "
    + ", ".join(f"coalesce({a}, 'N/A') AS {n}" for a, n in zip(_CUSTOMER_ATTRS, _CUSTOMER_NAMES))
    + ", extracted_at AS t FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_customer)",
    "cust_customer_id", _CUSTOMER_NAMES, "_tf_dim_customer_id",
    "-9, 0, " + ", ".join("'N/A'" for _ in _CUSTOMER_NAMES), "src_customer",
)

_ADDRESS_ATTRS = ["AddressLine1", "AddressLine2", "City", "StateProvince", "CountryRegion", "PostalCode"]


def _address_sql(prefix_key: str, names: list[str], id_col: str) -> str:
    return type1_sql(
        f"SELECT AddressID AS {prefix_key}, "
        + ", ".join(f"coalesce({a}, 'N/A') AS {n}" for a, n in zip(_ADDRESS_ATTRS, names))
        + ", extracted_at AS t FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_address)",
        prefix_key, names, id_col, "-9, 0, " + ", ".join("'N/A'" for _ in names), "src_address",
    )


DIM_GEOGRAPHY_SQL = _address_sql(
    "geo_address_id", ["geo_address_line_1", "geo_address_line_2", "geo_city", "geo_state_province", "geo_country_region",
                       "geo_postal_code"], "_tf_dim_geography_id")
DIM_ADDRESS_SQL = _address_sql(
    "addr_address_id", ["addr_line1", "addr_line2", "addr_city", "addr_state_province", "addr_country_region",
                        "addr_postal_code"], "_tf_dim_address_id")

_ORDER_NAMES = ["order_date", "order_due_date", "order_ship_date", "order_status", "order_online_flag", "order_ship_method",
                "order_tax_amount", "order_freight", "order_subtotal", "order_total_due"]
DIM_ORDER_SQL = type1_sql(
    """SELECT SalesOrderID AS order_order_id, CAST(OrderDate AS DATE) AS order_date, CAST(DueDate AS DATE) AS order_due_date,
       CAST(ShipDate AS DATE) AS order_ship_date, coalesce(CAST(Status AS VARCHAR), 'N/A') AS order_status,
       coalesce(OnlineOrderFlag, false) AS order_online_flag, coalesce(ShipMethod, 'N/A') AS order_ship_method,
       coalesce(CAST(round(TaxAmt, 2) AS DECIMAL(18,2)), 0) AS order_tax_amount,
       coalesce(CAST(round(Freight, 2) AS DECIMAL(18,2)), 0) AS order_freight,
       coalesce(CAST(round(SubTotal, 2) AS DECIMAL(18,2)), 0) AS order_subtotal,
       coalesce(CAST(round(TotalDue, 2) AS DECIMAL(18,2)), 0) AS order_total_due,
       extracted_at AS t FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_header)""",
    "order_order_id", _ORDER_NAMES, "_tf_dim_order_id",
    "-9, 0, NULL, NULL, NULL, 'N/A', NULL, 'N/A', 0, 0, 0, 0", "src_order_header",
)

_DATE_KEY = "CAST(year({c}) * 10000 + month({c}) * 100 + day({c}) AS INTEGER)"

FACT_SALES_SQL = type1_sql(
    f"""SELECT d.SalesOrderID AS sales_order_id, d.SalesOrderDetailID AS sales_order_detail_id,
       {_DATE_KEY.format(c="h.OrderDate")} AS _tf_dim_calendar_id,
       coalesce(c._tf_dim_customer_id, -9) AS _tf_dim_customer_id, coalesce(g._tf_dim_geography_id, -9) AS _tf_dim_geography_id,
       coalesce(d.OrderQty, 0) AS sales_order_qty, coalesce(d.UnitPrice, 0) AS sales_unit_price,
       coalesce(d.UnitPriceDiscount, 0) AS sales_unit_price_discount, coalesce(d.LineTotal, 0) AS sales_line_total,
       d.extracted_at AS t
FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_detail) d
LEFT JOIN (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_header) h
  ON h.SalesOrderID = d.SalesOrderID AND h.extracted_at = d.extracted_at
LEFT JOIN (SELECT DISTINCT CustomerID, extracted_at FROM src_customer) pc
  ON pc.CustomerID = h.CustomerID AND pc.extracted_at = d.extracted_at
LEFT JOIN ({DIM_CUSTOMER_SQL}) c ON c.cust_customer_id = pc.CustomerID AND c._tf_dim_customer_id <> -9
LEFT JOIN (SELECT DISTINCT AddressID, extracted_at FROM src_address) pg
  ON pg.AddressID = h.BillToAddressID AND pg.extracted_at = d.extracted_at
LEFT JOIN ({DIM_GEOGRAPHY_SQL}) g ON g.geo_address_id = pg.AddressID AND g._tf_dim_geography_id <> -9""",
    "sales_order_id, sales_order_detail_id",
    ["_tf_dim_calendar_id", "_tf_dim_customer_id", "_tf_dim_geography_id", "sales_order_qty", "sales_unit_price",
     "sales_unit_price_discount", "sales_line_total"],
    "_tf_fact_sales_id", None, "src_order_detail",
)

FACT_SHIPPING_SQL = type1_sql(
    f"""SELECT h.SalesOrderID AS sales_order_id, o._tf_dim_order_id AS _tf_dim_order_id,
       coalesce(a._tf_dim_address_id, -9) AS _tf_dim_address_id, {_DATE_KEY.format(c="h.ShipDate")} AS _tf_dim_calendar_id,
       h.Freight AS shipping_freight, h.TaxAmt AS shipping_tax_amount,
       CAST(coalesce(h.Freight + h.TaxAmt, 0) AS DECIMAL(19,4)) AS shipping_total,
       CAST(date_diff('day', CAST(h.OrderDate AS DATE), CAST(h.ShipDate AS DATE)) AS INTEGER) AS shipping_duration_days,
       h.extracted_at AS t
FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_header) h
LEFT JOIN ({DIM_ORDER_SQL}) o ON o.order_order_id = h.SalesOrderID AND o._tf_dim_order_id <> -9
LEFT JOIN (SELECT DISTINCT AddressID, extracted_at FROM src_address) pa
  ON pa.AddressID = h.ShipToAddressID AND pa.extracted_at = h.extracted_at
LEFT JOIN ({DIM_ADDRESS_SQL}) a ON a.addr_address_id = pa.AddressID AND a._tf_dim_address_id <> -9""",
    "sales_order_id",
    ["_tf_dim_order_id", "_tf_dim_address_id", "_tf_dim_calendar_id", "shipping_freight", "shipping_tax_amount",
     "shipping_total", "shipping_duration_days"],
    "_tf_fact_shipping_id", None, "src_order_header",
)


def _product_staging_sql(with_parent: bool) -> str:
    ex = "(SELECT DISTINCT * EXCLUDE (landed_at) FROM {t})"
    cats = ("coalesce(pc.Name, 'N/A') AS prod_category_name_l1, coalesce(c.Name, 'N/A') AS prod_category_name_l2"
            if with_parent else "coalesce(c.Name, 'N/A') AS prod_category_name")
    parent = (f"LEFT JOIN {ex.format(t='src_product_category')} pc "
              "ON pc.ProductCategoryID = c.ParentProductCategoryID AND pc.extracted_at = p.extracted_at" if with_parent else "")
    return f"""SELECT p.ProductID AS prod_product_id, coalesce(p.Name, 'N/A') AS prod_name,
       coalesce(p.ProductNumber, 'N/A') AS prod_product_number, coalesce(p.Color, 'N/A') AS prod_color,
       coalesce(p.Size, 'N/A') AS prod_size,
       coalesce(CAST(round(p.StandardCost, 2) AS DECIMAL(18,2)), 0) AS prod_standard_cost,
       coalesce(CAST(round(p.ListPrice, 2) AS DECIMAL(18,2)), 0) AS prod_list_price,
       coalesce(CAST(round(p.Weight, 2) AS DECIMAL(18,2)), 0) AS prod_weight,
       coalesce(m.Name, 'N/A') AS prod_model_name, {cats},
       coalesce(hex(p.ThumbNailPhoto), 'N/A') AS prod_thumbnail_photo, coalesce(pd.Description, 'N/A') AS prod_description,
       p.extracted_at AS t
FROM {ex.format(t='src_product')} p
JOIN (SELECT ProductModelID, extracted_at, min(ProductDescriptionID) AS desc_id FROM {ex.format(t='src_model_description')}
      WHERE trim(Culture) = 'en' GROUP BY ALL) b ON b.ProductModelID = p.ProductModelID AND b.extracted_at = p.extracted_at
LEFT JOIN {ex.format(t='src_product_model')} m ON m.ProductModelID = p.ProductModelID AND m.extracted_at = p.extracted_at
LEFT JOIN {ex.format(t='src_product_category')} c ON c.ProductCategoryID = p.ProductCategoryID AND c.extracted_at = p.extracted_at
{parent}
LEFT JOIN {ex.format(t='src_product_description')} pd ON pd.ProductDescriptionID = b.desc_id AND pd.extracted_at = p.extracted_at"""


_PRODUCT_VALUES = ["prod_name", "prod_product_number", "prod_color", "prod_size", "prod_standard_cost", "prod_list_price",
                   "prod_weight", "prod_model_name"]
DIM_PRODUCT_SQL = type1_sql(
    _product_staging_sql(False), "prod_product_id",
    _PRODUCT_VALUES + ["prod_category_name", "prod_thumbnail_photo", "prod_description"], "_tf_dim_product_id",
    "-9, 0, 'N/A', 'N/A', 'N/A', 'N/A', 0, 0, 0, 'N/A', 'N/A', 'N/A', 'N/A'", "src_product",
)
DIM_PRODUCT_CATEGORY_SQL = type1_sql(
    _product_staging_sql(True), "prod_product_id",
    _PRODUCT_VALUES + ["prod_category_name_l1", "prod_category_name_l2", "prod_thumbnail_photo", "prod_description"],
    "_tf_dim_product_id", None, "src_product",
)

FACT_PRODUCT_SQL = "SELECT _tf_fact_product_id, product_id, _tf_dim_product_id, _tf_dim_calendar_id, product_standard_cost, " \
    "product_list_price, product_weight, product_inventory_quantity, product_discontinued, _tf_create_date, _tf_update_date FROM (" \
    + type1_sql(
        f"""SELECT p.ProductID AS product_id, {_DATE_KEY.format(c="p.ModifiedDate")} AS _tf_dim_calendar_id,
       CASE WHEN dp._tf_create_date <= p.extracted_at THEN dp._tf_dim_product_id ELSE -9 END AS _tf_dim_product_id,
       coalesce(p.StandardCost, 0) AS product_standard_cost, coalesce(p.ListPrice, 0) AS product_list_price,
       CAST(coalesce(p.Weight, 0) AS DECIMAL(19,4)) AS product_weight, CAST(NULL AS INTEGER) AS product_inventory_quantity,
       p.DiscontinuedDate IS NOT NULL AS product_discontinued, p.extracted_at AS t
FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_product) p
LEFT JOIN ({DIM_PRODUCT_SQL}) dp ON dp.prod_product_id = p.ProductID AND dp._tf_dim_product_id <> -9""",
        "product_id, _tf_dim_calendar_id",
        ["_tf_dim_product_id", "product_standard_cost", "product_list_price", "product_weight", "product_inventory_quantity",
         "product_discontinued"],
        "_tf_fact_product_id", None, "src_product",
    ) + ")"

FACT_SALES_DETAIL_SQL = "SELECT _tf_fact_sales_detail_id, sales_order_id, sales_order_detail_id, _tf_dim_calendar_id, " \
    "_tf_dim_customer_id, _tf_dim_geography_id, sales_order_qty, sales_unit_price, sales_unit_price_discount, sales_line_total, " \
    "_tf_create_date, _tf_update_date, _tf_dim_order_id, _tf_dim_product_id FROM (" + type1_sql(
    f"""SELECT d.SalesOrderID AS sales_order_id, d.SalesOrderDetailID AS sales_order_detail_id,
       {_DATE_KEY.format(c="h.OrderDate")} AS _tf_dim_calendar_id,
       coalesce(c._tf_dim_customer_id, -9) AS _tf_dim_customer_id, coalesce(g._tf_dim_geography_id, -9) AS _tf_dim_geography_id,
       coalesce(d.OrderQty, 0) AS sales_order_qty, coalesce(d.UnitPrice, 0) AS sales_unit_price,
       coalesce(d.UnitPriceDiscount, 0) AS sales_unit_price_discount, coalesce(d.LineTotal, 0) AS sales_line_total,
       CASE WHEN h.SalesOrderID IS NULL THEN -9 ELSE o._tf_dim_order_id END AS _tf_dim_order_id,
       coalesce(dp._tf_dim_product_id, -9) AS _tf_dim_product_id,
       d.extracted_at AS t
FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_detail) d
LEFT JOIN (SELECT DISTINCT * EXCLUDE (landed_at) FROM src_order_header) h
  ON h.SalesOrderID = d.SalesOrderID AND h.extracted_at = d.extracted_at
LEFT JOIN (SELECT DISTINCT CustomerID, extracted_at FROM src_customer) pc
  ON pc.CustomerID = h.CustomerID AND pc.extracted_at = d.extracted_at
LEFT JOIN ({DIM_CUSTOMER_SQL}) c ON c.cust_customer_id = pc.CustomerID AND c._tf_dim_customer_id <> -9
LEFT JOIN (SELECT DISTINCT AddressID, extracted_at FROM src_address) pg
  ON pg.AddressID = h.BillToAddressID AND pg.extracted_at = d.extracted_at
LEFT JOIN ({DIM_GEOGRAPHY_SQL}) g ON g.geo_address_id = pg.AddressID AND g._tf_dim_geography_id <> -9
LEFT JOIN ({DIM_ORDER_SQL}) o ON o.order_order_id = d.SalesOrderID AND o._tf_dim_order_id <> -9
LEFT JOIN (SELECT DISTINCT ProductID, extracted_at FROM src_product) pp
  ON pp.ProductID = d.ProductID AND pp.extracted_at = d.extracted_at
LEFT JOIN ({DIM_PRODUCT_SQL}) dp ON dp.prod_product_id = pp.ProductID AND dp._tf_dim_product_id <> -9
  AND dp._tf_create_date <= d.extracted_at""",
    "sales_order_id, sales_order_detail_id",
    ["_tf_dim_calendar_id", "_tf_dim_customer_id", "_tf_dim_geography_id", "sales_order_qty", "sales_unit_price",
     "sales_unit_price_discount", "sales_line_total", "_tf_dim_order_id", "_tf_dim_product_id"],
    "_tf_fact_sales_detail_id", None, "src_order_detail",
) + ")"

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH f AS ({FACT_SALES_SQL}), d AS ({DIM_CUSTOMER_SQL})
SELECT d.cust_customer_id, f._tf_dim_customer_id, count(DISTINCT f.sales_order_id) AS orders, count(*) AS lines,
       CAST(sum(f.sales_line_total) AS DECIMAL(38,6)) AS revenue, min(f._tf_dim_calendar_id) AS first_order_day,
       max(f._tf_dim_calendar_id) AS last_order_day, count(DISTINCT f._tf_dim_calendar_id // 100) AS active_months
FROM f JOIN d ON f._tf_dim_customer_id = d._tf_dim_customer_id
GROUP BY d.cust_customer_id, f._tf_dim_customer_id
"""
