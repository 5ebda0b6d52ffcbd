"""Bronze snapshots and the warehouse's layer catalogue.

``ingest_bronze`` copies the newest extract of each source table into its
bronze table, replacing the previous copy whole.  ``init_layers`` creates the
bronze, silver and gold namespaces and their empty typed tables in the
session catalog, each table stored as Parquet under a caller-given root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline import specs
from ledgerline.plans.gold import dim_calendar
from ledgerline.session import run_concurrently, scratch_path
from ledgerline.sources.files import write_table
from ledgerline.sources.landed import latest_extract, landed_path, read_landed
from ledgerline.specs import EXTRACTED_AT, LANDING_COLUMNS

STAMPS = "_tf_create_date timestamp_ntz, _tf_update_date timestamp_ntz"
HISTORY_STAMPS = "_tf_valid_from timestamp_ntz, _tf_valid_to timestamp_ntz, " + STAMPS

# Column lists of the gold tables, in table order.
GOLD_DDL = {
    "dim_geography": "_tf_dim_geography_id bigint, geo_address_id bigint, geo_address_line_1 string, geo_address_line_2 string, "
                     "geo_city string, geo_state_province string, geo_country_region string, geo_postal_code string, " + STAMPS,
    "dim_customer": "_tf_dim_customer_id bigint, cust_customer_id bigint, cust_title string, cust_first_name string, "
                    "cust_middle_name string, cust_last_name string, cust_suffix string, cust_company_name string, "
                    "cust_sales_person string, cust_email_address string, cust_phone string, " + STAMPS,
    "dim_address": "_tf_dim_address_id bigint, addr_address_id bigint, addr_line1 string, addr_line2 string, addr_city string, "
                   "addr_state_province string, addr_country_region string, addr_postal_code string, " + STAMPS,
    "dim_order": "_tf_dim_order_id bigint, order_order_id bigint, order_date date, order_due_date date, order_ship_date date, "
                 "order_status string, order_online_flag boolean, order_ship_method string, order_tax_amount decimal(18,2), "
                 "order_freight decimal(18,2), order_subtotal decimal(18,2), order_total_due decimal(18,2), " + STAMPS,
    "dim_product": "_tf_dim_product_id bigint, prod_product_id bigint, prod_name string, prod_product_number string, "
                   "prod_color string, prod_size string, prod_standard_cost decimal(18,2), prod_list_price decimal(18,2), "
                   "prod_weight decimal(18,2), prod_model_name string, prod_category_name string, prod_thumbnail_photo string, "
                   "prod_description string, " + STAMPS,
    "dim_product_category": "_tf_dim_product_id bigint, prod_product_id bigint, prod_name string, prod_product_number string, "
                            "prod_color string, prod_size string, prod_standard_cost decimal(18,2), prod_list_price decimal(18,2), "
                            "prod_weight decimal(18,2), prod_model_name string, prod_category_name_l1 string, "
                            "prod_category_name_l2 string, prod_thumbnail_photo string, prod_description string, " + STAMPS,
    "fact_sales": "_tf_fact_sales_id bigint, sales_order_id bigint, sales_order_detail_id bigint, _tf_dim_calendar_id int, "
                  "_tf_dim_customer_id bigint, _tf_dim_geography_id bigint, sales_order_qty smallint, sales_unit_price decimal(19,4), "
                  "sales_unit_price_discount decimal(19,4), sales_line_total decimal(38,6), " + STAMPS,
    "fact_sales_detail": "_tf_fact_sales_detail_id bigint, sales_order_id bigint, sales_order_detail_id bigint, "
                         "_tf_dim_calendar_id int, _tf_dim_customer_id bigint, _tf_dim_geography_id bigint, sales_order_qty smallint, "
                         "sales_unit_price decimal(19,4), sales_unit_price_discount decimal(19,4), sales_line_total decimal(38,6), "
                         + STAMPS + ", _tf_dim_order_id bigint, _tf_dim_product_id bigint",
    "fact_shipping": "_tf_fact_shipping_id bigint, sales_order_id bigint, _tf_dim_order_id bigint, _tf_dim_address_id bigint, "
                     "_tf_dim_calendar_id int, shipping_freight decimal(19,4), shipping_tax_amount decimal(19,4), "
                     "shipping_total decimal(19,4), shipping_duration_days int, " + STAMPS,
    "fact_product": "_tf_fact_product_id bigint, product_id bigint, _tf_dim_product_id bigint, _tf_dim_calendar_id int, "
                    "product_standard_cost decimal(19,4), product_list_price decimal(19,4), product_weight decimal(19,4), "
                    "product_inventory_quantity int, product_discontinued boolean, " + STAMPS,
}


def silver_schema(spec: specs.SourceSpec) -> T.StructType:
    fields = [T.StructField("_tf_id", T.LongType())] + list(spec.silver_schema().fields)
    return T.StructType(fields + list(T._parse_datatype_string(HISTORY_STAMPS).fields))


def layer_schemas(spark: SparkSession, landed_root: str) -> dict[str, dict[str, T.StructType]]:
    """Schemas of every table per layer; bronze follows the landed files' own schema."""
    bronze = {}
    for spec in specs.SOURCES:
        src = spark.read.parquet(landed_path(landed_root, spec)).schema
        bronze[spec.name] = T.StructType([f for f in src.fields if f.name not in LANDING_COLUMNS])
    silver = {spec.silver: silver_schema(spec) for spec in specs.SOURCES}
    gold = {"dim_calendar": dim_calendar(spark, None).schema}
    gold.update({name: T._parse_datatype_string(ddl) for name, ddl in GOLD_DDL.items()})
    return {"bronze": bronze, "silver": silver, "gold": gold}


def init_layers(spark: SparkSession, landed_root: str, warehouse_root: str, reset: bool = False) -> DataFrame:
    """Create (or with ``reset`` drop and recreate) the three namespaces and their empty tables.

    Without ``reset`` an existing table, and the rows in it, are kept.
    Returns the column catalogue: layer, table, column, position, type.
    """
    schemas = layer_schemas(spark, landed_root)
    created = {}
    for layer, tables in schemas.items():
        if reset:
            spark.sql(f"DROP DATABASE IF EXISTS {layer} CASCADE")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{warehouse_root}/{layer}'")
        for name, schema in tables.items():
            if reset or not spark.catalog.tableExists(f"{layer}.{name}"):
                created[(layer, name)] = schema

    def make(layer: str, name: str, schema: T.StructType):
        def write():
            location = f"{warehouse_root}/{layer}/{name}"
            spark.createDataFrame([], schema).write.mode("overwrite" if reset else "ignore").parquet(location)
        return write

    # empty tables are independent small jobs: write them concurrently
    run_concurrently({key: make(*key, schema) for key, schema in created.items()})
    rows = []
    for layer, tables in schemas.items():
        for name, schema in tables.items():
            if (layer, name) in created:
                spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
                spark.catalog.createTable(f"{layer}.{name}", path=f"{warehouse_root}/{layer}/{name}", source="parquet",
                                          schema=schema)
            else:
                schema = spark.table(f"{layer}.{name}").schema
            for i, f in enumerate(schema.fields):
                rows.append((layer, name, f.name, i + 1, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "layer string, table_name string, column_name string, position int, data_type string")


def run_init_warehouse_layers(spark: SparkSession, root: str) -> DataFrame:
    return init_layers(spark, root, scratch_path(spark, "layers"))


# ---------------------------------------------------------------- bronze
def ingest_bronze(spark: SparkSession, landed_root: str, bronze_root: str) -> DataFrame:
    """Replace each bronze table with its source's newest extract; report rows written per table."""
    rows = []
    for spec in specs.SOURCES:
        newest = latest_extract(read_landed(spark, landed_root, spec), spec.keys)
        t = newest.select(EXTRACTED_AT).limit(1).collect()
        written = write_table(newest.drop(EXTRACTED_AT), f"{bronze_root}/{spec.name}")
        rows.append((spec.name, t[0][0] if t else None, int(written.count())))
    return spark.createDataFrame(rows, "table_name string, extracted_at timestamp_ntz, row_count bigint")


def run_ingest_bronze(spark: SparkSession, root: str) -> DataFrame:
    return ingest_bronze(spark, root, scratch_path(spark, "bronze"))


INGEST_BRONZE_SQL = " UNION ALL ".join(
    f"""SELECT '{s.name}' AS table_name, max(extracted_at) AS extracted_at,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at, extracted_at) FROM {s.landed}
                              WHERE extracted_at = (SELECT max(extracted_at) FROM {s.landed}))) AS row_count
FROM {s.landed}"""
    for s in specs.SOURCES
)
