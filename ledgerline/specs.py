"""Declared schemas and keys of the ten landed source tables.

A landed table holds whole-table extracts of one source table.  Each row
carries the source columns (PascalCase, as the database names them) plus
``extracted_at`` (when the copy was taken) and ``landed_at`` (when it
reached the lake).  The specs below are the one place that knows the source
names, their Spark types, the natural key and the snake_case silver names.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

EXTRACTED_AT = "extracted_at"
LANDED_AT = "landed_at"
LANDING_COLUMNS = (EXTRACTED_AT, LANDED_AT)

# Source names whose snake_case form does not follow the generic rule.
NAME_OVERRIDES = {"ThumbNailPhoto": "thumbnail_photo"}


def snake_case(name: str) -> str:
    """``SalesOrderID`` -> ``sales_order_id``, ``AddressLine1`` -> ``address_line1``."""
    if name in NAME_OVERRIDES:
        return NAME_OVERRIDES[name]
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


BIGINT = T.LongType()
SMALLINT = T.ShortType()
STRING = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(19, 4)
BINARY = T.BinaryType()


@dataclass(frozen=True)
class SourceSpec:
    """One source table: its landed name, columns, natural key and silver name."""

    name: str  # table name without the 'src_' prefix, also the bronze name
    columns: tuple[tuple[str, T.DataType], ...]
    keys: tuple[str, ...]
    silver: str
    trimmed: tuple[str, ...] = field(default=())  # text columns trimmed before comparing

    @property
    def landed(self) -> str:
        return f"src_{self.name}"

    @property
    def source_columns(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def value_columns(self) -> list[str]:
        """Source columns outside the natural key."""
        return [c for c in self.source_columns if c not in self.keys]

    @property
    def silver_keys(self) -> list[str]:
        return [snake_case(k) for k in self.keys]

    @property
    def silver_columns(self) -> list[str]:
        return [snake_case(c) for c in self.source_columns]

    @property
    def silver_values(self) -> list[str]:
        return [snake_case(c) for c in self.value_columns]

    def landed_schema(self) -> T.StructType:
        fields = [T.StructField(c, t, True) for c, t in self.columns]
        fields += [T.StructField(EXTRACTED_AT, TS, True), T.StructField(LANDED_AT, TS, True)]
        return T.StructType(fields)

    def bronze_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def silver_schema(self) -> T.StructType:
        return T.StructType([T.StructField(snake_case(c), t, True) for c, t in self.columns])


CUSTOMER = SourceSpec(
    "customer",
    (
        ("CustomerID", BIGINT), ("NameStyle", BOOL), ("Title", STRING), ("FirstName", STRING),
        ("MiddleName", STRING), ("LastName", STRING), ("Suffix", STRING), ("CompanyName", STRING),
        ("SalesPerson", STRING), ("EmailAddress", STRING), ("Phone", STRING), ("PasswordHash", STRING),
        ("PasswordSalt", STRING), ("rowguid", STRING), ("ModifiedDate", TS),
    ),
    ("CustomerID",),
    "silver_customer",
)

ADDRESS = SourceSpec(
    "address",
    (
        ("AddressID", BIGINT), ("AddressLine1", STRING), ("AddressLine2", STRING), ("City", STRING),
        ("StateProvince", STRING), ("CountryRegion", STRING), ("PostalCode", STRING),
        ("rowguid", STRING), ("ModifiedDate", TS),
    ),
    ("AddressID",),
    "silver_address",
)

CUSTOMER_ADDRESS = SourceSpec(
    "customer_address",
    (
        ("CustomerID", BIGINT), ("AddressID", BIGINT), ("AddressType", STRING),
        ("rowguid", STRING), ("ModifiedDate", TS),
    ),
    ("CustomerID", "AddressID"),
    "silver_customer_address",
)

ORDER_HEADER = SourceSpec(
    "order_header",
    (
        ("SalesOrderID", BIGINT), ("RevisionNumber", SMALLINT), ("OrderDate", TS), ("DueDate", TS),
        ("ShipDate", TS), ("Status", SMALLINT), ("OnlineOrderFlag", BOOL), ("SalesOrderNumber", STRING),
        ("PurchaseOrderNumber", STRING), ("AccountNumber", STRING), ("CustomerID", BIGINT),
        ("ShipToAddressID", BIGINT), ("BillToAddressID", BIGINT), ("ShipMethod", STRING),
        ("CreditCardApprovalCode", STRING), ("SubTotal", MONEY), ("TaxAmt", MONEY), ("Freight", MONEY),
        ("TotalDue", MONEY), ("Comment", STRING), ("rowguid", STRING), ("ModifiedDate", TS),
    ),
    ("SalesOrderID",),
    "silver_sales_order_header",
)

ORDER_DETAIL = SourceSpec(
    "order_detail",
    (
        ("SalesOrderID", BIGINT), ("SalesOrderDetailID", BIGINT), ("OrderQty", SMALLINT),
        ("ProductID", BIGINT), ("UnitPrice", MONEY), ("UnitPriceDiscount", MONEY),
        ("LineTotal", T.DecimalType(38, 6)), ("rowguid", STRING), ("ModifiedDate", TS),
    ),
    ("SalesOrderID", "SalesOrderDetailID"),
    "silver_sales_order_detail",
)

PRODUCT = SourceSpec(
    "product",
    (
        ("ProductID", BIGINT), ("Name", STRING), ("ProductNumber", STRING), ("Color", STRING),
        ("StandardCost", MONEY), ("ListPrice", MONEY), ("Size", STRING), ("Weight", T.DecimalType(8, 2)),
        ("ProductCategoryID", BIGINT), ("ProductModelID", BIGINT), ("SellStartDate", TS),
        ("SellEndDate", TS), ("DiscontinuedDate", TS), ("ThumbNailPhoto", BINARY),
        ("ThumbnailPhotoFileName", STRING), ("rowguid", STRING), ("ModifiedDate", TS),
    ),
    ("ProductID",),
    "silver_product",
)

PRODUCT_CATEGORY = SourceSpec(
    "product_category",
    (
        ("ProductCategoryID", BIGINT), ("ParentProductCategoryID", BIGINT), ("Name", STRING),
        ("rowguid", STRING), ("ModifiedDate", TS),
    ),
    ("ProductCategoryID",),
    "silver_product_category",
)

PRODUCT_MODEL = SourceSpec(
    "product_model",
    (
        ("ProductModelID", BIGINT), ("Name", STRING), ("CatalogDescription", STRING),
        ("rowguid", STRING), ("ModifiedDate", TS),
    ),
    ("ProductModelID",),
    "silver_product_model",
)

PRODUCT_DESCRIPTION = SourceSpec(
    "product_description",
    (("ProductDescriptionID", BIGINT), ("Description", STRING), ("rowguid", STRING), ("ModifiedDate", TS)),
    ("ProductDescriptionID",),
    "silver_product_description",
)

MODEL_DESCRIPTION = SourceSpec(
    "model_description",
    (
        ("ProductModelID", BIGINT), ("ProductDescriptionID", BIGINT), ("Culture", STRING),
        ("rowguid", STRING), ("ModifiedDate", TS),
    ),
    ("ProductModelID", "ProductDescriptionID"),
    "silver_model_description",
    trimmed=("Culture",),
)

SOURCES: tuple[SourceSpec, ...] = (
    CUSTOMER, ADDRESS, CUSTOMER_ADDRESS, ORDER_HEADER, ORDER_DETAIL,
    PRODUCT, PRODUCT_CATEGORY, PRODUCT_MODEL, PRODUCT_DESCRIPTION, MODEL_DESCRIPTION,
)
BY_NAME = {s.name: s for s in SOURCES}
