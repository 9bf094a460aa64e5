"""Table layouts: the fifty-column text staging table and the eleven typed warehouse tables."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The fifty text columns of a delivered record, in file order.
STAGING_TEXT_COLUMNS = [
    "id",
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code",
    "customer_pet_type", "customer_pet_name", "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code",
    "product_name", "product_category", "product_price", "product_quantity",
    "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id",
    "sale_quantity", "sale_total_price",
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
    "pet_category", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date",
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]

# Source position of a record: the file's load position and the record number inside it.
POSITION_COLUMNS = ["file_no", "line_no"]
SOURCE_ORDER = ["file_no", "line_no"]

CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGING_TEXT_COLUMNS])

STAGING_SCHEMA = T.StructType(
    [T.StructField("file_no", T.LongType(), True), T.StructField("line_no", T.IntegerType(), True)]
    + list(CSV_SCHEMA.fields)
)

# Typed targets of the staging text, as the warehouse stores them.
INT_COLUMNS = ["customer_age", "product_quantity", "product_reviews", "sale_quantity"]
DECIMAL_COLUMNS = {
    "product_price": (10, 2),
    "product_weight": (10, 2),
    "sale_total_price": (10, 2),
    "product_rating": (3, 1),
}
DATE_COLUMNS = ["sale_date", "product_release_date", "product_expiry_date"]

# Columns carried as opaque source references; never converted or checked.
UNCHECKED_COLUMNS = ["id", "sale_customer_id", "sale_seller_id", "sale_product_id"]

# Widths of the warehouse text columns each staging text column lands in (characters,
# trailing spaces ignored). None means unlimited. Columns not listed take DEFAULT_TEXT_WIDTH.
DEFAULT_TEXT_WIDTH = 100
TEXT_WIDTHS = {
    "customer_postal_code": 20,
    "seller_postal_code": 20,
    "customer_pet_type": 50,
    "store_phone": 50,
    "supplier_phone": 50,
    "product_color": 50,
    "product_size": 50,
    "customer_email": 200,
    "seller_email": 200,
    "store_email": 200,
    "supplier_email": 200,
    "store_name": 200,
    "product_name": 200,
    "supplier_name": 200,
    "supplier_contact": 200,
    "supplier_address": 200,
    "product_description": None,
}


def text_columns() -> list[str]:
    """Staging columns that stay text in the warehouse and so are checked for width."""
    typed = set(INT_COLUMNS) | set(DECIMAL_COLUMNS) | set(DATE_COLUMNS) | set(UNCHECKED_COLUMNS)
    return [c for c in STAGING_TEXT_COLUMNS if c not in typed]


def text_width(column: str) -> int | None:
    return TEXT_WIDTHS.get(column, DEFAULT_TEXT_WIDTH)


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
}


def struct_from_ddl(spec: str) -> T.StructType:
    """Builds a nullable StructType from "name type, ..." without needing a running session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, type_name = part.split()
        decimal = re.fullmatch(r"decimal\((\d+),(\d+)\)", type_name)
        data_type = T.DecimalType(int(decimal[1]), int(decimal[2])) if decimal else _SIMPLE_TYPES[type_name]
        fields.append(T.StructField(name, data_type, True))
    return T.StructType(fields)


WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": struct_from_ddl("date_id bigint, full_date date, year int, month int, day int, quarter int"),
    "dim_pet_type": struct_from_ddl("type_id bigint, type_name string"),
    "dim_pet_breed": struct_from_ddl("breed_id bigint, breed_name string"),
    "dim_customer": struct_from_ddl(
        "customer_id bigint, first_name string, last_name string, age int, email string,"
        " country string, postal_code string"
    ),
    "dim_pet": struct_from_ddl("pet_id bigint, customer_id bigint, pet_name string, type_id bigint, breed_id bigint"),
    "dim_seller": struct_from_ddl(
        "seller_id bigint, first_name string, last_name string, email string, country string,"
        " postal_code string"
    ),
    "dim_store": struct_from_ddl(
        "store_id bigint, store_name string, location string, city string, state string,"
        " country string, phone string, email string"
    ),
    "dim_product_category": struct_from_ddl("category_id bigint, category_name string, pet_category string"),
    "dim_supplier": struct_from_ddl(
        "supplier_id bigint, supplier_name string, contact_name string, email string, phone string,"
        " address string, city string, country string"
    ),
    "dim_product": struct_from_ddl(
        "product_id bigint, product_name string, category_id bigint, supplier_id bigint,"
        " price decimal(10,2), quantity int, weight decimal(10,2), color string, size string,"
        " brand string, material string, description string, rating decimal(3,1), reviews int,"
        " release_date date, expiry_date date"
    ),
    "fact_sales": struct_from_ddl(
        "sale_id bigint, customer_id bigint, seller_id bigint, product_id bigint, store_id bigint,"
        " date_id bigint, sale_quantity int, sale_total_price decimal(10,2)"
    ),
}

# Declared widths of the warehouse's text columns by name; the others take DEFAULT_TEXT_WIDTH.
WAREHOUSE_TEXT_WIDTHS = {
    "postal_code": 20,
    "type_name": 50, "phone": 50, "color": 50, "size": 50,
    "email": 200, "store_name": 200, "product_name": 200, "supplier_name": 200, "contact_name": 200, "address": 200,
    "description": None,
}


def warehouse_text_widths(table: str) -> dict[str, int]:
    """The width of each text column of a warehouse table that has one."""
    texts = [f.name for f in WAREHOUSE_SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
    widths = {c: WAREHOUSE_TEXT_WIDTHS.get(c, DEFAULT_TEXT_WIDTH) for c in texts}
    return {c: width for c, width in widths.items() if width is not None}


STAGING_TABLE = "staging_mock_data"
DIMENSION_TABLES = [
    "dim_date", "dim_pet_type", "dim_pet_breed", "dim_customer", "dim_pet", "dim_seller",
    "dim_store", "dim_product_category", "dim_supplier", "dim_product",
]
FACT_TABLE = "fact_sales"
WAREHOUSE_TABLES = DIMENSION_TABLES + [FACT_TABLE]
ALL_TABLES = [STAGING_TABLE] + WAREHOUSE_TABLES
