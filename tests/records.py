"""Small staging records built by tests. All names, emails and values are made up for the tests."""

from __future__ import annotations

from snowfold.schema import STAGING_SCHEMA, STAGING_TEXT_COLUMNS

BASE = {
    "id": "1",
    "customer_first_name": "Ann", "customer_last_name": "Lee", "customer_age": "30",
    "customer_email": "ann@x.test", "customer_country": "Norway", "customer_postal_code": "0150",
    "customer_pet_type": "dog", "customer_pet_name": "Rex", "customer_pet_breed": "Beagle",
    "seller_first_name": "Sam", "seller_last_name": "Roe", "seller_email": "sam@x.test",
    "seller_country": "Chile", "seller_postal_code": "8320000",
    "product_name": "Ball", "product_category": "Toy", "product_price": "9.99", "product_quantity": "5",
    "sale_date": "1/5/2021", "sale_customer_id": "7", "sale_seller_id": "8", "sale_product_id": "9",
    "sale_quantity": "2", "sale_total_price": "19.98",
    "store_name": "Paws", "store_location": "Main St", "store_city": "Oslo", "store_state": "OS",
    "store_country": "Norway", "store_phone": "555-1", "store_email": "paws@x.test",
    "pet_category": "Dogs", "product_weight": "1.50", "product_color": "Red", "product_size": "Small",
    "product_brand": "Acme", "product_material": "Rubber", "product_description": "A ball",
    "product_rating": "4.5", "product_reviews": "12", "product_release_date": "03/09/2020",
    "product_expiry_date": "12/01/2030",
    "supplier_name": "SupplyCo", "supplier_contact": "Kim", "supplier_email": "kim@x.test",
    "supplier_phone": "555-2", "supplier_address": "1 Dock Rd", "supplier_city": "Bergen",
    "supplier_country": "Norway",
}


def record(file_no: int, line_no: int, **changes) -> tuple:
    values = {**BASE, **changes}
    return (file_no, line_no, *[values[c] for c in STAGING_TEXT_COLUMNS])


def staging(spark, *rows: tuple):
    return spark.createDataFrame(list(rows), STAGING_SCHEMA)
