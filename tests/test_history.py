"""Versions of customers, baskets, the round trip and declared columns, on made-up records worked out by hand."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

import pytest

from snowfold.operators.typed import typed_table
from snowfold.plans import queries, reports
from snowfold.plans.buying import products_bought_together
from tests.records import record, staging


def save(spark, folder, *rows):
    staging(spark, *rows).write.parquet(f"{folder}/mock_records.parquet")
    return folder


@pytest.mark.parametrize("part_products", [1000, 2])
def test_pairs_count_baskets_once(spark, scratch_dir, part_products):
    lines = [("Zoo", ""), ("Ball", None), ("Ball", "Acme"), ("Ball", "Acme"), ("Öl", "B"), ("Cat", "C"), ("Dog", "D")]
    rows = [record(1, i, product_name=name, product_brand=brand) for i, (name, brand) in enumerate(lines, 1)]
    rows += [record(2, i, product_name=name, product_brand="Acme", sale_date="2/2/2022") for i, name in enumerate(["Ball", "Solo"], 1)]
    rows += [record(3, 1, product_name="Zoo", product_brand=None, sale_date="3/3/2022"), record(3, 2, sale_date="3/3/2022")]
    tables = queries.warehouse_tables(spark, save(spark, scratch_dir, *rows))
    found = {tuple(r)[:4]: r.baskets for r in products_bought_together(tables, part_products).collect()}
    assert len(found) == 15 + 1 and found["Ball", "Acme", "Ball", None] == 1 and found["Zoo", None, "Öl", "B"] == 1
    assert found["Ball", "Acme", "Zoo", None] == 2 and found["Ball", "Acme", "Solo", "Acme"] == 1


def test_declared_widths_cut_spaces_and_refuse_text(spark, scratch_dir):
    long = staging(spark, record(1, 1, customer_postal_code="0150" + " " * 30, store_phone="5" * 50 + " "))
    long.write.parquet(f"{scratch_dir}/mock_records.parquet")
    found = {r.tbl: json.loads(r.row) for r in queries.typed_tables(spark, scratch_dir).collect()}
    assert len(found) == 11 and found["dim_customer"]["postal_code"] == "0150" + " " * 16 and found["dim_store"]["phone"] == "5" * 50
    assert queries.dim_customer(spark, scratch_dir).first().postal_code == "0150" + " " * 16
    with pytest.raises(Exception, match="longer than 20 characters"):
        member = spark.createDataFrame([(1, "A", "B", 3, "e", "c", "9" * 21)], "customer_id long, first_name string, last_name string, age int, email string, country string, postal_code string")
        typed_table("dim_customer", member).collect()


def test_sales_reports_by_hand(spark, scratch_dir):
    """Two products of one supplier, one of another; a repeated record and a sale without a total count as sales."""
    rows = [
        record(1, 1, sale_total_price="10.00"), record(1, 2, sale_total_price="10.00"), record(1, 3, sale_date="02/01/2021", sale_total_price="", sale_quantity=""),
        record(1, 4, product_name="Bone", product_category="Food", pet_category="", sale_date="4/1/2021", sale_total_price="5.50", sale_quantity="1"),
        record(1, 5, product_name="Rope", supplier_name="Other", supplier_city="", sale_date="4/1/2022", sale_total_price="7.25"),
        record(1, 6, product_name="Bone", store_name=""),
    ]
    tables = queries.warehouse_tables(spark, save(spark, scratch_dir, *rows))

    def found(report):
        return [tuple(r) for r in report(tables).collect()]

    def price(text):
        return Decimal(text)

    day = datetime.date
    assert found(reports.revenue_by_month) == [(2021, 1, 2, price("20.00")), (2021, 2, 1, None), (2021, 4, 1, price("5.50")), (2022, 4, 1, price("7.25"))]
    assert found(reports.daily_sales) == [
        (day(2021, 1, 5), 2, price("20.00")), (day(2021, 2, 1), 1, None), (day(2021, 4, 1), 1, price("5.50")), (day(2022, 4, 1), 1, price("7.25")),
    ]
    assert found(reports.category_sales_by_quarter) == [
        ("Food", None, 2021, 2, 1, price("5.50")), ("Toy", "Dogs", 2021, 1, 3, price("20.00")), ("Toy", "Dogs", 2022, 2, 1, price("7.25")),
    ]
    assert found(reports.units_by_product) == [("Ball", "Acme", 3, 4, price("20.00")), ("Rope", "Acme", 1, 2, price("7.25")), ("Bone", "Acme", 1, 1, price("5.50"))]
    assert found(reports.revenue_by_supplier) == [("SupplyCo", "Bergen", 4, price("25.50")), ("Other", None, 1, price("7.25"))]
    assert found(reports.supplier_category_mix) == [
        ("Other", None, "Toy", "Dogs", 1, price("7.25")), ("SupplyCo", "Bergen", "Food", None, 1, price("5.50")), ("SupplyCo", "Bergen", "Toy", "Dogs", 3, price("20.00")),
    ]
