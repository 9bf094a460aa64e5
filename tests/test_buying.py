"""Reports on buying over time, on a few made-up records whose results are worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from snowfold.plans import queries
from tests.records import record, staging


@pytest.fixture()
def shop(spark, scratch_dir):
    """Ann buys on 1/5, 4/5 (90 days later) and 12/1; ' ANN@x.test' once, without a total; Bo has no sale date."""
    staging(
        spark,
        record(1, 1), record(1, 2), record(1, 3, sale_date="4/5/2021", customer_age="44"), record(1, 4, customer_email="bo@x.test", sale_date=""),
        record(2, 1, sale_date="12/1/2021"), record(2, 2, customer_email=" ANN@x.test", sale_total_price="", sale_date="1/9/2021"),
    ).write.parquet(f"{scratch_dir}/mock_records.parquet")
    spark.sql("select 1L file_no, 1 batch_no union all select 2L, 2").write.parquet(f"{scratch_dir}/load_files.parquet")
    return scratch_dir


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_repeat_buyers(spark, shop):
    assert rows(queries.repeat_buyers_by_quarter(spark, shop)) == [(2021, 1, 0), (2021, 2, 1), (2021, 4, 0)]


def test_retention(spark, shop):
    assert rows(queries.customer_retention(spark, shop)) == [(2021, 1, 0, 2), (2021, 1, 1, 1), (2021, 1, 3, 1)]


def test_email_variants(spark, shop):
    assert rows(queries.customer_email_variants(spark, shop)) == [("ann@x.test", 2, 5, Decimal("79.92"))]


def test_restated_quarters(spark, shop):
    assert rows(queries.quarter_restatement(spark, shop)) == [
        (2021, 1, 2, Decimal("39.96"), 3, Decimal("39.96")),
        (2021, 4, 0, None, 1, Decimal("19.98")),
    ]


def test_flat_sales_show_what_the_dimensions_store(spark, shop):
    flat = queries.sales_flat(spark, shop)
    assert flat.count() == 5 and len(flat.columns) == 43
    sale = flat.where("sale_date = '2021-04-05'").first()
    assert (sale["customer_age"], sale["product_brand"], sale["supplier_contact"], sale["store_phone"]) == (30, "Acme", "Kim", "555-1")


def test_column_dependencies(spark, shop):
    found = {(r["key_name"], r["column_name"]): tuple(r)[2:] for r in queries.column_dependencies(spark, shop).collect()}
    assert len(found) == 250
    assert found["customer", "customer_age"] == (3, 1) and found["customer", "sale_date"] == (2, 1)
    assert found["customer", "customer_email"] == (3, 0) and found["store", "customer_email"] == (1, 1)
