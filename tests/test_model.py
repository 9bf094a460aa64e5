"""Edge cases of the dimension and fact loads.

One warehouse is built from small records in which every case uses its own customers,
products and stores, so the cases cannot affect each other. All values are made up.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snowfold.plans import model, reports
from snowfold.plans.warehouse import TableWriter
from tests.records import record, staging

CASE_ROWS = [
    # first record wins for a customer; both sales load
    record(1, 2, customer_email="first@x", customer_age="40"),
    record(1, 1, customer_email="first@x", customer_age="30"),
    # emails compare exactly
    record(2, 1, customer_email="a@x"), record(2, 2, customer_email="A@x"), record(2, 3, customer_email="a@x "),
    # NULL and '' city are one store; two cities are two stores
    record(3, 1, store_name="S3", store_city=None), record(3, 2, store_name="S3", store_city=""),
    record(4, 1, store_name="S4", store_city="Oslo"), record(4, 2, store_name="S4", store_city="Bergen"),
    # a product without a brand
    record(5, 1, product_name="P5", product_brand=None),
    # blank fact keys: the sale is dropped, other dimensions still load
    record(6, 1, customer_email="", product_name="P6a"),
    record(6, 2, seller_email=None, customer_email="blankseller@x"),
    record(6, 3, sale_date="", customer_email="blankdate@x"),
    record(6, 4, store_name="", customer_email="blankstore@x"),
    record(6, 5, product_name="", customer_email="blankproduct@x"),
    # a product whose only record lacks a category
    record(7, 1, product_name="P7", product_category=""),
    # an incomplete first record, then a complete one
    record(8, 1, product_name="P8", supplier_name="", product_price="1.00"),
    record(8, 2, product_name="P8", product_price="2.00"),
    # blank pet parts
    record(9, 1, customer_email="nopet1@x", customer_pet_type=""),
    record(9, 2, customer_email="nopet2@x", customer_pet_breed=None),
    record(9, 3, customer_email="nopet3@x", customer_pet_name=""),
    # one product under two categories
    record(10, 1, product_name="P10", product_category="Toy", sale_total_price="10.00"),
    record(10, 2, product_name="P10", product_category="Food", sale_total_price="5.00"),
    # padded and unpadded forms of one date
    record(11, 1, sale_date="1/5/2019"), record(11, 2, sale_date="01/05/2019"),
    # rounding of stored decimals
    record(13, 1, product_name="P13", product_price="1.005", product_rating="4.25"),
    # every sale of a product without a total
    record(15, 1, product_name="P15", sale_total_price=""), record(15, 2, product_name="P15", sale_total_price=None),
    # owner names NULL and ''
    record(16, 1, customer_email="nullname@x", customer_first_name=None),
    record(16, 2, customer_email="emptyname@x", customer_first_name=""),
    # two identical records
    record(17, 1, customer_email="twin@x"), record(17, 2, customer_email="twin@x"),
    # pet parents must resolve before the first record is chosen
    record(18, 1, customer_email="petfirst@x", customer_pet_type=""),
    record(18, 2, customer_email="petfirst@x", customer_pet_type="cat"),
]


@pytest.fixture(scope="module")
def built(spark):
    import tempfile

    rows = staging(spark, *CASE_ROWS)
    tables = model.build_model(rows, TableWriter(spark, tempfile.mkdtemp(prefix="snowfold-model-")))
    tables["staging"] = rows
    return tables


def facts_of(t, **where):
    """Fact rows joined to their customer, product and store, filtered by those columns."""
    f = (t["fact_sales"].join(t["dim_customer"].select("customer_id", F.col("email").alias("customer_email")),
                              "customer_id")
         .join(t["dim_product"].select("product_id", "product_name"), "product_id")
         .join(t["dim_store"].select("store_id", "store_name"), "store_id"))
    for col, value in where.items():
        f = f.where(F.col(col) == value)
    return f


def test_first_record_decides_customer_and_both_sales_load(built):
    rows = built["dim_customer"].where(F.col("email") == "first@x").collect()
    assert [r["age"] for r in rows] == [30]
    assert facts_of(built, customer_email="first@x").count() == 2


def test_emails_compare_exactly(built):
    assert built["dim_customer"].where(F.col("email").isin("a@x", "A@x", "a@x ")).count() == 3


def test_null_and_empty_city_are_one_store(built):
    rows = built["dim_store"].where(F.col("store_name") == "S3").collect()
    assert [r["city"] for r in rows] == [None]
    assert facts_of(built, store_name="S3").count() == 2


def test_two_cities_are_two_stores(built):
    assert built["dim_store"].where(F.col("store_name") == "S4").count() == 2


def test_null_brand_product_and_sale_load(built):
    rows = built["dim_product"].where(F.col("product_name") == "P5").collect()
    assert [r["brand"] for r in rows] == [None]
    assert facts_of(built, product_name="P5").count() == 1


def test_blank_fact_keys_drop_only_the_sale(built):
    for email in ["blankseller@x", "blankdate@x", "blankstore@x", "blankproduct@x"]:
        assert built["dim_customer"].where(F.col("email") == email).count() == 1
        assert facts_of(built, customer_email=email).count() == 0
    assert built["dim_product"].where(F.col("product_name") == "P6a").count() == 1
    assert facts_of(built, product_name="P6a").count() == 0


def test_product_needs_category_and_supplier(built):
    assert built["dim_product"].where(F.col("product_name") == "P7").count() == 0


def test_incomplete_first_row_then_complete_row(built):
    rows = built["dim_product"].where(F.col("product_name") == "P8").collect()
    assert [r["price"] for r in rows] == [Decimal("2.00")]
    assert facts_of(built, product_name="P8").count() == 2


def test_blank_pet_parts_skip_the_pet_only(built):
    ids = built["dim_customer"].where(F.col("email").startswith("nopet")).select("customer_id")
    assert ids.count() == 3
    assert built["dim_pet"].join(ids, "customer_id").count() == 0


def test_one_product_under_two_categories_credits_the_first(built):
    categories = built["dim_product_category"]
    assert categories.where(F.col("category_name").isin("Toy", "Food")).count() == 2
    p10 = built["dim_product"].where(F.col("product_name") == "P10")
    assert p10.join(categories, "category_id").select("category_name").first()[0] == "Toy"


def test_padded_and_unpadded_dates_are_one_date(built):
    rows = built["dim_date"].where(F.col("full_date") == datetime.date(2019, 1, 5)).collect()
    assert [(r["year"], r["month"], r["day"], r["quarter"]) for r in rows] == [(2019, 1, 5, 1)]


def test_rounding_of_stored_decimals(built):
    r = built["dim_product"].where(F.col("product_name") == "P13").first()
    assert (r["price"], r["rating"]) == (Decimal("1.01"), Decimal("4.3"))


def test_all_null_totals_rank_first(built):
    top = reports.top_products_by_revenue(built).collect()
    assert (top[0]["product_name"], top[0]["total_revenue"]) == ("P15", None)
    assert len(top) == 5


def test_owner_label_null_sorts_last(built):
    labels = [r["customer"] for r in reports.customers_with_pets(built).collect()]
    assert labels[-1] is None
    assert " Lee" in labels and labels.index(" Lee") < len(labels) - 1


def test_identical_rows_are_two_sales(built):
    twins = facts_of(built, customer_email="twin@x")
    assert twins.count() == 2 and twins.select("sale_id").distinct().count() == 2


def test_pet_parents_resolve_before_the_first_record(built):
    owner = built["dim_customer"].where(F.col("email") == "petfirst@x").select("customer_id")
    pets = built["dim_pet"].join(owner, "customer_id").join(built["dim_pet_type"], "type_id")
    assert [r["type_name"] for r in pets.collect()] == ["cat"]


def test_every_record_has_one_outcome(built):
    unloaded = built["unloaded_records"]
    reasons = {(r["file_no"], r["line_no"]): r["reason"] for r in unloaded.collect()}
    assert reasons[(6, 1)] == "customer" and reasons[(6, 2)] == "seller"
    assert reasons[(6, 5)] == "product" and reasons[(6, 4)] == "store" and reasons[(6, 3)] == "date"
    counts = {r["outcome"]: r["row_count"] for r in model.load_reconciliation(unloaded, built["fact_sales"]).collect()}
    assert counts["loaded"] == built["fact_sales"].count()
    assert sum(counts.values()) == len(CASE_ROWS)


def test_ids_are_dense_and_unique(built):
    for name, spec in model.DIMENSIONS.items():
        ids = sorted(r[0] for r in built[name].select(spec.id_col).collect())
        assert ids == list(range(1, len(ids) + 1)), name


def test_sales_reports_sum_to_the_fact(built):
    total = built["fact_sales"].agg(F.sum("sale_total_price")).first()[0]
    count = built["fact_sales"].count()
    for report in (reports.sales_by_quarter, reports.revenue_by_brand, reports.revenue_by_store,
                   reports.revenue_by_seller, reports.revenue_by_customer_country):
        sums = report(built).agg(F.sum("revenue"), F.sum("sales_count")).first()
        assert (sums[0], sums[1]) == (total, count), report.__name__
    assert reports.revenue_by_category(built).agg(F.sum("revenue")).first()[0] == total


@pytest.mark.parametrize("change", [{"sale_date": "2/30/2021"}, {"customer_age": "12.5"},
                                    {"sale_total_price": "99999999.995"}])
def test_bad_values_fail_the_load(spark, scratch_dir, change):
    with pytest.raises(Exception):
        model.build_model(staging(spark, record(1, 1, **change)), TableWriter(spark, scratch_dir))
