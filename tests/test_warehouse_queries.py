"""Warehouse queries on a few records whose results are worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from snowfold.plans import queries
from snowfold.plans.warehouse import BuildCheckFailed, build_warehouse
from snowfold.sources.staging import SegmentedTable, csv_ingest
from snowfold.schema import STAGING_TEXT_COLUMNS
from tests.records import BASE, record, staging


def save(df, folder: str) -> None:
    df.write.mode("append").parquet(f"{folder}/mock_records.parquet")


@pytest.fixture()
def shop(spark, scratch_dir):
    """Three sales of two products to two owners; the last record has no sale date."""
    save(
        staging(
            spark,
            record(1, 1),
            record(1, 2, sale_date="4/2/2021", sale_total_price="5.02", product_name="Bone", product_category="Food"),
            record(1, 3, customer_email="bo@x.test", customer_first_name="Bo", customer_pet_name="Tom", customer_pet_type="cat"),
            record(1, 4, sale_date=""),
        ),
        scratch_dir,
    )
    return scratch_dir


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_reports_of_three_sales(spark, shop):
    assert rows(queries.top_products_by_revenue(spark, shop)) == [("Ball", "Acme", Decimal("39.96")), ("Bone", "Acme", Decimal("5.02"))]
    assert rows(queries.raw_to_top_products(spark, shop)) == rows(queries.top_products_by_revenue(spark, shop))
    quarters = {(r["year"], r["quarter"]): tuple(r)[2:] for r in queries.sales_by_quarter(spark, shop).collect()}
    assert quarters == {(2021, 1): (2, Decimal("39.96")), (2021, 2): (1, Decimal("5.02"))}
    categories = {r["category_name"]: tuple(r)[-1] for r in queries.revenue_by_category(spark, shop).collect()}
    assert categories == {"Toy": Decimal("39.96"), "Food": Decimal("5.02")}
    assert sorted(r["pet_name"] for r in queries.customers_with_pets(spark, shop).collect()) == ["Rex", "Tom"]
    counts = {r["tbl"]: r["count"] for r in queries.table_row_counts(spark, shop).collect()}
    assert (counts["staging_mock_data"], counts["fact_sales"], counts["dim_customer"], counts["dim_date"]) == (4, 3, 2, 2)


def test_queries_see_records_that_arrive_later(spark, shop):
    assert queries.fact_sales(spark, shop).count() == 3
    save(staging(spark, record(2, 1)), shop)
    assert queries.fact_sales(spark, shop).count() == 4


def test_one_bad_value_stops_the_build_but_no_other_report(spark, scratch_dir):
    save(staging(spark, record(1, 1, customer_postal_code="9" * 21)), scratch_dir)
    assert [r["type_name"] for r in queries.dim_pet_type(spark, scratch_dir).collect()] == ["dog"]
    assert queries.sales_by_quarter(spark, scratch_dir).count() == 1
    with pytest.raises(BuildCheckFailed):
        build_warehouse(spark, queries.mock_records(spark, scratch_dir), f"{scratch_dir}/built")


def test_a_table_is_never_overwritten(spark, shop):
    build_warehouse(spark, queries.mock_records(spark, shop), f"{shop}/built", "one")
    with pytest.raises(Exception, match="already exists"):
        build_warehouse(spark, queries.mock_records(spark, shop), f"{shop}/built", "one")


def test_late_sales_list_every_file(spark, scratch_dir):
    save(staging(spark, record(1, 1, sale_date="1/1/2021"), record(1, 2, sale_date="3/1/2021"), record(3, 1)), scratch_dir)
    files = spark.sql("select 1L file_no, 'a' file_name, timestamp'2021-03-02 00:30:00' received_at union all select 2L, 'b', timestamp'2021-03-02'")
    files.write.parquet(f"{scratch_dir}/load_files.parquet")
    found = {r["file_no"]: tuple(r)[1:4] for r in queries.late_sales_by_file(spark, scratch_dir).collect()}
    assert found == {1: ("a", 2, 1), 2: ("b", 0, 0), 3: (None, 1, 0)}


# Deliberately broken records, made up for the test: a quote that is never closed, or text after one.
@pytest.mark.parametrize("column", [STAGING_TEXT_COLUMNS[0], STAGING_TEXT_COLUMNS[20], STAGING_TEXT_COLUMNS[-1]])
@pytest.mark.parametrize("value", ['"open', '"abc"def'])
@pytest.mark.parametrize("after", [0, 2])
def test_broken_quoting_fails_the_ingest(spark, scratch_dir, column, value, after):
    good = ",".join(BASE[c] for c in STAGING_TEXT_COLUMNS)
    bad = ",".join(value if c == column else BASE[c] for c in STAGING_TEXT_COLUMNS)
    path = f"{scratch_dir}/in.csv"
    with open(path, "w") as f:
        f.write("\n".join([",".join(STAGING_TEXT_COLUMNS), good, bad, *[good] * after]) + "\n")
    with pytest.raises(Exception):
        csv_ingest(spark, f"{scratch_dir}/staging", [(1, path)])
    assert SegmentedTable(spark, f"{scratch_dir}/staging").committed_segments() == []
