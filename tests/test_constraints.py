"""The checks find violations put into otherwise clean tables (values made up for the tests)."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from snowfold.operators import constraints
from snowfold.schema import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from tests.records import record, staging


def empty_tables(spark):
    return {name: spark.createDataFrame([], WAREHOUSE_SCHEMAS[name]) for name in WAREHOUSE_TABLES}


def with_rows(spark, tables, name, rows):
    tables[name] = spark.createDataFrame(rows, WAREHOUSE_SCHEMAS[name])
    return tables


def test_clean_tables_have_no_violations(spark):
    t = empty_tables(spark)
    with_rows(spark, t, "dim_customer", [(1, "A", "B", 30, "a@x", None, None)])
    with_rows(spark, t, "dim_date", [(1, datetime.date(2021, 1, 5), 2021, 1, 5, 1)])
    assert constraints.check_not_null(t).count() == 0
    assert constraints.check_unique(t).count() == 0
    assert constraints.check_foreign_key(t).count() == 0


def test_not_null_reports_counts_per_column(spark):
    t = empty_tables(spark)
    with_rows(spark, t, "dim_customer", [(1, None, None, None, None, None, None), (None, "x", "y", 1, None, None, None)])
    got = {(r["tbl"], r["col"]): r["null_count"] for r in constraints.check_not_null(t).collect()}
    assert got == {("dim_customer", "customer_id"): 1, ("dim_customer", "email"): 2}


def test_unique_reports_repeated_values_as_text(spark):
    t = empty_tables(spark)
    d = datetime.date(2021, 1, 5)
    with_rows(spark, t, "dim_date", [(1, d, 2021, 1, 5, 1), (1, d, 2021, 1, 5, 1), (2, None, 2021, 1, 5, 1),
                                     (3, None, 2021, 1, 5, 1)])
    with_rows(spark, t, "dim_customer", [(5, "a", "b", 1, "a@x", None, None), (6, "a", "b", 1, "A@x", None, None),
                                         (7, "a", "b", 1, "a@x", None, None)])
    got = {(r["tbl"], r["col"], r["val"]): r["occurrences"] for r in constraints.check_unique(t).collect()}
    assert got == {("dim_date", "date_id", "1"): 2, ("dim_date", "full_date", "2021-01-05"): 2,
                   ("dim_customer", "email", "a@x"): 2}


def test_foreign_keys_report_orphans_but_not_nulls(spark):
    t = empty_tables(spark)
    with_rows(spark, t, "dim_pet_type", [(1, "dog")])
    with_rows(spark, t, "dim_customer", [(1, "a", "b", 1, "a@x", None, None)])
    with_rows(spark, t, "dim_pet", [(1, 1, "Rex", 1, None), (2, 9, "Max", 2, None), (3, 9, "Bo", None, None)])
    got = {(r["tbl"], r["col"], r["val"]): r["occurrences"] for r in constraints.check_foreign_key(t).collect()}
    assert got == {("dim_pet", "customer_id", 9): 2, ("dim_pet", "type_id", 2): 1}


def test_bounds_flag_long_text_and_bad_values(spark):
    rows = staging(
        spark,
        record(1, 1),
        record(1, 2, customer_postal_code="x" * 21, customer_age="12.5"),
        record(1, 3, customer_postal_code="x" * 20 + "   ", product_description="d" * 30000),
        record(1, 4, product_rating="123.5", product_price="99999999.995", sale_date="2/30/2021",
               customer_pet_type="t" * 51),
        record(1, 5, customer_age="", sale_date=None),
    )
    got = sorted((r["line_no"], r["column_name"], r["problem"]) for r in constraints.check_bounds(rows).collect())
    assert got == [
        (2, "customer_age", "bad_value"), (2, "customer_postal_code", "too_long"),
        (4, "customer_pet_type", "too_long"), (4, "product_price", "bad_value"),
        (4, "product_rating", "bad_value"), (4, "sale_date", "bad_value"),
    ]
