"""Publishing, failed builds, appends and upserts. All records are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from snowfold.plans import model, reports
from snowfold.plans.warehouse import (
    BuildCheckFailed,
    append_to_warehouse,
    build_from_files,
    build_warehouse,
    current_builds,
    insert_if_absent,
    read_published,
)
from snowfold.schema import STAGING_TABLE, STAGING_TEXT_COLUMNS
from tests.records import record, staging


def counts(tables):
    return {r["tbl"]: r["count"] for r in reports.table_row_counts(tables, tables[STAGING_TABLE]).collect()}


def test_header_only_files_give_twelve_zero_counts(spark, scratch_dir):
    path = os.path.join(scratch_dir, "empty.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(STAGING_TEXT_COLUMNS) + "\n")
    root = os.path.join(scratch_dir, "wh")
    build_from_files(spark, [(1, path)], root)
    got = counts(read_published(spark, root))
    assert len(got) == 12 and set(got.values()) == {0}


def test_failed_build_keeps_the_previous_warehouse(spark, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    build_warehouse(spark, staging(spark, record(1, 1)), root)
    before = current_builds(spark, root)
    with pytest.raises(BuildCheckFailed):
        build_warehouse(spark, staging(spark, record(1, 1, customer_postal_code="9" * 21)), root)
    with pytest.raises(Exception):
        build_warehouse(spark, staging(spark, record(1, 1, sale_date="13/40/2020")), root)
    assert current_builds(spark, root) == before
    assert counts(read_published(spark, root))["fact_sales"] == 1


def test_append_adds_only_new_members_and_keeps_ids(spark, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    first = build_warehouse(spark, staging(spark, record(1, 1), record(1, 2, customer_email="b@x")), root)
    ids_before = {r["email"]: r["customer_id"] for r in first["dim_customer"].collect()}
    later = staging(spark, record(2, 1, customer_email="b@x", customer_age="99"), record(2, 2, customer_email="c@x"),
                    record(2, 3, store_city=""))
    after = append_to_warehouse(spark, later, root)
    ids_after = {r["email"]: (r["customer_id"], r["age"]) for r in after["dim_customer"].collect()}
    assert {e: i for e, (i, _) in ids_after.items() if e in ids_before} == ids_before
    assert ids_after["b@x"][1] == 30
    assert ids_after["c@x"][0] > max(ids_before.values())
    assert after["fact_sales"].count() == 5 and after[STAGING_TABLE].count() == 5
    assert after["dim_store"].count() == 2


def stored_files(folder: str) -> dict[str, int]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(folder) for f in fs}


def test_append_leaves_old_files_alone_and_writes_only_new_rows(spark, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    build_warehouse(spark, staging(spark, record(1, 1), record(1, 2, customer_email="b@x")), root, "first")
    before = stored_files(root)
    append_to_warehouse(spark, staging(spark, record(2, 1, customer_email="c@x"), record(2, 2, sale_date="")), root, "second")
    after = stored_files(root)
    assert {path: after.get(path) for path in before} == before
    written = {t: spark.read.parquet(f"{root}/builds/second/{t}").count()
               for t in ("dim_customer", "dim_store", "resolved_sales", STAGING_TABLE)}
    assert written == {"dim_customer": 1, "dim_store": 0, "resolved_sales": 2, STAGING_TABLE: 2}
    whole = read_published(spark, root)
    assert whole["fact_sales"].count() == 3
    assert [tuple(r) for r in whole["unloaded_records"].collect()] == [(2, 2, "date")]


def test_appending_the_same_files_twice_is_refused(spark, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    build_warehouse(spark, staging(spark, record(1, 1)), root)
    published = current_builds(spark, root)
    with pytest.raises(BuildCheckFailed):
        append_to_warehouse(spark, staging(spark, record(1, 1)), root)
    assert current_builds(spark, root) == published


def test_insert_if_absent_is_idempotent(spark):
    existing = spark.createDataFrame([(10, "Old", "Name", 50, "a@x", None, None)],
                                     "customer_id bigint, first_name string, last_name string, age int, "
                                     "email string, country string, postal_code string")
    rows = staging(spark, record(1, 1, customer_email="a@x"), record(1, 2, customer_email="z@x"),
                   record(1, 3, customer_email="z@x", customer_age="77"))
    members = model.dimension_members(model.DIMENSIONS["dim_customer"], rows, {})
    once = insert_if_absent(existing, members, "dim_customer")
    got = {r["email"]: (r["customer_id"], r["first_name"], r["age"]) for r in once.collect()}
    assert got == {"a@x": (10, "Old", 50), "z@x": (11, "Ann", 30)}
    twice = insert_if_absent(once, members, "dim_customer")
    assert sorted(twice.collect()) == sorted(once.collect())


def test_upsert_with_null_optional_key_part(spark):
    rows = staging(spark, record(1, 1, store_city=None))
    spec = model.DIMENSIONS["dim_store"]
    existing = model.number_members(spec, model.dimension_members(spec, rows, {}))
    again = insert_if_absent(existing, model.dimension_members(spec, staging(spark, record(2, 1, store_city="")), {}),
                             "dim_store")
    assert again.count() == 1 and again.where(F.col("city").isNull()).count() == 1


def test_members_report_lists_empty_dimensions(spark, scratch_dir):
    tables = build_warehouse(spark, staging(spark, record(1, 1, sale_date="")), os.path.join(scratch_dir, "wh"))
    got = {r["tbl"]: (r["members"], r["without_sales"]) for r in reports.members_without_sales(tables).collect()}
    assert got["dim_date"] == (0, 0) and got["dim_customer"] == (1, 1) and len(got) == 5
