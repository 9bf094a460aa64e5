"""Withdrawing a file and gathering the pieces of appends. All records are made up for the tests."""

from __future__ import annotations

import os

import pytest

from snowfold.plans import warehouse
from snowfold.plans.buying import sales_flat
from snowfold.plans.warehouse import (
    WarehouseChanged,
    append_to_warehouse,
    build_warehouse,
    compact_warehouse,
    current_builds,
    read_published,
    withdraw_file,
)
from snowfold.schema import STAGING_TABLE, WAREHOUSE_TABLES
from tests.records import record, staging
from tests.test_streaming_warehouse import records


def rows(df):
    return sorted(map(str, df.collect()))


def all_rows(tables):
    return {name: rows(tables[name]) for name in [STAGING_TABLE, *WAREHOUSE_TABLES]}


@pytest.mark.parametrize("file_no", [1, 2, 3])
def test_a_withdrawn_file_leaves_what_a_build_without_it_gives(spark, scratch_dir, file_no):
    own = record(2, 20, customer_email="only@x.test", store_city="", customer_pet_name="Solo", supplier_name="Once", sale_date="2/2/2022")
    # The first file alone names this product's category; the third sells it too.
    lent = [record(1, 21, product_name="Lent", customer_age="31"), record(3, 21, product_name="Lent", product_category="", customer_age="77")]
    given = [row for n in (1, 2, 3) for row in [*records(n), own, *lent] if row[0] == n]
    root, other = os.path.join(scratch_dir, "wh"), os.path.join(scratch_dir, "other")
    build_warehouse(spark, staging(spark, *[r for r in given if r[0] < 3]), root)
    before = append_to_warehouse(spark, staging(spark, *[r for r in given if r[0] == 3]), root)
    left = withdraw_file(spark, root, file_no)
    expected = build_warehouse(spark, staging(spark, *[r for r in given if r[0] != file_no]), other)
    assert rows(left[STAGING_TABLE]) == rows(expected[STAGING_TABLE]) and rows(sales_flat(left)) == rows(sales_flat(expected))
    for name in WAREHOUSE_TABLES:
        columns = [c for c in left[name].columns if not c.endswith("_id")]
        assert rows(left[name].select(*columns)) == rows(expected[name].select(*columns)), name
        key = left[name].columns[0]
        assert left[name].join(before[name], key, "left_anti").count() == 0, name
    assert left["dim_customer"].join(before["dim_customer"], ["customer_id", "email"], "left_anti").count() == 0
    builds = current_builds(spark, root)
    withdraw_file(spark, root, file_no)
    assert current_builds(spark, root) == builds


def test_gathered_pieces_hold_the_same_rows(spark, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "wh")
    build_warehouse(spark, staging(spark, *records(1)), root)
    for n in (2, 3):
        before = append_to_warehouse(spark, staging(spark, *records(n)), root)
    expected = all_rows(before)
    after = compact_warehouse(spark, root)
    assert all_rows(after) == expected and all(len(after[name].inputFiles()) == 1 for name in WAREHOUSE_TABLES)
    builds = current_builds(spark, root)
    assert len(builds) == 1 and all_rows(compact_warehouse(spark, root)) == expected and current_builds(spark, root) == builds
    appended = append_to_warehouse(spark, staging(spark, *records(4)), root)
    assert appended["fact_sales"].count() > after["fact_sales"].count()
    # Another job that publishes meanwhile wins.
    publish, seen = warehouse.current_builds, []
    monkeypatch.setattr(warehouse, "current_builds", lambda *a: seen.append(1) or [*publish(*a), *["other"] * (len(seen) > 1)])
    with pytest.raises(WarehouseChanged):
        compact_warehouse(spark, root)
    monkeypatch.undo()
    assert len(read_published(spark, root)) == 13
