"""Records of files with very large numbers give the same results as those of files numbered from 1."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from snowfold.operators.keys import position_id, source_position
from snowfold.plans import queries
from tests.records import record, staging

LARGE = 10_000_000_000

# The queries, and their columns that hold or derive from a file number.
QUERIES = {
    "approx_distinct_customers_by_quarter": [],
    "check_foreign_key": [],
    "category_sales_by_quarter": [],
    "check_not_null": [],
    "check_unique": [],
    "customer_email_variants": [],
    "compacted_sales": [],
    "customer_retention": [],
    "daily_sales": [],
    "fact_sales": ["sale_id"],
    "sales_by_quarter": [],
    "revenue_by_category": [],
    "load_reconciliation": [],
    "unloaded_records": ["file_no"],
    "incremental_append": [],
    "members_without_sales": [],
}


@pytest.fixture(scope="module")
def folders(spark):
    """The same deliveries twice: in files numbered from 1, and in files with large numbers."""
    records = staging(
        spark, record(1, 1), record(1, 2), record(1, 3, customer_email="Ann@x.test", sale_date="4/2/2021"),
        record(2, 1, customer_email="bo@x.test"), record(2, 2, sale_date="8/2/2021"), record(2, 3, store_name=""),
    )
    files = spark.createDataFrame([(1, "a.csv", 1), (2, "b.csv", 2)], "file_no bigint, file_name string, batch_no int")
    found = []
    for first in (0, LARGE):
        folder = tempfile.mkdtemp(prefix="snowfold-file-numbers-")
        for name, table in (("mock_records", records), ("load_files", files)):
            table.withColumn("file_no", F.col("file_no") + first).write.parquet(f"{folder}/{name}.parquet")
        found.append(folder)
    return found


@pytest.mark.parametrize("name", QUERIES)
def test_results_do_not_depend_on_the_size_of_file_numbers(spark, folders, name):
    small, large = (sorted(map(repr, getattr(queries, name)(spark, folder).drop(*QUERIES[name]).collect())) for folder in folders)
    assert small == large and (small or name.startswith("check_"))


def test_every_position_has_an_id_of_its_own_that_gives_it_back(spark):
    lines = [1, 2, 31, 32, 1000, (1 << 20) - 1]
    positions = [(f, n) for f in (0, 1, 2, (1 << 32) - 1, 1 << 32, (1 << 32) + 1, LARGE, (1 << 37) - 1, -1, -2) for n in lines]
    positions += [(1, (1 << 31) - 1), ((1 << 32) - 1, (1 << 31) - 1), ((1 << 47) - 1, 1000), (None, 1), (1, None)]
    ids = spark.createDataFrame(positions, "file_no bigint, line_no int").select("*", position_id().alias("id"))
    rows = ids.select("file_no", "line_no", "id", F.struct(*source_position("id")).alias("back")).collect()
    known = [r for r in rows if r["id"] is not None]
    assert len({r["id"] for r in known}) == len(known) == len(positions) - 2
    assert all(tuple(r["back"]) == (r["file_no"], r["line_no"]) for r in known)
    assert {r["file_no"]: r["id"] for r in known if r["line_no"] == 2}[1] == (1 << 31) + 2


def test_a_position_without_room_for_an_id_fails(spark):
    with pytest.raises(Exception, match="no id for line 1000 of file"):
        spark.createDataFrame([(1 << 47, 1000)], "file_no bigint, line_no int").select(position_id()).collect()
