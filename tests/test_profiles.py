"""Profiles checked against brute-force answers and the exact counts."""

from __future__ import annotations

import collections

from snowfold.operators import profile
from snowfold.plans import queries
from snowfold.schema import STAGING_TEXT_COLUMNS
from tests.records import record, staging


def test_duplicate_records_match_a_brute_force_grouping(spark):
    rows = [record(1, 3), record(1, 1), record(2, 1), record(1, 2, customer_email=None),
            record(1, 4, customer_email=""), record(2, 2, customer_email=""), record(3, 1, id="other")]
    got = sorted((r["first_file_no"], r["first_line_no"], r["copies"])
                 for r in profile.duplicate_records(staging(spark, *rows)).collect())
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[2:]].append(r[:2])
    want = sorted((*min(pos), len(pos)) for pos in groups.values() if len(pos) > 1)
    assert got == want == [(1, 1, 3), (1, 4, 2)]


def test_repeated_records_are_placed_in_files_of_any_number(spark):
    large = 10_000_000_000
    rows = [record(-3, 1), record(-3, 2), record(large + 1, (1 << 31) - 1, id="2"), record(large + 2, 1, id="2"), record(large, 9, id="3"), record(large, 10, id="3")]
    found = sorted(tuple(r) for r in profile.duplicate_records(staging(spark, *rows)).collect())
    assert found == [(-3, 1, 2), (large, 9, 2), (large + 1, (1 << 31) - 1, 2)]


def test_blank_profile_counts_null_and_empty_apart(spark):
    rows = staging(spark, record(1, 1, store_city=None), record(1, 2, store_city=""), record(1, 3, store_city=" "))
    got = {r["column_name"]: (r["null_count"], r["empty_count"]) for r in profile.blank_profile(rows).collect()}
    assert len(got) == len(STAGING_TEXT_COLUMNS)
    assert got["store_city"] == (1, 1) and got["id"] == (0, 0)


def test_approximate_cardinality_within_five_percent(spark, sample_dir):
    exact = {r["key_name"]: r["distinct_keys"] for r in queries.key_cardinality(spark, sample_dir).collect()}
    approx = {r["key_name"]: r["approx_distinct"] for r in queries.approx_key_cardinality(spark, sample_dir).collect()}
    assert set(exact) == set(approx) and len(exact) == 6
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_approximate_quarterly_customers_within_five_percent(spark, sample_dir):
    from pyspark.sql import functions as F

    tables = queries.warehouse_tables(spark, sample_dir)
    exact = {
        (r["year"], r["quarter"]): r["n"]
        for r in tables["fact_sales"].join(tables["dim_date"], "date_id")
        .groupBy("year", "quarter").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    approx = {(r["year"], r["quarter"]): r["approx_customers"]
              for r in queries.approx_distinct_customers_by_quarter(spark, sample_dir).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, k
