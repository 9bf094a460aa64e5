"""Plan shape: no Python functions, no nested-loop or cartesian joins, pre-aggregated reports."""

from __future__ import annotations

import pytest

from snowfold.plans import queries

REPORTS = ["top_products_by_revenue", "sales_by_quarter", "revenue_by_category", "customers_with_pets",
           "revenue_by_seller", "store_sales_by_quarter", "members_without_sales", "check_foreign_key"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_in_the_jvm(spark, sample_dir, name):
    text = plan_text(getattr(queries, name)(spark, sample_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text, bad


def test_sales_are_aggregated_before_they_are_joined(spark, sample_dir):
    lines = queries.revenue_by_seller(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = {name: next(i for i, line in enumerate(lines) if name in line) for name in ("Join", "sum(sale_total_price")}
    # Operators further down in the text run first.
    assert depth["Join"] < depth["sum(sale_total_price"]


def test_scans_read_only_the_needed_columns(spark, sample_dir):
    df = queries.key_cardinality(spark, sample_dir)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans and all("product_description" not in s for s in scans)


def test_first_record_dedup_limits_candidates_before_the_shuffle(spark, sample_dir):
    from snowfold.plans import model

    members = model.dimension_members(model.DIMENSIONS["dim_seller"], queries.mock_records(spark, sample_dir), {})
    text = members._jdf.queryExecution().executedPlan().toString()
    # One limit below the exchange (per map task) and one above it (per key).
    assert text.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["dim_pet", "dim_product"])
def test_parents_are_looked_up_after_the_first_record_is_chosen(spark, sample_dir, name):
    from snowfold.plans import model

    tables = queries.warehouse_tables(spark, sample_dir)
    parents = {parent: tables[parent] for parent in model.DIMENSIONS[name].parents}
    members = model.dimension_members(model.DIMENSIONS[name], tables["staging_mock_data"], parents)
    lines = members._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert max(i for i, line in enumerate(lines) if "Join" in line) < next(i for i, line in enumerate(lines) if "Window" in line)


def test_null_safe_lookups_stay_hash_joins(spark, sample_dir):
    df = queries.fact_sales(spark, sample_dir)
    from snowfold.plans import model

    tables = queries.warehouse_tables(spark, sample_dir)
    text = model.build_fact(tables["staging_mock_data"], tables)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert df.count() == tables["fact_sales"].count()
