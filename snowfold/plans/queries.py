"""Query entry points: each takes a session and the folder holding the input tables.

The input folder holds ``mock_records`` (delivered records as parsed), ``load_files``,
``prior_customers`` and ``prior_sellers`` as Parquet. Reports build the
warehouse tables that they need once per session and state of the input files, under the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowfold.functions import non_blank
from snowfold.operators import constraints, profile, typed
from snowfold.operators.keys import dense_ids
from snowfold.plans import buying, conversions, model, reports
from snowfold.plans.model import build_model
from snowfold.plans.warehouse import (
    UNLOADED_TABLE,
    TableWriter,
    WarehouseTables,
    added_rows,
    append_to_warehouse,
    build_warehouse,
    compact_warehouse,
    insert_if_absent,
    withdraw_file,
)
from snowfold.schema import STAGING_TABLE
from snowfold.session import files_version, work_dir

_BUILT: dict[tuple, WarehouseTables] = {}


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def mock_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "mock_records")


def warehouse_tables(spark: SparkSession, folder: str) -> WarehouseTables:
    """The warehouse tables of a folder's records, built as far as queries of this session ask for them."""
    path = f"{folder.rstrip('/')}/mock_records.parquet"
    key = (spark.sparkContext.applicationId, path, files_version(spark, path))
    if key not in _BUILT:
        _BUILT[key] = WarehouseTables(spark, mock_records(spark, folder), work_dir(spark, "warehouse"))
    return _BUILT[key]


def _report(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(warehouse_tables(spark, folder))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


top_products_by_revenue = _report(reports.top_products_by_revenue)
sales_by_quarter = _report(reports.sales_by_quarter)
revenue_by_category = _report(reports.revenue_by_category)
customers_with_pets = _report(reports.customers_with_pets)
revenue_by_customer_country = _report(reports.revenue_by_customer_country)
revenue_by_supplier = _report(reports.revenue_by_supplier)
revenue_by_brand = _report(reports.revenue_by_brand)
store_sales_by_quarter = _report(reports.store_sales_by_quarter)
category_sales_by_quarter = _report(reports.category_sales_by_quarter)
pets_by_type_and_breed = _report(reports.pets_by_type_and_breed)
customers_by_country = _report(reports.customers_by_country)
units_by_product = _report(reports.units_by_product)
revenue_by_month = _report(reports.revenue_by_month)
daily_sales = _report(reports.daily_sales)
revenue_by_store = _report(reports.revenue_by_store)
revenue_by_seller = _report(reports.revenue_by_seller)
top_customers_by_revenue = _report(reports.top_customers_by_revenue)
revenue_by_customer = _report(reports.revenue_by_customer)
revenue_by_store_country = _report(reports.revenue_by_store_country)
seller_sales_by_quarter = _report(reports.seller_sales_by_quarter)
customers_by_pet_count = _report(reports.customers_by_pet_count)
members_without_sales = _report(reports.members_without_sales)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    tables = warehouse_tables(spark, folder)
    return reports.table_row_counts(tables, tables[STAGING_TABLE])


def _warehouse_table(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return warehouse_tables(spark, folder)[name]

    run.__name__ = name
    run.__doc__ = f"The {name} table built from the folder's records."
    return run


dim_date = _warehouse_table("dim_date")
dim_pet_type = _warehouse_table("dim_pet_type")
dim_pet_breed = _warehouse_table("dim_pet_breed")
dim_customer = _warehouse_table("dim_customer")
dim_pet = _warehouse_table("dim_pet")
dim_seller = _warehouse_table("dim_seller")
dim_store = _warehouse_table("dim_store")
dim_product_category = _warehouse_table("dim_product_category")
dim_supplier = _warehouse_table("dim_supplier")
dim_product = _warehouse_table("dim_product")
fact_sales = _warehouse_table("fact_sales")


def raw_to_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """From raw records alone: build what the product ranking needs, then rank the top five.

    The pet tables are not built; all five fact lookups are, since each can drop sales.
    """
    writer = TableWriter(spark, work_dir(spark, "top-products"))
    tables = build_model(mock_records(spark, folder), writer, ["fact_sales"])
    return reports.top_products_by_revenue(tables)


# --- staging profiles and record-level checks ---------------------------------------------


def _on_records(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(mock_records(spark, folder))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


staging_row_count = _on_records(reports.staging_row_count)
staging_blank_profile = _on_records(profile.blank_profile)
duplicate_records = _on_records(profile.duplicate_records)
key_cardinality = _on_records(profile.key_cardinality)
approx_key_cardinality = _on_records(profile.approx_key_cardinality)
customer_conflicts = _on_records(profile.customer_conflicts)
column_dependencies = _on_records(profile.column_dependencies)
product_category_conflicts = _on_records(profile.product_category_conflicts)
typed_records = _on_records(typed.typed_records)
check_bounds = _on_records(constraints.check_bounds)


def file_count_check(spark: SparkSession, folder: str) -> DataFrame:
    return profile.file_count_check(mock_records(spark, folder), read_input(spark, folder, "load_files"))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-blank customer emails numbered densely from 1 in email order."""
    emails = mock_records(spark, folder).where(non_blank("customer_email")).select(
        F.col("customer_email").alias("email")
    ).distinct()
    return dense_ids(emails, ["email"], "customer_id").select("email", "customer_id")


def approx_distinct_customers_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers_by_quarter(warehouse_tables(spark, folder))


def _on_warehouse(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(warehouse_tables(spark, folder))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


check_not_null = _on_warehouse(constraints.check_not_null)
check_unique = _on_warehouse(constraints.check_unique)
check_foreign_key = _on_warehouse(constraints.check_foreign_key)


def unloaded_records(spark: SparkSession, folder: str) -> DataFrame:
    """Staging records the fact did not take, as written beside the fact by the build."""
    return warehouse_tables(spark, folder)[UNLOADED_TABLE]


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    tables = warehouse_tables(spark, folder)
    return model.load_reconciliation(tables[UNLOADED_TABLE], tables["fact_sales"])


# --- upserts into existing dimensions -----------------------------------------------------


def _upsert(table: str, prior: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        spec = model.DIMENSIONS[table]
        existing = read_input(spark, folder, prior)
        members = model.dimension_members(spec, mock_records(spark, folder), {})
        updated = insert_if_absent(existing, members, table)
        writer = TableWriter(spark, work_dir(spark, f"upsert-{table}"))
        return writer(table, updated)

    return run


customer_insert_if_absent = _upsert("dim_customer", "prior_customers")
customer_insert_if_absent.__name__ = "customer_insert_if_absent"
customer_insert_if_absent.__doc__ = "Inserts unseen buyer emails into the stored customer dimension."
seller_insert_if_absent = _upsert("dim_seller", "prior_sellers")
seller_insert_if_absent.__name__ = "seller_insert_if_absent"
seller_insert_if_absent.__doc__ = "Inserts unseen seller emails into the stored seller dimension."


def _deliveries(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The records of the initial load and those of the later delivery."""
    files = read_input(spark, folder, "load_files")
    return [
        mock_records(spark, folder).join(files.where(F.col("batch_no") == batch).select("file_no"), "file_no", "left_semi")
        for batch in (1, 2)
    ]


def incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Builds from the first delivery, appends the later one, and counts the tables."""
    first, later = _deliveries(spark, folder)
    root = work_dir(spark, "incremental")
    build_warehouse(spark, first, root)
    tables = append_to_warehouse(spark, later, root)
    return reports.table_row_counts(tables, tables[STAGING_TABLE])


def compacted_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Builds from the first delivery, appends the later one, gathers the stored pieces, and lists all sales by their keys."""
    first, later = _deliveries(spark, folder)
    root = work_dir(spark, "compacted")
    build_warehouse(spark, first, root)
    append_to_warehouse(spark, later, root)
    return buying.sales_by_key(compact_warehouse(spark, root))


def sales_without_first_file(spark: SparkSession, folder: str) -> DataFrame:
    """Builds from all listed files, withdraws the first of them, and returns the wide table of the remaining sales."""
    files = read_input(spark, folder, "load_files")
    root = work_dir(spark, "withdrawn")
    build_warehouse(spark, mock_records(spark, folder).join(files.select("file_no"), "file_no", "left_semi"), root)
    first = files.agg(F.min("file_no")).first()[0]
    return buying.sales_flat(withdraw_file(spark, root, first))


def quarter_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly figures that the later delivery changes, before and after; nothing is published."""
    first, later = _deliveries(spark, folder)
    before = build_model(first, TableWriter(spark, work_dir(spark, "before")))
    added = added_rows(before, later, TableWriter(spark, work_dir(spark, "added")))
    dates = before["dim_date"].unionByName(added["dim_date"])
    return buying.quarter_restatement(before, {"fact_sales": added["fact_sales"], "dim_date": dates})


# --- conversions of every record, one cleaning rule each ----------------------------------

project_rename = _on_records(conversions.customer_projection)
filter_non_blank = _on_records(conversions.sale_ready_records)
blank_to_null = _on_records(conversions.blanks_as_null)
guarded_case = _on_records(conversions.guarded_product_dates)
cast_int = _on_records(conversions.integer_columns)
cast_decimal = _on_records(conversions.decimal_columns)
parse_date = _on_records(conversions.date_columns)
date_parts = _on_records(conversions.sale_date_parts)
concat_strings = _on_records(conversions.buyer_full_names)


# --- further reports of the sales domain --------------------------------------------------

revenue_by_pet_type = _report(reports.revenue_by_pet_type)


def late_sales_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return profile.late_sales_by_file(mock_records(spark, folder), read_input(spark, folder, "load_files"))


def prior_customer_drift(spark: SparkSession, folder: str) -> DataFrame:
    delivered = model.dimension_members(model.DIMENSIONS["dim_customer"], mock_records(spark, folder), {})
    return profile.prior_customer_drift(read_input(spark, folder, "prior_customers"), delivered)


supplier_category_mix = _report(reports.supplier_category_mix)
store_sales_span = _report(reports.store_sales_span)
repeat_buyers_by_quarter = _report(buying.repeat_buyers_by_quarter)
customer_retention = _report(buying.customer_retention)
customer_email_variants = _report(buying.customer_email_variants)
products_bought_together = _report(buying.products_bought_together)
typed_tables = _report(typed.typed_tables)


def sales_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the wide table of all sales and returns it as stored."""
    return TableWriter(spark, work_dir(spark, "flat"))("sales_flat", buying.sales_flat(warehouse_tables(spark, folder)))
