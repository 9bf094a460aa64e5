"""Sales reports over the published warehouse tables.

Each report aggregates the fact by dimension id first and joins the (much smaller) per-id
totals to the dimensions afterwards. The aggregation is partial on the map side, so a seller
or product holding a large share of all sales collapses to one row per map task before any
shuffle, and no fact-sized join is needed just to label the results.

Conventions shared by all reports: ``sales_count`` counts fact rows including NULL totals;
``revenue`` sums ``sale_total_price`` skipping NULLs and is NULL when every total is NULL; sorts
state their NULL placement explicitly (NULL last ascending, first descending) and break ties
on the remaining output columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowfold.functions import concat_strings

Tables = Mapping[str, DataFrame]
REVENUE_TYPE = "decimal(20,2)"


def _totals(fact: DataFrame, ids: Sequence[str], units: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("sales_count"), F.sum("sale_total_price").alias("revenue")]
    if units:
        aggs.append(F.sum("sale_quantity").alias("units"))
    return fact.groupBy(*ids).agg(*aggs)


def _regroup(df: DataFrame, keys: Sequence[str], units: bool = False) -> DataFrame:
    aggs = [F.sum("sales_count").alias("sales_count"), F.sum("revenue").alias("revenue")]
    if units:
        aggs.append(F.sum("units").alias("units"))
    return df.groupBy(*keys).agg(*aggs)


def _finish(df: DataFrame, cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    out = df.select(
        *[
            F.col(c).cast(REVENUE_TYPE).alias(c) if c in ("revenue", "total_revenue")
            else F.col(c).cast("bigint").alias(c) if c in ("sales_count", "units")
            else F.col(c)
            for c in cols
        ]
    )
    return out.orderBy(*order)


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _revenue_first(revenue: str = "revenue") -> Column:
    return F.col(revenue).desc_nulls_first()


# --- product reports ----------------------------------------------------------------------


def top_products_by_revenue(t: Tables, k: int = 5) -> DataFrame:
    """The k products with the highest summed sale total; an all-NULL total ranks first."""
    per_product = _totals(t["fact_sales"], ["product_id"])
    labelled = per_product.join(t["dim_product"].select("product_id", "product_name", "brand"), "product_id")
    ranked = labelled.select("product_name", "brand", F.col("revenue").alias("total_revenue"))
    return _finish(ranked, ["product_name", "brand", "total_revenue"],
                   [_revenue_first("total_revenue"), *_asc("product_name", "brand")]).limit(k)


def units_by_product(t: Tables) -> DataFrame:
    per_product = _totals(t["fact_sales"], ["product_id"], units=True)
    labelled = per_product.join(t["dim_product"].select("product_id", "product_name", "brand"), "product_id")
    return _finish(labelled, ["product_name", "brand", "sales_count", "units", "revenue"],
                   [F.col("units").desc_nulls_first(), *_asc("product_name", "brand")])


def revenue_by_brand(t: Tables) -> DataFrame:
    per_product = _totals(t["fact_sales"], ["product_id"])
    labelled = per_product.join(t["dim_product"].select("product_id", "brand"), "product_id")
    return _finish(_regroup(labelled, ["brand"]), ["brand", "sales_count", "revenue"],
                   [_revenue_first(), *_asc("brand")])


def _category_of_product(t: Tables) -> DataFrame:
    return t["dim_product"].select("product_id", "category_id").join(
        t["dim_product_category"].select("category_id", "category_name", "pet_category"), "category_id"
    )


def revenue_by_category(t: Tables) -> DataFrame:
    """Revenue per category pair, each sale credited to its product's one stored category."""
    per_product = _totals(t["fact_sales"], ["product_id"])
    labelled = per_product.join(_category_of_product(t), "product_id")
    grouped = _regroup(labelled, ["category_id", "category_name", "pet_category"])
    return _finish(grouped, ["category_name", "pet_category", "revenue"],
                   [_revenue_first(), *_asc("category_name", "pet_category")])


def category_sales_by_quarter(t: Tables) -> DataFrame:
    per_cell = _totals(t["fact_sales"], ["product_id", "date_id"])
    labelled = per_cell.join(_category_of_product(t), "product_id").join(
        t["dim_date"].select("date_id", "year", "quarter"), "date_id"
    )
    grouped = _regroup(labelled, ["category_id", "category_name", "pet_category", "year", "quarter"])
    return _finish(grouped, ["category_name", "pet_category", "year", "quarter", "sales_count", "revenue"],
                   _asc("category_name", "pet_category", "year", "quarter"))


def revenue_by_supplier(t: Tables) -> DataFrame:
    """Revenue per supplier, through the supplier stored on each sold product."""
    per_product = _totals(t["fact_sales"], ["product_id"])
    labelled = per_product.join(t["dim_product"].select("product_id", "supplier_id"), "product_id").join(
        t["dim_supplier"].select("supplier_id", "supplier_name", "city"), "supplier_id"
    )
    grouped = _regroup(labelled, ["supplier_id", "supplier_name", "city"])
    return _finish(grouped, ["supplier_name", "city", "sales_count", "revenue"],
                   [_revenue_first(), *_asc("supplier_name", "city")])


# --- calendar reports ---------------------------------------------------------------------


def _by_date_parts(t: Tables, parts: Sequence[str]) -> DataFrame:
    per_date = _totals(t["fact_sales"], ["date_id"])
    labelled = per_date.join(t["dim_date"].select("date_id", *parts), "date_id")
    return _regroup(labelled, parts)


def sales_by_quarter(t: Tables) -> DataFrame:
    return _finish(_by_date_parts(t, ["year", "quarter"]), ["year", "quarter", "sales_count", "revenue"],
                   _asc("year", "quarter"))


def revenue_by_month(t: Tables) -> DataFrame:
    return _finish(_by_date_parts(t, ["year", "month"]), ["year", "month", "sales_count", "revenue"],
                   _asc("year", "month"))


def daily_sales(t: Tables) -> DataFrame:
    per_date = _totals(t["fact_sales"], ["date_id"])
    labelled = per_date.join(t["dim_date"].select("date_id", "full_date"), "date_id")
    return _finish(labelled, ["full_date", "sales_count", "revenue"], _asc("full_date"))


# --- customer, seller and store reports ---------------------------------------------------


def revenue_by_customer(t: Tables) -> DataFrame:
    per_customer = _totals(t["fact_sales"], ["customer_id"])
    labelled = per_customer.join(t["dim_customer"].select("customer_id", "email"), "customer_id")
    return _finish(labelled, ["email", "sales_count", "revenue"], [_revenue_first(), *_asc("email")])


def top_customers_by_revenue(t: Tables, k: int = 10) -> DataFrame:
    per_customer = _totals(t["fact_sales"], ["customer_id"])
    labelled = per_customer.join(
        t["dim_customer"].select("customer_id", "email", "first_name", "last_name"), "customer_id"
    )
    return _finish(labelled, ["email", "first_name", "last_name", "revenue"],
                   [_revenue_first(), *_asc("email")]).limit(k)


def revenue_by_customer_country(t: Tables) -> DataFrame:
    per_customer = _totals(t["fact_sales"], ["customer_id"])
    labelled = per_customer.join(t["dim_customer"].select("customer_id", "country"), "customer_id")
    return _finish(_regroup(labelled, ["country"]), ["country", "sales_count", "revenue"],
                   [_revenue_first(), *_asc("country")])


def revenue_by_seller(t: Tables) -> DataFrame:
    per_seller = _totals(t["fact_sales"], ["seller_id"])
    labelled = per_seller.join(
        t["dim_seller"].select("seller_id", "email", "first_name", "last_name"), "seller_id"
    )
    return _finish(labelled, ["email", "first_name", "last_name", "sales_count", "revenue"],
                   [_revenue_first(), *_asc("email")])


def seller_sales_by_quarter(t: Tables) -> DataFrame:
    per_cell = _totals(t["fact_sales"], ["seller_id", "date_id"])
    labelled = per_cell.join(t["dim_seller"].select("seller_id", "email"), "seller_id").join(
        t["dim_date"].select("date_id", "year", "quarter"), "date_id"
    )
    grouped = _regroup(labelled, ["email", "year", "quarter"])
    return _finish(grouped, ["email", "year", "quarter", "sales_count", "revenue"],
                   _asc("email", "year", "quarter"))


def revenue_by_store(t: Tables) -> DataFrame:
    per_store = _totals(t["fact_sales"], ["store_id"])
    labelled = per_store.join(t["dim_store"].select("store_id", "store_name", "city"), "store_id")
    return _finish(labelled, ["store_name", "city", "sales_count", "revenue"],
                   [_revenue_first(), *_asc("store_name", "city")])


def revenue_by_store_country(t: Tables) -> DataFrame:
    per_store = _totals(t["fact_sales"], ["store_id"])
    labelled = per_store.join(t["dim_store"].select("store_id", "country"), "store_id")
    return _finish(_regroup(labelled, ["country"]), ["country", "sales_count", "revenue"],
                   [_revenue_first(), *_asc("country")])


def store_sales_by_quarter(t: Tables) -> DataFrame:
    per_cell = _totals(t["fact_sales"], ["store_id", "date_id"])
    labelled = per_cell.join(t["dim_store"].select("store_id", "store_name", "city"), "store_id").join(
        t["dim_date"].select("date_id", "year", "quarter"), "date_id"
    )
    grouped = _regroup(labelled, ["store_id", "store_name", "city", "year", "quarter"])
    return _finish(grouped, ["store_name", "city", "year", "quarter", "sales_count", "revenue"],
                   _asc("store_name", "city", "year", "quarter"))


# --- membership reports -------------------------------------------------------------------


def customers_by_country(t: Tables) -> DataFrame:
    counted = t["dim_customer"].groupBy("country").agg(F.count(F.lit(1)).alias("customers"))
    return counted.orderBy(F.col("customers").desc(), F.col("country").asc_nulls_last())


def customers_with_pets(t: Tables) -> DataFrame:
    """Every pet with its owner's full name (NULL when either name part is NULL)."""
    pets = t["dim_pet"].join(t["dim_customer"].select("customer_id", "first_name", "last_name"), "customer_id")
    pets = pets.join(t["dim_pet_type"], "type_id").join(t["dim_pet_breed"], "breed_id")
    out = pets.select(
        concat_strings("first_name", F.lit(" "), "last_name").alias("customer"),
        F.col("type_name").alias("pet_type"),
        F.col("breed_name").alias("pet_breed"),
        "pet_name",
    )
    return out.orderBy(*_asc("customer", "pet_type", "pet_breed", "pet_name"))


def pets_by_type_and_breed(t: Tables) -> DataFrame:
    per_ids = t["dim_pet"].groupBy("type_id", "breed_id").agg(F.count(F.lit(1)).alias("pets"))
    labelled = per_ids.join(t["dim_pet_type"], "type_id").join(t["dim_pet_breed"], "breed_id")
    grouped = labelled.groupBy("type_name", "breed_name").agg(F.sum("pets").cast("bigint").alias("pets"))
    return grouped.orderBy(F.col("pets").desc(), *_asc("type_name", "breed_name"))


def customers_by_pet_count(t: Tables) -> DataFrame:
    per_customer = t["dim_pet"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("pets"))
    members = t["dim_customer"].select("customer_id").join(per_customer, "customer_id", "left")
    counted = members.groupBy(F.coalesce("pets", F.lit(0)).cast("bigint").alias("pets")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    return counted.orderBy("pets")


MEMBER_DIMENSIONS = [
    ("dim_customer", "customer_id"),
    ("dim_date", "date_id"),
    ("dim_product", "product_id"),
    ("dim_seller", "seller_id"),
    ("dim_store", "store_id"),
]


def members_without_sales(t: Tables) -> DataFrame:
    """Members of each fact-referenced dimension, and those no fact row references.

    The fact is read once: its five ids are stacked as (tbl, id) rows and made distinct (partial
    on the map side), then meet the stacked dimension ids in one join.
    """
    stacked = F.array(*[F.struct(F.lit(table).alias("tbl"), F.col(id_col).alias("id"))
                        for table, id_col in MEMBER_DIMENSIONS])
    sold = t["fact_sales"].select(F.inline(stacked)).distinct().withColumn("_sold", F.lit(True))
    members = None
    for table, id_col in MEMBER_DIMENSIONS:
        part = t[table].select(F.lit(table).alias("tbl"), F.col(id_col).alias("id"))
        members = part if members is None else members.unionAll(part)
    flagged = members.join(sold, ["tbl", "id"], "left")
    counted = flagged.groupBy("tbl").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(F.col("_sold").isNull()).alias("without_sales")
    )
    # Every dimension gets its row, an empty one with zero counts.
    names = t["fact_sales"].sparkSession.createDataFrame([(n,) for n, _ in MEMBER_DIMENSIONS], "tbl string")
    out = names.join(counted, "tbl", "left").select(
        "tbl", F.coalesce("members", F.lit(0)).alias("members"),
        F.coalesce("without_sales", F.lit(0)).alias("without_sales"),
    )
    return out.orderBy("tbl")


def table_row_counts(t: Tables, staging: DataFrame) -> DataFrame:
    """Row counts of staging and the eleven warehouse tables, sorted by table name."""
    from snowfold.schema import STAGING_TABLE, WAREHOUSE_TABLES

    named = [(STAGING_TABLE, staging)] + [(name, t[name]) for name in WAREHOUSE_TABLES]
    counts = [df.agg(F.lit(name).alias("tbl"), F.count(F.lit(1)).alias("count")) for name, df in named]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionAll(c)
    return out.orderBy("tbl")


def staging_row_count(staging: DataFrame) -> DataFrame:
    return staging.agg(F.count(F.lit(1)).alias("total_rows"))


def approx_distinct_customers_by_quarter(t: Tables, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buying customers per quarter (HyperLogLog, about 0.8% error).

    One sketch per sale date is built from the fact (fixed size, merged map-side), the
    per-date sketches meet the calendar, and the sketches of a quarter are unioned, so a
    customer buying on many days of a quarter still counts once.
    """
    per_date = t["fact_sales"].groupBy("date_id").agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))
    labelled = per_date.join(t["dim_date"].select("date_id", "year", "quarter"), "date_id")
    estimated = labelled.groupBy("year", "quarter").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_customers")
    )
    return estimated.orderBy("year", "quarter")


def revenue_by_pet_type(t: Tables) -> DataFrame:
    """Sales to customers owning each pet type: a sale counts once per type its buyer owns,
    never once per pet, so owners of several dogs do not multiply dog revenue."""
    per_customer = _totals(t["fact_sales"], ["customer_id"])
    owned = t["dim_pet"].select("customer_id", "type_id").distinct()
    labelled = per_customer.join(owned, "customer_id").join(t["dim_pet_type"], "type_id")
    grouped = _regroup(labelled, ["type_id", "type_name"])
    return _finish(grouped, ["type_name", "sales_count", "revenue"], [_revenue_first(), *_asc("type_name")])


def supplier_category_mix(t: Tables) -> DataFrame:
    """Per supplier and category pair of the products it supplies: sale count and revenue."""
    per_product = _totals(t["fact_sales"], ["product_id"])
    labelled = (
        per_product.join(t["dim_product"].select("product_id", "supplier_id", "category_id"), "product_id")
        .join(t["dim_supplier"].select("supplier_id", "supplier_name", "city"), "supplier_id")
        .join(t["dim_product_category"].select("category_id", "category_name", "pet_category"), "category_id")
    )
    grouped = _regroup(labelled, ["supplier_id", "supplier_name", "city", "category_id", "category_name",
                                  "pet_category"])
    cols = ["supplier_name", "city", "category_name", "pet_category", "sales_count", "revenue"]
    return _finish(grouped, cols, _asc("supplier_name", "city", "category_name", "pet_category"))


def store_sales_span(t: Tables) -> DataFrame:
    """Per store with sales: first and last sale date, the days between them, and sale dates."""
    per_cell = t["fact_sales"].groupBy("store_id", "date_id").agg(F.count(F.lit(1)).alias("n"))
    dated = per_cell.join(t["dim_date"].select("date_id", "full_date"), "date_id").join(
        t["dim_store"].select("store_id", "store_name", "city"), "store_id"
    )
    span = dated.groupBy("store_id", "store_name", "city").agg(
        F.min("full_date").alias("first_sale_date"),
        F.max("full_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("sale_days"),
    )
    return span.select(
        "store_name", "city", "first_sale_date", "last_sale_date",
        F.datediff("last_sale_date", "first_sale_date").alias("days_between"), "sale_days",
    ).orderBy(*_asc("store_name", "city"))
