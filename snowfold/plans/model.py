"""The pet-store sales model: ten dimensions and one fact, built from staging records.

Every dimension follows one recipe:

1. keep the *eligible* records (key present; for dependent dimensions, the parents' keys too, since
   the parents hold every key that is present),
2. derive the natural key (optional key parts with '' turned into NULL first, so NULL and ''
   name the same member),
3. keep one member per key, either as a distinct value or as the whole first eligible record in
   source order (file_no, then line_no),
4. convert text to types and look up parent ids only for the surviving record, so bad text in a
   discarded copy cannot fail the build and only one record per member meets the parents,
5. number the members densely in key order.

Each record's five natural keys are resolved to dimension ids once, by ``resolve_sales``. Records
that resolve all of them make the fact; the others are accounted for with the first key they miss.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowfold.functions import (
    blank_to_null,
    cast_decimal,
    cast_int,
    cut_spaces,
    date_parts,
    non_blank,
    parse_date,
)
from snowfold.operators.dedup import first_by_source_order
from snowfold.operators.keys import dense_ids, position_id, source_position
from snowfold.operators.lookup import lookup_key
from snowfold.schema import WAREHOUSE_SCHEMAS, warehouse_text_widths

Tables = Mapping[str, DataFrame]

# Stored once per build: every record with its dimension ids and outcome. The fact and the unloaded
# records are the two halves of it.
RESOLVED_SALES = "resolved_sales"
UNLOADED_TABLE = "unloaded_records"


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is derived from staging records."""

    table: str
    id_col: str
    keys: tuple[str, ...]
    optional_keys: tuple[str, ...]
    parents: tuple[str, ...]
    candidates: Callable[[DataFrame], DataFrame]
    # The candidates' columns that name a member, of which the first record stays; none for
    # dimensions of distinct values.
    first_per: tuple[str, ...] = ()
    finish: Callable[[DataFrame, Tables], DataFrame] = lambda df, _: df

    def columns(self) -> list[str]:
        return WAREHOUSE_SCHEMAS[self.table].fieldNames()


def _conform(df: DataFrame, table: str) -> DataFrame:
    schema = WAREHOUSE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# --- candidate records of each dimension -------------------------------------------------


def _date_candidates(staging: DataFrame) -> DataFrame:
    # Distinct raw text first (pre-aggregated before the shuffle), then parse every distinct
    # value, so an unparsable date anywhere fails the build.
    raw = staging.where(non_blank("sale_date")).select("sale_date").distinct()
    dates = raw.select(parse_date("sale_date").alias("full_date")).distinct()
    return dates.select("full_date", *[v.alias(k) for k, v in date_parts("full_date").items()])


def _value_candidates(column: str, key: str) -> Callable[[DataFrame], DataFrame]:
    def candidates(staging: DataFrame) -> DataFrame:
        return staging.where(non_blank(column)).select(F.col(column).alias(key)).distinct()

    return candidates


def _customer_candidates(staging: DataFrame) -> DataFrame:
    return staging.where(non_blank("customer_email")).select(
        "file_no",
        "line_no",
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        F.col("customer_age").alias("age"),
        F.col("customer_email").alias("email"),
        blank_to_null("customer_country").alias("country"),
        blank_to_null("customer_postal_code").alias("postal_code"),
    )


def _customer_finish(df: DataFrame, _: Tables) -> DataFrame:
    return df.withColumn("age", cast_int("age"))


def _seller_candidates(staging: DataFrame) -> DataFrame:
    return staging.where(non_blank("seller_email")).select(
        "file_no",
        "line_no",
        F.col("seller_first_name").alias("first_name"),
        F.col("seller_last_name").alias("last_name"),
        F.col("seller_email").alias("email"),
        blank_to_null("seller_country").alias("country"),
        blank_to_null("seller_postal_code").alias("postal_code"),
    )


def _store_candidates(staging: DataFrame) -> DataFrame:
    return staging.where(non_blank("store_name")).select(
        "file_no",
        "line_no",
        F.col("store_name"),
        blank_to_null("store_location").alias("location"),
        blank_to_null("store_city").alias("city"),
        blank_to_null("store_state").alias("state"),
        blank_to_null("store_country").alias("country"),
        blank_to_null("store_phone").alias("phone"),
        blank_to_null("store_email").alias("email"),
    )


def _category_candidates(staging: DataFrame) -> DataFrame:
    return (
        staging.where(non_blank("product_category"))
        .select(F.col("product_category").alias("category_name"), blank_to_null("pet_category").alias("pet_category"))
        .distinct()
    )


def _supplier_candidates(staging: DataFrame) -> DataFrame:
    return staging.where(non_blank("supplier_name")).select(
        "file_no",
        "line_no",
        F.col("supplier_name"),
        blank_to_null("supplier_contact").alias("contact_name"),
        blank_to_null("supplier_email").alias("email"),
        blank_to_null("supplier_phone").alias("phone"),
        blank_to_null("supplier_address").alias("address"),
        blank_to_null("supplier_city").alias("city"),
        blank_to_null("supplier_country").alias("country"),
    )


def _pet_candidates(staging: DataFrame) -> DataFrame:
    named = staging.where(non_blank("customer_pet_name", "customer_email", "customer_pet_type", "customer_pet_breed"))
    return named.select(
        "file_no", "line_no", "customer_email", "customer_pet_type", "customer_pet_breed",
        F.col("customer_pet_name").alias("pet_name"),
    )


def _pet_finish(df: DataFrame, dims: Tables) -> DataFrame:
    df = lookup_key(df, dims["dim_customer"], [("customer_email", "email", False)], "customer_id")
    df = lookup_key(df, dims["dim_pet_type"], [("customer_pet_type", "type_name", False)], "type_id")
    df = lookup_key(df, dims["dim_pet_breed"], [("customer_pet_breed", "breed_name", False)], "breed_id")
    return df.select("customer_id", "pet_name", "type_id", "breed_id")


def _product_candidates(staging: DataFrame) -> DataFrame:
    return staging.where(non_blank("product_name", "product_category", "supplier_name")).select(
        "file_no",
        "line_no",
        "product_name",
        "product_category",
        blank_to_null("pet_category").alias("_pet_category"),
        "supplier_name",
        blank_to_null("supplier_city").alias("_supplier_city"),
        "product_price", "product_quantity", "product_weight",
        blank_to_null("product_color").alias("color"),
        blank_to_null("product_size").alias("size"),
        blank_to_null("product_brand").alias("brand"),
        blank_to_null("product_material").alias("material"),
        blank_to_null("product_description").alias("description"),
        "product_rating", "product_reviews", "product_release_date", "product_expiry_date",
    )


def _product_finish(df: DataFrame, dims: Tables) -> DataFrame:
    category = [("product_category", "category_name", False), ("_pet_category", "pet_category", True)]
    supplier = [("supplier_name", "supplier_name", False), ("_supplier_city", "city", True)]
    df = lookup_key(df, dims["dim_product_category"], category, "category_id")
    df = lookup_key(df, dims["dim_supplier"], supplier, "supplier_id")
    return df.select(
        "product_name", "category_id", "supplier_id",
        cast_decimal("product_price", 10, 2).alias("price"),
        cast_int("product_quantity").alias("quantity"),
        cast_decimal("product_weight", 10, 2).alias("weight"),
        "color", "size", "brand", "material", "description",
        cast_decimal("product_rating", 3, 1).alias("rating"),
        cast_int("product_reviews").alias("reviews"),
        parse_date("product_release_date").alias("release_date"),
        parse_date("product_expiry_date").alias("expiry_date"),
    )


DIMENSIONS: dict[str, DimensionSpec] = {
    spec.table: spec
    for spec in [
        DimensionSpec("dim_date", "date_id", ("full_date",), (), (), _date_candidates),
        DimensionSpec("dim_pet_type", "type_id", ("type_name",), (), (), _value_candidates("customer_pet_type", "type_name")),
        DimensionSpec("dim_pet_breed", "breed_id", ("breed_name",), (), (),
                      _value_candidates("customer_pet_breed", "breed_name")),
        DimensionSpec("dim_customer", "customer_id", ("email",), (), (), _customer_candidates, ("email",), _customer_finish),
        DimensionSpec("dim_seller", "seller_id", ("email",), (), (), _seller_candidates, ("email",)),
        DimensionSpec("dim_store", "store_id", ("store_name", "city"), ("city",), (), _store_candidates,
                      ("store_name", "city")),
        DimensionSpec("dim_product_category", "category_id", ("category_name", "pet_category"), ("pet_category",), (),
                      _category_candidates),
        DimensionSpec("dim_supplier", "supplier_id", ("supplier_name", "city"), ("city",), (), _supplier_candidates,
                      ("supplier_name", "city")),
        DimensionSpec("dim_pet", "pet_id", ("customer_id", "pet_name"), (), ("dim_customer", "dim_pet_type", "dim_pet_breed"),
                      _pet_candidates, ("customer_email", "pet_name"), _pet_finish),
        DimensionSpec("dim_product", "product_id", ("product_name", "brand"), ("brand",),
                      ("dim_product_category", "dim_supplier"), _product_candidates, ("product_name", "brand"), _product_finish),
    ]
}

# Build order: independent dimensions, then those that look up others.
BUILD_ORDER = [
    "dim_date", "dim_pet_type", "dim_pet_breed", "dim_customer", "dim_seller", "dim_store",
    "dim_product_category", "dim_supplier", "dim_pet", "dim_product",
]


def dimension_members(spec: DimensionSpec, staging: DataFrame, dims: Tables, named_in: DataFrame | None = None) -> DataFrame:
    """One typed row per natural key, without ids yet; with ``named_in``, of keys that these records name alone."""
    members = spec.candidates(staging)
    if named_in is not None:
        keys = spec.first_per or spec.keys
        named = spec.candidates(named_in).select(*[F.col(k).alias(f"_named_{k}") for k in keys]).distinct()
        members = members.join(named, same_values(members, keys, named, "_named_"), "left_semi")
    if spec.first_per:
        members = first_by_source_order(members, spec.first_per).drop("file_no", "line_no")
    members = spec.finish(members, dims)
    # As a declared column stores them; text that is too long is left for the checks to report.
    widths = {c: width for c, width in warehouse_text_widths(spec.table).items() if c in members.columns}
    return members.withColumns({c: cut_spaces(c, width) for c, width in widths.items()}) if widths else members


def same_values(rows: DataFrame, columns: Sequence[str], others: DataFrame, prefix: str) -> Column:
    """A join condition: equal columns, where the other side's have a prefix and NULL equals NULL."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & rows[c].eqNullSafe(others[f"{prefix}{c}"])
    return condition


def number_members(spec: DimensionSpec, members: DataFrame, start: int | Column = 1) -> DataFrame:
    """Adds dense ids in key order and puts the columns in table order."""
    return _conform(dense_ids(members, spec.keys, spec.id_col, start), spec.table)


def build_dimension(name: str, staging: DataFrame, dims: Tables) -> DataFrame:
    spec = DIMENSIONS[name]
    return number_members(spec, dimension_members(spec, staging, dims))


# --- the fact ----------------------------------------------------------------------------

# What a sale refers to, in the order in which its lookups are tried.
SALE_LOOKUPS = ("customer", "seller", "product", "store", "date")


def sale_outcome() -> Column:
    """'loaded', or the first lookup that left a sale without an id."""
    return F.coalesce(*[F.when(F.col(f"{name}_id").isNull(), name) for name in SALE_LOOKUPS], F.lit("loaded"))


def resolve_sales(staging: DataFrame, dims: Tables) -> DataFrame:
    """Every record as a sale with its outcome: 'loaded', or the first lookup it fails.

    Lookups are tried in the order customer, seller, product, store, date; a blank key simply fails
    its own. Repeated records are sales of their own. Quantity and total are converted for loaded
    sales alone, so bad text in a record that doesn't load fails nothing.
    """
    sales = staging.select(
        position_id().alias("sale_id"), "customer_email", "seller_email", "product_name",
        blank_to_null("product_brand").alias("_brand"),
        "store_name",
        blank_to_null("store_city").alias("_store_city"),
        parse_date("sale_date").alias("_sale_date"),
        "sale_quantity", "sale_total_price",
    )
    lookups = {
        "customer": [("customer_email", "email", False)],
        "seller": [("seller_email", "email", False)],
        "product": [("product_name", "product_name", False), ("_brand", "brand", True)],
        "store": [("store_name", "store_name", False), ("_store_city", "city", True)],
        "date": [("_sale_date", "full_date", False)],
    }
    for name, pairs in lookups.items():
        sales = lookup_key(sales, dims[f"dim_{name}"], pairs, f"{name}_id", "left")
    loaded = F.col("outcome") == "loaded"
    return sales.withColumn("outcome", sale_outcome()).select(
        "sale_id", *[f"{name}_id" for name in lookups],
        F.when(loaded, cast_int("sale_quantity")).alias("sale_quantity"),
        F.when(loaded, cast_decimal("sale_total_price", 10, 2)).alias("sale_total_price"),
        "outcome",
    )


def sale_tables(resolved: DataFrame) -> dict[str, DataFrame]:
    """The fact, and the records that it did not take with their reasons, of resolved sales."""
    unloaded = resolved.where("outcome != 'loaded'")
    return {
        "fact_sales": _conform(resolved.where("outcome = 'loaded'"), "fact_sales"),
        UNLOADED_TABLE: unloaded.select(*source_position("sale_id"), F.col("outcome").alias("reason")),
    }


def without_members(resolved: DataFrame, gone: Tables) -> DataFrame:
    """Resolved sales after members were removed; ``gone`` has their ids by lookup. Their sales are no longer loaded."""
    for name, ids in gone.items():
        key = f"{name}_id"
        lost = ids.select(F.col(key).alias("_gone"))
        resolved = resolved.join(lost, F.col(key) == F.col("_gone"), "left").withColumn(key, F.when(F.col("_gone").isNull(), F.col(key))).drop("_gone")
    resolved = resolved.withColumn("outcome", sale_outcome())
    amounts = {c: F.when(F.col("outcome") == "loaded", F.col(c)) for c in ("sale_quantity", "sale_total_price")}
    return resolved.withColumns(amounts)


def build_fact(staging: DataFrame, dims: Tables) -> DataFrame:
    """One fact row per record that resolves all five keys."""
    return sale_tables(resolve_sales(staging, dims))["fact_sales"]


def load_reconciliation(unloaded: DataFrame, fact: DataFrame) -> DataFrame:
    """Records per outcome: 'loaded' (the fact's rows) or the first failed lookup."""
    failed = unloaded.groupBy(F.col("reason").alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))
    loaded = fact.agg(F.lit("loaded").alias("outcome"), F.count(F.lit(1)).alias("row_count"))
    return loaded.unionByName(failed).where(F.col("row_count") > 0)


FACT_DIMENSIONS = ["dim_customer", "dim_seller", "dim_product", "dim_store", "dim_date"]


def required_tables(names: list[str]) -> list[str]:
    """The requested tables and everything they look up, in build order."""
    wanted: set[str] = set()

    def add(name: str) -> None:
        if name in wanted:
            return
        wanted.add(name)
        for parent in _parents(name):
            add(parent)

    for name in names:
        add(name)
    return [n for n in BUILD_ORDER + ["fact_sales"] if n in wanted]


def _parents(name: str) -> list[str]:
    return FACT_DIMENSIONS if name == "fact_sales" else list(DIMENSIONS[name].parents)


def build_levels(names: list[str]) -> list[list[str]]:
    """Tables grouped so that each group depends only on earlier groups."""
    levels: list[list[str]] = []
    placed: set[str] = set()
    remaining = list(names)
    while remaining:
        ready = [n for n in remaining if all(p in placed or p not in names for p in _parents(n))]
        levels.append(ready)
        placed.update(ready)
        remaining = [n for n in remaining if n not in placed]
    return levels


def build_model(
    staging: DataFrame,
    materialize: Callable[[str, DataFrame], DataFrame],
    tables: list[str] | None = None,
    concurrent_jobs: int = 8,
    known: Tables | None = None,
) -> dict[str, DataFrame]:
    """Builds the eleven tables (or the requested ones and their parents) in dependency order.

    Tables in ``known`` are used as they are. The unloaded records come with the fact.

    ``materialize(name, df)`` stores a table and returns it read back, so that later tables
    look up stored ids instead of recomputing the dimension plans. Tables of one dependency
    level are independent Spark jobs and are submitted from up to ``concurrent_jobs`` threads,
    so the scheduler can overlap their stages.
    """
    built: dict[str, DataFrame] = dict(known or {})

    def build_one(name: str) -> dict[str, DataFrame]:
        if name == "fact_sales":
            return sale_tables(materialize(RESOLVED_SALES, resolve_sales(staging, built)))
        return {name: materialize(name, build_dimension(name, staging, built))}

    wanted = required_tables(tables or BUILD_ORDER + ["fact_sales"])
    for level in build_levels([name for name in wanted if name not in built]):
        for tables in run_concurrently(build_one, level, concurrent_jobs):
            built.update(tables)
    return built


def run_concurrently(fn: Callable, items: list, concurrent_jobs: int = 8) -> list:
    """``[fn(x) for x in items]``, with each call's Spark jobs submitted from its own thread."""
    if concurrent_jobs <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(concurrent_jobs, len(items))) as pool:
        return list(pool.map(fn, items))
