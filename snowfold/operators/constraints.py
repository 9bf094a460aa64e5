"""Warehouse constraints as queries that return their violations.

Parquet tables cannot declare primary, unique or foreign keys, so each constraint is a query:
an empty result means the constraint holds. Every check is one scan per table plus, for keys,
an aggregation that is partial on the map side before it shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowfold.functions import is_blank, try_decimal, try_int, try_parse_date
from snowfold.schema import (
    DATE_COLUMNS,
    DECIMAL_COLUMNS,
    INT_COLUMNS,
    WAREHOUSE_SCHEMAS,
    WAREHOUSE_TABLES,
    text_columns,
    text_width,
)

Tables = Mapping[str, DataFrame]


def id_column(table: str) -> str:
    return WAREHOUSE_SCHEMAS[table].fieldNames()[0]


# Columns that must never be NULL, besides each table's id column.
REQUIRED_COLUMNS = {
    "dim_date": ["full_date", "year", "month", "day", "quarter"],
    "dim_pet_type": ["type_name"],
    "dim_pet_breed": ["breed_name"],
    "dim_customer": ["email"],
    "dim_pet": ["customer_id"],
    "dim_seller": ["email"],
    "dim_product_category": ["category_name"],
    "dim_supplier": ["supplier_name"],
    "fact_sales": ["customer_id", "seller_id", "product_id", "store_id", "date_id"],
}

# Columns whose non-NULL values must be unique, besides each table's id column.
UNIQUE_COLUMNS = {
    "dim_date": ["full_date"],
    "dim_pet_type": ["type_name"],
    "dim_pet_breed": ["breed_name"],
    "dim_customer": ["email"],
    "dim_seller": ["email"],
}

# (child table, child column, parent table, parent id column)
FOREIGN_KEYS = [
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "seller_id", "dim_seller", "seller_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "store_id", "dim_store", "store_id"),
    ("fact_sales", "date_id", "dim_date", "date_id"),
    ("dim_product", "category_id", "dim_product_category", "category_id"),
    ("dim_product", "supplier_id", "dim_supplier", "supplier_id"),
    ("dim_pet", "customer_id", "dim_customer", "customer_id"),
    ("dim_pet", "type_id", "dim_pet_type", "type_id"),
    ("dim_pet", "breed_id", "dim_pet_breed", "breed_id"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def check_not_null(t: Tables) -> DataFrame:
    """One row (tbl, col, null_count) per required column holding NULLs."""
    parts = []
    for table in WAREHOUSE_TABLES:
        cols = [id_column(table)] + REQUIRED_COLUMNS.get(table, [])
        counts = t[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = F.array(*[
            F.struct(F.lit(table).alias("tbl"), F.lit(c).alias("col"), F.col(c).cast("bigint").alias("null_count"))
            for c in cols
        ])
        parts.append(counts.select(F.inline(rows)))
    return _union(parts).where(F.col("null_count") > 0)


def _as_text(c: Column, data_type: str) -> Column:
    if data_type == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def check_unique(t: Tables) -> DataFrame:
    """One row (tbl, col, val, occurrences) per non-NULL value repeated in a unique column.

    Id columns of all tables are stacked as numbers and the other unique columns as text, and
    each stack is counted in one aggregation, so the check costs two shuffles however many
    columns it covers; only repeated values are turned into text.
    """
    ids, texts = [], []
    for table in WAREHOUSE_TABLES:
        schema = WAREHOUSE_SCHEMAS[table]
        for col in [id_column(table)] + UNIQUE_COLUMNS.get(table, []):
            data_type = schema[col].dataType.simpleString()
            values = t[table].where(F.col(col).isNotNull())
            label = [F.lit(table).alias("tbl"), F.lit(col).alias("col")]
            if data_type == "bigint":
                ids.append(values.select(*label, F.col(col).alias("val")))
            else:
                texts.append(values.select(*label, _as_text(F.col(col), data_type).alias("val")))
    repeated = []
    for stack in (ids, texts):
        counted = _union(stack).groupBy("tbl", "col", "val").agg(F.count(F.lit(1)).alias("occurrences"))
        repeated.append(counted.where(F.col("occurrences") > 1).select(
            "tbl", "col", F.col("val").cast("string").alias("val"), "occurrences"
        ))
    return repeated[0].unionByName(repeated[1])


def check_foreign_key(t: Tables, parents_in: Tables | None = None) -> DataFrame:
    """One row (tbl, col, val, occurrences) per non-NULL child key with no parent row.

    Parents are looked up in ``parents_in`` where that is given, as when only new rows are checked.

    Each child table is read once, its key columns stacked into (col, parent, val) rows; the
    values are counted in one aggregation (partial on the map side, so a hot key costs one row
    per task) and meet the stacked parent ids in one anti-join.
    """
    children = []
    for child in sorted({c for c, _, _, _ in FOREIGN_KEYS}):
        refs = [(col, parent) for c, col, parent, _ in FOREIGN_KEYS if c == child]
        stacked = F.array(*[
            F.struct(F.lit(col).alias("col"), F.lit(parent).alias("parent"), F.col(col).cast("bigint").alias("val"))
            for col, parent in refs
        ])
        children.append(
            t[child].select(F.inline(stacked)).where(F.col("val").isNotNull())
            .select(F.lit(child).alias("tbl"), "col", "parent", "val")
        )
    counted = _union(children).groupBy("tbl", "col", "parent", "val").agg(F.count(F.lit(1)).alias("occurrences"))
    parents = _union([
        (parents_in or t)[parent].select(F.lit(parent).alias("parent"), F.col(parent_id).cast("bigint").alias("val"))
        for parent, parent_id in sorted({(p, i) for _, _, p, i in FOREIGN_KEYS})
    ])
    orphans = counted.join(parents, ["parent", "val"], "left_anti")
    return orphans.select("tbl", "col", "val", "occurrences")


def bound_problems() -> list[tuple[str, Column, str]]:
    """(column, condition, problem) for every staging value that would not fit its target."""
    problems = []
    for c in text_columns():
        width = text_width(c)
        if width is not None:
            problems.append((c, ~is_blank(c) & (F.length(F.rtrim(F.col(c))) > width), "too_long"))
    for c in INT_COLUMNS:
        problems.append((c, ~is_blank(c) & try_int(c).isNull(), "bad_value"))
    for c, (precision, scale) in DECIMAL_COLUMNS.items():
        problems.append((c, ~is_blank(c) & try_decimal(c, precision, scale).isNull(), "bad_value"))
    for c in DATE_COLUMNS:
        problems.append((c, ~is_blank(c) & try_parse_date(c).isNull(), "bad_value"))
    return problems


def check_bounds(staging: DataFrame) -> DataFrame:
    """One row (file_no, line_no, column_name, problem) per staging value that does not fit.

    A single narrow pass with no shuffle. A generated filter first keeps the records with any
    problem, which are rare, and only those are expanded into one entry per checked column.
    """
    problems = bound_problems()
    any_problem = problems[0][1]
    for _, cond, _ in problems[1:]:
        any_problem = any_problem | cond
    found = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.when(cond, F.lit(problem)).alias("problem"))
        for c, cond, problem in problems
    ])
    flagged = staging.where(any_problem).select("file_no", "line_no", F.inline(found))
    return flagged.where(F.col("problem").isNotNull())
