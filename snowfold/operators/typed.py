"""Typed rows: staging records converted, and rows as the warehouse's declared columns store them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowfold.functions import blank_to_null, cast_decimal, cast_int, fit_text, parse_date
from snowfold.schema import (
    DATE_COLUMNS,
    DECIMAL_COLUMNS,
    INT_COLUMNS,
    STAGING_TEXT_COLUMNS,
    WAREHOUSE_SCHEMAS,
    WAREHOUSE_TABLES,
    warehouse_text_widths,
)


def typed_records(staging: DataFrame) -> DataFrame:
    """Every record with blanks as NULL and numbers and dates converted; bad text fails."""
    out = [F.col("file_no").cast("bigint"), F.col("line_no").cast("int")]
    for c in STAGING_TEXT_COLUMNS:
        if c in INT_COLUMNS:
            out.append(cast_int(c).alias(c))
        elif c in DECIMAL_COLUMNS:
            precision, scale = DECIMAL_COLUMNS[c]
            out.append(cast_decimal(c, precision, scale).alias(c))
        elif c in DATE_COLUMNS:
            out.append(parse_date(c).alias(c))
        else:
            out.append(blank_to_null(c).alias(c))
    return staging.select(*out)


def typed_table(table: str, rows: DataFrame) -> DataFrame:
    """Rows coerced to a warehouse table's declared columns, by name.

    Trailing spaces beyond a text column's width are cut. Longer text fails the query, as does a value
    that its column's type can't hold.
    """
    widths = warehouse_text_widths(table)
    return rows.select(*[
        (fit_text(f.name, widths[f.name]) if f.name in widths else F.col(f.name).cast(f.dataType)).alias(f.name) for f in WAREHOUSE_SCHEMAS[table].fields
    ])


def typed_tables(t: Mapping[str, DataFrame]) -> DataFrame:
    """(tbl, id, row) for every row of all warehouse tables; ``row`` holds the typed values as JSON, NULLs included."""
    tables = []
    for name in WAREHOUSE_TABLES:
        typed = typed_table(name, t[name])
        row = F.to_json(F.struct(*typed.columns), {"ignoreNullFields": "false"})
        tables.append(typed.select(F.lit(name).alias("tbl"), F.col(typed.columns[0]).alias("id"), row.alias("row")))
    return reduce(DataFrame.unionByName, tables)
