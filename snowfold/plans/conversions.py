"""Column conversions of staging records, one per cleaning rule, each over every record.

These are the building blocks the loads apply; as queries they let a data team inspect what a
rule does to the delivered text before it reaches a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowfold.functions import (
    blank_to_null,
    cast_decimal,
    cast_int,
    concat_strings,
    date_parts,
    guarded,
    non_blank,
    parse_date,
)
from snowfold.schema import DATE_COLUMNS, DECIMAL_COLUMNS, INT_COLUMNS, STAGING_TEXT_COLUMNS

POSITION = ["file_no", "line_no"]


def customer_projection(records: DataFrame) -> DataFrame:
    """Buyer columns under their warehouse names, with a literal source label."""
    return records.select(
        *POSITION,
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        F.col("customer_email").alias("email"),
        F.lit("mock_records").alias("source"),
    )


def sale_ready_records(records: DataFrame) -> DataFrame:
    """Positions of records whose sale date, customer email and seller email are all present."""
    return records.where(non_blank("sale_date", "customer_email", "seller_email")).select(*POSITION)


def blanks_as_null(records: DataFrame) -> DataFrame:
    """Every text column with '' turned into NULL and nothing else changed."""
    return records.select(*POSITION, *[blank_to_null(c).alias(c) for c in STAGING_TEXT_COLUMNS])


def guarded_product_dates(records: DataFrame) -> DataFrame:
    """Release and expiry dates converted only where the text is present, else NULL."""
    return records.select(
        *POSITION,
        *[guarded(non_blank(c), parse_date(c)).alias(c)
          for c in ("product_release_date", "product_expiry_date")],
    )


def integer_columns(records: DataFrame) -> DataFrame:
    return records.select(*POSITION, *[cast_int(c).alias(c) for c in INT_COLUMNS])


def decimal_columns(records: DataFrame) -> DataFrame:
    return records.select(*POSITION, *[cast_decimal(c, p, s).alias(c) for c, (p, s) in DECIMAL_COLUMNS.items()])


def date_columns(records: DataFrame) -> DataFrame:
    return records.select(*POSITION, *[parse_date(c).alias(c) for c in DATE_COLUMNS])


def sale_date_parts(records: DataFrame) -> DataFrame:
    """Each record's parsed sale date with its calendar parts (NULL for a blank date)."""
    d = parse_date("sale_date")
    return records.select(*POSITION, d.alias("sale_date"), *[v.alias(k) for k, v in date_parts(d).items()])


def buyer_full_names(records: DataFrame) -> DataFrame:
    """First name, a space and last name; NULL when either part is NULL."""
    return records.select(
        *POSITION, concat_strings("customer_first_name", F.lit(" "), "customer_last_name").alias("full_name")
    )
