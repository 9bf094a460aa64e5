"""Deduplication: distinct projected rows, and first-record-wins per natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowfold.schema import SOURCE_ORDER


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct projected rows; NULLs compare equal. Partially aggregated before the shuffle."""
    return df.select(*cols).distinct()


def first_by_source_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """One whole row per key: the row that comes first in source order.

    NULL key parts match each other. The ``row_number() == 1`` filter is planned as a
    ``WindowGroupLimit`` on both sides of the shuffle, so a key that holds a large share of
    the rows sends at most one candidate per map task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")
