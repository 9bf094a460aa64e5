"""Small helpers shared by the text operators: scratch tables and bounded lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowfold.session import work_dir

#: A membership filter has 2^17 words of 64 bits, whatever it was built from: about 2 MB.
FILTER_WORDS = 17


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df`` written once to the shared work folder and read from there.

    Later steps read the files, so a lost executor repeats a read and never the plan above it.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def membership_filter(hashes: Column, df: DataFrame) -> DataFrame:
    """A bit per hashed value as (filter_word, filter_bits); never more than 2^17 rows."""
    value = hashes.alias("value")
    return (
        df.select(value).where("value is not null")
        .groupBy(_word(F.col("value")).alias("filter_word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("value")))).alias("filter_bits"))
    )


def might_hold(df: DataFrame, hashes: Column, filter_rows: DataFrame) -> DataFrame:
    """Rows of ``df`` whose hash may be in the filter; rows that are dropped surely are not.

    The filter has a fixed size, which is what makes broadcasting it safe.
    """
    probed = df.withColumn("_probe", hashes)
    hit = F.expr("getbit(filter_bits, cast(shiftrightunsigned(_probe, 17) & 63 as int)) = 1")
    return (
        probed.join(F.broadcast(filter_rows), _word(F.col("_probe")) == F.col("filter_word"))
        .where(hit)
        .drop("_probe", "filter_word", "filter_bits")
    )


def _word(value: Column) -> Column:
    return value.bitwiseAND(F.lit((1 << FILTER_WORDS) - 1).cast("long"))


def _bit(value: Column) -> Column:
    return F.shiftrightunsigned(value, FILTER_WORDS).bitwiseAND(F.lit(63).cast("long")).cast("int")


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, also inside higher-order functions."""
    return F.element_at(F.transform(F.array(value), use), 1)
