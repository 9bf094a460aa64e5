import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snowfold.functions import (
    blank_to_null,
    cast_decimal,
    cast_int,
    concat_strings,
    date_parts,
    non_blank,
    parse_date,
)


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_blank_means_null_or_empty_only(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("a",)], "v string")
    kept = [r["v"] for r in df.where(non_blank("v")).collect()]
    assert kept == [" ", "a"]
    assert [r["n"] for r in df.select(blank_to_null("v").alias("n")).collect()] == [None, None, " ", "a"]


def test_dates_accept_optional_padding(spark):
    assert one(spark, parse_date, "1/5/2021") == datetime.date(2021, 1, 5)
    assert one(spark, parse_date, "01/05/2021") == datetime.date(2021, 1, 5)
    assert one(spark, parse_date, "") is None
    parts = spark.createDataFrame([(datetime.date(2021, 1, 5),)], "d date").select(
        *[v.alias(k) for k, v in date_parts("d").items()]
    ).first()
    assert (parts["year"], parts["month"], parts["day"], parts["quarter"]) == (2021, 1, 5, 1)


@pytest.mark.parametrize("bad", ["2/30/2021", "1/5/21", "2021-01-05"])
def test_invalid_dates_fail(spark, bad):
    with pytest.raises(Exception):
        one(spark, parse_date, bad)


def test_decimals_round_half_away_from_zero(spark):
    assert one(spark, lambda c: cast_decimal(c, 10, 2), "1.005") == Decimal("1.01")
    assert one(spark, lambda c: cast_decimal(c, 10, 2), "-1.005") == Decimal("-1.01")
    assert one(spark, lambda c: cast_decimal(c, 3, 1), "4.25") == Decimal("4.3")
    assert one(spark, lambda c: cast_decimal(c, 10, 2), "") is None


@pytest.mark.parametrize("bad", ["99999999.995", "12.5x", "NaN"])
def test_decimal_overflow_and_bad_text_fail(spark, bad):
    with pytest.raises(Exception):
        one(spark, lambda c: cast_decimal(c, 10, 2), bad)


def test_integers(spark):
    assert one(spark, cast_int, "42") == 42
    assert one(spark, cast_int, "") is None
    for bad in ["12.5", "2147483648", "x"]:
        with pytest.raises(Exception):
            one(spark, cast_int, bad)


def test_concat_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(None, "Lee"), ("", "Lee")], "a string, b string")
    out = [r["c"] for r in df.select(concat_strings("a", F.lit(" "), "b").alias("c")).collect()]
    assert out == [None, " Lee"]


def test_bad_text_fails_even_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for expr, bad in [(cast_int, "x"), (lambda c: cast_decimal(c, 10, 2), "99999999.995"), (parse_date, "2/30/2021")]:
            with pytest.raises(Exception):
                one(spark, expr, bad)
        assert one(spark, cast_int, "7") == 7
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
