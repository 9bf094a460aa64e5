from pyspark.sql import Window
from pyspark.sql import functions as F

from snowfold.operators.dedup import first_by_source_order
from snowfold.operators.keys import dense_ids


def test_dense_ids_match_a_global_rank_under_any_partitioning(spark):
    rows = [(f"k{i % 997:04d}", None if i % 5 == 0 else f"c{i % 7}") for i in range(5000)]
    keys = spark.createDataFrame(rows, "a string, b string").distinct()
    expected = keys.withColumn(
        "want", F.row_number().over(Window.orderBy(F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()))
    )
    for parts in (1, 3, 17):
        got = dense_ids(keys.repartition(parts), ["a", "b"], "id")
        joined = got.join(expected, got["a"].eqNullSafe(expected["a"]) & got["b"].eqNullSafe(expected["b"]))
        assert joined.count() == keys.count()
        assert joined.where(F.col("id") != F.col("want")).count() == 0
    ids = [r["id"] for r in dense_ids(keys, ["a", "b"], "id").select("id").collect()]
    assert sorted(ids) == list(range(1, keys.count() + 1))


def test_dense_ids_can_start_after_existing_ids(spark):
    keys = spark.createDataFrame([("b",), ("a",)], "k string")
    got = {r["k"]: r["id"] for r in dense_ids(keys, ["k"], "id", start=101).collect()}
    assert got == {"a": 101, "b": 102}


def test_first_record_wins_as_a_whole_row(spark):
    rows = [(2, 1, "e", "late"), (1, 9, "e", "early"), (1, 10, "e", "middle"), (1, 1, None, "n1"), (1, 2, None, "n2")]
    df = spark.createDataFrame(rows, "file_no bigint, line_no int, k string, v string")
    got = {r["k"]: r["v"] for r in first_by_source_order(df, ["k"]).collect()}
    assert got == {"e": "early", None: "n1"}
