"""Surrogate keys: dense integer ids in natural-key order, the same under any partitioning.

A global ``row_number()`` would pull every row into one task. Instead the rows are
range-partitioned and sorted by the key, each row is tagged with its partition and position,
and the tagged rows are checkpointed so that the sampled range boundaries can never change on
recomputation. The per-partition row counts, one small row per partition and so bounded by
the partition count rather than the data, are collected and turned into each partition's
offset, which is added in a narrow projection. Ids are the rank of the key in the global sort,
so a rerun over the same keys gives the same pairs whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowfold.session import checkpoint_dir


def _key_order(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_last() for k in keys]


def dense_ids(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    start: int | Column = 1,
) -> DataFrame:
    """Adds ``id_col`` numbering the rows ``start, start+1, ...`` in key order (NULLs last).

    The rows must already be distinct on ``keys``. ``start`` may be a literal or a one-row
    scalar column expression such as a current maximum id plus one.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = _key_order(keys)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per non-empty partition: its row count and first position.
    per_part = sorted(
        (r["_part"], r["_rows"], r["_first"])
        for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")).collect()
    )
    shift, before = {}, 0
    for part, rows, first in per_part:
        # id = start + rows in earlier partitions + (position - first position in partition)
        shift[part] = before - first
        before += rows
    start_col = start if isinstance(start, Column) else F.lit(start)
    if not shift:
        return tagged.withColumn(id_col, F.lit(None).cast("bigint")).drop("_part", "_pos")
    offsets = F.create_map(*[x for part, value in shift.items() for x in (F.lit(part), F.lit(value))])
    numbered = tagged.withColumn(
        id_col, (start_col + F.element_at(offsets, F.col("_part")) + F.col("_pos")).cast("bigint")
    )
    return numbered.drop("_part", "_pos")


# Ids of records in files numbered from 0 to 2^32 - 1 are not negative, all others are.
_LINE_BITS = 31
_WIDE_IDS = 1 << 62


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), exponent)


def position_id(file_no: str = "file_no", line_no: str = "line_no") -> Column:
    """An id from a record's source position, unique because (file_no, line_no) is.

    It needs no shuffle, which matters for the fact: records keep their source order. File numbers
    beyond 32 bits leave fewer than 31 bits for the line, so those ids hold only as many bits as
    ``line_no`` has, and their number. That suffices for files of up to 2^20 lines numbered below 2^37, and
    of up to 2^10 lines below 2^47. A position that doesn't fit fails the query.
    """
    file, line = F.col(file_no).cast("bigint"), F.col(line_no).cast("bigint")
    bits = F.length(F.bin(line))
    most = _power_of_two(F.lit(57) - bits)
    wide = (file * _power_of_two(bits) + line) * 32 + bits - F.lit(_WIDE_IDS)
    too_large = F.raise_error(F.concat(F.lit("no id for line "), line.cast("string"), F.lit(" of file "), file.cast("string")))
    return (
        F.when(file.between(0, (1 << 32) - 1), file * F.lit(1 << _LINE_BITS) + line)
        .when((file < -most) | (file >= most), too_large.cast("bigint"))
        .otherwise(wide)
    )


def source_position(position: str) -> list[Column]:
    """The file_no and line_no that ``position_id`` made an id from."""
    given = F.col(position)
    wide = given + F.lit(_WIDE_IDS)
    bits = wide.bitwiseAND(F.lit(31).cast("bigint")).cast("int")
    both = F.shiftright(wide, 5)
    file_no = F.when(given >= 0, F.shiftright(given, _LINE_BITS)).otherwise(F.call_function("shiftright", both, bits))
    line_no = F.when(given >= 0, given.bitwiseAND(F.lit((1 << _LINE_BITS) - 1).cast("bigint"))).otherwise(
        both.bitwiseAND(_power_of_two(bits) - 1)
    )
    return [file_no.alias("file_no"), line_no.cast("int").alias("line_no")]
