"""The streaming jobs.

All four read files that appear in a folder over time. ``trigger`` is passed straight to
``DataStreamWriter.trigger`` (for example ``{"availableNow": True}`` to process what is there
and stop, or ``{"processingTime": "1 minute"}`` to keep running).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snowfold.functions import cast_decimal, non_blank, parse_date
from snowfold.plans.model import (
    BUILD_ORDER,
    DIMENSIONS,
    build_fact,
    build_levels,
    dimension_members,
    run_concurrently,
)
from snowfold.plans.warehouse import new_members
from snowfold.schema import STAGING_SCHEMA, WAREHOUSE_SCHEMAS, struct_from_ddl
from snowfold.sources.csv_files import delivered_files, number_records
from snowfold.sources.staging import SegmentedTable
from snowfold.streaming.sinks import append_once, merge_before

# --- sources ------------------------------------------------------------------------------

# Every micro-batch has fixed costs, so it takes as many waiting files as come to this size, not one each.
BATCH_BYTES = 256 << 20


def _batch_limit(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}


def record_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Staging records (file_no, line_no, fifty text columns) from Parquet files in a folder.

    A micro-batch takes files in the order of their modification times, up to ``BATCH_BYTES`` or the given number.
    """
    return spark.readStream.schema(STAGING_SCHEMA).options(**_batch_limit(files_per_batch)).parquet(folder)


def csv_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """CSV files appearing in a folder, each as one row with its records."""
    return delivered_files(spark.readStream.options(**_batch_limit(files_per_batch)), folder)


def _start(df: DataFrame, handle, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).queryName(name)
    return writer.trigger(**trigger).start()


# --- staging ingest -----------------------------------------------------------------------


def start_staging_ingest(
    spark: SparkSession,
    watched: str,
    load_files: DataFrame,
    staging_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Appends each arriving CSV file's records to staging exactly once.

    A file's file_no is looked up by its name in ``load_files``. Each micro-batch reads whole
    files by the scan of the batch ingest, with its refusals.
    """
    table = SegmentedTable(spark, staging_root)
    listed = load_files.select(F.col("file_name").alias("_name"), F.col("file_no").alias("_file_no"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        append_once(table, epoch_id, lambda: number_records(batch, listed, "_name"))

    return _start(csv_stream(spark, watched, files_per_batch), handle, checkpoint,
                  trigger or {"availableNow": True}, "staging_ingest")


# --- customer dimension upsert ------------------------------------------------------------


def start_customer_upsert(
    spark: SparkSession,
    records_folder: str,
    dimension_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keeps the customer dimension current: each new email is inserted once, from its first
    record in the batch that brings it; existing members never change."""
    spec = DIMENSIONS["dim_customer"]
    table = SegmentedTable(spark, dimension_root, WAREHOUSE_SCHEMAS["dim_customer"])
    table.create_if_absent()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge_before(table, epoch_id)
        members = dimension_members(spec, batch, {})
        append_once(table, epoch_id, lambda: new_members(table.read(), members, "dim_customer"))

    return _start(record_stream(spark, records_folder, files_per_batch), handle, checkpoint,
                  trigger or {"availableNow": True}, "customer_upsert")


# --- running sales per date ---------------------------------------------------------------

SALES_BY_DATE_SCHEMA = "sale_date date, records bigint, revenue decimal(20,2), epoch bigint"


def start_sales_by_date(
    spark: SparkSession,
    records_folder: str,
    output_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Running record count and revenue per sale date; late records always count.

    No watermark: a record dated months back still updates its date. Each micro-batch adds its records
    to the stored totals of their dates and stores the updated dates with its epoch; the latest row per
    date is current. There is one row per calendar date, too few to be worth Spark's own state, which
    writes several files for each shuffle partition in every micro-batch.
    """
    table = SegmentedTable(spark, output_root, struct_from_ddl(SALES_BY_DATE_SCHEMA))
    table.create_if_absent()

    def updated(batch: DataFrame, epoch_id: int) -> DataFrame:
        sales = batch.where(non_blank("sale_date")).select(
            parse_date("sale_date").alias("sale_date"), cast_decimal("sale_total_price", 10, 2).alias("total")
        )
        arrived = sales.groupBy("sale_date").agg(F.count(F.lit(1)).alias("_records"), F.sum("total").alias("_revenue"))
        return arrived.join(_newest_totals(table.read()), "sale_date", "left").select(
            "sale_date",
            (F.col("_records") + F.coalesce("records", F.lit(0))).alias("records"),
            # A date has no revenue as long as all its totals are blank.
            F.coalesce(F.col("_revenue") + F.col("revenue"), "_revenue", "revenue").alias("revenue"),
            F.lit(epoch_id).alias("epoch"),
        )

    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge_before(table, epoch_id, keep=_newest_totals)
        append_once(table, epoch_id, lambda: updated(batch, epoch_id))

    return _start(record_stream(spark, records_folder, files_per_batch), handle, checkpoint,
                  trigger or {"availableNow": True}, "sales_by_date")


def _newest_totals(totals: DataFrame) -> DataFrame:
    newest = Window.partitionBy("sale_date").orderBy(F.col("epoch").desc())
    return totals.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n")


def current_sales_by_date(spark: SparkSession, output_root: str) -> DataFrame:
    """The latest running totals per date."""
    table = SegmentedTable(spark, output_root, struct_from_ddl(SALES_BY_DATE_SCHEMA))
    return _newest_totals(table.read()).select("sale_date", "records", "revenue")


# --- dimensions ---------------------------------------------------------------------------


def warehouse_segments(spark: SparkSession, warehouse_root: str) -> dict[str, SegmentedTable]:
    """The eleven tables of a streamed warehouse, created where they are absent."""
    tables = {
        name: SegmentedTable(spark, f"{warehouse_root}/{name}", WAREHOUSE_SCHEMAS[name]) for name in [*BUILD_ORDER, "fact_sales"]
    }
    for table in tables.values():
        table.create_if_absent()
    return tables


@contextmanager
def read_once(batch: DataFrame) -> Iterator[None]:
    """Keeps a micro-batch while several tables are built from it.

    Each of them would read all columns of its files again, whatever it needs. The batch is complete before
    they start, since concurrent jobs would wait for each other's parts of it.
    """
    batch.persist()
    try:
        batch.count()
        yield
    finally:
        batch.unpersist()


def add_members(tables: Mapping[str, SegmentedTable], batch: DataFrame, epoch_id: int) -> dict[str, DataFrame]:
    """Adds a micro-batch's new members to every dimension, once, and returns the dimensions as they are then."""
    current: dict[str, DataFrame] = {}

    def add(name: str) -> tuple[str, DataFrame]:
        merge_before(tables[name], epoch_id)
        members = dimension_members(DIMENSIONS[name], batch, current)
        append_once(tables[name], epoch_id, lambda: new_members(tables[name].read(), members, name))
        return name, tables[name].read()

    for level in build_levels(BUILD_ORDER):
        current.update(run_concurrently(add, level))
    return current


# --- fact append --------------------------------------------------------------------------


def start_fact_append(
    spark: SparkSession,
    records_folder: str,
    warehouse_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Appends sales facts as records arrive.

    Each micro-batch first adds the batch's new members to every dimension (keys compared as
    in the batch build, NULL matching NULL in optional parts, existing ids kept), then
    resolves the batch's records against the dimensions as they are at that moment and
    appends the facts. A record that cannot resolve when it arrives is not loaded later.
    """
    tables = warehouse_segments(spark, warehouse_root)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        with read_once(batch):
            current = add_members(tables, batch, epoch_id)
            append_once(tables["fact_sales"], epoch_id, lambda: build_fact(batch, current))

    return _start(record_stream(spark, records_folder, files_per_batch), handle, checkpoint,
                  trigger or {"availableNow": True}, "fact_append")


def streamed_table(spark: SparkSession, warehouse_root: str, name: str) -> DataFrame:
    return SegmentedTable(spark, f"{warehouse_root}/{name}", WAREHOUSE_SCHEMAS[name]).read()
