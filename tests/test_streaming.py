"""Streaming jobs over small made-up files, stopped and restarted between arrivals."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snowfold.schema import STAGING_TEXT_COLUMNS
from snowfold.sources.staging import SegmentedTable
from snowfold.streaming import jobs, warehouse
from snowfold.streaming.sinks import append_once
from tests.records import record, staging


def drop_records(spark, folder, name, *rows):
    staging(spark, *rows).coalesce(1).write.parquet(os.path.join(folder, "_tmp", name))
    src = os.path.join(folder, "_tmp", name)
    part = next(f for f in os.listdir(src) if f.endswith(".parquet"))
    os.makedirs(os.path.join(folder, "in"), exist_ok=True)
    os.rename(os.path.join(src, part), os.path.join(folder, "in", f"{name}.parquet"))


def test_sales_by_date_counts_late_records_after_a_restart(spark, scratch_dir):
    watched, out, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "totals", "ckpt"))
    drop_records(spark, scratch_dir, "f1", record(1, 1, sale_date="3/1/2021", sale_total_price="1.005"),
                 record(1, 2, sale_date="03/01/2021", sale_total_price=""))
    jobs.start_sales_by_date(spark, watched, out, ckpt).awaitTermination()
    # A late record for the same date arrives in a later file, after the job was restarted.
    drop_records(spark, scratch_dir, "f2", record(2, 1, sale_date="3/1/2021", sale_total_price="2.00"),
                 record(2, 2, sale_date="", sale_total_price="5.00"),
                 record(2, 3, sale_date="1/1/2020", sale_total_price=None))
    jobs.start_sales_by_date(spark, watched, out, ckpt).awaitTermination()
    got = {r["sale_date"]: (r["records"], r["revenue"]) for r in jobs.current_sales_by_date(spark, out).collect()}
    assert got == {datetime.date(2021, 3, 1): (3, Decimal("3.01")), datetime.date(2020, 1, 1): (1, None)}


def test_customer_upsert_inserts_each_email_once(spark, scratch_dir):
    watched, dim, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "dim", "ckpt"))
    drop_records(spark, scratch_dir, "f1", record(1, 2, customer_email="b@x", customer_age="41"),
                 record(1, 1, customer_email="b@x", customer_age="40"), record(1, 3, customer_email=""))
    jobs.start_customer_upsert(spark, watched, dim, ckpt).awaitTermination()
    drop_records(spark, scratch_dir, "f2", record(2, 1, customer_email="b@x", customer_age="99"),
                 record(2, 2, customer_email="c@x"))
    jobs.start_customer_upsert(spark, watched, dim, ckpt).awaitTermination()
    rows = SegmentedTable(spark, dim, jobs.WAREHOUSE_SCHEMAS["dim_customer"]).read().collect()
    got = {r["email"]: r["age"] for r in rows}
    assert got == {"b@x": 40, "c@x": 30}
    assert len({r["customer_id"] for r in rows}) == 2


def test_replayed_epoch_is_written_once(spark, scratch_dir):
    table = SegmentedTable(spark, os.path.join(scratch_dir, "t"))
    rows = staging(spark, record(1, 1))
    assert append_once(table, 7, lambda: rows) is True
    assert append_once(table, 7, lambda: rows) is False
    assert table.read().count() == 1


def test_csv_files_are_ingested_exactly_once(spark, scratch_dir):
    watched, root, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "staging", "ckpt"))
    os.makedirs(watched)
    header = ",".join(STAGING_TEXT_COLUMNS)

    def deliver(name, n):
        with open(os.path.join(watched, name), "w", encoding="utf-8") as f:
            f.write(header + "\n" + "\n".join(",".join(f"{c}{i}" for c in STAGING_TEXT_COLUMNS) for i in range(n)) + "\n")

    load_files = spark.createDataFrame([(1, "first file.csv"), (2, "second (b).csv")], "file_no bigint, file_name string")
    deliver("first file.csv", 3)
    jobs.start_staging_ingest(spark, watched, load_files, root, ckpt).awaitTermination()
    deliver("second (b).csv", 2)
    jobs.start_staging_ingest(spark, watched, load_files, root, ckpt).awaitTermination()
    jobs.start_staging_ingest(spark, watched, load_files, root, ckpt).awaitTermination()
    got = sorted((r["file_no"], r["line_no"], r["id"]) for r in SegmentedTable(spark, root).read().collect())
    assert got == [(1, 1, "id0"), (1, 2, "id1"), (1, 3, "id2"), (2, 1, "id0"), (2, 2, "id1")]


def test_fact_append_resolves_against_current_dimensions(spark, scratch_dir):
    watched, wh, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "wh", "ckpt"))
    drop_records(spark, scratch_dir, "f1", record(1, 1), record(1, 2, product_name="New", product_category=""))
    jobs.start_fact_append(spark, watched, wh, ckpt).awaitTermination()
    drop_records(spark, scratch_dir, "f2", record(2, 1, product_name="New"), record(2, 2, customer_email="d@x"))
    jobs.start_fact_append(spark, watched, wh, ckpt).awaitTermination()
    facts = jobs.streamed_table(spark, wh, "fact_sales")
    positions = sorted((r["sale_id"] >> 31, r["sale_id"] & ((1 << 31) - 1)) for r in facts.collect())
    assert positions == [(1, 1), (2, 1), (2, 2)]
    customers = jobs.streamed_table(spark, wh, "dim_customer")
    assert customers.count() == 2 and customers.select("customer_id").distinct().count() == 2
    assert jobs.streamed_table(spark, wh, "dim_product").where(F.col("product_name") == "New").count() == 1


STARTS = {
    "customer_upsert": lambda spark, at: jobs.start_customer_upsert(spark, f"{at}/in", f"{at}/out", f"{at}/ckpt"),
    "fact_append": lambda spark, at: jobs.start_fact_append(spark, f"{at}/in", f"{at}/out", f"{at}/ckpt"),
    "staging_ingest": lambda spark, at: jobs.start_staging_ingest(
        spark, f"{at}/csv", spark.createDataFrame([(n, f"{n}.csv") for n in (1, 2, 3)], "file_no bigint, file_name string"), f"{at}/out", f"{at}/ckpt"
    ),
    "sales_by_date": lambda spark, at: jobs.start_sales_by_date(spark, f"{at}/in", f"{at}/out", f"{at}/ckpt"),
    "warehouse": lambda spark, at: warehouse.start_warehouse(spark, f"{at}/in", f"{at}/out", f"{at}/ckpt"),
}


@pytest.mark.parametrize("job", STARTS)
def test_small_files_that_wait_share_a_micro_batch(spark, scratch_dir, job):
    os.makedirs(f"{scratch_dir}/csv")
    for n in (1, 2, 3):
        drop_records(spark, scratch_dir, f"f{n}", record(n, 1))
        with open(f"{scratch_dir}/csv/{n}.csv", "w", encoding="utf-8") as f:
            f.write(",".join(STAGING_TEXT_COLUMNS) + "\n")
    STARTS[job](spark, scratch_dir).awaitTermination()
    assert [name for name in os.listdir(f"{scratch_dir}/ckpt/commits") if name.isdigit()] == ["0"]


def test_sales_by_date_keeps_its_totals_in_the_stored_table_alone(spark, scratch_dir):
    drop_records(spark, scratch_dir, "f1", record(1, 1))
    STARTS["sales_by_date"](spark, scratch_dir).awaitTermination()
    assert not os.path.exists(f"{scratch_dir}/ckpt/state")


@pytest.mark.parametrize(("job", "module"), [("fact_append", jobs), ("warehouse", warehouse)])
def test_all_tables_share_one_read_of_a_micro_batch(spark, scratch_dir, monkeypatch, job, module):
    kept, add_members = [], module.add_members

    def watched(tables, batch, epoch_id):
        kept.append(batch.storageLevel.useMemory)
        return add_members(tables, batch, epoch_id)

    monkeypatch.setattr(module, "add_members", watched)
    drop_records(spark, scratch_dir, "f1", record(1, 1))
    STARTS[job](spark, scratch_dir).awaitTermination()
    assert kept == [True]
