"""The streamed warehouse against a build from the same records, with stops between any two steps."""

from __future__ import annotations

import os
import random

import pytest

from snowfold.plans.buying import sales_by_key
from snowfold.plans.model import build_model
from snowfold.plans.warehouse import TableWriter
from snowfold.sources.staging import SegmentedTable
from snowfold.streaming import jobs, warehouse
from tests.records import record, staging
from tests.test_streaming import drop_records


def records(file_no: int) -> list[tuple]:
    """Made-up records, a third of which name no category and so add no product."""
    rng = random.Random(file_no)
    return [
        record(file_no, line, product_name=f"P{rng.randrange(9)}", product_brand=rng.choice(["", None, "B"]), product_category=rng.choice(["", "Toy", None]),
               customer_email=f"c{rng.randrange(5)}@x.test", seller_email=rng.choice(["", "s@x.test", "t@x.test"]), sale_quantity=str(line))
        for line in range(1, 9)
    ]


def without_ids(tables, name):
    # The pet and product tables refer to others by ids, which differ between two ways of building.
    columns = [c for c in tables[name].columns if not c.endswith("_id")]
    return sorted(map(str, tables[name].select(*columns).collect()))


def test_stops_at_any_step_lose_and_double_nothing(spark, scratch_dir, monkeypatch):
    root, ckpt = os.path.join(scratch_dir, "wh"), os.path.join(scratch_dir, "ckpt")
    steps, allowed = [0], [3]
    write = SegmentedTable.append

    def stopping(self, df, name=None):
        # Every few appends the job dies, before or after its table was written.
        steps[0] += 1
        if steps[0] == allowed[0]:
            if steps[0] % 2:
                write(self, df, name)
            raise RuntimeError("stopped by the test")
        return write(self, df, name)

    monkeypatch.setattr(SegmentedTable, "append", stopping)
    stops = 0
    for file_no in range(1, 6):
        drop_records(spark, scratch_dir, f"f{file_no}", *records(file_no))
        done = False
        while not done:
            try:
                warehouse.start_warehouse(spark, os.path.join(scratch_dir, "in"), root, ckpt, merged_segments=2).awaitTermination()
                done = True
            except Exception as stopped:
                assert "stopped by the test" in str(stopped)
                stops += 1
                allowed[0] = steps[0] + 13
    assert stops >= 3
    streamed = warehouse.streamed_warehouse(spark, root)
    given = staging(spark, *[row for file_no in range(1, 6) for row in records(file_no)])
    built = build_model(given, TableWriter(spark, os.path.join(scratch_dir, "built")))
    assert sorted(map(str, sales_by_key(streamed).collect())) == sorted(map(str, sales_by_key(built).collect()))
    for name in streamed:
        assert without_ids(streamed, name) == without_ids(built, name), name
    # Some sales had to wait for their product.
    assert warehouse.SegmentedTable(spark, f"{root}/{warehouse.WAITING}").committed_segments()


@pytest.mark.parametrize("keep", [None, lambda rows: rows.where("line_no = 1")])
def test_merged_segments_hold_the_same_rows(spark, scratch_dir, keep):
    table = SegmentedTable(spark, os.path.join(scratch_dir, "t"))
    for line in (1, 1, 2):
        table.append(staging(spark, record(1, line)), f"epoch-{len(table.committed_segments())}-a")
    before = table.read()
    table.merge(keep) if keep else table.merge()
    assert table.read().count() == (2 if keep else 3) and before.count() == 3
    assert len(table.committed_segments()) == 1 and table.has_segment("epoch-2-") and not table.has_segment("epoch-3-")
    table.append(staging(spark, record(2, 1)), "epoch-3-a")
    assert table.read().where("file_no = 2").count() == 1 and table.has_segment("epoch-3-")


def test_customers_stay_one_each_when_segments_are_merged(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "merge_before", lambda table, epoch: warehouse.merge_before(table, epoch, 1))
    for file_no in (1, 2, 3):
        drop_records(spark, scratch_dir, f"f{file_no}", *records(file_no))
        jobs.start_customer_upsert(spark, os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "dim"), os.path.join(scratch_dir, "ckpt")).awaitTermination()
    rows = SegmentedTable(spark, os.path.join(scratch_dir, "dim"), jobs.WAREHOUSE_SCHEMAS["dim_customer"]).read().collect()
    assert len(rows) == len({r.email for r in rows}) == len({r.customer_id for r in rows}) == 5
