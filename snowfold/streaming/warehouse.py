"""The whole warehouse kept current as records arrive.

A record brings its own buyer, seller, store and date, so these always exist once it has arrived. Its
product may not: a record without category or supplier adds none. Such a sale waits in a stored table
until a later record supplies the product, and is loaded in the micro-batch that adds it. A product is
added only once, so no sale is taken from there twice, and waiting sales need no mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snowfold.functions import blank_to_null, non_blank
from snowfold.plans.model import build_fact
from snowfold.session import stored_bytes
from snowfold.sources.staging import SegmentedTable
from snowfold.streaming.jobs import _start, add_members, read_once, record_stream, warehouse_segments
from snowfold.streaming.sinks import MERGED_SEGMENTS, append_once, epoch_segment, merge_before

WAITING = "waiting_records"


def _of_products(records: DataFrame, products: DataFrame, how: str) -> DataFrame:
    """Records whose product is (left_semi) or is not (left_anti) among the products."""
    keys = products.select(F.col("product_name").alias("_name"), F.col("brand").alias("_brand"))
    same = (F.col("product_name") == F.col("_name")) & blank_to_null("product_brand").eqNullSafe(F.col("_brand"))
    return records.join(keys, same, how)


def _outgrown(facts: SegmentedTable) -> bool:
    """Whether the segments since the last merge hold as much as it wrote, so that merges stay rare for a large fact."""
    names = facts.committed_segments()
    sizes = {name: stored_bytes(facts.spark, f"{facts.segments_dir}/{name}") for name in names}
    merged = sum(size for name, size in sizes.items() if name.startswith("merged-"))
    return sum(sizes.values()) >= 2 * merged


def start_warehouse(
    spark: SparkSession,
    records_folder: str,
    warehouse_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
    merged_segments: int = MERGED_SEGMENTS,
) -> StreamingQuery:
    """Adds members to all ten dimensions and every sale as soon as it resolves.

    Records must arrive in source order. Once all have, the tables equal a build from them up to ids.
    Members and sales never change. Every step of a micro-batch is written once, so a stop at any
    point loses and doubles nothing.
    """
    tables = warehouse_segments(spark, warehouse_root)
    facts, products = tables["fact_sales"], tables["dim_product"]
    waiting = SegmentedTable(spark, f"{warehouse_root}/{WAITING}")
    waiting.create_if_absent()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        own = f"{epoch_segment(epoch_id)}-"
        merge_before(waiting, epoch_id, merged_segments, lambda rows: _of_products(rows, products.read(), "left_anti"))
        if len(facts.committed_segments()) >= merged_segments and _outgrown(facts):
            merge_before(facts, epoch_id, merged_segments)
        with read_once(batch):
            current = add_members(tables, batch, epoch_id)
            # A replayed micro-batch finds its own products and waiting records stored already.
            added = products.read_segments(products.committed_segments(own))
            earlier = waiting.read_segments([name for name in waiting.committed_segments() if not name.startswith(own)])
            arrived = batch.select(*waiting.schema.fieldNames())
            append_once(facts, epoch_id, lambda: build_fact(arrived.unionByName(_of_products(earlier, added, "left_semi")), current))
            complete = arrived.where(non_blank("customer_email", "seller_email", "product_name", "store_name", "sale_date"))
            append_once(waiting, epoch_id, lambda: _of_products(complete, current["dim_product"], "left_anti"))

    return _start(record_stream(spark, records_folder, files_per_batch), handle, checkpoint, trigger or {"availableNow": True}, "warehouse")


def streamed_warehouse(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """The eleven tables as they are now."""
    return {name: table.read() for name, table in warehouse_segments(spark, warehouse_root).items()}
