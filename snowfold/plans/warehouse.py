"""The warehouse job: staging in, twelve checked tables out, published all at once.

Layout under a warehouse root folder::

    <root>/builds/<build_id>/<table>/        one Parquet folder per table of one build
    <root>/published/<time>-<build_id>       one marker per publication; the newest is current

A marker lists the build folders whose rows make up the warehouse: a full build lists itself, an
append adds its own folder, which holds nothing but the new rows, to those listed before. So an
append costs what is new; ``compact_warehouse`` gathers many small folders into one.

Every build writes into a new folder, so a rerun gives the same rows and a stopped build leaves
only an unreferenced folder behind. The marker is added, in a single rename, after all tables are
written and every check has passed; until then readers keep seeing the previous warehouse, or
none. Nothing is overwritten or deleted, so earlier warehouses stay readable by their markers.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowfold.operators.constraints import (
    check_bounds,
    check_foreign_key,
    check_not_null,
    check_unique,
)
from snowfold.operators.keys import source_position
from snowfold.plans.model import (
    BUILD_ORDER,
    DIMENSIONS,
    RESOLVED_SALES,
    SALE_LOOKUPS,
    UNLOADED_TABLE,
    build_levels,
    build_model,
    dimension_members,
    number_members,
    resolve_sales,
    run_concurrently,
    sale_tables,
    same_values,
    without_members,
)
from snowfold.schema import STAGING_SCHEMA, STAGING_TABLE, WAREHOUSE_TABLES
from snowfold.session import list_dir, read_text_file, stored_bytes, write_text_file
from snowfold.sources.staging import FILE_BYTES, SegmentedTable, csv_ingest

PUBLISHED = "published"
# Staging as the CSV ingest wrote it, in committed segments, when a build starts from files.
INGESTED_STAGING = "staging_ingest"


class BuildCheckFailed(RuntimeError):
    """A build found constraint violations and published nothing."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        super().__init__(f"warehouse checks failed: {self.violations}")


def conform_staging(df: DataFrame) -> DataFrame:
    """Staging columns in table order and types; no shuffle, the input's splits are kept."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA.fields])


class TableWriter:
    """Stores tables of one build as Parquet and reads them back for the next steps."""

    def __init__(self, spark: SparkSession, build_dir: str):
        self.spark = spark
        self.build_dir = build_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.build_dir}/{name}"

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))


class WarehouseTables(dict):
    """Warehouse tables of some records, each built with its parents when first asked for.

    Nothing is checked or published here, so a record that breaks one table's rules spoils no
    report that does without that table, and the checks can report on what they are given.
    """

    def __init__(self, spark: SparkSession, records: DataFrame, build_dir: str):
        super().__init__()
        self.records = conform_staging(records)
        self.writer = TableWriter(spark, build_dir)

    def __missing__(self, name: str) -> DataFrame:
        if name == STAGING_TABLE:
            self[name] = self.records
        else:
            wanted = "fact_sales" if name == UNLOADED_TABLE else name
            self.update(build_model(self.records, self.writer, [wanted], known=self))
        return self[name]


def run_checks(
    tables: Mapping[str, DataFrame], staging: DataFrame | None, whole: Mapping[str, DataFrame] | None = None
) -> dict[str, int]:
    """Violation counts of the four checks, run as concurrent jobs; all zero when clean.

    With ``staging`` None the bounds check is left out (a caller that already ran it). ``whole``
    holds the tables to find parents in when ``tables`` are only the new rows of an append.
    """
    checks = {
        "check_not_null": lambda: check_not_null(tables),
        "check_unique": lambda: check_unique(tables),
        "check_foreign_key": lambda: check_foreign_key(tables, whole),
    }
    if staging is not None:
        checks["check_bounds"] = lambda: check_bounds(staging)
    counts = run_concurrently(lambda name: (name, checks[name]().count()), list(checks))
    return dict(counts)


def publish(spark: SparkSession, root: str, build_ids: Sequence[str]) -> None:
    """Adds a marker that makes these builds together the current warehouse; markers sort by time."""
    stamp = f"{time.time_ns():020d}"
    write_text_file(spark, f"{root.rstrip('/')}/{PUBLISHED}/{stamp}-{build_ids[-1]}", "\n".join(build_ids))


def current_builds(spark: SparkSession, root: str) -> list[str]:
    """The builds that make up the current warehouse, oldest first; none before the first one."""
    markers = [m for m in list_dir(spark, f"{root.rstrip('/')}/{PUBLISHED}") if not m.startswith(".")]
    if not markers:
        return []
    return (read_text_file(spark, f"{root.rstrip('/')}/{PUBLISHED}/{max(markers)}") or "").split()


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published tables, staging included, as DataFrames."""
    build_ids = current_builds(spark, root)
    if not build_ids:
        raise FileNotFoundError(f"no warehouse published under {root}")
    return _read_builds(spark, root, build_ids)


def _read_builds(spark: SparkSession, root: str, build_ids: Sequence[str]) -> dict[str, DataFrame]:
    tables = _stored_tables(spark, root, build_ids)
    return tables | sale_tables(tables.pop(RESOLVED_SALES))


def _stored_tables(spark: SparkSession, root: str, build_ids: Sequence[str]) -> dict[str, DataFrame]:
    """The tables as they are written: staging, the dimensions and all resolved sales."""
    folders = [f"{root.rstrip('/')}/builds/{build_id}" for build_id in build_ids]
    staged = []
    for folder in folders:
        ingested = SegmentedTable(spark, f"{folder}/{INGESTED_STAGING}")
        segments = [f"{ingested.segments_dir}/{name}" for name in ingested.committed_segments()]
        staged += segments or [f"{folder}/{STAGING_TABLE}"]
    tables = {STAGING_TABLE: spark.read.schema(STAGING_SCHEMA).parquet(*staged)}
    for name in BUILD_ORDER:
        tables[name] = spark.read.parquet(*[f"{folder}/{name}" for folder in folders])
    return tables | {RESOLVED_SALES: spark.read.parquet(*[f"{folder}/{RESOLVED_SALES}" for folder in folders])}


def build_warehouse(
    spark: SparkSession,
    staging: DataFrame,
    root: str,
    build_id: str | None = None,
    staging_stored: bool = False,
) -> dict[str, DataFrame]:
    """Builds staging, ten dimensions and the fact into a new build folder, checks, publishes.

    ``staging_stored`` says the records already sit in this build's folder (as the CSV ingest
    leaves them), so they are not copied again. Raises BuildCheckFailed (publishing nothing)
    on any violation; conversion failures of bad text surface as Spark errors from the writes
    and publish nothing either.
    """
    build_id = build_id or uuid.uuid4().hex
    writer = TableWriter(spark, f"{root.rstrip('/')}/builds/{build_id}")
    stored_staging = staging if staging_stored else writer(STAGING_TABLE, conform_staging(staging))
    # The bounds check reads only staging, so it runs while the tables are built.
    with ThreadPoolExecutor(max_workers=1) as pool:
        bounds = pool.submit(lambda: check_bounds(stored_staging).count())
        tables = build_model(stored_staging, writer)
        violations = run_checks(tables, None)
        violations["check_bounds"] = bounds.result()
    if any(violations.values()):
        raise BuildCheckFailed(violations)
    publish(spark, root, [build_id])
    return {STAGING_TABLE: stored_staging, **tables}


def build_from_files(
    spark: SparkSession, files: Sequence[tuple[int, str]], root: str, build_id: str | None = None
) -> dict[str, DataFrame]:
    """The whole job from delivered CSV files: ingest into this build's staging, then build.

    ``files`` lists (file_no, path) pairs; files load in ascending file_no. A malformed record
    fails the ingest, so nothing is built or published.
    """
    build_id = build_id or uuid.uuid4().hex
    ingest_root = f"{root.rstrip('/')}/builds/{build_id}/{INGESTED_STAGING}"
    staged = csv_ingest(spark, ingest_root, files)
    return build_warehouse(spark, staged, root, build_id, staging_stored=True)


def append_to_warehouse(
    spark: SparkSession, new_staging: DataFrame, root: str, build_id: str | None = None
) -> dict[str, DataFrame]:
    """Appends a later delivery to the published warehouse and returns the whole of it.

    Only new rows are written: the records, the members whose natural key is new and the sales that
    resolve. They are checked and then published together with the builds before them, so
    readers switch over at once.
    """
    before = current_builds(spark, root)
    previous = read_published(spark, root)
    build_id = build_id or uuid.uuid4().hex
    writer = TableWriter(spark, f"{root.rstrip('/')}/builds/{build_id}")
    staging = writer(STAGING_TABLE, conform_staging(new_staging))
    added = added_rows(previous, staging, writer)
    whole = {name: previous[name].unionByName(added[name]) for name in WAREHOUSE_TABLES}
    # New members have new keys and ids by the way they are chosen. A sale's id is its record's
    # position, so a file that is delivered again meets stored sales in its own range of positions.
    span = added["fact_sales"].agg(F.min("sale_id").alias("first"), F.max("sale_id").alias("last")).first()
    met = previous["fact_sales"].where(F.col("sale_id").between(span["first"], span["last"]))
    violations = run_checks(added, staging, whole)
    violations["repeated_sales"] = met.join(added["fact_sales"].select("sale_id"), "sale_id", "left_semi").count()
    if any(violations.values()):
        raise BuildCheckFailed(violations)
    publish(spark, root, [*before, build_id])
    return read_published(spark, root)


class WarehouseChanged(RuntimeError):
    """Another job published the warehouse while this one was at work; run it again."""


def _publish_instead(spark: SparkSession, root: str, before: Sequence[str], build_id: str) -> dict[str, DataFrame]:
    """Makes one whole build current in place of those that it was made from."""
    if current_builds(spark, root) != list(before):
        raise WarehouseChanged(root)
    publish(spark, root, [build_id])
    return read_published(spark, root)


def compact_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Gathers the folders that appends left into one build with the same rows and ids.

    Files have about ``FILE_BYTES``, whatever the number of deliveries. Readers see the folders
    until the new build is complete. A warehouse of a single build stays as it is.
    """
    before = current_builds(spark, root)
    if len(before) < 2:
        return read_published(spark, root)
    build_id = uuid.uuid4().hex
    writer = TableWriter(spark, f"{root.rstrip('/')}/builds/{build_id}")
    stored = _stored_tables(spark, root, before)

    def gather(name: str) -> DataFrame:
        size = sum(stored_bytes(spark, folder) for folder in {path.rsplit("/", 1)[0] for path in stored[name].inputFiles()})
        return writer(name, stored[name].coalesce(max(1, size // FILE_BYTES)))

    run_concurrently(gather, list(stored))
    return _publish_instead(spark, root, before, build_id)


def withdraw_file(spark: SparkSession, root: str, file_no: int) -> dict[str, DataFrame]:
    """Takes a delivered file back out of the published warehouse, which then equals a build without it.

    Only members that the file names can change: each is taken anew from the remaining records, keeps
    its id, or vanishes together with the sales that need it. All else is copied into the new build,
    which is checked and then published at once. A file that isn't there changes nothing.
    """
    before = current_builds(spark, root)
    stored = _stored_tables(spark, root, before)
    of_file = F.col("file_no").eqNullSafe(F.lit(file_no))
    withdrawn = stored[STAGING_TABLE].where(of_file)
    if withdrawn.isEmpty():
        return read_published(spark, root)
    build_id = uuid.uuid4().hex
    writer = TableWriter(spark, f"{root.rstrip('/')}/builds/{build_id}")
    staging = writer(STAGING_TABLE, stored[STAGING_TABLE].where(~of_file))
    tables: dict[str, DataFrame] = {}

    def remaining(name: str) -> tuple[str, DataFrame]:
        spec = DIMENSIONS[name]
        named = dimension_members(spec, withdrawn, stored).select(*[F.col(k).alias(f"_named_{k}") for k in spec.keys])
        untouched = stored[name].join(named, same_values(stored[name], spec.keys, named, "_named_"), "left_anti")
        ids = stored[name].select(spec.id_col, *[F.col(k).alias(f"_old_{k}") for k in spec.keys])
        anew = dimension_members(spec, staging, tables, named_in=withdrawn)
        anew = anew.join(ids, same_values(anew, spec.keys, ids, "_old_"))
        return name, writer(name, untouched.select(*spec.columns()).unionByName(anew.select(*spec.columns())))

    for level in build_levels(BUILD_ORDER):
        tables.update(run_concurrently(remaining, level))
    gone = {
        name: stored[f"dim_{name}"].join(tables[f"dim_{name}"], f"{name}_id", "left_anti").select(f"{name}_id") for name in SALE_LOOKUPS
    }
    sales = stored[RESOLVED_SALES].where(~source_position("sale_id")[0].eqNullSafe(F.lit(file_no)))
    tables |= sale_tables(writer(RESOLVED_SALES, without_members(sales, gone)))
    violations = run_checks(tables, staging)
    if any(violations.values()):
        raise BuildCheckFailed(violations)
    return _publish_instead(spark, root, before, build_id)


def added_rows(previous: Mapping[str, DataFrame], staging: DataFrame, writer: TableWriter) -> dict[str, DataFrame]:
    """What new records add to each warehouse table, and those of them that don't load.

    Each dimension gains only members whose natural key is new (NULL matching NULL in optional key
    parts), numbered after the current largest id, so existing members and ids never change.
    """
    added: dict[str, DataFrame] = {}
    whole: dict[str, DataFrame] = {}

    def add_members(name: str) -> tuple[str, DataFrame]:
        members = dimension_members(DIMENSIONS[name], staging, whole)
        return name, writer(name, new_members(previous[name], members, name))

    for level in build_levels(BUILD_ORDER):
        for name, rows in run_concurrently(add_members, level):
            added[name] = rows
            whole[name] = previous[name].unionByName(rows)
    return added | sale_tables(writer(RESOLVED_SALES, resolve_sales(staging, whole)))


def insert_if_absent(existing: DataFrame, members: DataFrame, table: str) -> DataFrame:
    """The dimension after inserting members whose key is new; existing rows stay as they are.

    New ids continue after the largest existing id. Keys are compared exactly, NULL matching
    NULL in optional parts; running it again with the same members adds nothing.
    """
    spec = DIMENSIONS[table]
    return existing.select(*spec.columns()).unionByName(new_members(existing, members, table))


def new_members(existing: DataFrame, members: DataFrame, table: str) -> DataFrame:
    """Members whose key the existing dimension lacks, numbered after its largest id."""
    spec = DIMENSIONS[table]
    key_cond = None
    existing_keys = existing.select(*[F.col(k).alias(f"_old_{k}") for k in spec.keys])
    for k in spec.keys:
        part = members[k].eqNullSafe(existing_keys[f"_old_{k}"]) if k in spec.optional_keys else (
            members[k] == existing_keys[f"_old_{k}"]
        )
        key_cond = part if key_cond is None else key_cond & part
    fresh = members.join(existing_keys, key_cond, "left_anti")
    top = existing.agg(F.max(spec.id_col).alias("m")).first()["m"]
    start = (top or 0) + 1
    return number_members(spec, fresh, start)


__all__ = [
    "BuildCheckFailed", "TableWriter", "added_rows", "append_to_warehouse", "build_warehouse", "compact_warehouse",
    "conform_staging", "current_builds", "insert_if_absent", "publish", "read_published", "run_checks", "withdraw_file", "WAREHOUSE_TABLES",
]
