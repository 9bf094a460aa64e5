"""The append-only staging table: Parquet segments, each committed whole or not at all.

Layout::

    <root>/segments/<segment name>/part-*.parquet, _SUCCESS
    <root>/<merged-time>/segments/...      the same after a merge
    <root>/merges/<merged-time>            one marker per merge; the newest says where the segments are

A segment holds the records of one or more whole files. Spark writes ``_SUCCESS`` only after
every part of a write job is in place, so a segment without it belongs to a stopped write and
is ignored by readers. Appends never touch existing segments, which keeps earlier rows
unchanged and makes a restarted import safe: files already present in a committed segment are
skipped, and the rest are loaded again from their CSV files.

Many small segments make reading slow, so they can be merged: their rows are written once more as a
single segment in a folder of its own, and one marker file moves readers and later appends there.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowfold.schema import STAGING_SCHEMA
from snowfold.session import list_dir, path_exists, read_text_file, stored_bytes, write_text_file
from snowfold.sources.csv_files import read_csv_records

log = logging.getLogger(__name__)

SEGMENTS = "segments"
COMMITTED_MARKER = "_SUCCESS"
MERGES = "merges"
# About the size of the files that a merge writes.
FILE_BYTES = 128 << 20
# A text file beside the segments with the number of records that the first import loaded.
RECORD_COUNT = "record_count"


class SegmentedTable:
    """An append-only Parquet table made of independently committed segments."""

    def __init__(self, spark: SparkSession, root: str, schema=STAGING_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _last_merge(self) -> str | None:
        return max((m for m in list_dir(self.spark, f"{self.root}/{MERGES}") if not m.startswith(".")), default=None)

    @property
    def segments_dir(self) -> str:
        merged = self._last_merge()
        return f"{self.root}/{merged}/{SEGMENTS}" if merged else f"{self.root}/{SEGMENTS}"

    def create_if_absent(self) -> None:
        """An empty table is a folder with no committed segments."""
        if not path_exists(self.spark, self.segments_dir):
            jvm = self.spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(self.segments_dir)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    def committed_segments(self, prefix: str = "") -> list[str]:
        """Names of the committed segments; only those with the given start are looked into."""
        folder = self.segments_dir
        return [
            name for name in list_dir(self.spark, folder)
            if name.startswith(prefix) and not name.startswith((".", "_")) and path_exists(self.spark, f"{folder}/{name}/{COMMITTED_MARKER}")
        ]

    def has_segment(self, prefix: str) -> bool:
        """Whether a segment with the given start was committed, also if the last merge took it up."""
        merged = self._last_merge()
        names = (read_text_file(self.spark, f"{self.root}/{MERGES}/{merged}") or "").split("\n") if merged else []
        return any(name.startswith(prefix) for name in names) or bool(self.committed_segments(prefix))

    def read(self) -> DataFrame:
        return self.read_segments(self.committed_segments())

    def read_segments(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        folder = self.segments_dir
        return self.spark.read.schema(self.schema).parquet(*[f"{folder}/{n}" for n in names])

    def merge(self, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Writes the rows of all segments as one, without those that ``keep`` leaves out.

        Readers see the segments until the merged one is complete, and a stopped merge changes
        nothing. The only writer of the table must run it, between two appends.
        """
        names, merged = self.committed_segments(), f"merged-{time.time_ns():020d}"
        size = sum(stored_bytes(self.spark, f"{self.segments_dir}/{name}") for name in names)
        rows = keep(self.read()).coalesce(max(1, size // FILE_BYTES))
        rows.write.parquet(f"{self.root}/{merged}/{SEGMENTS}/{merged}")
        write_text_file(self.spark, f"{self.root}/{MERGES}/{merged}", "\n".join(names))

    def append(self, df: DataFrame, name: str | None = None) -> str:
        """Writes one new segment; it becomes visible only once completely written."""
        name = name or f"seg-{uuid.uuid4().hex}"
        conformed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        conformed.write.mode("errorifexists").parquet(f"{self.segments_dir}/{name}")
        return name


def _segment_name(files: Sequence[tuple[int, str]]) -> str:
    first, last = min(n for n, _ in files), max(n for n, _ in files)
    return f"files-{first:012d}-{last:012d}-{uuid.uuid4().hex[:8]}"


def loaded_file_numbers(table: SegmentedTable) -> set[int]:
    """File numbers present in committed segments (one small distinct aggregate)."""
    rows = table.read().select("file_no").distinct().collect()
    return {int(r["file_no"]) for r in rows}


def ingest_files(
    spark: SparkSession, table: SegmentedTable, files: Sequence[tuple[int, str]], files_per_segment: int = 1000
) -> int:
    """Loads files into the table in ascending file_no, each group of files as one segment.

    Returns the number of segments written. A failure leaves earlier segments committed and
    the failed group invisible.
    """
    ordered = sorted(files)
    written = 0
    for start in range(0, len(ordered), files_per_segment):
        group = ordered[start:start + files_per_segment]
        table.append(read_csv_records(spark, group), _segment_name(group))
        written += 1
    return written


def staging_append(spark: SparkSession, root: str, files: Sequence[tuple[int, str]]) -> DataFrame:
    """Appends the records of further files, creating the table if absent; no deduplication."""
    table = SegmentedTable(spark, root)
    table.create_if_absent()
    ingest_files(spark, table, files)
    return table.read()


def staging_resume(spark: SparkSession, root: str, files: Sequence[tuple[int, str]]) -> DataFrame:
    """Finishes a stopped import: loads only files absent from committed segments, in order."""
    table = SegmentedTable(spark, root)
    table.create_if_absent()
    present = loaded_file_numbers(table)
    ingest_files(spark, table, [(n, p) for n, p in files if n not in present])
    return table.read()


def csv_ingest(spark: SparkSession, root: str, files: Sequence[tuple[int, str]]) -> DataFrame:
    """Reads the ordered file list into a new staging table and returns it.

    A malformed record fails the job before the table's only segment is committed, so no
    staging table is published. The number of loaded records is left in ``<root>/record_count``.
    """
    table = SegmentedTable(spark, root)
    if table.committed_segments():
        raise FileExistsError(f"staging table already exists at {root}")
    table.append(read_csv_records(spark, files), _segment_name(files) if files else None)
    stored = table.read()
    records = stored.count()
    write_text_file(spark, f"{table.root}/{RECORD_COUNT}", str(records))
    log.info("staging at %s holds %d records from %d files", root, records, len(files))
    return stored
