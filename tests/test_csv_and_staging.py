"""CSV reading rules and the segmented staging table. File contents are made up for the tests."""

from __future__ import annotations

import gzip
import os

import pytest

from snowfold.schema import STAGING_TEXT_COLUMNS
from snowfold.sources import staging

HEADER = ",".join(STAGING_TEXT_COLUMNS)


def csv_line(values: dict[str, str]) -> str:
    """A record with the given raw (already quoted where wanted) fields; others are plain text."""
    return ",".join(values.get(c, f"v{i}") for i, c in enumerate(STAGING_TEXT_COLUMNS))


def write(folder, name, *lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")
    return path


def test_failed_ingest_publishes_no_segment(spark, scratch_dir):
    path = write(scratch_dir, "short.csv", ",".join(["x"] * 49))
    root = os.path.join(scratch_dir, "staging")
    with pytest.raises(Exception):
        staging.csv_ingest(spark, root, [(1, path)])
    assert staging.SegmentedTable(spark, root).committed_segments() == []


def test_append_keeps_rows_and_repeats(spark, scratch_dir):
    root = os.path.join(scratch_dir, "staging")
    a = write(scratch_dir, "a.csv", csv_line({}))
    b = write(scratch_dir, "b.csv", csv_line({}), csv_line({}))
    staging.staging_append(spark, root, [(1, a)])
    out = staging.staging_append(spark, root, [(2, b)])
    assert sorted((r["file_no"], r["line_no"]) for r in out.collect()) == [(1, 1), (2, 1), (2, 2)]


GOOD = csv_line({"customer_first_name": '"a ""b"", c\nd"', "customer_last_name": ""})
