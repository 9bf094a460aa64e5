"""Idempotent micro-batch sinks on top of segmented Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from snowfold.sources.staging import SegmentedTable

# Segments that a table gathers before they are merged.
MERGED_SEGMENTS = 50


def epoch_segment(epoch_id: int) -> str:
    return f"epoch-{epoch_id:012d}"


def append_once(table: SegmentedTable, epoch_id: int, build: Callable[[], DataFrame]) -> bool:
    """Appends ``build()`` as the epoch's segment unless that epoch already committed one.

    A micro-batch replayed after a restart thus neither doubles nor loses its rows. Returns
    whether anything was written.
    """
    name = epoch_segment(epoch_id)
    if table.has_segment(f"{name}-"):
        return False
    table.append(build(), f"{name}-{_attempt()}")
    return True


def merge_before(
    table: SegmentedTable, epoch_id: int, segments: int = MERGED_SEGMENTS, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> bool:
    """Merges a table of many segments before an epoch writes to it, so that micro-batches stay equally fast.

    A replayed epoch, which may have written its segment, leaves the table as it is.
    """
    if table.has_segment(f"{epoch_segment(epoch_id)}-") or len(table.committed_segments()) < segments:
        return False
    table.merge(keep)
    return True


def _attempt() -> str:
    return uuid.uuid4().hex[:8]
