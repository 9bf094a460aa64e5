"""Near copies by 64-bit fingerprints that differ in few bits.

A fingerprint takes each bit from the majority of a text's shingle hashes, so similar texts have
similar ones. To find all pairs within four bits, a fingerprint is cut into blocks of which at least
one (or two) must be equal; of two windows in the remaining bits one has two differing bits at most,
and there the codewords of a Golay code near the window are keys that both share. Fingerprints meet
by equal bits and codeword together, and are then compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowfold.llm.components import connected_components
from snowfold.llm.encoding import small_batches
from snowfold.llm.golay import WORD, near_codewords
from snowfold.llm.similar_documents import _grouped
from snowfold.llm.tables import stored

SHINGLE_WORDS = 4
DIFFERING_BITS = 4
#: Hashes whose bits are counted at once.
PART_HASHES = 100_000
#: From so many fingerprints on, two blocks must be equal: more keys for each, but far fewer chance meetings.
MANY_FINGERPRINTS = 100_000_000
#: Fingerprints with one key that one task compares; larger groups are dealt out in pairs of parts.
CELL_MEMBERS = 20_000
#: Groups up to this size are compared in columns, all groups at once.
SMALL_GROUP = 16

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None) -> int:
    """The bits set in more than half of a text's shingle hashes; zero for a text without words.

    Words are separated by ASCII white space and lower-cased in A-Z alone. Repeated shingles count
    each time, and a text of fewer than four words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))) or [b" ".join(words)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(shingles), PART_HASHES):
        part = shingles[at : at + PART_HASHES]
        hashes = np.fromiter(map(_hash, part), "<u8", len(part))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(shingles), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        found = np.fromiter(map(fingerprint, batch.column(1).to_pylist()), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["k", "fingerprint"])


def _bits(values: np.ndarray, start: int, end: int) -> np.ndarray:
    return (values >> np.uint64(start)) & np.uint64((1 << (end - start)) - 1)


def meeting_keys(prints: np.ndarray, equal_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, key) of fingerprints, so that any two within ``DIFFERING_BITS`` bits have a key in common.

    With four differing bits in ``4 + equal_blocks`` blocks, that many blocks are equal. The bits
    outside them are read as two windows.
    """
    edges = np.linspace(0, 64, DIFFERING_BITS + equal_blocks + 1).astype(int)
    blocks = list(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))
    places, keys = [], []
    for number, equal in enumerate(combinations(range(len(blocks)), equal_blocks)):
        same, rest = np.zeros_like(prints), np.zeros_like(prints)
        rest_bits = 0
        for i, (start, end) in enumerate(blocks):
            if i in equal:
                same = (same << np.uint64(end - start)) | _bits(prints, start, end)
            else:
                rest |= _bits(prints, start, end) << np.uint64(rest_bits)
                rest_bits += end - start
        middle = rest_bits // 2
        for window, (start, end) in enumerate(((0, middle), (middle, rest_bits))):
            place, codeword = near_codewords(_bits(rest, start, min(end, start + WORD)))
            places.append(place)
            keys.append((same[place].astype(np.int64) << 12 | codeword) << 5 | number * 2 + window)
    return np.concatenate(places), np.concatenate(keys)


def _keys(batches: Iterator[pa.RecordBatch], equal_blocks: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 10_000):
        prints = batch.column(0).to_numpy().view(np.uint64)
        place, keys = meeting_keys(prints, equal_blocks)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[place].view(np.int64))], ["cell", "fingerprint"])


def _spanning_links(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what chains of close fingerprints connect; each is compared with unconnected ones only."""
    waiting = prints
    while len(waiting):
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            one = queue.pop()
            close = np.bitwise_count(waiting ^ one) <= DIFFERING_BITS
            found, waiting = waiting[close], waiting[~close]
            queue.extend(found)
            yield np.full(len(found), one), found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between close fingerprints that share a cell; rows are (cell, fingerprint), sorted by cell."""
    for rows in _grouped(batches):
        cells, prints = rows.column(0).to_numpy(), rows.column(1).to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
        members = np.diff(np.append(starts, len(cells)))
        left, right = [], []
        small = np.repeat(members <= SMALL_GROUP, members)
        for apart in range(1, min(SMALL_GROUP, int(members.max()))):
            pairs = np.flatnonzero(small[:-apart] & (cells[apart:] == cells[:-apart]))
            pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + apart]) <= DIFFERING_BITS]
            left.append(prints[pairs])
            right.append(prints[pairs + apart])
        for start, count in zip(starts[members > SMALL_GROUP], members[members > SMALL_GROUP], strict=True):
            for a, b in _spanning_links(prints[start : start + count]):
                left.append(a)
                right.append(b)
        if left:
            links = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], axis=1), axis=0).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0].copy()), pa.array(links[:, 1].copy())], ["a", "b"])


def _dealt(cells: DataFrame, sample: DataFrame) -> DataFrame:
    """The rows of ``cells``, with a cell for each pair of parts where a cell is too large for one task.

    A 64th of the fingerprints shows which cells those are; how a cell is split changes no result.
    """
    large = stored(
        sample.groupBy("cell").count().select("cell", F.ceil(F.col("count") * 64 / CELL_MEMBERS).alias("parts")).where("parts > 1"), "large-cells"
    )
    if large.isEmpty():
        return cells
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other))
    )
    both = F.when(F.col("parts") > 1, pairs).otherwise(F.array("cell"))
    return cells.join(large, "cell", "left").select(F.explode(both).alias("cell"), "fingerprint")


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """(node, component) of distinct fingerprints that have others within four bits; single ones are left out."""
    equal_blocks = 1 if prints.count() < MANY_FINGERPRINTS else 2
    keys = partial(_keys, equal_blocks=equal_blocks)
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(64)) == 0)
    cells = _dealt(*(df.select("fingerprint").mapInArrow(keys, "cell long, fingerprint long") for df in (prints, sample)))
    return connected_components(cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare, "a long, b long"))


def fingerprint_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) of every document.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest key that chains of
    fingerprints within four bits reach. Texts that are null, empty or without words have the
    fingerprint zero and link like others. Repeated rows and keys are documents like others; null
    keys take part, and a group of nothing else has a null id.
    """
    kind = docs.schema[key].dataType.simpleString()
    given = docs.select(F.col(key).alias("k"), F.col(text).alias("t"))
    found = stored(given.mapInArrow(_fingerprints, f"k {kind}, fingerprint long"), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("k").alias("smallest")), "distinct-fingerprints")
    links = close_fingerprints(distinct).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(links, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    ids = grouped.join(least, "component").select("fingerprint", "component_id")
    return found.join(ids, "fingerprint").select(F.col("k").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
