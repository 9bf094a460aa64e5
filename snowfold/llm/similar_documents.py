"""Documents that share most of their word shingles, joined exactly and grouped by their links.

Texts with the same set of shingles are one node from the start. Nodes that could be similar meet
in blocks: two sets with the required similarity have one of 32 block keys in common but for a
chance below one in ten million. A count-vector R-tree searches each block, and the groups that it
leaves are checked shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowfold.llm.components import connected_components, from_smallest
from snowfold.llm.count_tree import FULL, GROUPS, enough, most_shared, spanning_links
from snowfold.llm.encoding import worker_cache
from snowfold.llm.tables import membership_filter, might_hold, stored

WORDS = 5
PERCENT = 75
BANDS, ROWS = 32, 3
#: Members of a block or group that one task takes; larger ones are dealt out in pairs of parts.
BLOCK_MEMBERS = 200_000
GROUP_MEMBERS = 20_000
#: Shingles of a group that one task takes, as many as its texts have words; long texts make smaller parts.
GROUP_SHINGLES = 10_000_000
#: Bytes of small groups that are checked at once.
HELD_BYTES = 64 << 20
CACHE_WORDS = 300_000

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.Generator(np.random.PCG64(7))
_MASKS = _random.integers(0, 2**64, BANDS * ROWS, np.uint64)
_FACTORS = _random.integers(0, 2**64, BANDS * ROWS, np.uint64) | np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _PRIME
    return (values ^ (values >> np.uint64(29))) * _PRIME


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts in a row, and how many each text has.

    Words are separated by ASCII white space and lower-cased in A-Z alone. A text with fewer than
    five words has one shingle of all of them; without words it has none.
    """
    hashes = worker_cache("words").setdefault("hashes", _WordHashes())
    sets = []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        w = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        width = min(WORDS, len(w))
        count = len(w) - width + 1 if width else 0
        shingles = np.full(count, width, np.uint64)
        for i in range(width):
            shingles = shingles * _PRIME + w[i : i + count]
        sets.append(np.unique(_mix(shingles)))
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.array([len(s) for s in sets], np.int64)


def count_points(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Every set's group sizes as bytes."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    groups = (shingles >> np.uint64(64 - 5)).astype(np.int64)
    counts = np.bincount(owner * GROUPS + groups, minlength=len(sizes) * GROUPS).reshape(-1, GROUPS)
    counts[(counts >= FULL).any(axis=1)] = FULL
    return counts.astype(np.uint8)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(k, row_hash, size, node, bands, point) of (k, row_hash, text)."""
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            shingles, sizes = shingle_sets(batch.column(2).to_pylist())
            some = np.flatnonzero(sizes)
            starts = np.concatenate(([0], np.cumsum(sizes[some])[:-1])).astype(np.int64)
            node = np.zeros(len(sizes), np.uint64)
            bands = np.zeros((len(sizes), BANDS), np.uint64)
            if len(some):
                node[some] = _mix(np.add.reduceat(_mix(shingles), starts) + sizes[some].astype(np.uint64))
                for band in range(BANDS):
                    key = np.full(len(some), band, np.uint64)
                    for i in range(band * ROWS, band * ROWS + ROWS):
                        key = key * _PRIME + np.minimum.reduceat((shingles ^ _MASKS[i]) * _FACTORS[i], starts)
                    bands[some, band] = _mix(key)
            points = count_points(shingles, sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(sizes),
                    pa.array(node.view(np.int64), mask=sizes == 0),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
                    pa.array([p.tobytes() for p in points], pa.binary()),
                ],
                ["k", "row_hash", "size", "node", "bands", "point"],
            )


def _grouped(batches: Iterator[pa.RecordBatch], most: int = 200_000) -> Iterator[pa.Table]:
    """Whole groups of rows with the same first column, of sorted rows; many small groups at once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < most and sum(b.nbytes for b in held) < HELD_BYTES:
            continue
        last = batch.column(0)[-1]
        if held[0].column(0)[0] != last:
            rows = pa.Table.from_batches(held).combine_chunks()
            keys = rows.column(0).to_numpy()
            cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
            yield rows.slice(0, cut)
            held = rows.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _points(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, GROUPS)


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between nodes of a block that may be similar; rows are (block, node, size, point), sorted by the first two."""
    for rows in _grouped(batches):
        keys, nodes, sizes = (rows.column(i).to_numpy() for i in range(3))
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        starts = np.flatnonzero(new)
        members = np.diff(np.append(starts, len(keys)))
        shared_rows = np.flatnonzero(np.repeat(members > 1, members))
        if not len(shared_rows):
            continue
        first = np.repeat(starts, members)
        points = _points(rows.column(3).take(pa.array(shared_rows)))
        place = np.full(len(keys), -1)
        place[shared_rows] = np.arange(len(shared_rows))
        a, b = first[shared_rows], shared_rows
        fits = enough(most_shared(points, points[place[a]], sizes[b], sizes[a]), sizes[b], sizes[a], PERCENT)
        # Where a member can't be similar to the first one, the tree searches the whole block.
        mixed = np.unique(a[~fits])
        plain = fits & (a != b) & ~np.isin(a, mixed)
        left, right = [nodes[a[plain]]], [nodes[b[plain]]]
        for start, count in zip(mixed, members[np.searchsorted(starts, mixed)], strict=True):
            block = slice(start, start + count)
            x, y = spanning_links(points[place[start] : place[start] + count], sizes[block], PERCENT)
            least, others = from_smallest(nodes[block][x], nodes[block][y])
            left.append(least)
            right.append(others)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])


def _check_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between similar nodes, by their whole sets; rows are (group, node, text)."""
    for rows in _grouped(batches, 5_000):
        keys, nodes = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        starts = np.append(np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))), len(keys))
        left, right = [], []
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            if end - start < 2:
                continue
            shingles, sizes = shingle_sets(rows.column(2).slice(start, end - start).to_pylist())
            ends = np.cumsum(sizes)

            def shared(one: int, others: np.ndarray, shingles=shingles, sizes=sizes, ends=ends) -> np.ndarray:
                own = shingles[ends[one] - sizes[one] : ends[one]]
                counts = sizes[others]
                places = np.arange(counts.sum()) + np.repeat(ends[others] - np.cumsum(counts), counts)
                values = shingles[places]
                found = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
                return np.add.reduceat(found, np.concatenate(([0], np.cumsum(counts)[:-1])), dtype=np.int64)

            x, y = spanning_links(count_points(shingles, sizes), sizes, PERCENT, shared)
            least, others = from_smallest(nodes[start:end][x], nodes[start:end][y])
            left.append(least)
            right.append(others)
        if left:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])


def _dealt(rows: DataFrame, group: str, parts: DataFrame) -> DataFrame:
    """Rows with a hashed ``cell``; groups in ``parts`` (group, parts) get a cell for each pair of parts.

    Any two members of a group meet in some cell, and no cell holds more than two parts.
    """
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other)),
    )
    cells = F.when(F.col("parts") > 1, pairs).otherwise(F.array(F.col(group)))
    return rows.join(parts, group, "left").withColumn("cell", F.explode(cells)).drop("parts", group)


def linked_groups(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(k, row_hash, size, component) of every document; ``component`` is a hash of its group, null without words."""
    kind = docs.schema[key].dataType.simpleString()
    given = docs.select(F.col(key).alias("k"), F.xxhash64(F.col(key), F.col(text)).alias("row_hash"), F.col(text).alias("t"))
    schema = f"k {kind}, row_hash long, size long, node long, bands array<long>, point binary"
    sketches = stored(given.mapInArrow(_sketch, schema), "sketches")

    nodes = sketches.where("node is not null").dropDuplicates(["node"]).select("node", "row_hash", "size", "point", F.explode("bands").alias("band"))
    # One node in 64 shows which blocks are large; how often a block is split changes no result.
    heavy = (
        sketches.where("node is not null and pmod(node, 64) = 0").select("node", "bands").distinct()
        .select(F.explode("bands").alias("band")).groupBy("band").count()
        .select("band", F.ceil(F.col("count") * 64 / BLOCK_MEMBERS).alias("parts")).where("parts > 1")
    )
    blocks = _dealt(nodes.drop("row_hash"), "band", heavy).select("cell", "node", "size", "point")
    candidates = blocks.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(_search_blocks, "a long, b long")
    groups = stored(connected_components(candidates), "groups")

    # Every node of a group is represented by one row, whose text is read again.
    members = stored(
        sketches.join(groups, "node").groupBy("node").agg(F.min("row_hash").alias("row_hash"), F.first("component").alias("component"), F.first("size").alias("size")), "members"
    )
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / GROUP_MEMBERS, F.sum("size") / GROUP_SHINGLES))
    large = members.groupBy("component").agg(parts.alias("parts")).where("parts > 1")
    texts = (
        might_hold(given.select("row_hash", "t"), F.col("row_hash"), membership_filter(F.col("row_hash"), members))
        .join(members, "row_hash").select("component", "node", "t")
    )
    checked = _dealt(texts, "component", large).select("cell", "node", "t").repartition("cell").sortWithinPartitions("cell")
    links = connected_components(checked.mapInArrow(_check_groups, "a long, b long"))

    return sketches.join(links, "node", "left").select("k", "row_hash", "size", F.coalesce("component", "node").alias("component"))


def similar_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, row_hash, n_shingles, component_id) of every document.

    Documents link when they share at least 75% of the union of their five-word shingles;
    ``component_id`` is the smallest key that links reach. Documents without words link with
    nothing. Repeated rows and rows with a repeated key are documents like others; null keys take
    part, and a group of nothing else has a null id. ``row_hash`` tells rows with the same key
    apart.
    """
    linked = linked_groups(docs, key, text)
    smallest = linked.where("component is not null").groupBy("component").agg(F.min("k").alias("smallest"))
    return linked.join(smallest, "component", "left").select(
        F.col("k").alias(key), "row_hash", F.col("size").alias("n_shingles"), F.when(F.col("component").isNull(), F.col("k")).otherwise(F.col("smallest")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest key of every group, with all its columns.

    Documents without words are groups of their own. A row that is repeated in full stays once.
    """
    # Keys may be null or repeated, so groups are told apart by their hash.
    own = F.when(F.col("component").isNull(), F.col("row_hash"))
    kept = linked_groups(docs, key, text).groupBy("component", own).agg(F.min(F.struct(F.col("k").isNull(), F.col("k"), F.col("row_hash"))).alias("least"))
    kept = kept.select(F.col("least.row_hash").alias("_row"))
    marked = docs.withColumn("_row", F.xxhash64(F.col(key), F.col(text)))
    return marked.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
