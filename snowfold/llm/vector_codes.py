"""Vectors compressed to one byte for each quarter, by codebooks that all vectors train.

Components become whole numbers, so the codebooks and errors are the same on every cluster. Training
works on distinct parts with their counts: each task walks a trie of its parts and returns sums per
entry, which are all that leaves it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowfold.llm.encoding import small_batches
from snowfold.llm.part_trie import integers, nearest_entries
from snowfold.llm.tables import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BATCH = 10_000

#: Codebooks by part: entries of whole components.
Books = list[list[list[int]]]


def _quarters(column: pa.Array) -> np.ndarray:
    """(part, vector, component): floor(1024 * x) as doubles; a length that four doesn't divide is filled with zeros."""
    vectors = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64))
    vectors = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % PARTS)))
    return vectors.reshape(len(column), PARTS, -1).transpose(1, 0, 2)


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, and the number of its distinct row for every row."""
    order = np.lexsort(parts.T[::-1])
    new = np.concatenate(([True], (parts[order[1:]] != parts[order[:-1]]).any(axis=1)))
    number = np.empty(len(parts), np.int64)
    number[order] = np.cumsum(new) - 1
    return parts[order[new]], number


def _nearest(parts: np.ndarray, book: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(entry, squared distance, whole components) of distinct sorted parts."""
    largest = max(float(np.abs(parts).max()), max(abs(x) for entry in book for x in entry))
    whole = integers(parts, largest, parts.shape[1])
    entries, distances = nearest_entries(whole, np.array(book, whole.dtype))
    return entries, distances, whole


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, vector, n): the distinct parts of each batch of vectors."""
    for batch in small_batches(batches, BATCH):
        for part, rows in enumerate(_quarters(batch.column(0))):
            distinct, number = _distinct(rows)
            ends = np.arange(len(distinct) + 1, dtype=np.int32) * distinct.shape[1]
            columns = [np.full(len(distinct), part, np.int32), pa.ListArray.from_arrays(ends, distinct.ravel()), np.bincount(number)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "vector", "n"])


def _sums(batches: Iterator[pa.RecordBatch], books: Books) -> Iterator[pa.RecordBatch]:
    """(part, entry, n, total): how many parts an entry is nearest to, and the sums of their components as text."""
    counts = np.zeros((PARTS, ENTRIES), np.int64)
    totals = np.zeros((PARTS, ENTRIES, len(books[0][0])), object)
    for batch in small_batches(batches, BATCH):
        numbers, times = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        vectors = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
        for part in np.unique(numbers):
            own = numbers == part
            entries, _, whole = _nearest(vectors[own], books[part])
            # Sums of a batch stay exact as 64-bit integers unless components or counts are huge.
            exact = np.int64 if whole.dtype != object and float(np.abs(vectors[own]).max()) * float(times[own].sum()) < 1 << 62 else object
            weighted = np.zeros(totals.shape[1:], exact)
            np.add.at(weighted, entries, whole.astype(exact) * times[own].astype(exact)[:, None])
            np.add.at(counts[part], entries, times[own])
            totals[part] += weighted
    part, entry = np.nonzero(counts)
    rows = [[str(x) for x in total] for total in totals[part, entry]]
    columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(rows, pa.list_(pa.string()))]
    yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "total"])


def _merge(rows: pa.Table) -> pa.Table:
    """The sums of one entry over all tasks."""
    total = [str(sum(map(int, column))) for column in zip(*rows.column("total").to_pylist(), strict=True)]
    n = sum(rows.column("n").to_pylist())
    return pa.table({"part": rows.column("part")[:1], "entry": rows.column("entry")[:1], "n": [n], "total": pa.array([total], pa.list_(pa.string()))})


def train(parts: DataFrame, books: Books) -> Books:
    """Moves every entry to the floor of the mean of the parts that are nearest to it; others stay."""
    schema = "part int, entry int, n long, total array<string>"
    # A row for each entry of each codebook at most.
    for row in parts.mapInArrow(partial(_sums, books=books), schema).groupBy("part", "entry").applyInArrow(_merge, schema).collect():
        books[row.part][row.entry] = [int(x) // row.n for x in row.total]
    return books


def _encode(batches: Iterator[pa.RecordBatch], books: Books) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, BATCH):
        codes, errors = np.zeros((batch.num_rows, PARTS), np.uint8), np.zeros(batch.num_rows, object)
        for part, rows in enumerate(_quarters(batch.column(2))):
            distinct, number = _distinct(rows)
            entries, distances, _ = _nearest(distinct, books[part])
            codes[:, part] = entries[number]
            errors += distances.astype(object)[number]
        found = [pa.array([c.tobytes().hex() for c in codes]), pa.array([e if e < 1 << 63 else None for e in errors], pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *found], ["k", "label", "code", "error"])


def compress(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, code, error, label_error, codebooks_sha256) of every usable vector.

    ``code`` has two hexadecimal digits for each quarter, ``error`` is the squared distance from the
    vector to its entries and ``label_error`` the sum of these over the vector's label. Vectors
    that are null or empty, hold a null or non-finite component or differ in length from the first
    one take no part. Repeated rows count each time; null labels are one label. An error or
    sum that no long holds is null, and such an error is left out of its label's sum.
    """
    value = F.col(vector).cast("array<double>")
    given = vectors.select(F.col(key).alias("k"), F.col(label).alias("label"), value.alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda x: F.coalesce(F.abs(x * SCALE) < float("inf"), F.lit(False)))
    )
    first = given.orderBy(F.col("k").asc_nulls_last(), "v").limit(1).collect()
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema.fields}
    schema = f"k {kinds[key]}, label {kinds[label]}, code string, error long"
    if not first:
        encoded, digest = vectors.sparkSession.createDataFrame([], schema), ""
    else:
        given = given.where(F.size("v") == len(first[0].v))
        seeds = given.orderBy(F.col("k").asc_nulls_last(), "v").limit(ENTRIES).select("v").toArrow().column(0).combine_chunks()
        books = [[[int(x) for x in entry] for entry in part] for part in _quarters(seeds)]
        parts = given.select("v").mapInArrow(_split, "part int, vector array<double>, n long").groupBy("part", "vector").agg(F.sum("n").alias("n"))
        # Neighbours in this order share the beginnings of their trie.
        parts = stored(parts.repartitionByRange("part", "vector").sortWithinPartitions("part", "vector"), "vector-parts")
        for _ in range(ROUNDS):
            books = train(parts, books)
        digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
        encoded = stored(given.mapInArrow(partial(_encode, books=books), schema), "vector-codes")
    sums = encoded.groupBy(F.col("label").alias("of")).agg(F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long").alias("label_error"))
    return encoded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("k").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
