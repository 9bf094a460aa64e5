"""Token counts of documents, looked up piece by piece on the map side.

A compact table of frequent pieces and their token counts goes to every task; other pieces pass
through the worker's cache and, at first sight, the tokenizer. Nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowfold.llm.encoding import LONGEST_CACHED, fill, load_tokenizer, pieces, small_batches, worker_cache

TABLE_PIECES = 60_000
#: The most frequent pieces that a task reports, and those that it keeps count of meanwhile.
TASK_PIECES = 10_000
COUNTED_PIECES = 200_000


def _counts(tokenizer, spaced: bool):
    def encode(part: list[str]) -> list[int]:
        given = [" " + p for p in part] if spaced else part
        return [len(e.ids) for e in tokenizer.encode_batch(given, add_special_tokens=False)]

    return encode


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(piece, n): the most frequent pieces of a task's texts."""
    worker_cache("pieces")
    seen: Counter[str] = Counter()
    for batch in small_batches(batches):
        for value in batch.column(0).to_pylist():
            seen.update(islice(pieces(value), 1, None))
        if len(seen) > COUNTED_PIECES:
            # Rare pieces give way; they would not be reported.
            seen = Counter(dict(seen.most_common(COUNTED_PIECES // 4)))
    top = [(piece, n) for piece, n in seen.most_common(TASK_PIECES) if n > 1 and len(piece) <= LONGEST_CACHED]
    yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"])


def frequent_pieces(docs: DataFrame, definition: str, text: str = "text") -> dict[str, int]:
    """Token counts of the ``TABLE_PIECES`` most frequent pieces of all texts.

    Tasks count their own texts whole, and only their most frequent pieces meet in a shuffle. The
    table only saves work: a piece outside it is encoded by the worker that meets it.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _counts(load_tokenizer(definition), spaced=True)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(encode(batch.column(0).to_pylist()), pa.int32())], ["piece", "tokens"])

    counted = docs.where(F.col(text).isNotNull()).select(F.col(text)).mapInArrow(_count_pieces, "piece string, n long")
    top = counted.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(TABLE_PIECES)
    return {r.piece: r.tokens for r in top.select("piece").mapInArrow(measure, "piece string, tokens int").collect()}


def count_tokens(
    docs: DataFrame, definition: str, *, limit: int = 1024, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) of every document, as the tokenizer itself counts.

    ``definition`` is the tokenizer's JSON. No begin, end or padding tokens are added; special
    strings inside a text count as the tokenizer's default has it. A null text counts as empty,
    and repeated rows are each counted.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_pieces(docs, definition, text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tokenizer = table.value, load_tokenizer(definition)
        caches = worker_cache("counts", hash(definition))
        cache, first_cache = caches.setdefault("spaced", {}), caches.setdefault("first", {})
        spaced, plain = _counts(tokenizer, spaced=True), _counts(tokenizer, spaced=False)
        for batch in batches:
            split = [pieces(value or "") for value in batch.column(1).to_pylist()]
            firsts = [p[0] for p in split]
            once_first = fill(first_cache, {}, set(firsts), plain)
            wanted: set[str] = set()
            for p in split:
                p[0] = ""
                wanted.update(p)
            wanted.discard("")
            lookup = _Lookup(cache, fill(cache, known, wanted, spaced))
            lookup.update(known)
            lookup[""] = 0
            totals = [
                (first_cache[first] if first in first_cache else once_first[first]) + sum(map(lookup.__getitem__, p))
                for first, p in zip(firsts, split, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(totals, pa.int64())], ["k", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
    kind = docs.schema[key].dataType.simpleString()
    counted = docs.select(F.col(key), F.col(text), size).mapInArrow(count, f"k {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("k").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


class _Lookup(dict):
    """Frequent pieces first, then the worker's cache, then long pieces of this batch."""

    def __init__(self, cache: dict[str, int], once: dict[str, int]):
        super().__init__()
        self.cache, self.once = cache, once

    def __missing__(self, piece: str) -> int:
        return self.cache[piece] if piece in self.cache else self.once[piece]
