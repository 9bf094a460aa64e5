"""Documents as flat files of token ids that a trainer can map into memory.

A folder holds shards in document order. A shard is one file:

* the token ids of its documents in a row, as unsigned 16-bit or 32-bit little-endian integers;
* the documents' ids (int64), a flag byte each for a missing id, and each document's end offset
  (int64, counted in tokens from the start of the shard);
* two int64: the number of documents and the width of a token id in bytes.

Spark's own writer makes the files, so they commit as a whole on any file system and a repeated
task leaves no trace. It ends each record with a fixed byte; as every record above ends with a zero
byte, that byte is given to the writer and the files hold the integers alone.
"""

from __future__ import annotations

import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowfold.llm.encoding import fill, load_tokenizer, word_encoder, worker_cache
from snowfold.llm.tables import stored

SHARD_BYTES = 16 << 20
SHARD_DOCUMENTS = 1_000_000
FOOTER = 16
BATCH_DOCUMENTS = 1000
ENDINGS = string.punctuation


def token_width(vocabulary_size: int, end_id: int) -> int:
    """Two bytes where they hold every id and leave the end id's last byte zero, else four."""
    return 2 if vocabulary_size <= 1 << 16 and end_id < 1 << 8 else 4


def words(text: str) -> list[str]:
    """A text's pieces between white space, in lower case where that surely changes no token."""
    text = text.replace("\n", " ").replace("\t", " ")
    # A final sigma depends on its neighbours, and special tokens are told by their case.
    return (text if "Σ" in text or "<|" in text else text.lower()).split(" ")


def write_token_files(
    docs: DataFrame, folder: str, definition: str, *, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Writes every document's token ids and ``end_id`` to ``folder``, in ascending order of key.

    The tokenizer (``definition`` is its JSON) must ignore case, treat white space as a mere
    separator and part letters from punctuation. A null text is empty and so holds the end id alone; null keys come first; repeated rows are written
    as often as they occur. The folder must not exist yet.
    """
    size = docs.agg(F.sum(F.octet_length(text)), F.count(F.lit(1))).first()
    shards = max(1, -(-(size[0] or 0) // SHARD_BYTES), -(-size[1] // SHARD_DOCUMENTS))
    tie = F.xxhash64(F.col(text))
    ordered = (
        docs.select(F.col(key).cast("long").alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"), tie.alias("tie"))
        .repartitionByRange(shards, "k", "tie")
        .sortWithinPartitions("k", "tie")
        .select("k", "t")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        width = token_width(tokenizer.get_vocab_size(), end_id)
        code, last = "H" if width == 2 else "I", int(end_id).to_bytes(width, "little")
        cache, word_ids = worker_cache("ids", hash(definition), width), word_encoder(tokenizer)

        def ids_of(part: list[str]) -> list[bytes]:
            # Letters have the same ids whatever punctuation follows them, and so has the punctuation.
            stems = [stem if (stem := w.rstrip(ENDINGS)).isalpha() else w for w in part]
            endings = [w[len(stem) :] for w, stem in zip(part, stems, strict=True)]
            new = list({w for some in (stems, endings) for w in some if w not in cache})
            ids = {w: array(code, i).tobytes() for w, i in zip(new, word_ids(new), strict=True)}
            found = [ids[w] if w in ids else cache[w] for w in stems]
            return [i + (ids[e] if e in ids else cache[e]) if e else i for i, e in zip(found, endings, strict=True)]

        keys, ends, end = [], [], 0
        for batch in (b.slice(at, BATCH_DOCUMENTS) for b in batches for at in range(0, b.num_rows, BATCH_DOCUMENTS)):
            split = [words(t) for t in batch.column(1).to_pylist()]
            once = fill(cache, {}, set().union(*split), ids_of)
            records = [
                b"".join([once[w] if w in once else cache[w] for w in p] if once and not once.keys().isdisjoint(p) else map(cache.__getitem__, p)) + last
                for p in split
            ]
            keys.append(batch.column(0))
            tokens = np.fromiter(map(len, records), np.int64, len(records)) // width
            ends.append(end + np.cumsum(tokens))
            end = int(ends[-1][-1]) if len(tokens) else end
            written = pa.array([r[:-1] for r in records], pa.binary())
            # The next documents' words need the memory.
            del split, records
            yield pa.RecordBatch.from_arrays([written], ["record"])
        if keys:
            ids = pa.chunked_array(keys).combine_chunks()
            index = b"".join((
                ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes(),
                ids.is_null().to_numpy(zero_copy_only=False).astype("u1").tobytes(),
                np.concatenate(ends).astype("<i8").tobytes(),
                np.array([len(ids), width], "<i8").tobytes(),
            ))
            yield pa.RecordBatch.from_arrays([pa.array([index[:-1]], pa.binary())], ["record"])

    records = ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", "\0").text(folder)


class Shard:
    """One shard's arrays over a buffer: a mapped file, or its bytes as Spark reads them."""

    def __init__(self, buffer):
        documents, width = (int(x) for x in np.frombuffer(buffer, "<i8", 2, len(buffer) - FOOTER))
        at = len(buffer) - FOOTER - 17 * documents
        self.tokens = np.frombuffer(buffer, f"<u{width}", at // width)
        self.keys = np.frombuffer(buffer, "<i8", documents, at)
        self.missing = np.frombuffer(buffer, "u1", documents, at + 8 * documents)
        self.ends = np.frombuffer(buffer, "<i8", documents, at + 9 * documents)

    @classmethod
    def mapped(cls, path: str) -> Shard:
        """A shard on a local disk, mapped into memory: only the pages that are used are read."""
        return cls(np.memmap(path, "u1", "r"))

    def document(self, i: int) -> np.ndarray:
        return self.tokens[self.ends[i - 1] if i else 0 : self.ends[i]]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files alone.

    ``start`` counts the ids of all documents before it: the offset in its shard plus the shard's
    base, which is the prefix sum over the shards before.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache("reading")
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shard = Shard(content.as_buffer())
                starts = np.concatenate(([0], shard.ends[:-1])).astype(np.int64)
                crcs = [zlib.crc32(shard.document(i).astype("<u4").tobytes()) for i in range(len(starts))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number] * len(starts), pa.int64()),
                        pa.array(shard.keys, pa.int64(), mask=shard.missing.astype(bool)),
                        pa.array(starts),
                        pa.array(shard.ends - starts, pa.int64()),
                        pa.array(crcs, pa.int64()),
                    ],
                    ["shard", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").load(folder).select(F.regexp_extract("path", r"part-(\d+)", 1).cast("long"), "content")
    read = stored(files.mapInArrow(measure, "shard long, doc_id long, start long, n_tokens long, ids_crc32 long"), "tokens")
    # One row a shard, so a single task can add them up.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = read.groupBy("shard").agg(F.sum("n_tokens").alias("held")).select(
        "shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base")
    )
    return read.join(bases, "shard").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")
