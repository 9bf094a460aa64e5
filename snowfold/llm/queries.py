"""The text operators over the tables of one folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowfold.llm.decontamination import find_overlaps
from snowfold.llm.encoding import tokenizer_json
from snowfold.llm.fingerprints import fingerprint_groups
from snowfold.llm.manifest import build_manifest, fold, leaf_hash
from snowfold.llm.mixing import mix
from snowfold.llm.page_text import extract_main_text
from snowfold.llm.personal_data import find_personal_data
from snowfold.llm.similar_documents import similar_groups
from snowfold.llm.token_counts import count_tokens
from snowfold.llm.token_files import read_documents, write_token_files
from snowfold.llm.toxicity import fit, is_held_out, score_toxicity
from snowfold.llm.vector_codes import compress
from snowfold.llm.vector_search import top_products
from snowfold.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as flat token files and returns what the files say of each."""
    path = work_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=1)
    return read_documents(spark, path)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is above 1,024 tokens."""
    return count_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when sources are mixed 5 : 2 : 1 to 150% of all words."""
    return mix(table(spark, folder, "documents")).drop("copies", "row_hash")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all other vectors."""
    vectors = table(spark, folder, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by a model that never saw the held-out fifth of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit(docs, table(spark, folder, "labels")))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return find_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of texts that it shares three quarters of its shingles with."""
    return similar_groups(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of fingerprints within four bits of each other."""
    return fingerprint_groups(table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and proof in a Merkle tree, checked against a copy in which a seventh of them was altered."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = table(spark, folder, "documents").select(*columns).withColumn("leaf", leaf_hash(columns))
    longer = (F.col("n_chars").cast("decimal(20,0)") + 1).cast("decimal(20,0)")
    altered = leaf_hash([longer if c == "n_chars" else c for c in columns])
    is_altered = F.col("n_chars").isNotNull() & (F.crc32(F.col("doc_id").cast("string")) % 7 == 0)
    hashed = docs.select("doc_id", "lang", "leaf", F.when(is_altered, altered).otherwise(F.col("leaf")).alias("present"))
    proofs = build_manifest(hashed, key="doc_id", group="lang", leaf="leaf", present="present")
    siblings = F.array_join(F.flatten(F.transform("steps", lambda s: F.array(s.left, s.right))), "")
    folded = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold("present", "steps").alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four bytes, with its error and that of its label."""
    return compress(table(spark, folder, "embeddings"))
