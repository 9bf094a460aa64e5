"""From raw documents to token files: the steps that prepare a training corpus, in order.

Each stage takes the documents that the stage before kept and returns those that it keeps, with the
columns of the documents table; the last one returns what it wrote. ``run`` writes every stage's
documents to the shared work folder, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowfold.llm.decontamination import decontaminate
from snowfold.llm.mixing import mixed_documents
from snowfold.llm.queries import table, tokenizer
from snowfold.llm.similar_documents import keep_one_of_each
from snowfold.llm.tables import stored
from snowfold.llm.token_files import read_documents, write_token_files
from snowfold.llm.toxicity import fit, score_toxicity
from snowfold.session import work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents whose toxicity is 0.5 or more; texts that are null or empty stay."""
    scored = score_toxicity(docs, fit(docs, table(spark, sf_dir, "labels")), column="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group that shares three quarters of its shingles.

    Of rows that are repeated in full one stays; documents without words resemble no other.
    """
    return keep_one_of_each(docs)


def remove_benchmark_overlaps(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that hold a passage of a benchmark item; items of under six words reject none."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and samples documents until the sources have their target weights; rows without a source are one."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the corpus as flat token files and returns what they hold of each document.

    A text that is null or empty holds the end id alone.
    """
    folder = work_dir(spark, "corpus")
    write_token_files(docs, folder, tokenizer("word_bpe_49k.json"), end_id=1)
    return read_documents(spark, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("benchmark overlaps", remove_benchmark_overlaps),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
