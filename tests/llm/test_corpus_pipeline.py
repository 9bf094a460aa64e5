"""The whole pipeline on a small made-up corpus, whose insults are mild and invented."""

from __future__ import annotations

import pytest

import corpus_pipeline
from snowfold.llm.decontamination import decontaminate
from tests.llm.test_text_operators import prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, component int, score double"


def save(spark, folder, documents):
    spark.createDataFrame([(i, t, "en", s, len(t or ""), 1, 2.0) for i, t, s in documents], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, prose(9000, 16)), (2, "the"), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark, scratch_dir):
    documents = [(i, prose(i, 40) + (" you blockhead" if i % 4 == 0 else "") + " the " + prose(i + 1000, 20), "abc"[i % 3]) for i in range(400)]
    copies = [(1000 + i, documents[1][1] + " end" * (i % 2), "a") for i in range(5)]
    leaks = [(2000, prose(1, 30) + " " + prose(9000, 16) + " " + prose(2, 30), "b")]
    odd = [(3000, None, None), (3001, "", "a"), (None, prose(7000, 50), "c"), (3002, prose(7001, 50), None)]
    folder = save(spark, scratch_dir, [*documents, *copies, *leaks, *odd])
    found = corpus_pipeline.run(spark, folder)
    rows = found.orderBy("start").collect()
    kept = {r.doc_id for r in rows}
    assert not any(k is not None and k < 400 and k % 4 == 0 for k in kept)
    assert len(kept & {1, *range(1000, 1005)}) <= 1 and 2000 not in kept and len(kept) > 250
    assert rows[0].start == 0 and all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))


def test_no_documents(spark, scratch_dir):
    assert corpus_pipeline.run(spark, save(spark, scratch_dir, [])).count() == 0


@pytest.mark.parametrize(("least_words", "left"), [(6, {1, 2}), (2, {2})])
def test_short_items_remove_nothing_unless_asked(spark, least_words, left):
    docs = spark.createDataFrame([(1, "so it is said"), (2, "other words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "it is")], "item_id long, text string")
    assert {r.doc_id for r in decontaminate(docs, items, least_words=least_words).collect()} == left
