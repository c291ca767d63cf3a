"""The stages fit together, on ordinary and on odd tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from branchwise.llm.queries import read
from tests.conftest import scale_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages(spark, folder):
    path = scale_dir(folder)
    docs = read(spark, path, "documents")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, path))
        assert after.columns == columns and 0 < after.count() <= docs.count()
        docs = after
    pieces = corpus_pipeline.pack_sequences(spark, docs, path)
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == ids


def test_sequences_keep_the_order_of_the_stored_documents(spark):
    # The later a file is written, the larger it is, so Spark reads the last one first.
    docs = spark.range(0, 400, 1, 4).selectExpr("id as doc_id", "repeat('word ', 3 + 4 * int(id div 100)) || uuid() as text")
    kept = corpus_pipeline.stored(docs)
    pieces = corpus_pipeline.pack_sequences(spark, kept, "").where("length = 1").orderBy("sequence_id").collect()
    ids = [r.doc_id for r in pieces]
    assert len(ids) > 100 and ids == sorted(ids)
