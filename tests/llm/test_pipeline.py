"""The document pipeline over small tables, in whole and stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline
from farelens.llm import common


def test_stages_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    docs = docs.union(docs.limit(20)).union(docs.limit(1).selectExpr("doc_id", "CAST(NULL AS string)", "lang", "source", "n_chars"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, docs.limit(0), odd_dir)
        assert empty.count() == 0, name
        before, docs = docs, common.written(stage(spark, docs, odd_dir), "stage-test")
        assert 0 < docs.count() <= 3 * before.count(), name
        assert docs.columns == (["doc_id", "ids", "text"] if name == "byte-level BPE" else columns), name
    encoded = before.selectExpr("doc_id", "coalesce(text, '') AS text")
    assert docs.select("doc_id", "text").exceptAll(encoded).isEmpty() and docs.count() == encoded.count()


def test_whole_run(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir)
    assert found.where("size(ids) > 0").count() > 50
