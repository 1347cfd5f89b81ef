"""The stages of the corpus pipeline, one after the other, on a small sample."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_only_drop_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, [r.doc_id for r in docs.select("doc_id").collect()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        left = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and set(left) <= set(ids) and 0 < len(left) <= len(ids)
        ids = left
    assert docs.where("n_chars != length(text)").count() == 0
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()) == sorted(ids)
