"""The stages from documents to packed sequences."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_pack_everything(spark):
    where = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{where}/documents.parquet")
    columns = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, where).checkpoint()
        assert kept.dtypes == columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, where)
    assert packed.select("doc_id").distinct().count() == docs.count()
