"""The whole pipeline over the odd tables: every stage keeps the columns it promises."""

import corpus_pipeline


def test_stages(spark, odd_dir):
    docs = before = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, odd_dir), "test")
        assert docs.dtypes == before.dtypes, name
        assert docs.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir).count() == docs.count()
