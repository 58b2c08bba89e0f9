"""The whole pipeline on a small table."""

import corpus_pipeline


def test_stages_keep_columns_and_end_in_tokens(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small).columns == docs.columns
    rows = corpus_pipeline.run(spark, small).collect()
    assert 0 < len(rows) < docs.count() and all(r.n_tokens == len(r.ids) for r in rows)
