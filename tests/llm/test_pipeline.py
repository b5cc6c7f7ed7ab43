"""The corpus pipeline, stage by stage."""

from odd_rows import corpus, frame

import corpus_pipeline


def test_stages_keep_the_columns_and_only_remove_documents(spark):
    docs = frame(spark, corpus(120))
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
        assert 0 < docs.count() <= left, name
        left = docs.count()


def test_windows_come_from_documents(spark, sf0001):
    windows = corpus_pipeline.run(spark, sf0001)
    assert windows.count() > 0 and windows.where("n_words > 2048").count() == 0
