"""Every stage keeps the columns of documents and handles odd rows."""

import os

import corpus_pipeline
from contextcast.llm.common import read, stored


def test_stages_over_odd_rows(spark, odd):
    docs = read(spark, odd, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, odd), name)
        assert docs.columns[:5] == corpus_pipeline.COLUMNS
        counts.append(docs.count())
        assert stage(spark, docs.limit(0), odd).count() == 0
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.7 * counts[0]


def test_whole_run(spark):
    assert corpus_pipeline.run(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").count() > 0
