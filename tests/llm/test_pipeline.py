"""The pipeline keeps clean documents and applies every stage."""

import os

from corpus_pipeline import STAGES, run


def test_stages_on_small_and_irregular_tables(spark, small, odd):
    for folder in (small, odd):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        out = run(spark, folder)
        assert len(STAGES) == 5 and out.columns == [*docs.columns, "mix_slot", "mix_row"]
        assert 0.3 * docs.count() < out.count() < docs.count()


def test_empty_documents(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), small).count() == 0
