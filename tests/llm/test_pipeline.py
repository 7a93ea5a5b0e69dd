"""The whole pipeline on a small corpus with odd rows."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_shrink_the_corpus(spark):
    d = data_dir("odd")
    docs = spark.read.parquet(d + "/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, d), "test")
        after = docs.count()
        assert docs.columns == columns and 0.6 * before < after < before, name
        before = after
    mixed = corpus_pipeline.stored(corpus_pipeline.mix(spark, docs, d), "test")
    assert mixed.columns == columns
    tokens = corpus_pipeline.tokenize(spark, mixed, d)
    assert tokens.count() == mixed.count()


def test_a_copy_without_its_end_is_a_near_copy(spark):
    words = [str(i) for i in range(200)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:170])), (3, " ".join(words[:120]))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_similar(spark, docs, "").collect()) == [1, 3]
