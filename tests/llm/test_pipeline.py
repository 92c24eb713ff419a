"""The corpus pipeline over the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_stages_follow_each_other(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert 0 < out.select("doc_id").distinct().count() <= docs.count()
    assert out.join(docs, "doc_id", "left_anti").isEmpty()
    assert out.filter(F.size("token_ids") != F.col("n_tokens")).isEmpty()


def test_copies_with_repeated_or_null_ids_leave_one_row(spark):
    text = "made up words that four rows share and that say nothing else at all"
    rows = [(1, text), (1, text), (None, text), (None, text), (1, "another text with the same id as two copies above"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r["text"] for r in corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()]
    assert sorted(map(str, kept)) == sorted(map(str, [text, rows[4][1], None]))
