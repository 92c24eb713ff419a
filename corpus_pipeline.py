"""From raw documents to a tokenized training mix.

Each stage takes the documents that the stage before kept and returns the documents that
it keeps, written as Parquet in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.llm import line_dedup, mixing, near_duplicates, tokens, toxicity
from anemo.session import saved


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels table, does not reject."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.with_scores(docs, model).filter("predicted = 0").select(*docs.columns)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return line_dedup.drop_common_lines(docs, min_documents=10).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, and all rows that have none. Every row has
    a number of its own here, so rows that share an id, or have none, are told apart."""
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), words=5, percent=80)
    dropped = groups.filter("not kept").select(F.col("doc_id").alias("__row"))
    return rows.join(dropped, "__row", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources at their target weights; a document taken twice is there twice,
    as copy 1 and 2."""
    return mixing.mixed(docs, weights=(5, 2, 1), max_repeat=3.0, copy_col="copy")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the mix under merge dropout, by the SentencePiece model in the folder
    that TOKENIZER_DIR names. Copies of a document are segmented each in its own way."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.with_tokens(docs, model, dropout=0.1, copy_col="copy")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns what the last one makes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
