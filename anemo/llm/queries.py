"""Jobs over a folder of tables: each applies one operator of this package to its whole
table and returns one row per document, or per query and neighbour."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.llm import (
    fingerprints,
    languages,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    repeats,
    sharding,
    tokens,
    toxicity,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after dropping those that ten or more documents share, and the
    checksum of the text that stays."""
    out = line_dedup.drop_common_lines(_documents(spark, folder).select("doc_id", "text"), min_documents=10, min_chars=1)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes of each document."""
    mix = mixing.mix_sources(_documents(spark, folder), weights=(5, 2, 1), max_repeat=3.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of near equal bytes, with each document's place in its shard."""
    return sharding.assign_shards(_documents(spark, folder), n_shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all texts, with their likeness to an edited text and to the next."""
    return fingerprints.fingerprint_documents(_documents(spark, folder))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs = _documents(spark, folder).select("doc_id", "text")
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = toxicity.with_scores(docs, model, threshold=0.3)
    return scored.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, folder), words=3, percent=85)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, top=20)


def tokenized_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document under merge dropout, with the checksum of what they
    decode to. The model defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.with_tokens(_documents(spark, folder), model_path, dropout=0.1)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that each document's notices name."""
    return licenses.find_notices(_documents(spark, folder))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 400-byte passages that occur elsewhere."""
    out = repeats.remove_repeats(_documents(spark, folder), length=400)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those whose language is known."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang")
    model = languages.fit(docs.filter(~toxicity.held_out("doc_id")))
    found = languages.with_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "lang_pred", "score", "ambiguous")
