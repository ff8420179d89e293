"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before it kept. Stages that filter
return the columns of ``documents``; the last one returns the encoded documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import bpe, decontamination, jobs, language_id, quality_model, simhash
from riskweave.llm.frames import keep_where
from riskweave.llm.word_ids import tokenizer_file
from riskweave.session import scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are close to a language of the corpus; texts without a letter go."""
    model = language_id.train(docs)
    return keep_where(docs, lambda rows: language_id.with_languages(rows, model), ~F.col("rejected"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts, after training it on the labelled ones."""
    model = quality_model.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_where(docs, lambda rows: quality_model.with_scores(rows, model), F.col("score") >= quality_model.ACCEPTED_SCORE)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_per_group(docs).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return keep_where(docs, lambda rows: decontamination.with_leaks(rows, benchmark), F.size("leaks") == 0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, with digests that prove the round trip."""
    encoded = bpe.encode_and_decode(docs.select("doc_id", "text"), tokenizer_file(jobs.BYTE_VOCABULARY))
    return jobs.id_digests(encoded, "ids")


STAGES: list[tuple[str, Stage]] = [
    ("language_id", identify_language),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing each result to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
