"""Prepare a corpus for training: keep known languages and good texts, drop near-duplicates, mix sources, encode.

Every stage takes the documents that the one before kept and returns those that it
keeps, with the same columns; the last returns their token ids. `run` writes each
stage's result to the shared folder and reads it back, so a lost executor costs no
more than the stage at work.

Stages limit the batches that Spark hands to Python workers to `BATCH_BYTES`, as the
executor and the worker each hold a whole batch. `run` restores the session's own limit.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from barlake.llm import bpe, jaccard, language, mixing, quality
from barlake.workspace import run_folder

BATCH_BYTES, BATCH_LIMIT = 4 << 20, "spark.sql.execution.arrow.maxBytesPerBatch"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """`stage` with the session's limit of batches lowered; it has to stay so until the result is written."""

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return limited


@in_small_batches
def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts in none of the languages that the documents are labelled with."""
    samples = language.language_samples(docs)
    return language.without_unknown(docs, samples, language.most_bits(docs, samples))


@in_small_batches
def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality classifier, fitted on the labelled documents left, rejects; null and empty ones are judged too."""
    return quality.without_poor(docs, quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


@in_small_batches
def single_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every class of near-duplicates."""
    return jaccard.without_similar(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them repeatedly, until every source holds its share of words."""
    return mixing.mixed(docs)


@in_small_batches
def encoded_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document taken."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs, vocabulary)


STAGES = [
    ("language", known_languages),
    ("quality", good_texts),
    ("near-duplicates", single_documents),
    ("source mix", weighted_sources),
    ("encoding", encoded_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, path = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus-pipeline")
    limit = spark.conf.get(BATCH_LIMIT)
    try:
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
            docs = spark.read.parquet(f"{path}/{number}")
    finally:
        spark.conf.set(BATCH_LIMIT, limit)
    return docs
