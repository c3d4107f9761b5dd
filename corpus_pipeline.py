"""Prepare a text corpus for language-model training.

``STAGES`` run in order, each on all that the one before kept: drop low-quality texts, keep
one document of each near-duplicate group, cut passages that an earlier document has, drop
documents with benchmark items, and pack the rest into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomo.llm import decontamination, packing, passages, quality, simhash
from tomo.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that fail the word rules or compress unlike text of their length."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each SimHash group."""
    return simhash.one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 bytes and more that a document with a smaller id has."""
    return passages.without_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result for the ``documents`` in ``folder``. What a stage keeps is
    written to the session's shared checkpoint folder and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, folder)
        if number == len(STAGES) - 1:
            return kept
        path = scratch_path(spark, "corpus-stage")
        kept.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
