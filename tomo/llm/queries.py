"""The operators applied to a folder of tables (``documents``, ``pages``,
``benchmark``, ``labels``), each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomo.llm import (
    alignment,
    decontamination,
    language,
    licences,
    markov,
    packing,
    pages,
    passages,
    quality,
    reputation,
    simhash,
    toxicity,
)
from tomo.llm.batches import held_out


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return pages.main_text(_read(spark, folder, "pages"))


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, compression ratio and verdict of every document."""
    return quality.quality_measures(_read(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return packing.pack_documents(_read(spark, folder, "documents"),
                                  _tokenizer("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = _read(spark, folder, "documents")
    pieces = language.read_pieces(_tokenizer("piece_bpe_32k.model"))
    model = language.train_languages(docs.where(~held_out("doc_id", 4)), pieces)
    return language.predict_languages(docs, pieces, *model).select(
        "doc_id", held_out("doc_id", 4).alias("held_out"), "lang_pred", "score")


def markov_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a hidden Markov model of six sevenths."""
    return markov.score_texts(_read(spark, folder, "documents"), held_out("doc_id", 7))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labels of three quarters."""
    docs, apart = _read(spark, folder, "documents"), held_out("doc_id", 4)
    model = toxicity.train_toxicity(docs, _read(spark, folder, "labels").where(~apart))
    return toxicity.score_toxicity(docs, *model).select(
        "doc_id", apart.alias("held_out"), "score", "predicted")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.licence_scan(_read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with every benchmark item that it contains."""
    return decontamination.contaminated_documents(
        _read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages that an earlier one has."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return passages.cut_repeats(docs).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))
# A page whose article is shorter was not worth fetching.
LEAST_ARTICLE_WORDS = 50


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's url is allowed, by rule or by its host's reputation. Pages with next
    to no article text count against their host."""
    crawl = _read(spark, folder, "pages")
    words = F.size(F.split(F.trim("text"), r"\s+"))
    outcomes = pages.main_text(crawl).select("url", (words < LEAST_ARTICLE_WORDS).alias("bad"))
    return reputation.judge_urls(crawl, URL_RULES, outcomes)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens of two vocabularies go together."""
    return alignment.align_tokens(_read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"),
                                  _tokenizer("piece_bpe_32k.model"))
