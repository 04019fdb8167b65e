"""The operators of this package as jobs over the tables in a folder.

Each takes a session and the folder that holds ``documents.parquet`` and, where used,
``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riverlake.llm import (
    bpe, decontamination, language, near_duplicates, ngram_model, packing, quality_model, quality_rules, secret_scan, sharding, toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.predict_languages(table(spark, folder, "documents"))


def run_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_model.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_scan.secret_report(table(spark, folder, "documents"))


def run_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes."""
    return sharding.byte_shards(table(spark, folder, "documents"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    return quality_rules.apply_quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return packing.packing_report(table(spark, folder, "documents"), tokenizer_path())


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages."""
    return decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def run_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under an n-gram model of the others."""
    return ngram_model.score_documents(table(spark, folder, "documents"))


def run_toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxic documents with the probability of each category."""
    return toxicity.find_toxic(table(spark, folder, "documents"), table(spark, folder, "labels"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def word_tokenizer_path() -> str:
    """The tokenizer file with word ends in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_token_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they stand for, as digests."""
    return bpe.encoding_report(table(spark, folder, "documents"), word_tokenizer_path())
