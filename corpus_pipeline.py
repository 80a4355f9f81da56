"""Turns a raw document table into tokenized training data, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents. All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealboard.llm import curriculum, language_id, quality_ledger, sentencepiece_bpe, simhash
from dealboard.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the full quality policy."""
    return quality_ledger.keep_good_documents(docs)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters, and those in none of the languages that documents are labelled with."""
    return language_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents to meet each source's target, in training order."""
    return curriculum.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes the documents as token ids."""
    return sentencepiece_bpe.tokenized_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    run_dir = new_run_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
