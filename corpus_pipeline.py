"""Corpus preprocessing pipeline: language and quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Every stage but
the last filters rows and preserves the schema. Edge cases follow the underlying operators: null text is treated as
empty, ids may be null or duplicated, long texts are not truncated, and empty input produces empty output. Thresholds
are inclusive, deduplication keeps the lowest id, and extra columns pass through regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantseries.llm import (
    bpe,
    decontamination,
    language,
    near_duplicates,
    quality_rules,
)
from plantseries.llm.corpus import read_table, get_tokenizer_path
from plantseries.llm.queries import BPE_VOCABULARY, trusted_documents
from plantseries.storage.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus languages. Texts without letters are dropped."""
    profiles = language.LanguageProfiles.fit(read_table(spark, sf_dir, "documents"))
    return language.filter_by_language(docs, profiles, host="source", declared="lang")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short, repetitive, or dissimilar to the trusted reference set."""
    return quality_rules.filter_by_quality(
        docs,
        quality_rules.LikelihoodRatioModel.fit(trusted_documents(spark, sf_dir), docs),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE and return its ``doc_id``, token ``ids`` and token count."""
    encoded = bpe.encode_documents(
        docs, bpe.BytePairCodec.from_file(get_tokenizer_path(BPE_VOCABULARY))
    )
    return encoded.selectExpr("doc_id", "ids", "bigint(size(ids)) as n_tokens")


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
