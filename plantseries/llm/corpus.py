"""Corpus table schemas and helpers for reading, fingerprinting and filtering documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantseries.operators.joins import join_sparse
from plantseries.storage.scratch import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(tokenizer_dir, filename)


def null_to_empty(column: Column | str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(
        (F.col(column) if isinstance(column, str) else column).cast("string"), F.lit("")
    )


def fingerprint(text: Column | str = "text") -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def select_fingerprinted_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``fingerprint``, a non-null ``text`` and any ``extra_cols``."""
    columns = {
        "fingerprint": fingerprint(),
        "text": null_to_empty("text"),
        **extra_cols,
    }
    return docs.select(
        "doc_id", *[column.alias(name) for name, column in columns.items()]
    )


def document_key(text_fingerprint: Column | str = "fingerprint") -> Column:
    """Build a non-null join key from the fingerprint and ``doc_id``, so duplicate texts get different keys."""
    return F.concat(text_fingerprint, null_to_empty("doc_id").cast("binary")).alias(
        "key"
    )


def filter_by_document_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id`` and ``fingerprint``, returning each document as a ``row`` struct and ``key``."""
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key(fingerprint()))
    return join_sparse(
        keyed_docs, materialize(keys_df.select(document_key())), ["key"], how
    )


def exclude_documents(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``rejected_docs`` on ``doc_id`` and ``fingerprint``."""
    return filter_by_document_key(docs, rejected_docs, "left_anti").select("row.*")
