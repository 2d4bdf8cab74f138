"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs one operator over a whole table."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantseries.llm import (
    bpe,
    decontamination,
    extraction,
    language,
    likelihood,
    merkle,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_passages,
    url_filter,
    whitening,
)
from plantseries.llm.batches import Columns, map_column
from plantseries.llm.chat import format_conversations, extract_masked_text, parse_turns
from plantseries.llm.corpus import read_table, get_tokenizer_path
from plantseries.llm.expressions import array_literal, url_host, url_section
from plantseries.llm.lattice import PieceVocabulary
from plantseries.operators.joins import broadcast_if_small

BPE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    return url_filter.evaluate_urls(
        read_table(spark, data_dir, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item, and locate the match."""
    benchmark_items = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        read_table(spark, data_dir, "documents"), benchmark_items
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a subword model, holding one seventh of them out of training."""
    vocabulary = PieceVocabulary.from_sentencepiece(
        get_tokenizer_path(PIECE_VOCABULARY)
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return likelihood.score_documents(
        read_table(spark, data_dir, "documents"), vocabulary, is_held_out
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec.from_file(get_tokenizer_path(BPE_VOCABULARY))
    decoded = bpe.round_trip(read_table(spark, data_dir, "documents"), codec)
    token_stats = decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )
    digests = map_column(token_stats, "ids", _hash_token_ids, "ids_sha256 string")
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Hash each conversation's turns and training targets, as recovered from its formatted text and loss mask."""
    formatted = format_conversations(turns)
    parsed = formatted.withColumns(
        {
            "turns": parse_turns("formatted"),
            "trained": extract_masked_text("formatted", "loss_spans"),
        }
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_messages",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using source as host and language as section."""
    docs = read_table(spark, data_dir, "documents")
    return quality_classifier.classify_quality(
        docs, _fit_quality_model(spark, data_dir), host="source", path="lang"
    )


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each page is high quality from its main text, host and top-level directory."""
    texts = main_texts(spark, data_dir).withColumnRenamed("page_id", "doc_id")
    model = _fit_quality_model(spark, data_dir)
    predictions = quality_classifier.classify_quality(
        texts, model, host=url_host("url"), path=url_section("url")
    )
    return predictions.withColumnRenamed("doc_id", "page_id")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    ).drop("fingerprint")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language from its text, language tag and source."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language.LanguageProfiles.fit(docs)
    return language.identify_languages(
        docs, profiles, host="source", declared="lang"
    ).drop("fingerprint")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its main text, markup, domain suffix and host.

    Returns one row per input row, including rows with a null or duplicate id or no HTML.
    """
    profiles = language.LanguageProfiles.fit(read_table(spark, data_dir, "documents"))
    pages = read_table(spark, data_dir, "pages")
    passthrough_columns = {"lang": language.declared_language("html")}
    texts = extraction.extract_main_text(
        pages, carried=passthrough_columns
    ).withColumnRenamed("page_id", "doc_id")
    predictions = language.identify_languages(
        texts, profiles, host=url_host("url"), declared="lang"
    )
    return predictions.drop("fingerprint").withColumnRenamed("doc_id", "page_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, likelihood ratio and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.evaluate_quality(
        docs,
        quality_rules.LikelihoodRatioModel.fit(
            trusted_documents(spark, data_dir), docs
        ),
    )


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each document's Merkle proof after tampering with the lengths of one seventh of the documents.

    A tampered document gets the root of its own version of the tree. All other roots are recomputed from the proofs.
    """
    tampered_fields = [
        F.expr("cast(n_chars as decimal(20)) + 1") if f == "n_chars" else f
        for f in merkle.DOCUMENT_FIELDS
    ]
    tampered_leaf = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 7 == 0,
        merkle.leaf_digest(tampered_fields),
    )
    manifest = merkle.build_manifest(
        read_table(spark, data_dir, "documents"), notes={"tampered": tampered_leaf}
    )
    changes = manifest.entries.filter("tampered is not null").selectExpr(
        *merkle.ADDRESS_COLUMNS, "tampered as leaf"
    )
    versions = manifest.versions(changes).selectExpr(
        *merkle.ADDRESS_COLUMNS, "root as version_root"
    )

    manifest_columns = ["doc_id", "leaf", "subroot", "root"]
    proofs = manifest.proofs().select(
        *merkle.ADDRESS_COLUMNS,
        *manifest_columns,
        F.expr(
            "sha2(array_join(transform(proof, step -> step.before || step.after), ''), 256) as proof_sha256"
        ),
        F.when(F.isnull("tampered"), merkle.folded_root("leaf", "proof")).alias(
            "proven_root"
        ),
    )
    computed_root = F.coalesce("version_root", "proven_root")
    return proofs.join(
        versions.hint("merge"), list(merkle.ADDRESS_COLUMNS), "left"
    ).select(
        *manifest_columns,
        "proof_sha256",
        computed_root.alias("folded_root"),
        (computed_root == F.col("root")).alias("verified"),
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows found in an earlier document, and return word counts and a digest of the remaining text."""
    deduplicated = repeated_passages.remove_repeats(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to steps of 1/256 and return its first four whitened coordinates.

    ``deviation`` is the exact squared distance from the mean times ``n`` squared, or null on 64-bit overflow.
    """
    vectors = whitening.filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    quantized = vectors.withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(256 * x))
    )
    model = whitening.WhiteningModel.fit(quantized, n_components=4)

    n = F.lit(model.n).cast("long")
    sums = array_literal(model.sums, "double").try_cast("array<long>")
    entries = F.col("embedding").try_cast("array<long>")
    scaled_diffs = F.zip_with(
        entries,
        sums,
        lambda x, total: F.try_subtract(F.try_multiply(n, F.zeroifnull(x)), total),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, d: F.try_add(acc, F.try_multiply(d, d)),
    )
    coordinates = (
        model.transform(quantized)
        .select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
    )
    return coordinates.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(array_literal(model.explained, "double"), "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents labelled as high quality."""
    trusted_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    return read_table(spark, data_dir, "documents").join(
        broadcast_if_small(trusted_ids), "doc_id", "left_semi"
    )


def _fit_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return quality_classifier.QualityModel.fit(docs, labels)


def _hash_token_ids(lists: pa.ListArray) -> Columns:
    return [
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ]
    ]
