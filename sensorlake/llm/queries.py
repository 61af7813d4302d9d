"""The operators applied to the text tables below a folder: each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (
    language_id,
    license_scan,
    packing,
    piece_lattice,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    source_divergence,
    token_files,
    vector_search,
)
from sensorlake.session import new_work_dir

# Segmentations of a text to choose from in training; as many as SentencePiece's own command line lists by default.
SEGMENTATIONS = 10


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(_documents(spark, root))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen contiguous shards of all documents, near equal in bytes."""
    text = F.coalesce("text", F.lit(""))
    sized = _documents(spark, root).select("doc_id", F.crc32(text.cast("binary")).alias("text_crc32"), (F.octet_length(text) + 1).cast("long").alias("n_bytes"))
    shards = sharding.balanced_shards(sized, 16, "doc_id", F.col("n_bytes"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2,048."""
    return packing.pack_documents(_documents(spark, root), tokenizer_file("byte_bpe_50k.json"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    return simhash.near_duplicates(_documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.apply_quality_rules(_documents(spark, root)).drop("lang", "source", "row_key", "row_key2")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents in flat token files, reported from the files."""
    return token_files.token_file_digest(_documents(spark, root), new_work_dir(spark, "token-files"), tokenizer_file("word_bpe_49k.json"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The ten best SentencePiece segmentations of every document, to train on varied ones."""
    return piece_lattice.segment_texts(_documents(spark, root), tokenizer_file("piece_bpe_32k.model"), SEGMENTATIONS)


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page, from a text model fitted on labelled documents."""
    model = language_id.fit_text_model(_documents(spark, root))
    found = language_id.identify_languages(language_id.page_evidence(spark.read.parquet(f"{root}/pages.parquet")), model)
    return found.select(F.col("id").alias("page_id"), "language", "confidence", "text_language", "declared")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return vector_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def source_terms(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and which terms stand out."""
    return source_divergence.source_divergence(_documents(spark, root))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets and credentials in every document."""
    return secret_scan.secret_digest(secret_scan.scan_secrets(_documents(spark, root)))
