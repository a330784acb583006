"""Corpus jobs over the landed tables: each applies one operator to its whole table and returns the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import (
    bpe,
    collocations,
    languages,
    licenses,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    secrets,
    vector_search,
    warc,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near-duplicates and its number of links, at a five-word similarity of 0.8."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the license phrases and notices of its text."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as captured in web archives, in the order of URL key and time, with repeated payloads as revisits."""
    return warc.archive_and_index(_table(spark, root, "pages"))


def top_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, the ten others with the largest integer inner product."""
    vectors = _table(spark, root, "embeddings")
    return vector_search.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, its twenty nearest by inner product, with relaxed pruning."""
    vectors = _table(spark, root, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), relax=2.0)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with the lower-case word vocabulary."""
    encoded = bpe.encode_documents(_table(spark, root, "documents"), bpe.tokenizer_path("word_bpe_49k.json"))
    return bpe.encoding_digests(encoded)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents, by checksum of the id, is never trained on."""
    docs = _table(spark, root, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = languages.fit_language_model(docs.where("not held_out"))
    return languages.identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_spans").alias("spans")
    )


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that a document shares with one of a smaller id."""
    return repeated_passages.find_repeated_passages(_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every secret found in the documents, with its score."""
    return secrets.scan_secrets(_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048."""
    return packing.pack_documents(_table(spark, root, "documents"), bpe.tokenizer_path("byte_bpe_50k.json"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its quality measures, and whether it is kept."""
    return quality_rules.judge_documents(_table(spark, root, "documents"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together most."""
    return collocations.mine_collocations(_table(spark, root, "documents"))
