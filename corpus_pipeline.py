"""From raw documents to packed training sequences, stage by stage.

Every stage is written as Parquet and read again, so a lost executor costs no
more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import bpe, languages, near_duplicates, packing, repeated_passages, secrets
from paceline.llm.groups import free_name
from paceline.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language (null text or no letters); ``lang`` becomes the identified one.

    If no document has a language to learn from, all with letters stay as they are.
    """
    model = languages.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prefix = free_name(docs, "pred").removesuffix("pred") + "_"
    found = languages.identify_languages(docs, model, prefix=prefix)
    known = found.where(F.col(f"{prefix}pred") != languages.UNDETERMINED)
    return known.withColumn("lang", F.col(f"{prefix}pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that near-duplicate links connect, keep that with the smallest id. Rows of one id stay or go together."""
    classes = near_duplicates.near_duplicates(docs)
    others = classes.where(~F.col("class_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias("other"))
    return docs.join(others, docs["doc_id"] == others["other"], "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that documents with smaller ids hold; documents of which nothing is left go."""
    return repeated_passages.remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents with their ids, packed into sequences of 2048."""
    return packing.pack_documents(docs, bpe.tokenizer_path("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate join", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root``."""
    docs, folder = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
