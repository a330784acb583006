"""Similarity join of documents on their word n-grams, by MinHash banding.

Documents with equal n-gram sets are one text. Of the different texts, those
that share a band hash meet in a bucket, and the pairs that meet there first
are verified on their full n-gram sets. Large buckets are cut into blocks that
are compared two at a time, so no task holds a whole bucket, and pairs are
counted where they are verified instead of being written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.groups import connected_components, limit_batches, releasing, whole_groups
from paceline.llm.shingles import (
    SHINGLE_WORDS,
    band_hashes,
    choose_bands,
    shingle_hashes,
    signatures,
    slices,
    word_hashes,
)
from paceline.session import cut_lineage

# Texts of a bucket that are compared with as many others in one step.
BLOCK_TEXTS = 256
_BLOCK = ["bucket", "low", "high"]


def _set_key(shingles: np.ndarray, raw: bytes) -> bytes | None:
    """Names an n-gram set; a text without words is named by its bytes, an empty one not at all."""
    if not len(shingles):
        return hashlib.blake2b(raw, digest_size=16, person=b"no words").digest() if raw else None
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _ngram_sets(texts: list[str | None], size: int) -> Iterator[tuple[int, list[bytes], np.ndarray, np.ndarray]]:
    for first, run in slices(texts):
        yield first, run, *shingle_hashes(word_hashes(run), size)


def _fingerprints(docs: DataFrame, bands: int, rows: int, size: int) -> DataFrame:
    """(doc, set_key, n_shingles, bands) of every document."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, run, shingles, bounds in _ngram_sets(batch["text"].tolist(), size):
                sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                hashes = band_hashes(signatures(shingles, bounds, bands * rows), bands, rows)
                yield pd.DataFrame({
                    "doc": batch["doc"].iloc[first:first + len(run)].array,
                    "set_key": [_set_key(s, raw) for s, raw in zip(sets, run, strict=True)],
                    "n_shingles": [len(s) for s in sets],
                    "bands": [h if len(s) else None for h, s in zip(hashes, sets, strict=True)],
                })

    doc = docs.schema["doc"].dataType.simpleString()
    return docs.mapInPandas(releasing(find), f"doc {doc}, set_key binary, n_shingles long, bands array<long>")


def _first_meetings(group: pd.DataFrame, threshold: float) -> np.ndarray:
    """Which pairs of a block group are due here: no earlier band in common, and sizes that allow the threshold."""
    bands = np.stack(group["bands"].to_numpy())
    band = int(np.flatnonzero(bands[0] == group["bucket"].iloc[0])[0])
    due = np.ones((len(bands), len(bands)), dtype=bool)
    for k in range(band):
        due &= bands[:, k, None] != bands[None, :, k]
    sizes = group["n_shingles"].to_numpy()
    due &= np.minimum.outer(sizes, sizes) >= threshold * np.maximum.outer(sizes, sizes)
    if group["low"].iloc[0] != group["high"].iloc[0]:
        due &= group["block"].to_numpy()[:, None] != group["block"].to_numpy()[None, :]
    np.fill_diagonal(due, False)
    return due


def _links(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Verify the due pairs of a block group: links of each text, and a text of its component here."""
    group = group.drop_duplicates("text_no")
    due = _first_meetings(group, threshold)
    sets = [np.frombuffer(s, dtype=np.uint32) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    linked = np.zeros_like(due)
    for i in np.flatnonzero(due.any(axis=1)):
        own = np.zeros(len(values), dtype=np.int64)
        own[places[starts[i]:starts[i] + sizes[i]]] = 1
        common = np.add.reduceat(own[places], starts)
        linked[i] = due[i] & (common >= threshold * (sizes[i] + sizes - common))
    numbers, copies = group["text_no"].to_numpy(), group["copies"].to_numpy()
    roots = numbers.copy()
    while True:
        lower = np.minimum(roots, np.where(linked, roots[None, :], roots[:, None]).min(axis=1))
        if (lower == roots).all():
            break
        roots = lower
    found = linked.any(axis=1)
    return pd.DataFrame({"text_no": numbers[found], "links": (linked @ copies)[found], "root": roots[found]})


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, ngram_words: int = SHINGLE_WORDS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of at least ``threshold``.

    One row per document: its id, class_id (the smallest id among all documents
    that links connect), n_links (other documents linked to it directly) and
    n_copies (documents with the same n-gram set, itself included). ``recall``
    is the probability that a pair right at the threshold is found; bands and
    rows follow from it, and closer pairs are found more surely. Texts of fewer
    words are one n-gram. Texts without words match equal texts only; null and
    empty texts match nothing. Repeated rows count as copies; other columns are left out.
    """
    bands, rows = choose_bands(threshold, recall)
    docs = limit_batches(docs.select(docs[id_column].alias("doc"), docs[text_column].alias("text")))
    prints = cut_lineage(_fingerprints(docs, bands, rows, ngram_words))
    texts = cut_lineage(
        prints.where("set_key is not null").groupBy("set_key")
        .agg(F.min("doc").alias("first_doc"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n_shingles"),
             F.first("bands").alias("bands"))
        .withColumn("text_no", F.monotonically_increasing_id())
    )

    members = texts.select("text_no", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK_TEXTS).cast("int")
    placed = (
        members.join(crowded, "bucket")
        .select("text_no", "bucket", blocks.alias("blocks"), F.pmod(F.xxhash64("text_no"), blocks).cast("int").alias("block"))
        .select("text_no", "bucket", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("text_no", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .join(texts.select("text_no", "n_shingles", "copies", "bands"), "text_no")
    )

    def with_due_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, _BLOCK):
            if len(group) > 1 and (due := _first_meetings(group, threshold).any(axis=1)).any():
                yield group[due]

    due = cut_lineage(
        placed.repartition(*_BLOCK).sortWithinPartitions(*_BLOCK).mapInPandas(releasing(with_due_pairs), placed.schema)
    )

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, run, shingles, bounds in _ngram_sets(batch["text"].tolist(), ngram_words):
                sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pd.DataFrame({
                    "set_key": [_set_key(s, raw) for s, raw in zip(sets, run, strict=True)],
                    "shingles": [s.astype(np.uint32).tobytes() for s in sets],
                })

    wanted = texts.join(due.select("text_no").distinct(), "text_no", "left_semi").select("text_no", "set_key", "first_doc")
    sets = docs.join(wanted, docs["doc"].eqNullSafe(wanted["first_doc"]), "left_semi").select("text").mapInPandas(
        releasing(full_sets), "set_key binary, shingles binary"
    )
    compared = due.join(sets.join(wanted.select("text_no", "set_key"), "set_key").drop("set_key"), "text_no")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, _BLOCK):
            yield _links(group, threshold)

    links = cut_lineage(
        compared.repartition(*_BLOCK).sortWithinPartitions(*_BLOCK)
        .mapInPandas(releasing(verify), "text_no long, links long, root long")
    )
    components = connected_components(links.select(F.col("text_no").alias("a"), F.col("root").alias("b")))

    linked = (
        texts.select("text_no", "set_key", "first_doc", "copies")
        .join(links.groupBy("text_no").agg(F.sum("links").alias("links")), "text_no", "left")
        .where("copies > 1 or links is not null")
        .join(components.withColumnRenamed("node", "text_no"), "text_no", "left")
        .withColumn("component", F.coalesce("component", "text_no"))
    )
    classes = linked.groupBy("component").agg(F.min("first_doc").alias("class_id"))
    found = linked.join(classes, "component").select("set_key", "class_id", "copies", "links")
    return prints.select("doc", "set_key").join(found, "set_key", "left").select(
        F.col("doc").alias(id_column),
        F.coalesce("class_id", "doc").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("copies", F.lit(1)).alias("n_copies"),
    )
