"""Passages that repeat across documents, by content-defined chunking.

A gear hash rolls over the words of a text: each step doubles it and adds the
next word's hash, so its low bits depend on the last few words only. A chunk
ends where those bits hold a given value. Chunk borders therefore follow the
text, and an insertion moves none but those beside it. Successive chunks that
together have enough words are a run. A run that one earlier document holds
whole, by its digest, is a repeat, and repeats that touch are one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.groups import free_name, is_marked, limit_batches, mark_hashes, releasing
from paceline.llm.shingles import Words, mix, slices, word_hashes
from paceline.session import cut_lineage

# Words that decide on a border, and how many of the 2^4 values of their bits make one: a chunk has about 4 words.
GEAR_WORDS = 4
BORDER_VALUES = 4
# A passage of 51 words holds a run of at least so many words in whole chunks, but for about 1 in 100.
LEAST_WORDS = 25
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def chunk_ends(words: Words) -> np.ndarray:
    """True for each word that ends a chunk."""
    gear = np.zeros(len(words.hashes), dtype=np.uint64)
    for back in range(GEAR_WORDS):
        gear[back:] += words.hashes[: len(gear) - back] << np.uint64(back)
    ends = (gear & np.uint64((1 << GEAR_WORDS) - 1)) < BORDER_VALUES
    # The first words of a text have too few before them, and would see those of another text.
    counts = np.diff(words.bounds)
    for place in range(GEAR_WORDS - 1):
        ends[words.bounds[:-1][counts > place] + place] = False
    ends[words.bounds[1:][counts > 0] - 1] = True
    return ends


def _run_bounds(ends: np.ndarray, bounds: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of whole chunks with at least ``least_words`` words start and end.

    The shortest run from every chunk on, and the shortest up to every chunk: a
    shared passage is covered from its first chunk border to its last.
    """
    starts = np.concatenate([[0], ends[:-1]])
    text = np.searchsorted(bounds, starts, side="right") - 1
    after = starts + least_words <= bounds[text + 1]
    ends_after = np.where(after, ends[np.minimum(np.searchsorted(ends, starts + least_words), len(ends) - 1)], -1)
    before = np.flatnonzero(ends - least_words >= bounds[text])
    first = np.searchsorted(starts, ends[before] - least_words, side="right") - 1
    new = ends_after[first] != ends[before]
    return np.concatenate([starts[after], starts[first[new]]]), np.concatenate([ends_after[after], ends[before[new]]])


def _runs(docs: DataFrame, least_words: int, marks: np.ndarray | None = None) -> DataFrame:
    """(digest, doc, first_word, n_words) of every run, or only of those whose digests ``marks`` may hold."""
    sent = None if marks is None else docs.sparkSession.sparkContext.broadcast(marks)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, run in slices(batch["text"].tolist()):
                words = word_hashes(run)
                if not len(words.hashes):
                    continue
                starts, ends = _run_bounds(np.flatnonzero(chunk_ends(words)) + 1, words.bounds, least_words)
                powers = np.full(len(words.hashes), _BASE, dtype=np.uint64)
                inverse = np.full(len(words.hashes), _INVERSE, dtype=np.uint64)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hashes * np.cumprod(powers))])
                digests = mix((sums[ends] - sums[starts]) * np.cumprod(inverse)[starts])
                if sent is not None:
                    known = is_marked(sent.value, digests)
                    digests, starts, ends = digests[known], starts[known], ends[known]
                text = np.searchsorted(words.bounds, starts, side="right") - 1
                yield pd.DataFrame({
                    "digest": digests.view(np.int64),
                    "doc": batch["doc"].iloc[first + text].array,
                    "first_word": (starts - words.bounds[text]).astype(np.int32),
                    "n_words": (ends - starts).astype(np.int32),
                })

    doc = docs.schema["doc"].dataType.simpleString()
    return docs.mapInPandas(releasing(cut), f"digest long, doc {doc}, first_word int, n_words int")


def find_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """One row per passage of a document that earlier documents already hold.

    Every word of a passage lies in a run of at least ``least_words`` words that
    a single earlier document holds in a row.
    Columns: the document's id, first_word (words from 0), n_words and
    first_doc, the smallest id among documents that hold some part of the
    passage. Documents come in the order of their ids, so the one with the
    smallest id keeps a passage. Rows of one id count as one document; texts that are
    null or without words, and documents without an id, have no repeats.
    """
    docs = limit_batches(docs.select(docs[id_column].alias("doc"), docs[text_column].alias("text")).where("doc is not null"))
    least_words = max(1, least_words)
    # Kept apart from the join, so that Spark can split a digest that very many documents hold.
    repeated = cut_lineage(
        _runs(docs, least_words).groupBy("digest").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
        .where("first_doc < last_doc").drop("last_doc")
    )
    runs = _runs(docs, least_words, mark_hashes(repeated.select("digest")))
    repeats = (
        runs.join(repeated, "digest").where("first_doc < doc")
        .select("doc", "first_word", "n_words", "first_doc")
    )
    order = Window.partitionBy("doc").orderBy("first_word")
    end_before = F.max(F.col("first_word") + F.col("n_words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_word") > end_before, F.lit(True))
    return (
        repeats.withColumn("starts", starts.cast("int"))
        .withColumn("passage", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "passage")
        .agg(F.min("first_word").alias("first_word"), F.max(F.col("first_word") + F.col("n_words")).alias("end"),
             F.min("first_doc").alias("first_doc"))
        .select(F.col("doc").alias(id_column), "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), "first_doc")
    )


def _without(text: str | None, spans: list | None) -> str | None:
    """The text without the given word spans (first word, number of words)."""
    if text is None or spans is None or not len(spans):
        return text
    raw = text.encode("utf-8", "replace")
    words = word_hashes([raw])
    begins = [*words.starts.tolist(), len(raw)]
    kept, place = [], 0
    for span in sorted(spans, key=lambda s: s["first_word"]):
        start, end = begins[span["first_word"]], begins[span["first_word"] + span["n_words"]]
        if start > place:
            kept.append(raw[place:start])
        place = max(place, end)
    kept.append(raw[place:])
    return b"".join(kept).decode("utf-8", "ignore").strip()


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """``docs`` without the passages that earlier documents hold; a document of which nothing is left goes.

    Other texts and all other columns stay as they are.
    """
    doc, cuts = free_name(docs, "doc"), free_name(docs, "cuts")
    spans = (
        find_repeated_passages(docs, least_words, id_column, text_column)
        .groupBy(F.col(id_column).alias(doc))
        .agg(F.collect_list(F.struct("first_word", "n_words")).alias(cuts))  # bounded by the length of one text
    )
    found = docs.join(spans, docs[id_column] == spans[doc], "left")

    @F.pandas_udf("string")
    def without(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([_without(t, c) for t, c in zip(texts, cuts, strict=True)])

    changed = found.where(F.col(cuts).isNotNull()).withColumn(text_column, without(F.col(text_column), F.col(cuts)))
    return (
        found.where(F.col(cuts).isNull()).unionByName(changed.where(F.length(F.col(text_column)) > 0)).select(*docs.columns)
    )
