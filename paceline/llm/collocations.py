"""Phrases of two to four words that occur together more than their parts do.

Every word starts one window: itself and the next three words of its piece, as
lead columns, padded where the piece ends. Only these longest windows are
counted. A shorter phrase is a prefix of the windows that start with it, so a
ROLLUP over the window's columns gives the counts of all lengths at once.

A window need not reach past a run of words that is too rare to be part of any
phrase. Passes over the texts count pairs, then runs of three, by hash, and mark
the frequent ones in a bitmap of fixed size; windows are padded where it lacks
one. With very many frequent runs the bitmap fills up and windows keep more
words than needed, which costs time and space but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.groups import is_marked, limit_batches, mark_hashes, releasing
from paceline.llm.shingles import mix
from paceline.session import cut_lineage

LONGEST = 4
# Texts are cut into words together up to about this many bytes at a time.
TOGETHER_BYTES = 2_000_000
_WORDS = [f"word_{i}" for i in range(1, LONGEST + 1)]
# A-Z count as a-z; all ends of pieces become a byte that UTF-8 never holds.
_END = b"\xff"
_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else 0xFF if b in b".,;:!?\x0a\x0b\x0c\x0d" else b for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of the texts, the number of each word in order, and whether its piece goes on after it."""
    raw = "\n".join(texts).encode("utf-8", "replace").translate(_BYTES)
    words = [_END, *raw.replace(_END, b" \xff ").split(), _END]
    places: dict[bytes, int] = {}
    numbers = np.fromiter((places.setdefault(w, len(places)) for w in words), dtype=np.int64, count=len(words)) - 1
    is_word = numbers >= 0
    goes_on = np.append(is_word[1:], False)
    return list(places)[1:], numbers[is_word], goes_on[is_word]


def _word_hashes(words: list[bytes], lang: str) -> np.ndarray:
    """A 64-bit hash of each word in its language."""
    import xxhash

    seed = xxhash.xxh64_intdigest(lang)
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), dtype=np.uint64, count=len(words))


def _run_hashes(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    found = hashes[at]
    for k in range(1, length):
        found = mix(found * _BASE + hashes[at + k])
    return found


def _maybe_frequent(hashes: np.ndarray, goes_on: np.ndarray, marks: np.ndarray, marked: int) -> list[np.ndarray]:
    """Where runs of 2, 3 and more words start whose parts are frequent, up to those one longer than ``marked`` words.

    The runs of up to ``marked`` words are looked up in the bitmap.
    """
    found, now = [], goes_on
    for length in range(2, marked + 2):
        if length <= marked:
            at = np.flatnonzero(now)
            now = np.zeros(len(goes_on), dtype=bool)
            now[at[is_marked(marks, _run_hashes(hashes, at, length))]] = True
        found.append(now)
        now = now & np.append(now[1:], False)
    return found


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language, up to about TOGETHER_BYTES at a time, or one longer text."""
    held: dict[str, list[str]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= TOGETHER_BYTES:
                yield lang, held.pop(lang)
                del sizes[lang]
        if sum(sizes.values()) >= 4 * TOGETHER_BYTES:  # many languages
            yield from held.items()
            held, sizes = {}, {}
    yield from held.items()


def _frequent_runs(rows: DataFrame, least: int) -> np.ndarray:
    """A bitmap in which all runs of 2 to LONGEST - 1 words with at least ``least`` occurrences are marked; some others may be."""
    marks = np.zeros(1, dtype=np.uint8)
    for length in range(2, LONGEST):
        sent = rows.sparkSession.sparkContext.broadcast(marks)

        def count(batches: Iterator[pa.RecordBatch], sent=sent, length=length) -> Iterator[pa.RecordBatch]:
            for lang, texts in _by_language(batches):
                words, numbers, goes_on = split_words(texts)
                hashes = _word_hashes(words, lang)[numbers]
                at = np.flatnonzero(_maybe_frequent(hashes, goes_on, sent.value, length - 1)[-1])
                runs, n = np.unique(_run_hashes(hashes, at, length), return_counts=True)
                yield pa.record_batch({"run": runs.view(np.int64), "n": n})

        counts = rows.mapInArrow(releasing(count), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
        marks = mark_hashes(counts.where(F.col("n") >= least).select("run"), marks if length > 2 else None)
    return marks


def count_phrases(docs: DataFrame, least: int, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """(lang, n_words, word_1 to word_4, n) of every phrase of one to four words with at least ``least`` occurrences.

    n_words is 0 for a row that counts all words of a language.
    """
    rows = limit_batches(docs.select(
        F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ))
    marks = docs.sparkSession.sparkContext.broadcast(_frequent_runs(rows, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            words, numbers, goes_on = split_words(texts)
            if not len(numbers):
                continue
            runs = _maybe_frequent(_word_hashes(words, lang)[numbers], goes_on, marks.value, LONGEST - 1)
            # Lead columns: the number of the word so many places on, or that of the padding.
            padding, lead, joined = len(words), [numbers], runs[0]
            for k, starts in enumerate(runs, 1):
                at = np.flatnonzero(starts)
                lead.append(np.full(len(numbers), padding))
                lead[k][at] = numbers[at + k]
            alone = np.bincount(numbers[~joined], minlength=padding)
            single = np.flatnonzero(alone)
            halves = [a[joined] * (padding + 1) + b[joined] for a, b in (lead[:2], lead[2:])]
            (first, i), (second, j) = (np.unique(h, return_inverse=True) for h in halves)
            found, n = np.unique(i * max(1, len(second)) + j, return_counts=True)
            first, second = first[found // max(1, len(second))], second[found % max(1, len(second))]
            columns = [first // (padding + 1), first % (padding + 1), second // (padding + 1), second % (padding + 1)]
            texts_of = pa.array([*words, b""], pa.binary()).cast(pa.string())
            blank = np.full(len(single), padding)
            yield pa.record_batch({
                "lang": pa.array([lang] * (len(single) + len(n))),
                **{name: texts_of.take(pa.array(np.concatenate([single if not k else blank, columns[k]]))) for k, name in enumerate(_WORDS)},
                "n": np.concatenate([alone[single], n]),
            })

    schema = "lang string, " + ", ".join(f"{w} string" for w in _WORDS) + ", n long"
    windows = rows.mapInArrow(releasing(count), schema).groupBy("lang", *_WORDS).agg(F.sum("n").alias("n"))
    # A column that the ROLLUP leaves out adds a 1 bit; the windows' padding is an empty word.
    left_out = F.bit_count(F.grouping_id()).cast("int")
    last = F.element_at(F.array(F.lit("-"), *_WORDS), F.col("n_words") + 1)
    return (
        windows.rollup("lang", *_WORDS).agg(F.sum("n").alias("n"), left_out.alias("left_out"))
        .where(F.col("left_out") <= LONGEST)
        .withColumn("n_words", LONGEST - F.col("left_out"))
        .where((last != "") & ((F.col("n") >= least) | (F.col("n_words") == 0)))
        .select("lang", "n_words", *_WORDS, "n")
    )


def _phrase(words: list[Column]) -> Column:
    return F.concat_ws(" ", *words)  # leaves out nulls


def mine_collocations(docs: DataFrame, least: int = 30, top: int = 2000, scale: int = 2_000_000, absorbed: int = 80,
                      lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """Each language's ``top`` phrases of two to four words by how firmly they hold together.

    Texts are lower-cased (A-Z) and end a piece at ``.,;:!?`` and line breaks;
    words are runs without spaces and tabs, and phrases lie within a piece. All
    occurrences count, overlapping ones too. A phrase with at least ``least``
    occurrences scores floor(scale * a / (l + r)) at its weakest cut, with a, l
    and r the counts of the phrase and of the parts before and after the cut.
    It is dropped if a longer such phrase that holds it has at least
    ``absorbed`` % of its occurrences.

    Columns: lang (``und`` for null), rank, phrase, a, l, r, n (all words of the
    language) and score. Ties go to the more frequent phrase, then to the first
    by its bytes. Null and empty texts hold no words, repeated rows count each
    time, and other columns are left out.
    """
    counts = cut_lineage(count_phrases(docs, least, lang_column, text_column))
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    totals = counts.where("n_words = 0").select("lang", F.col("n").alias("total"))
    counts = counts.where("n_words > 0").withColumn("phrase", _phrase([F.col(w) for w in _WORDS]))
    own = counts.select("lang", "phrase", "n")

    parts = lambda n_words: [(k, size) for size in range(1, n_words) for k in range(n_words - size + 1)]
    slices = F.array(*[
        F.when(F.col("n_words") == n, F.struct(
            _phrase([F.col(w) for w in _WORDS[k:k + size]]).alias("part"), F.lit(size).alias("size"), F.lit(k).alias("first")
        ))
        for n in range(2, LONGEST + 1) for k, size in parts(n)
    ])
    held = counts.where("n_words > 1").select("lang", "phrase", "n_words", "n", F.explode(F.filter(slices, lambda x: x.isNotNull())).alias("at"))
    held = held.select("lang", F.col("phrase").alias("whole"), "n_words", F.col("n").alias("a"), "at.*")

    # Parts at either end make the cuts; each is as frequent as the phrase at least, so it was counted.
    ends = held.where("first = 0 or first + size = n_words").withColumnRenamed("part", "phrase")
    cuts = (
        ends.join(own, ["lang", "phrase"])
        .withColumn("cut", F.when(F.col("first") == 0, F.col("size")).otherwise(F.col("first")))
        .groupBy("lang", "whole", "a", "cut")
        .agg(F.max(F.when(F.col("first") == 0, F.col("n"))).alias("l"), F.max(F.when(F.col("first") > 0, F.col("n"))).alias("r"))
        .withColumn("score", F.expr(f"(cast({scale} as decimal(38,0)) * a) div (cast(l as decimal(38,0)) + r)"))
    )
    weakest = cuts.groupBy("lang", F.col("whole").alias("phrase"), "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    within = held.where("size > 1").groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("longer"))
    firm = (
        weakest.join(within, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * exact("longer") < absorbed * exact("a")))
        .select("lang", "phrase", "a", "at.l", "at.r", "at.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = firm.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
