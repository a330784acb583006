"""Quality rules for documents, by their own text and by lines that their host repeats.

Menus, notices and other furniture stand in very many documents of a host. The
lines of all documents are normalised and hashed, and counted by the distinct
documents of their host that hold them. Lines above the limit count as removed,
and a document of which too little is left is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.groups import limit_batches, releasing
from paceline.llm.shingles import mix, slices
from paceline.session import cut_lineage

LEAST_WORDS = 20
# A document fails if more than this percentage of its words lies in repeated windows of so many words.
REPEATED_PERCENT, WINDOW_WORDS = 30, 8
# A line is furniture if more documents of its host hold it than this share of them, and than this number.
HOST_SHARE, HOST_DOCUMENTS = 0.001, 10
# A document is depleted if less than this share of its words is left.
LEAST_LEFT = 0.3
SYMBOLS = b"#*$%&|<>"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_SPACE = np.array([b in b" \t\n\v\f\r" for b in range(256)])
_SYMBOL = np.array([b in SYMBOLS for b in range(256)])


class _Hasher:
    """Hashes of spans of one byte string, from sums over all of it."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values) + 1, _BASE, dtype=np.uint64)
        inverse = np.full(len(values) + 1, pow(int(_BASE), -1, 1 << 64), dtype=np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(values * np.cumprod(powers)[:-1])])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def _repeated_before(keys: np.ndarray) -> np.ndarray:
    """True for each key that stood before."""
    _, first = np.unique(keys, return_index=True)
    out = np.ones(len(keys), dtype=bool)
    out[first] = False
    return out


def measure_texts(texts: list[bytes]) -> tuple[pd.DataFrame, pd.DataFrame]:
    """What the rules need of each text, and its lines (text, key, words) that hold a word.

    A line's key names its words in order, A-Z as a-z.
    """
    data = b"\n".join([*texts, b""])
    raw = np.frombuffer(data, dtype=np.uint8)
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    inside = np.concatenate([[False], ~_SPACE[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text_of = np.searchsorted(text_ends, starts)
    n_texts = len(texts)
    count = lambda places: np.bincount(np.searchsorted(text_ends, places), minlength=n_texts)

    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    exact = _Hasher(values[raw])
    words = exact.spans(starts, ends)

    # Windows of words within one text, and the words that repeated ones cover.
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    first = np.flatnonzero(text_of[WINDOW_WORDS - 1:] == text_of[: max(0, len(words) - WINDOW_WORDS + 1)])
    if len(first):
        windows = _Hasher(words).spans(first, first + WINDOW_WORDS) + mix(text_of[first].astype(np.uint64) + np.uint64(1))
        _, place, n = np.unique(windows, return_inverse=True, return_counts=True)
        again = first[n[place] > 1]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + WINDOW_WORDS, -1)
    repeated = np.cumsum(covered)[:-1] > 0

    # Lines with a word; texts are joined by line breaks, so none spans two texts.
    line_ends = np.flatnonzero(raw == 0x0A)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    line_of = np.searchsorted(line_ends, starts)
    lines, first_word, n_words = np.unique(line_of, return_index=True, return_counts=True)
    line_text = text_of[first_word]
    own = exact.spans(line_starts[lines], line_ends[lines]) + mix(line_text.astype(np.uint64) + np.uint64(1))
    folded = _Hasher(values[np.frombuffer(data.translate(_FOLD), dtype=np.uint8)]).spans(starts, ends)
    keys = _Hasher(folded).spans(first_word, first_word + n_words)

    characters = ((raw & 0xC0) != 0x80) & ~_SPACE[raw]
    measures = pd.DataFrame({
        "n_words": np.bincount(text_of, minlength=n_texts),
        "word_chars": count(np.flatnonzero(characters)),
        "n_symbols": count(np.flatnonzero(_SYMBOL[raw])),
        "n_dup_lines": np.bincount(line_text[_repeated_before(own)], minlength=n_texts),
        "n_repeat_words": np.bincount(text_of[repeated], minlength=n_texts),
    })
    return measures, pd.DataFrame({"text": line_text, "key": keys.view(np.int64), "words": n_words})


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure_documents(docs: DataFrame, id_column: str = "doc_id", host_column: str = "source", text_column: str = "text") -> DataFrame:
    """(doc, host, content, MEASURES, lines) of every document; ``content`` names its text, ``lines`` its lines' keys and words."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        for batch in batches:
            for first, run in slices(batch["text"].tolist()):
                found, lines = measure_texts(run)
                bounds = np.searchsorted(lines["text"], np.arange(len(run) + 1))
                keys, words = lines["key"].to_numpy(), lines["words"].to_numpy()
                own = batch.iloc[first:first + len(run)]
                found.insert(0, "doc", own["doc"].array)
                found.insert(1, "host", own["host"].array)
                found.insert(2, "content", np.array([xxhash.xxh3_64_intdigest(t) for t in run], dtype=np.uint64).view(np.int64))
                found["keys"] = [keys[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                found["words"] = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield found

    rows = limit_batches(docs.select(F.col(id_column).alias("doc"), F.col(host_column).alias("host"), F.col(text_column).alias("text")))
    doc, host = (rows.schema[c].dataType.simpleString() for c in ("doc", "host"))
    return rows.mapInPandas(
        releasing(measure), f"doc {doc}, host {host}, content long, " + ", ".join(f"{m} long" for m in MEASURES) + ", keys array<long>, words array<long>"
    )


def judge_documents(docs: DataFrame, host_share: float = HOST_SHARE, host_documents: int = HOST_DOCUMENTS, least_left: float = LEAST_LEFT,
                    id_column: str = "doc_id", host_column: str = "source", text_column: str = "text") -> DataFrame:
    """One row per document with its measures, and whether it is kept.

    Words are runs without ASCII white space. Columns: the id, n_words,
    word_chars (characters in words), n_symbols (any of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (words in windows of eight that occur twice or more in the text),
    n_host_words (words in lines that the host repeats), base_failed (too few
    words, or too many repeated) and kept.

    Documents of one host with equal texts count as one, so copies alone make
    no line a repeated one. Null hosts are one host. A null or empty text has no
    words and fails. Repeated rows are judged each.
    """
    found = cut_lineage(measure_documents(docs, id_column, host_column, text_column).withColumn("row", F.monotonically_increasing_id()))
    host = F.coalesce(F.concat(F.lit("="), F.col("host").cast("string")), F.lit("-")).alias("host")
    texts = found.select(host, "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    lines = found.select("row", host, "content", F.explode(F.arrays_zip("keys", "words")).alias("line")).select(
        "row", "host", "content", F.col("line.keys").alias("line"), F.col("line.words").alias("words")
    )
    repeated = (
        lines.select("host", "line", "content").distinct()
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > host_documents)
        .join(texts, "host").where(F.col("holders") > host_share * F.col("texts")).select("host", "line")
    )
    removed = lines.join(repeated, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("removed"))
    n_words, taken = F.col("n_words"), F.coalesce("removed", F.lit(0))
    failed = (n_words < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * n_words)
    return found.join(removed, "row", "left").select(
        F.col("doc").alias(id_column), *MEASURES, taken.alias("n_host_words"), failed.alias("base_failed"),
        (~failed & (n_words - taken >= least_left * n_words)).alias("kept"),
    )
