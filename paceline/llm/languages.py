"""Language identification of whole, possibly mixed-language texts.

A word's script narrows the languages it can belong to. Each of those scores it
by the character trigrams of its training words. The best sequence of languages
over a text's words (Viterbi), where every change of language costs a penalty,
gives the text's spans; the language with most words is the text's.
"""

from __future__ import annotations

import functools
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.groups import free_name, limit_batches, release_memory, releasing
from paceline.llm.shingles import slices, word_hashes

UNDETERMINED = "und"
# Labelled documents of each language that a model is fitted on, about; of a language with fewer, all.
TRAINING_DOCUMENTS = 5000
# What a change of language between two words costs, in natural-log units.
SWITCH_PENALTY = 12.0
REMEMBERED_WORDS = 200_000
# Words whose paths are found together, about.
WORDS_TOGETHER = 500_000
# Unicode ranges of scripts: first code point of each, up to the next entry's.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
]
_SCRIPT_STARTS = [start for start, _ in SCRIPTS]


def script_of(letter: str) -> str:
    return SCRIPTS[bisect_right(_SCRIPT_STARTS, ord(letter)) - 1][1]


def letters_of(word: str) -> str:
    word = word.lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def trigrams(letters: str) -> list[str]:
    padded = f" {letters} "
    return [padded[i:i + 3] for i in range(len(padded) - 2)]


@dataclass
class LanguageModel:
    """Trigram log-probabilities per language, and the languages seen in each script."""

    languages: list[str]
    trigrams: dict[str, int]
    table: np.ndarray  # a row per trigram; the last is for unseen ones
    scripts: dict[str, np.ndarray]
    _places: dict[int, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """For each word a log-likelihood per language, then 1 if it has letters.

        Words without letters, or in a script that no language uses, score alike for all.
        """
        out = np.zeros((len(words), len(self.languages) + 1), dtype=np.float32)
        grams, starts, known, allowed = [], [], [], []
        unseen, place_of = len(self.table) - 1, self.trigrams.get
        for i, word in enumerate(words):
            if not (letters := letters_of(word)):
                continue
            out[i, -1] = 1
            if (candidates := self.scripts.get(script_of(letters[0]))) is not None:
                known.append(i)
                allowed.append(candidates)
                starts.append(len(grams))
                grams += [place_of(gram, unseen) for gram in trigrams(letters)]
        if known:
            total = np.add.reduceat(self.table[grams], starts, axis=0)
            out[known, :-1] = np.where(allowed, total, total.min(axis=1, keepdims=True) - SWITCH_PENALTY)
        return out

    def scores(self, hashes: np.ndarray, word_at) -> tuple[np.ndarray, np.ndarray]:
        """Scores of distinct words, remembered by hash, and whether each has letters."""
        if self._scores is None or len(self._places) + len(hashes) > len(self._scores):
            self._places = {}
            self._scores = np.zeros((max(REMEMBERED_WORDS, 2 * len(hashes)), len(self.languages) + 1), dtype=np.float32)
        places, keys = self._places, hashes.tolist()
        new = [i for i, h in enumerate(keys) if h not in places]
        self._scores[len(places):len(places) + len(new)] = self.word_scores([word_at(i) for i in new])
        places.update(zip([keys[i] for i in new], range(len(places), len(places) + len(new)), strict=True))
        found = self._scores[[places[h] for h in keys]]
        return found[:, :-1], found[:, -1] > 0


def fit_language_model(labelled: DataFrame, sample_size: int = TRAINING_DOCUMENTS, text_column: str = "text",
                       lang_column: str = "lang") -> LanguageModel:
    """Fit on about ``sample_size`` of each language's texts, chosen by hash, or all if it has fewer.

    Rows without text or language are left out.
    """
    rows = limit_batches(labelled).select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where(
        "text is not null and lang is not null"
    )
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    shares = [F.lit(x) for lang, n in counts.items() if n > sample_size for x in (lang, int(sample_size / n * 1_000_000_000))]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[tuple[str, str, str], int] = defaultdict(int)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for word, n in Counter(w for text in texts for w in text.split()).items():
                    if letters := letters_of(word):
                        counts[lang, "script", script_of(letters[0])] += n
                        for gram in trigrams(letters):
                            counts[lang, "trigram", gram] += n
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["lang", "kind", "value", "n"])

    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000_000))
    sample = rows.where(place < F.coalesce(F.create_map(*shares)[F.col("lang")], F.lit(1_000_000_000))) if shares else rows
    found = (
        sample.mapInPandas(releasing(count), "lang string, kind string, value string, n long")
        .groupBy("lang", "kind", "value").agg(F.sum("n").alias("n")).toPandas()  # bounded by the sample
    )
    languages = sorted(found["lang"].unique())
    grams = found[found["kind"] == "trigram"].pivot_table(index="value", columns="lang", values="n", fill_value=0)
    grams = grams.reindex(columns=languages, fill_value=0)
    totals = grams.to_numpy().sum(axis=0) + len(grams) + 1
    table = np.log((grams.to_numpy() + 1) / totals)
    scripts = found[found["kind"] == "script"].pivot_table(index="value", columns="lang", values="n", fill_value=0)
    scripts = scripts.reindex(columns=languages, fill_value=0)
    # A language uses a script if at least one in 1000 of its words does.
    used = scripts.to_numpy() >= 0.001 * scripts.to_numpy().sum(axis=0)
    return LanguageModel(
        languages, {gram: i for i, gram in enumerate(grams.index)}, np.vstack([table, np.log(1 / totals)]),
        {s: u for s, u in zip(scripts.index, used, strict=True) if u.any()},
    )


def best_paths(scores: np.ndarray, bounds: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word; all texts take their next step together."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    back = np.zeros(scores.shape, dtype=np.int16)
    states = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(starts), scores.shape[1]), dtype=np.float64)
    for t in range(longest):
        now = starts[:active[t]] + t
        own = total[:active[t]]
        best = own.argmax(axis=1)
        changed = own[np.arange(len(own)), best][:, None] - penalty
        back[now] = np.where(own >= changed, states, best[:, None])
        total[:active[t]] = np.maximum(own, changed) + scores[now]
    path = np.zeros(len(scores), dtype=np.int16)
    state = total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        now = starts[:active[t]] + t
        path[now] = state[:active[t]]
        state[:active[t]] = back[now, state[:active[t]]]
    return path


def _summary(names: list[str], labels: np.ndarray, counted: np.ndarray) -> tuple[str, float, list[dict]]:
    """The main language of a text, its share of the words with letters, and the spans."""
    if not counted.any():
        return UNDETERMINED, 0.0, []
    shares = np.bincount(labels[counted], minlength=len(names)) / counted.sum()
    starts = np.append(0, np.flatnonzero(labels[1:] != labels[:-1]) + 1)
    ends = np.append(starts[1:], len(labels))
    spans = [{"lang": names[labels[a]], "first_word": int(a), "n_words": int(b - a)} for a, b in zip(starts, ends, strict=True)]
    return names[int(shares.argmax())], float(shares.max()), spans


@functools.lru_cache(maxsize=1)
def _kept_model(pickled: bytes) -> LanguageModel:
    import pickle

    return pickle.loads(pickled)


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY, text_column: str = "text",
                       prefix: str = "lang_") -> DataFrame:
    """``docs`` with the predicted language of each whole text, its score, and the spans of languages.

    Adds ``<prefix>pred`` (``und`` if the text is null, has no letter, or the
    model knows no language), ``<prefix>score`` (the share of words with letters
    in that language's spans; 0 for ``und``) and ``<prefix>spans`` (language,
    first word, number of words), in place of columns of these names. Ties go
    to the first language by name.
    """
    import pickle

    pickled = pickle.dumps(model)

    @F.pandas_udf("pred string, score double, spans array<struct<lang string, first_word int, n_words int>>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        own, out, held = _kept_model(pickled), [], []
        names = own.languages

        def settle() -> None:
            """Find the paths of the texts held so far; the more texts take a step together, the fewer steps."""
            scores = np.concatenate([h[0] for h in held])
            counted = np.concatenate([h[1] for h in held])
            bounds = np.concatenate([[0], np.cumsum(np.concatenate([h[2] for h in held]))])
            path = best_paths(scores, bounds, penalty)
            out.extend(_summary(names, path[a:b], counted[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True))
            held.clear()

        for _, run in slices(texts.tolist()) if names else ():
            words = word_hashes(run)
            distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
            text_of = np.searchsorted(words.bounds, first, side="right") - 1

            def word_at(i: int, run=run, words=words, first=first, text_of=text_of) -> str:
                return run[text_of[i]][words.starts[first[i]]:words.ends[first[i]]].decode("utf-8", "ignore")

            scores, lettered = own.scores(distinct, word_at)
            held.append((scores[inverse], lettered[inverse], np.diff(words.bounds)))
            if sum(len(h[0]) for h in held) >= WORDS_TOGETHER:
                settle()
        if held:
            settle()
        out = out or [(UNDETERMINED, 0.0, [])] * len(texts)
        release_memory()
        return pd.DataFrame(out, columns=["pred", "score", "spans"])

    kept = [c for c in docs.columns if c.lower() not in {f"{prefix}{n}".lower() for n in ("pred", "score", "spans")}]
    result = free_name(limit_batches(docs), "found")
    # Not to be run again for a filter on its result.
    found = docs.withColumn(result, identify.asNondeterministic()(F.col(text_column)))
    return found.select(*kept, *(F.col(result)[c].alias(f"{prefix}{c}") for c in ("pred", "score", "spans")))
