"""License notices in texts: an exact set-similarity join of text blocks with notice templates.

A text is read in overlapping blocks of words, long enough to hold any template
whole. All tokens are ordered by how many documents hold them, rarest first. A
block that holds enough of a template's words must hold one of its first, rarest
words; only such blocks are joined with templates, then filtered by length and
by the position of that word, and verified on all words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words of a notice. ``consecutive`` ones must stand together, in order; others may be in any order."""

    label: str
    words: str
    consecutive: bool = False


PHRASES = (
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
)
NOTICES = (
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
)


def text_words(text: Column) -> Column:
    """The words of a text, A-Z as a-z: runs of ASCII letters and digits and of non-ASCII characters."""
    plain = F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORDS, " "))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def scan_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES,
                  threshold: float = 0.9, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the license phrases and notices of its whole text.

    Columns: the id, n_words, n_base (places of phrases), first_word and
    last_word (smallest and largest first word of a place, from 0; else null),
    base_labels (of phrases) and labels (of phrases and of notices of whose
    distinct words a block holds at least ``threshold``), both distinct, sorted
    and joined by commas, and score (the largest such share, 0 if none). A null
    text counts as empty; repeated rows give a row each; other columns are left out.
    """
    templates = [*phrases, *notices]
    half = max(len(t.words.split()) for t in templates)
    vocabulary = sorted({w for t in templates for w in t.words.split()})
    words = docs.select(docs[id_column].alias("doc"), text_words(docs[text_column]).alias("words"))

    held = words.select(F.explode(F.array_intersect("words", _strings(vocabulary))).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # no more rows than template words
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i + 1 for i, w in enumerate(order)}

    index, prefix_words = [], set()
    for number, template in enumerate(templates):
        ranks = sorted({rank[w] for w in template.words.split()})
        need = len(ranks) if template.consecutive else math.ceil(threshold * len(ranks) - 1e-9)
        for position, token in enumerate(ranks[:len(ranks) - need + 1]):
            prefix_words.add(order[token - 1])
            index.append(F.struct(
                F.lit(token).alias("token"), F.lit(position).alias("position"), F.lit(need).alias("need"),
                F.lit(number).alias("template"), F.lit(template.label).alias("label"),
                F.lit(template.consecutive).alias("consecutive"), _strings(template.words.split()).alias("phrase"),
                F.array(*map(F.lit, ranks)).alias("ranks"),
            ))
    prefixes = docs.sparkSession.range(1).select(F.inline(F.array(*index)))  # a few rows for each template

    marked = F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(sorted(prefix_words)), i)), lambda i: i.isNotNull()
    )
    block_of = lambda i: F.floor(i / half).cast("int")
    numbers = F.array_distinct(F.flatten(F.transform(marked, lambda i: F.array(block_of(i) - 1, block_of(i)))))
    in_order = lambda part: F.array_sort(F.array_remove(
        F.array_distinct(F.transform(part, lambda w: F.array_position(_strings(order), w).cast("int"))), 0))
    blocks = F.transform(
        F.filter(numbers, lambda b: b >= 0),
        lambda b: F.struct((b * half).alias("start"), F.slice("words", b * half + 1, 2 * half).alias("part")),
    )
    found = (
        words.select("doc", F.monotonically_increasing_id().alias("row"), F.size("words").cast("long").alias("n_words"),
                     blocks.alias("blocks"))
        .select("doc", "row", "n_words", F.explode_outer("blocks").alias("block"))
        .select("doc", "row", "n_words", "block.start", "block.part", in_order(F.col("block.part")).alias("tokens"))
        .select("*", F.posexplode_outer("tokens").alias("place", "token"))
    )
    # The words from this one on, in the block and in the template, must suffice.
    enough = (F.size("tokens") >= F.col("need")) & (
        F.least(F.size("tokens") - F.col("place"), F.size("ranks") - F.col("position")) >= F.col("need")
    )
    share = F.size(F.array_intersect("ranks", "tokens")) / F.size("ranks")
    places = F.filter(
        F.sequence(F.lit(0), F.lit(half - 1)), lambda i: F.slice("part", i + 1, F.size("phrase")) == F.col("phrase")
    )
    matched = found.join(F.broadcast(prefixes), "token", "left").select(
        "doc", "row", "n_words", "start", "label", "consecutive",
        F.when(enough & (share * F.size("ranks") >= F.col("need")), share).alias("share"),
        F.when(enough & F.col("consecutive"), places).alias("places"),
    )
    is_base = F.col("consecutive") & (F.size("places") > 0)
    is_found = is_base | ~F.col("consecutive") & F.col("share").isNotNull()
    joined = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    return matched.groupBy("row").agg(
        F.first("doc").alias(id_column),
        F.first("n_words").alias("n_words"),
        F.coalesce(F.sum(F.when(is_base, F.size("places"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.when(is_base, F.col("start") + F.array_min("places"))).cast("long").alias("first_word"),
        F.max(F.when(is_base, F.col("start") + F.array_max("places"))).cast("long").alias("last_word"),
        joined(is_base).alias("base_labels"),
        joined(is_found).alias("labels"),
        F.coalesce(F.max(F.when(is_found, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")
