import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paceline.llm import collocations, groups, quality_rules


def made_up_text(rng, words):
    """Made-up text over few words, so that phrases, windows and lines repeat."""
    parts = rng.choices(["a", "B", "é", "cc", "d", "Dd", "x#"], k=words)
    return "".join(w + rng.choice([" ", " ", " ", "  ", "\t", "\n", ". ", ",", "\r\n"]) for w in parts)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    rows = [(i, rng.choice(["en", "en", "fr", None, "und"]), rng.choice(["h1", None]), made_up_text(rng, rng.randrange(60))) for i in range(150)]
    return [*rows, (900, "en", "h1", None), (901, "en", "h1", "")]


def expected_collocations(rows, least, top, scale, absorbed):
    counts, totals = {}, Counter()
    for _, lang, _, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            own = counts.setdefault(lang, Counter())
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = set()
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            score, k = min((scale * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            if not any(100 * b >= absorbed * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                       for q, b in frequent.items() if len(q) > len(p)):
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.mark.parametrize(("least", "top", "run_bits"), [(5, 1000, 1 << 27), (12, 7, 1 << 27), (5, 1000, 1 << 15)])
def test_collocations_equal_plain_counting(spark, texts, least, top, run_bits, monkeypatch):
    monkeypatch.setattr(groups, "MARK_BITS", run_bits)
    docs = spark.createDataFrame(texts, "doc_id long, lang string, n string, text string").repartition(3)
    found = {tuple(r) for r in collocations.mine_collocations(docs, least=least, top=top).collect()}
    assert found == expected_collocations(texts, least, top, 2_000_000, 80) and found


def test_collocations_of_odd_and_no_documents(spark, odd_docs):
    found = {(r["lang"], r["phrase"]): (r["a"], r["l"], r["r"], r["n"]) for r in collocations.mine_collocations(odd_docs).collect()}
    assert found["und", "word word word word"][:3] == (59_997, 60_000, 59_998)
    assert collocations.mine_collocations(odd_docs.limit(0)).isEmpty()


def test_measures_equal_plain_counting(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, lang string, source string, text string")
    found = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    assert len(found) == len(texts)
    for i, _, _, text in texts:
        words = re.findall(r"[^ \t-\r]+", text or "")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert tuple(found[i][m] for m in (*quality_rules.MEASURES, "base_failed")) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed
        )


def test_documents_of_repeated_lines_are_rejected(spark):
    menu = "home about news sport weather contact login search help more all topics today live video audio"
    story = lambda i: " ".join(f"story{i}word{k}" for k in range(20))
    rows = [(i, "h", f"{menu}\n{story(i)}") for i in range(12)] + [(i, "other", f"{menu}\n{story(i)}") for i in range(20, 25)]
    rows += [(50, "h", f"{menu.upper()}\nfive words more than that"), (51, "other", f"{menu}\nfive words more than that")]
    rows += [(60 + i, "h", story(99)) for i in range(30)]  # copies of one text do not make its lines furniture
    found = {r["doc_id"]: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert [i for i, r in found.items() if not r["kept"]] == [50]
    assert found[50]["n_host_words"] == 16 and found[51]["n_host_words"] == 0 and not found[50]["base_failed"]


def test_rules_for_odd_and_no_documents(spark, odd_docs):
    found = quality_rules.judge_documents(odd_docs)
    assert found.count() == odd_docs.count()
    assert found.where("doc_id = 0 and n_words = 0 and base_failed and not kept").count() == 1
    assert found.where(F.col("n_repeat_words") == 60_000).count() == 1
    assert quality_rules.judge_documents(odd_docs.limit(0)).isEmpty()
