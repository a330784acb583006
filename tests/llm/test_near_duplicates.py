import random
import re

from paceline.llm.groups import connected_components
from paceline.llm.near_duplicates import near_duplicates
from paceline.llm.shingles import choose_bands


def shingles(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_equal_brute_force(spark):
    random.seed(3)
    texts = []
    for _ in range(30):  # made-up texts with copies, near copies and a third that share a text
        base = [random.choice("abcdefgh") + str(random.randrange(50)) for _ in range(random.randrange(1, 90))]
        for _ in range(random.randrange(1, 6)):
            words = list(base)
            for _ in range(random.randrange(3)):
                words[random.randrange(len(words))] = "new" + str(random.randrange(9))
            texts.append(" ".join(words))
    texts += ["the very same text in many documents"] * 50
    sets = [shingles(t) for t in texts]
    links = [
        {j for j in range(len(sets)) if j != i and len(s & sets[j]) >= 0.8 * len(s | sets[j])} for i, s in enumerate(sets)
    ]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), recall=0.9999).collect()
    assert {r["doc_id"]: r["n_links"] for r in found} == {i: len(x) for i, x in enumerate(links)}
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert all(classes[i] == classes[j] <= i for i, x in enumerate(links) for j in x)


def test_odd_rows_and_empty_table(odd_docs):
    found = sorted(near_duplicates(odd_docs).collect())
    assert len(found) == odd_docs.count()
    assert [r["n_links"] for r in found if r["doc_id"] in (0, 1)] == [0, 0]
    assert {r["class_id"] for r in found if r["doc_id"] in (5, 6)} == {5}
    assert {r["n_copies"] for r in found if r["doc_id"] == 3} == {3}
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(edges).collect()} == {i: 0 for i in range(41)} | {80: 80, 90: 80}


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999
