import hashlib

import pytest
from pyspark.sql import functions as F

from paceline.llm import manifest

# Made-up rows: groups of several sizes, a null group and id, a lone row, equal ids and equal rows.
ROWS = [(i, "s", "a" if i % 3 else "é", i, f"text {i}") for i in range(41)]
ROWS += [(100, None, None, None, None), (None, "s", None, 1, "x"), (101, "s", "b", 1, ""), (7, "s", "a", 1, "again"), (7, "s", "a", 1, "again")]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_lead_to_the_root(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    docs = spark.createDataFrame([(*r, 5) for r in ROWS], "doc_id long, source string, lang string, n_chars long, text string, place int")
    docs = docs.withColumn("forged", F.sha2(F.col("text").cast("binary"), 256))
    found = manifest.prove_documents(docs.repartition(5), keep=("forged",))
    found = found.withColumn("folded", manifest.fold_proof(F.col("leaf"), F.col("siblings"))).withColumn(
        "forgery", manifest.fold_proof(F.col("forged"), F.col("siblings"))
    ).collect()
    groups = {}
    for row in ROWS:
        groups.setdefault(row[2], []).append(((row[0] is not None, row[0]), leaf(row)))
    subroots = {g: top([d for _, d in sorted(rows)]) for g, rows in groups.items()}
    root = top([subroots[g] for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))])
    assert sorted(r["leaf"] for r in found) == sorted(map(leaf, ROWS))
    assert {r["subroot"] for r in found} == set(subroots.values())
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {root}
    assert all(r["forgery"] != root for r in found if r["forged"])


def test_multiproof_fetches_each_node_once_and_none_it_can_derive():
    assert manifest.missing_nodes(list(range(8)), 8) == []
    assert manifest.missing_nodes([0, 1, 5], 7) == [(0, 4), (1, 1), (1, 3)]
    assert manifest.missing_nodes([6], 7) == [(1, 2), (2, 0)]
    leaves = [digest(str(i)) for i in range(7)]
    pairs = [digest("".join(leaves[i:i + 2])) for i in range(0, 7, 2)]
    levels = manifest.known_levels({i: leaves[i] for i in (0, 1, 5)}, {(0, 4): leaves[4], (1, 1): pairs[1], (1, 3): pairs[3]}, 7)
    assert levels[-1] == {0: top(leaves)}


def test_proofs_of_odd_and_no_documents(spark, odd_docs):
    found = manifest.prove_documents(odd_docs)
    assert found.count() == odd_docs.count()
    assert found.where(manifest.fold_proof(F.col("leaf"), F.col("siblings")) != F.col("root")).isEmpty()
    assert manifest.prove_documents(odd_docs.limit(0)).isEmpty()
