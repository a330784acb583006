import base64
import hashlib
import random

import numpy as np
import pytest

from paceline.llm import vector_search, warc


def test_archive_round_trip(spark):
    bodies = ["<p>é</p>", None, "", "a\r\n\r\nWARC/1.0\r\n\r\n", "<p>é</p>", "x" * 300_000, "", "a\r\n\r\nb\n"]
    rows = [(10 - i, f"http://h{i % 3}.example.com/p?{i}\n", b) for i, b in enumerate(bodies)] + [(99, None, "last"), (98, "http://[bad", "last")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.archive_and_index(pages.repartition(3)).collect()
    raw = {i: (b or "").encode() for i, _, b in rows}
    assert {r["page_id"] for r in found} == set(raw)
    for r in found:
        body = raw[r["page_id"]]
        first = min(i for i, b in raw.items() if b == body)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == r["page_id"] else ("revisit", first))
    keys = [(r["url_key"], r["captured_at"], r["page_id"]) for r in found]
    assert keys == sorted(keys)
    assert warc.archive_and_index(pages.limit(0)).count() == 0


def test_loser_tree_merges_like_sorting():
    random.seed(2)
    for count in (0, 1, 2, 3, 7, 16):
        runs = [sorted((random.randrange(20),) for _ in range(random.randrange(9))) for _ in range(count)]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=12)]) for i in range(600)]
    rows += [(1000 + i, rows[5][1]) for i in range(30)]
    odd = [(2000, None), (2020, []), (2040, [None] * 12), (2060, [float("nan")] * 12), (2080, [float("inf")] * 12), (2100, [0.0] * 12)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def best(rows, query, k, score):
    found = sorted((-score(query[1], v), i) for i, v in rows if i != query[0])[:k]
    return [(rank + 1, i, -s) for rank, (s, i) in enumerate(found)]


@pytest.mark.parametrize("shard", [64, 4096])
def test_threshold_search_is_exact(vectors, shard, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", shard)
    rows, table = vectors
    found = vector_search.top_inner_products(table, table.where("vec_id % 20 = 0")).collect()
    score = lambda a, b: int(np.floor(np.array(a) * 1024) @ np.floor(np.array(b) * 1024))
    usable = [*rows, (2100, [0.0] * 12)]
    for query in usable:
        if query[0] % 20 == 0:
            assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query[0]) == best(usable, query, 10, score)
    assert {r["query_id"] for r in found} == {i for i, _ in usable if i % 20 == 0}


def test_vantage_tree_is_exact_without_relaxing_and_close_with_it(vectors):
    rows, table = vectors
    queries = table.where("vec_id % 20 = 0")
    found = vector_search.nearest_vectors(table, queries, k=15).collect()
    exact = {(r["query_id"], r["rank"]): r["score"] for r in found}
    ids = {(r["query_id"], r["rank"]): r["vec_id"] for r in found}
    # Of the 31 equal vectors, those with the smallest ids.
    assert [ids[1000, rank] for rank in range(1, 16)] == [5, *range(1001, 1015)]
    for query in rows:
        if query[0] % 20 == 0:
            expected = [s for _, _, s in best(rows, query, 15, lambda a, b: float(np.dot(a, b)))]
            assert np.allclose([exact[query[0], rank] for rank in range(1, 16)], expected)
    relaxed = {(r["query_id"], r["rank"]): r["score"] for r in vector_search.nearest_vectors(table, queries, k=15, relax=2.0).collect()}
    assert np.mean([relaxed[key] >= exact[key] - 1e-9 for key in exact]) >= 0.9
    assert vector_search.nearest_vectors(table.limit(0), queries).count() == 0
