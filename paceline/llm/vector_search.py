"""Searching vectors for the largest inner products, in shards.

Candidates are dealt into shards and queries into blocks of bounded size; each
shard and block meet in one task, and the best of all shards are merged. Two
ways search a shard: the threshold algorithm over sorted per-dimension lists,
which is exact, and a vantage-point tree, whose pruning can be relaxed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 4096
BLOCK_QUERIES = 1024
LEAF_VECTORS = 128


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str, zeros: bool = True) -> DataFrame:
    """(id, vector) of rows whose vector and components are neither null nor infinite nor NaN."""
    rows = rows.select(rows[id_column].alias("id"), rows[vector_column].cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & ~bad
    return rows.where(good if zeros else good & F.exists("vector", lambda x: x != 0))


def _take_best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids, best first."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def search_shards(candidates: DataFrame, queries: DataFrame, k: int, score_type: str,
                  search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], list[tuple]]) -> DataFrame:
    """(query_id, rank, id, score): the k best candidates of every query, ties to smaller ids.

    ``search(ids, vectors, query_ids, query_vectors, k)`` gives (query place,
    candidate places, scores) for one shard; a query's own id is no candidate.
    """
    shards = max(1, -(-candidates.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = candidates.select("id", "vector", dealt(shards).alias("shard"), each(blocks).alias("block"))
    right = queries.select("id", "vector", dealt(blocks).alias("block"), each(shards).alias("shard"))
    id_type = candidates.schema["id"].dataType.simpleString()

    def best(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(own) and len(asked):
            ids, query_ids = own["id"].to_numpy(), asked["id"].to_numpy()
            found = search(ids, np.stack(own["vector"]), query_ids, np.stack(asked["vector"]), k)
            parts = [pd.DataFrame({"query_id": query_ids[q], "id": ids[p], "score": s}) for q, p, s in found if len(p)]
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "id": [], "score": []})

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(
        best, f"query_id {id_type}, id {id_type}, score {score_type}"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def threshold_search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, query_vectors: np.ndarray,
                     k: int) -> list[tuple]:
    """Exact search of one shard by the threshold algorithm.

    Every dimension has a list of candidates sorted by its component, read from
    the end that suits the query's sign. Rows met at some depth are scored in
    full. No row below that depth can score more than the sum of the products
    there, so reading ends once the k-th score is above it.
    """
    vectors, query_vectors = vectors.astype(np.int64), query_vectors.astype(np.int64)
    lists = np.argsort(vectors, axis=0, kind="stable").T
    values = np.sort(vectors, axis=0).T
    count, found = len(ids), []
    for q, query in enumerate(query_vectors):
        used = np.flatnonzero(query)
        down = query[used] > 0
        seen, depth, step = np.zeros(count, dtype=bool), 0, 8
        places, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        while depth < count:
            end = min(count, depth + step)
            met = np.zeros(count, dtype=bool)
            if not len(used):
                met[:], end = True, count
            met[lists[used[down], count - end:count - depth]] = True
            met[lists[used[~down], depth:end]] = True
            new = np.flatnonzero(met & ~seen & (ids != query_ids[q]))
            seen |= met
            places, scores = np.append(places, new), np.append(scores, vectors[new] @ query)
            best = _take_best(scores, ids[places], k)
            places, scores = places[best], scores[best]
            last = np.where(down, values[used, count - end], values[used, end - 1])
            if seen.all() or len(scores) == k and scores[-1] > last @ query[used]:
                break
            depth, step = end, step * 4
        found.append((q, places, scores))
    return found


class VantageTree:
    """A vantage-point tree of one shard.

    One more component gives all vectors the same length; the nearest by
    distance are then those with the largest inner product.
    """

    def __init__(self, vectors: np.ndarray):
        squares = (vectors**2).sum(axis=1)
        self.length = squares.max()
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(self.length - squares, 0))])
        self.root = self._build(np.arange(len(vectors)))

    def _build(self, places: np.ndarray):
        if len(places) <= LEAF_VECTORS:
            return places
        vantage = self.points[places[0]]
        distances = np.sqrt(((self.points[places] - vantage) ** 2).sum(axis=1))
        border = np.median(distances)
        inside = distances < border
        if not inside.any() or inside.all():  # equal points
            return places
        return vantage, border, self._build(places[inside]), self._build(places[~inside])

    def search(self, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> list[tuple]:
        asked = np.column_stack([queries, np.zeros(len(queries))])
        squares = (asked**2).sum(axis=1) + self.length
        best = np.full((len(asked), k), -np.inf)
        nearest = np.full((len(asked), k), len(ids))
        id_order = np.append(np.argsort(np.argsort(ids, kind="stable"), kind="stable"), len(ids))
        # More than products of matrices can be off by.
        slack = 1e-12 * np.sqrt((asked**2).sum(axis=1) * self.length)

        def visit(node, rows: np.ndarray) -> None:
            if not len(rows):
                return
            if isinstance(node, np.ndarray):
                scores = asked[rows] @ self.points[node].T
                scores[ids[node][None, :] == query_ids[rows, None]] = -np.inf
                both = np.concatenate([best[rows], scores], axis=1)
                least = np.partition(both, both.shape[1] - k, axis=1)[:, -k] - slack[rows]
                near = (scores >= least[:, None]) & np.isfinite(scores)
                for i in np.flatnonzero(near.any(axis=1)):
                    q, new = rows[i], node[near[i]]
                    # Summed alike for every vector, so that equal vectors have equal scores.
                    exact = np.append(best[q], (self.points[new] * asked[q]).sum(axis=1))
                    places = np.append(nearest[q], new)
                    chosen = np.lexsort((id_order[places], -exact))[:k]
                    best[q], nearest[q] = exact[chosen], places[chosen]
                return
            vantage, border, inner, outer = node
            gap = np.sqrt(((asked[rows] - vantage) ** 2).sum(axis=1)) - border
            visit(inner, rows[gap < 0])
            visit(outer, rows[gap >= 0])
            farthest = np.sqrt(np.maximum(squares[rows] - 2 * best[rows, -1], 0))
            open_still = np.abs(gap) * relax <= farthest
            visit(outer, rows[(gap < 0) & open_still])
            visit(inner, rows[(gap >= 0) & open_still])

        visit(self.root, np.arange(len(asked)))
        return [(q, nearest[q][found], best[q][found]) for q, found in enumerate(np.isfinite(best))]


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """Exact top k of every query among ``rows`` by the inner product of floor(scale * component).

    Columns query_id, rank (from 1), the id column and score; ties go to smaller
    ids. Rows with a null id, or a null, empty or non-finite vector take no part. All
    vectors must have the same length. Repeated rows are candidates each.
    """
    def integers(of: DataFrame) -> DataFrame:
        usable = usable_vectors(of, id_column, vector_column)
        return usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))

    found = search_shards(integers(rows), integers(queries), k, "long", threshold_search)
    return found.withColumnRenamed("id", id_column)


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The k vectors of ``rows`` with the largest inner product for every query, by vantage-point trees.

    A branch is left out where the triangle inequality shows that it is too far,
    with distances from the border multiplied by ``relax``: 1 is exact, more is
    faster and may miss some. Columns and odd rows are as for
    ``top_inner_products``; zero vectors take no part either.
    """
    def search(ids, vectors, query_ids, query_vectors, k):
        return VantageTree(vectors).search(ids, query_ids, query_vectors, k, relax)

    usable = (usable_vectors(of, id_column, vector_column, zeros=False) for of in (rows, queries))
    return search_shards(*usable, k, "double", search).withColumnRenamed("id", id_column)
