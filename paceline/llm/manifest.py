"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

The rows of a group (a language) are the leaves of a tree, in the order of
their ids. Its nodes join two by two up to a sub-root, and the sub-roots, in
the order of the groups, join to the root in the same way. Two steps build a
tree of any size: rows are numbered within their group, and blocks of
successive nodes are folded level by level, each block in one task.

Proofs come from a multiproof of each leaf partition. The partition finds the
smallest set of nodes that it can neither see nor derive, receives these once,
derives the inner nodes that its rows share, and writes out each row's proof.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paceline.session import cut_lineage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A block has up to 2^BLOCK_LEVELS nodes, which one task folds, and a leaf partition as many leaves.
BLOCK_LEVELS = 12
_SIBLINGS = pa.list_(pa.struct([("digest", pa.string()), ("on_left", pa.bool_())]))
_NODES = "tree string, level int, place long, digest string"


def digest_of(parts: str) -> str:
    return hashlib.sha256(parts.encode()).hexdigest()


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value, or ``-`` if null."""
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in (f.cast("string") for f in fields)]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 within each ``tree`` in the given order, and ``size``, the rows of the tree.

    Rows are sorted in ranges over all trees, so a large tree spreads over many
    tasks; the ranges' counts give each of them its first number.
    """
    keys = ["tree", *order]
    ranged = cut_lineage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("range", F.shiftright("row", 33))
    own = Window.partitionBy("tree")
    ranges = ranged.groupBy("tree", "range").agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n")).select(
        "tree", "range", F.sum("n").over(own).alias("size"),
        (F.sum("n").over(own.orderBy("range")) - F.col("n") - F.col("first_row")).alias("shift"),
    )
    return ranged.join(ranges, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def _fold(nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The nodes above a block's: up to ``levels`` levels, or to the top of a tree that ends before."""
    nodes = nodes.sort_values("place")
    tree, level, width = nodes["tree"].iloc[0], int(nodes["level"].iloc[0]), int(nodes["size"].iloc[0])
    first, now, out = int(nodes["place"].iloc[0]), nodes["digest"].tolist(), []
    for _ in range(levels):
        if width == 1:
            break
        now = [digest_of("".join(now[i:i + 2])) for i in range(0, len(now), 2)]
        first, level, width = first // 2, level + 1, (width + 1) // 2
        out += [(tree, level, first + i, digest) for i, digest in enumerate(now)]
    return pd.DataFrame(out, columns=["tree", "level", "place", "digest"])


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes (tree, level, place, digest), leaves included, of trees whose leaves have tree, place, size and digest."""
    current = leaves.select("tree", F.lit(0).alias("level"), "place", "digest", "size").where("size > 1")
    nodes = leaves.select("tree", F.lit(0).alias("level"), "place", "digest")
    levels = BLOCK_LEVELS
    while not current.isEmpty():
        blocks = current.groupBy("tree", "level", F.shiftright("place", levels).alias("block"))
        folded = cut_lineage(blocks.applyInPandas(lambda nodes: _fold(nodes, levels), _NODES))
        nodes = nodes.unionByName(folded)
        above = current.groupBy("tree", (F.col("level") + levels).alias("level")).agg(
            F.ceil(F.max("size") / (1 << levels)).cast("long").alias("size")
        )
        current = folded.join(above.where("size > 1"), ["tree", "level"])
    return nodes


def missing_nodes(places: list[int], size: int) -> list[tuple[int, int]]:
    """(level, place) of the nodes that the proofs of these leaves need and that the leaves do not give, each once."""
    missing, level, known = [], 0, set(places)
    while size > 1:
        missing += [(level, p ^ 1) for p in sorted(known) if p ^ 1 < size and p ^ 1 not in known]
        level, size, known = level + 1, (size + 1) // 2, {p >> 1 for p in known}
    return missing


def known_levels(leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> list[dict[int, str]]:
    """By level, all nodes that the leaves' proofs hold or lead through, up to the top of the tree."""
    levels = [dict(leaves)]
    while True:
        now = levels[-1]
        now |= {place: digest for (level, place), digest in fetched.items() if level == len(levels) - 1}
        if size <= 1:
            return levels
        levels.append({p: digest_of(now[2 * p] + now.get(2 * p + 1, "")) for p in {p >> 1 for p in now}})
        size = (size + 1) // 2


def _requests(leaves: pd.DataFrame) -> pd.DataFrame:
    found = missing_nodes(leaves["place"].tolist(), int(leaves["size"].iloc[0]))
    own = leaves[["tree", "part"]].iloc[[0] * len(found)].reset_index(drop=True)
    return own.join(pd.DataFrame(found, columns=["level", "place"]))


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The leaves with their siblings, from those and the nodes that were fetched for them."""
    if not len(leaves):
        return leaves.append_column("siblings", pa.nulls(0, _SIBLINGS))
    places, size = leaves["place"].to_pylist(), leaves["size"][0].as_py()
    got = {(n["level"], n["place"]): n["digest"] for n in fetched.to_pylist()}
    levels = known_levels(dict(zip(places, leaves["digest"].to_pylist(), strict=True)), got, size)[:-1]
    digests = [nodes.get((p >> k) ^ 1) for p in places for k, nodes in enumerate(levels)]
    on_left = [bool((p >> k) & 1) for p in places for k in range(len(levels))]
    flat = pa.StructArray.from_arrays([pa.array(digests, pa.string()), pa.array(on_left, pa.bool_())], names=["digest", "on_left"])
    offsets = pa.array(range(0, len(flat) + 1, len(levels)) if levels else [0] * (len(places) + 1), pa.int32())
    return leaves.append_column("siblings", pa.ListArray.from_arrays(offsets, flat).cast(_SIBLINGS))


def prove_leaves(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``leaves`` (tree, place, size, digest and others) with ``siblings``, the path of each through its tree.

    They may be any leaves of the trees that ``nodes`` holds. The siblings go
    from the leaf's up; where a node is the last of its level and alone, the digest is null.
    """
    leaves = leaves.withColumn("part", F.shiftright("place", BLOCK_LEVELS))
    wanted = leaves.select("tree", "part", "place", "size").groupBy("tree", "part").applyInPandas(
        _requests, "tree string, part long, level int, place long"
    )
    fetched = wanted.join(nodes, ["tree", "level", "place"]).select("tree", "part", "level", "place", "digest")
    schema = StructType([*leaves.schema, *StructType.fromDDL("siblings array<struct<digest string, on_left boolean>>")])
    return (
        leaves.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(_expand, schema).drop("part")
    )


def fold_proof(digest: Column, siblings: Column) -> Column:
    """The root to which a leaf's digest and its siblings lead."""
    join = lambda own, s: F.when(s["on_left"], F.concat(s["digest"], own)).otherwise(F.concat(own, F.coalesce(s["digest"], F.lit(""))))
    return F.aggregate(siblings, digest, lambda own, s: F.sha2(join(own, s).cast("binary"), 256))


def prove_documents(docs: DataFrame, fields: tuple[str, ...] = FIELDS, keep: tuple[str, ...] = (), id_column: str = "doc_id",
                    group_column: str = "lang") -> DataFrame:
    """The manifest of ``docs``: one row per row, with its proof.

    Columns: the id, ``keep`` (columns of ``docs`` to carry along), leaf (the
    digest of ``fields``), subroot (of the row's group), root, and siblings, with
    which ``fold_proof`` leads from the leaf to the root. Any change of a field
    changes the leaf, so it no longer does. Null fields and groups count as
    values of their own, null groups and ids come first, and rows of one id are
    ordered by their leaves; equal rows are leaves each. A lone leaf is its
    group's sub-root, and a lone sub-root the root. An empty table gives no rows.
    """
    # Orders as the group's bytes do, with null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("-"))
    carried = F.struct(F.col(id_column).alias("id"), *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)))
    rows = docs.select(tree.alias("tree"), F.col(id_column).alias("id"), leaf_digest([F.col(c) for c in fields]).alias("digest"), carried.alias("carried"))
    leaves = cut_lineage(_numbered(rows, ["id", "digest"]).drop("id"))
    nodes = tree_nodes(leaves)

    tops = nodes.where("place = 0").groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))
    groups = cut_lineage(_numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"]))
    root = tree_nodes(groups)
    upper = prove_leaves(groups, root).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), fold_proof(F.col("digest"), F.col("siblings")).alias("root"),
        F.col("siblings").alias("upper"),
    )
    return prove_leaves(leaves, nodes).join(upper, "tree").select(
        F.col("carried.id").alias(id_column), *(F.col(f"carried.kept_{i}").alias(c) for i, c in enumerate(keep)),
        F.col("digest").alias("leaf"), "subroot", "root", F.concat("siblings", "upper").alias("siblings"),
    )
