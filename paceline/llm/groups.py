"""Groups of rows in Spark jobs: reading sorted groups batch by batch, and linking rows into components."""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.session import cut_lineage

BATCH_BYTES = 8_000_000
# 16 MB.
MARK_BITS = 1 << 27


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def limit_batches(df: DataFrame) -> DataFrame:
    """``df``, with Arrow batches held to about BATCH_BYTES unless the session has a limit of its own.

    Whole texts can be long, and each Python worker holds a batch several times
    over. The limit is a setting of the session, so it also holds for its later queries.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if df.sparkSession.conf.get(key, None) is None:
        df.sparkSession.conf.set(key, BATCH_BYTES)
    return df


def release_memory() -> None:
    """Give memory that this worker has freed back to the system, where its C library can.

    Workers are used again by later stages, and keep what they once needed otherwise.
    """
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):
        ctypes.CDLL(None).malloc_trim(0)


def releasing(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``function`` over a partition's batches, with ``release_memory`` at its end."""

    def run(batches: Iterator) -> Iterator:
        try:
            yield from function(batches)
        finally:
            release_memory()

    return run


def mark_hashes(hashes: DataFrame, marks: np.ndarray | None = None) -> np.ndarray:
    """A bitmap of MARK_BITS bits in which the values of the one long column of ``hashes`` are marked, and those of ``marks``.

    Its size does not grow with the number of values, so it can be sent to every
    task to leave out rows early. ``is_marked`` is true for every marked value,
    and for some others, the more the fuller the bitmap is.
    """
    slot = F.pmod(F.col(hashes.columns[0]), F.lit(MARK_BITS)) + 1
    blocks = hashes.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    bits = np.zeros(MARK_BITS // 8, dtype=np.uint8) if marks is None else marks.copy()
    for row in blocks.collect():  # no more than the bitmap's own size
        own = np.frombuffer(row["bits"], dtype=np.uint8)[:len(bits)]
        start = (row["block"] - 1) * len(own)
        bits[start:start + len(own)] |= own
    return bits


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = np.mod(hashes.view(np.int64), 8 * len(marks))
    return (marks[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """One frame per group, for partitions sorted by ``keys``; holds one batch and one group at a time."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        changed = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy().nonzero()[0].tolist()
        for start, end in zip(changed[:-1], changed[1:], strict=True):
            yield batch.iloc[start:end]
        rest = batch.iloc[changed[-1]:]
    if rest is not None:
        yield rest


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Every round takes the smallest label among neighbours, then the label of
    that label, which shortens long chains quickly. It ends when no label changes.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    while True:
        labels = cut_lineage(labels)
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("jumped"))
        moved = cut_lineage(
            lower.join(jump, "next", "left").select("node", "label", F.least("next", "jumped").alias("next"))
        )
        if moved.where("next <> label").isEmpty():
            return labels.withColumnRenamed("label", "component")
        labels = moved.select("node", F.col("next").alias("label"))
