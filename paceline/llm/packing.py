"""Packing tokenised documents into training sequences of a fixed length.

Bounded-space online packing: every partition keeps a fixed number of open
windows. The end of a document that fills no window of its own goes where it
leaves the least room. When it fits nowhere, the fullest window is topped up
with the document's next tokens and emitted, or emitted as it is if hardly any
room is left. The windows still open at the end are merged across partitions.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.bpe import codec, vocabulary_bytes
from paceline.llm.groups import limit_batches, releasing
from paceline.session import cut_lineage

# Partitions whose leftover windows are merged in one task.
MERGED_PARTITIONS = 32
# Characters of white space in a row that the faster encoder is trusted with.
LONGEST_WHITE = 100_000


@functools.lru_cache(maxsize=4)
def byte_level_encoding(path: str):
    """The byte-level tokenizer file at ``path`` as a ranked encoding, one per worker process.

    In such a file the ids follow the order of the merges, so they serve as ranks.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["normalizer"] is not None or spec["model"].get("end_of_word_suffix"):
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    return tiktoken.Encoding(
        "byte-level",
        pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
        mergeable_ranks={token: i for i, token in vocabulary_bytes(spec).items()},
        special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]},
    )


@functools.lru_cache(maxsize=4)
def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, by the byte-level tokenizer file at ``path``.

    Texts with a very long run of white space go to the tokenizers library: the
    faster encoder gives up on a run of a million characters.
    """
    encoding = byte_level_encoding(path)
    endless = re.compile(rf"\s{{{LONGEST_WHITE}}}")

    def encode(text: str) -> np.ndarray:
        if len(text) >= LONGEST_WHITE and endless.search(text):
            ids = np.array(codec(path).tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            ids = encoding.encode_to_numpy(text, allowed_special="all")
        return ids.astype("<u4", copy=False)

    return encode


class Windows:
    """The open windows of one partition. A piece is (document, start, length, crc, document's tokens, ids)."""

    def __init__(self, size: int, open_windows: int, least_piece: int, first_id: int):
        self.size, self.least_piece = size, least_piece
        self.room = np.full(open_windows, size, dtype=np.int64)
        self.pieces: list[list[tuple]] = [[] for _ in range(open_windows)]
        self.next_id = first_id
        self.done: list[tuple] = []

    def _emit(self, pieces: list[tuple], is_open: bool = False) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.next_id, offset, is_open))
            offset += piece[2]
        self.next_id += 1

    def _close(self, k: int) -> None:
        self._emit(self.pieces[k])
        self.pieces[k], self.room[k] = [], self.size

    def add(self, doc: int, ids: np.ndarray, keep_ids: bool) -> None:
        total = len(ids)

        def piece(start: int, length: int) -> tuple:
            part = ids[start:start + length]
            return doc, start, length, zlib.crc32(part.tobytes()), total, part.view(np.int32) if keep_ids else None

        start = 0
        while total - start >= self.size:
            self._emit([piece(start, self.size)])
            start += self.size
        while start < total:
            left = total - start
            fits = np.where(self.room >= left, self.room, self.size + 1)
            k = int(fits.argmin())
            if fits[k] > self.size:
                k = int(self.room.argmin())
                if self.room[k] < self.least_piece:
                    self._close(k)
                    continue
                left = int(self.room[k])
            self.pieces[k].append(piece(start, left))
            self.room[k] -= left
            start += left
            if not self.room[k]:
                self._close(k)

    def end(self) -> None:
        for pieces in self.pieces:
            if pieces:
                self._emit(pieces, is_open=True)


def _merge_windows(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """Put open windows together, longest first, each where it leaves the least room."""
    lengths = rows.groupby("sequence_id")["length"].sum().sort_values(ascending=False, kind="stable")
    room, ids = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    bins, target, shift = 0, {}, {}
    for window, length in lengths.items():
        fits = np.where(room[:bins] >= length, room[:bins], size + 1)
        k = int(fits.argmin()) if bins else 0
        if not bins or fits[k] > size:
            k, bins = bins, bins + 1
            room[k], ids[k] = size, window
        target[window], shift[window] = ids[k], size - room[k]
        room[k] -= length
    return rows.assign(offset=rows["offset"] + rows["sequence_id"].map(shift), sequence_id=rows["sequence_id"].map(target))


def pack_documents(docs: DataFrame, path: str, window: int = 2048, end_id: int = 1, open_windows: int = 64,
                   least_piece: int = 32, keep_ids: bool = False, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens; one row per piece.

    A document is its ids by the byte-level tokenizer file at ``path``, then
    ``end_id``; a null text counts as empty, so every document has a token.
    Each id lies in exactly one piece. Columns: the document's id, start,
    length, ids_crc32 (of the little-endian unsigned 32-bit ids), doc_tokens,
    sequence_id, offset and, if asked for, ids. Repeated rows are packed as
    often as they occur; other columns are left out.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    names = ["doc", "start", "length", "ids_crc32", "doc_tokens", "ids", "sequence_id", "offset", "is_open"]
    schema = (f"doc {id_type}, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>, "
              "sequence_id long, offset long, is_open boolean")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(path)
        windows = Windows(window, open_windows, least_piece, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                ids = encode(text or "")
                windows.add(doc, np.append(ids, np.uint32(end_id)).astype("<u4", copy=False), keep_ids)
            yield pd.DataFrame(windows.done, columns=names)
            windows.done = []
        windows.end()
        yield pd.DataFrame(windows.done, columns=names)

    rows = limit_batches(docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")))
    pieces = cut_lineage(rows.mapInPandas(releasing(pack), schema))  # read twice below; tokenising must not run again
    # At most ``open_windows`` windows of each of these partitions come together.
    group = F.shiftright("sequence_id", 33) / MERGED_PARTITIONS
    merged = (
        pieces.where("is_open")
        .groupBy(group.cast("long").alias("partitions"))
        .applyInPandas(lambda own: _merge_windows(own, window), schema)
    )
    found = pieces.where("not is_open").unionByName(merged).withColumnRenamed("doc", id_column).drop("is_open")
    return found if keep_ids else found.drop("ids")
