"""Byte-pair encoding of whole texts by forced-boundary splitting.

A byte pair that occurs inside no vocabulary token can never be merged, so a
text may be cut between its two bytes without changing the result. Pairs of a
visible byte and a following white-space byte are such pairs in the usual
vocabularies, and the pre-tokenisers split there as well, so no pattern looks
across the cut. The fragments are encoded independently, each distinct one once
per worker while the memory of fragments lasts, and their ids concatenated.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.groups import limit_batches, releasing

# White space as the tokenizers' patterns know it; Python's own \s also holds \x1c to \x1f.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Fragments kept in memory by a worker; the memory starts anew beyond it.
REMEMBERED_FRAGMENTS = 500_000
# The longest fragment that is remembered; longer ones are encoded each time.
LONGEST_REMEMBERED = 64


def byte_of_char() -> dict[str, int]:
    """The byte that each printable stand-in character of a byte-level vocabulary means.

    Printable bytes stand for themselves; the others take the characters from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes of each ordinary token of a byte-level tokenizer file, without an end-of-word suffix."""
    to_byte, suffix = byte_of_char(), spec["model"].get("end_of_word_suffix") or ""
    special = {t["id"] for t in spec["added_tokens"]}
    return {
        i: bytes(to_byte[c] for c in (t.removesuffix(suffix) if len(t) > len(suffix) else t))
        for t, i in spec["model"]["vocab"].items()
        if i not in special
    }


def inner_pairs(tokens: list[bytes]) -> np.ndarray:
    """A 256 x 256 table, true where the byte pair occurs inside some token."""
    table = np.zeros((256, 256), dtype=bool)
    for token in tokens:
        raw = np.frombuffer(token, dtype=np.uint8)
        table[raw[:-1], raw[1:]] = True
    return table


def fragment_pattern(inner: np.ndarray) -> re.Pattern:
    """Matches a text's fragments: each ends before white space whose pair with the last byte is in no token."""
    mergeable = set(np.flatnonzero(inner[:, np.frombuffer(b"\t\n\v\f\r ", dtype=np.uint8)].any(axis=1)).tolist())
    chars = (chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000)
    unsafe = "".join(re.escape(c) for c in chars if c.encode()[-1] in mergeable)
    end = f"(?<![{unsafe}])" if unsafe else ""
    return re.compile(f"(?:[{WHITE}]*+[^{WHITE}]++)+?{end}|[{WHITE}]++$|[\\s\\S]++$")


class FragmentCodec:
    """Encodes texts with the tokenizer file at ``path``, fragment by fragment.

    Special tokens written in a text become their ids, as the tokenizers
    library does by default; none is added.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        tokens = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.tokens = np.array([tokens.get(i) for i in range(max(tokens) + 1)], dtype=object)
        # Cuts are certain only where no token holds the byte pair.
        self._fragment = fragment_pattern(inner_pairs(list(vocabulary_bytes(spec).values())))
        self._ids: dict[str, bytes] = {}

    def fragments(self, text: str) -> list[str]:
        """Parts of the text between certain cuts; joined they give the text, or all of it that counts."""
        return self._fragment.findall(text)

    def _encode_fragments(self, fragments: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(fragments, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in found)]

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers."""
        known, out = self._ids, []
        for text in texts:
            parts = self.fragments(text)
            try:
                out.append(b"".join([known[p] for p in parts]))
                continue
            except KeyError:
                pass
            missing = [p for p in dict.fromkeys(parts) if p not in known]
            new = dict(zip(missing, self._encode_fragments(missing), strict=True))
            out.append(b"".join([known[p] if p in known else new[p] for p in parts]))
            if len(known) + len(new) > REMEMBERED_FRAGMENTS:
                known.clear()
            known.update((p, ids) for p, ids in new.items() if len(p) <= LONGEST_REMEMBERED)
        return [np.frombuffer(ids, dtype="<u4") for ids in out]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included, as the tokenizers library decodes them."""
        if self.suffix:  # such vocabularies come without a decoder: tokens are joined by a space
            return " ".join(filter(None, self.tokens[ids[ids < len(self.tokens)]].tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@functools.lru_cache(maxsize=4)
def codec(path: str) -> FragmentCodec:
    """One codec per worker process and tokenizer file."""
    return FragmentCodec(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: id, ids (array of int) and decoded (the text that the ids give).

    A null text counts as empty and has no tokens. Rows are kept as they are,
    repeated ones too; other columns are left out.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            encoded = own.encode_batch(["" if t is None else t for t in batch["text"].to_pylist()])
            ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
            ids = np.concatenate([*encoded, np.empty(0, dtype="<u4")]).astype(np.int32)
            decoded = pa.array([own.decode(i) for i in encoded], pa.string())
            columns = [batch["id"], pa.ListArray.from_arrays(ends, ids), decoded]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "ids", "decoded"])

    rows = limit_batches(docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")))
    return rows.mapInArrow(releasing(encode), f"`{id_column}` {id_type}, ids array<int>, decoded string")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """``encoded`` with n_tokens, ids_sha256 and decoded_sha256 in place of ids and decoded text.

    The digests are of the decimal ids joined by one space and of the text in
    UTF-8, in lower-case hex; they let two encodings be compared without storing them.
    """
    return encoded.select(
        *[c for c in encoded.columns if c not in ("ids", "decoded")],
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
