"""Words, word shingles and MinHash signatures of many texts at once, with numpy.

A word is a run of ASCII letters and digits and of non-ASCII characters; A-Z
count as a-z. A shingle is a run of consecutive words, kept as a 64-bit hash.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SHINGLE_WORDS = 5
# Texts are hashed together up to about this many bytes at a time.
SLICE_BYTES = 1_000_000

_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0 for b in range(256)
)
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[0] = 0
    return values


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    up, down = np.full(n, _BASE, dtype=np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@dataclass
class Words:
    """The words of several texts in a row: hashes, byte spans in each text, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def of(self, i: int) -> slice:
        return slice(int(self.bounds[i]), int(self.bounds[i + 1]))


def word_hashes(texts: list[bytes]) -> Words:
    """Find and hash the words of UTF-8 texts."""
    data = b"\0" + b"\0".join(texts) + b"\0"
    raw = np.frombuffer(data.translate(_WORD_BYTES), dtype=np.uint8)
    inside = raw != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(20, (len(raw) - 1).bit_length())
    up, down = _powers(size)
    sums = np.cumsum(_byte_values()[raw] * up[: len(raw)])
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(starts, text_starts)
    shift = np.repeat(text_starts[:-1], np.diff(bounds))
    return Words(hashes, starts - shift, ends - shift, bounds)


def slices(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in UTF-8, null as empty, in runs of about SLICE_BYTES; each with its first position."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        if run and size + len(raw) > SLICE_BYTES:
            yield first, run
            first, size, run = i, 0, []
        run.append(raw)
        size += len(raw)
    if run:
        yield first, run


def shingle_hashes(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and where each text's begin; a shorter text with words is one shingle."""
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    total = len(words.hashes)
    rolled = np.zeros(total, dtype=np.uint64)
    for j in range(size):
        rolled = rolled * np.uint64(_BASE) + padded[j : j + total]
    keep = np.ones(total, dtype=bool)
    for i in range(1, size):  # the last places of each text begin no whole shingle
        last = words.bounds[1:] - i
        keep[last[last >= words.bounds[:-1]]] = False
    for i in short:
        own = words.hashes[words.of(i)]
        value = np.uint64(len(own))
        for h in own:
            value = np.uint64((int(value) * _BASE + int(h)) & _MASK)
        rolled[words.bounds[i]], keep[words.bounds[i]] = value, True
    before = np.concatenate([[0], np.cumsum(keep)])
    return mix(rolled[keep]), before[words.bounds]


def choose_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds a pair at the threshold with the wanted probability."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError("no banding reaches this recall with so few hashes")
    return best


def signatures(shingles: np.ndarray, bounds: np.ndarray, hashes: int) -> np.ndarray:
    """MinHash signatures, one row per text; texts without shingles get the largest value."""
    out = np.full((len(bounds) - 1, hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return out
    seeds = mix(np.arange(1, 2 * hashes + 1, dtype=np.uint64) * np.uint64(_BASE))
    starts = bounds[filled]
    for k in range(hashes):
        out[filled, k] = np.minimum.reduceat((shingles ^ seeds[k]) * (seeds[hashes + k] | np.uint64(1)), starts)
    return out


def band_hashes(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One signed 64-bit hash per text and band."""
    parts = signature[:, : bands * rows].reshape(len(signature), bands, rows)
    value = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for r in range(rows):
        value = mix(value * np.uint64(_BASE) + parts[:, :, r])
    return value.view(np.int64)
