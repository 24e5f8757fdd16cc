"""Words, shingles and their hashes, computed on whole batches of texts.

A word is a run of characters other than space and U+0009-U+000D. As those
separators are single bytes in UTF-8, all work is done on the batch's UTF-8
buffer with numpy; no Python object is made per word. Texts are taken in
blocks of about a megabyte, so memory does not depend on the batch, and a text
of any length is read to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Texts in a chunk at most; a sort key holds the text's number in 10 bits.
CHUNK_TEXTS = 1 << 10

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_VALUES = np.random.default_rng(20240901).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


@dataclass
class Words:
    """Words of a chunk of texts: byte ranges, hashes, and where each text's words begin."""
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, b, np.uint64), dtype=np.uint64)])
                 for b in (_BASE, inverse))


def text_chunks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of about ``limit`` bytes.

    Yields (first row, row after the last, UTF-8 bytes, byte offsets of the
    texts in them). Nulls count as empty texts.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, values = texts.buffers()
    offsets = np.frombuffer(ends, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, first + CHUNK_TEXTS)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each non-empty range [start, end) of ``data``."""
    size = 1 << max(20, int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.cumsum(_BYTE_VALUES[data] * power[:len(data)], dtype=np.uint64)
    before = np.where(start > 0, sums[start - 1], np.uint64(0))
    return mix((sums[end - 1] - before) * inverse[start] + (end - start).astype(np.uint64))


def split_words(data: np.ndarray, offsets: np.ndarray, fold: bool = False) -> Words:
    """Words of the texts that ``text_chunks`` gave; ``fold`` lower-cases A-Z first."""
    starts, ends, hashes = [], [], []
    lo = 0
    while lo < len(data):
        hi = min(len(data), lo + BLOCK_BYTES)
        while hi < len(data) and not IS_SPACE[data[hi]]:
            hi += 1
        block = LOWER[data[lo:hi]] if fold else data[lo:hi]
        space = IS_SPACE[block]
        edges = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        after_space = np.concatenate([[True], space[:-1]])
        after_space[edges] = True
        before_space = np.concatenate([space[1:], [True]])
        before_space[edges[edges > 0] - 1] = True
        start, end = np.flatnonzero(after_space & ~space), np.flatnonzero(before_space & ~space) + 1
        if len(start):
            starts.append(start + lo)
            ends.append(end + lo)
            hashes.append(hash_ranges(block, start, end))
        lo = hi
    if not starts:
        return Words(*(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64)), np.zeros(len(offsets), np.int64))
    start = np.concatenate(starts)
    return Words(start, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(start, offsets))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words; a text with fewer words gives its whole sequence as one.

    Returns (hashes, index of each one's first word, where each text's shingles begin).
    """
    n, first = len(words.hash), words.first
    counts = np.diff(first)
    factors = [np.uint64(pow(_BASE, 2 * j + 3, 1 << 64)) for j in range(size)]
    sums = np.zeros(n, np.uint64)
    for j, factor in enumerate(factors):
        sums[:max(0, n - size + 1)] += words.hash[j:max(j, n - size + 1 + j)] * factor
    valid = np.ones(n, bool)
    for j in range(1, size):
        valid[first[1:][counts >= j] - j] = False
    short = first[:-1][(counts > 0) & (counts < size)]
    length = counts[(counts > 0) & (counts < size)]
    sums[short] = length.astype(np.uint64)
    for j in range(size - 1):
        has = length > j
        sums[short[has]] += words.hash[short[has] + j] * factors[j]
    valid[short] = True
    at = np.flatnonzero(valid)
    return mix(sums[at]), at, np.searchsorted(at, first)


def distinct_per_text(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text, sorted, and where each text's begin.

    One sort for all texts: the text's number takes the top 10 bits, so the
    hashes keep 54.
    """
    bits = np.uint64(10)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = np.sort((text << (np.uint64(64) - bits)) | (hashes >> bits))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    starts = np.searchsorted(keys, np.arange(len(first) - 1, dtype=np.uint64) << (np.uint64(64) - bits))
    return keys << bits, np.append(starts, len(keys))
