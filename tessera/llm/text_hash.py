"""Vectorised hashing of byte ranges, words and word runs in Arrow text columns.

Every hash is 64 bits wide and depends only on the bytes it covers, so equal
ranges in different texts, tasks and runs get equal hashes. A polynomial
prefix sum over the concatenated texts gives the hash of any byte range in
constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
# Multiplicative inverse of BASE modulo 2**64.
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1
# Texts hashed together; each byte takes about 60 bytes of working memory.
SLICE_BYTES = 1_000_000

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 2 * SLICE_BYTES:
            _powers[int(base)] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter hash values evenly over 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text.

    Yields the rows, their texts' concatenated UTF-8 bytes and the offsets of
    the texts in them. A null text has no bytes. A longer text comes alone.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, n)
        own = offsets[row: end + 1]
        yield batch.slice(row, end - row), data[own[0]: own[-1]], own - own[0]
        row = end


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hash`` gets the hash of any byte range."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end)."""
    return mix((sums[end] - sums[start]) * powers(BASE_INVERSE, len(sums))[start])


def words(data: np.ndarray, offsets: np.ndarray,
          in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every maximal run of word bytes.

    ``in_word`` marks the 256 byte values that belong to words. No word spans
    two texts.
    """
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, none
    inside = in_word[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
    after = np.concatenate((inside[1:], [False])) & ~cut[1:]
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def run_hash(word_hash: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring words (empty if too few)."""
    if len(word_hash) < n:
        return np.empty(0, np.uint64)
    size = len(word_hash) - n + 1
    total = np.full(size, n, dtype=np.uint64)
    for i in range(n):
        total = total * BASE + word_hash[i: i + size]
    return mix(total)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased and every other byte unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def fingerprint_union(hashes: np.ndarray) -> int:
    """An order-free fingerprint of a set of hashes, as a signed 64-bit value."""
    return int(mix(hashes + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)) if len(hashes) else 0
