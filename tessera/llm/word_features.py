"""Hashed word features and layout statistics of texts, computed on whole columns."""

from __future__ import annotations

import numpy as np

from tessera.llm import text_hash

IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[65:91] = IN_WORD[97:123] = True
IN_WORD[128:] = True
PREFIX_BYTES = (5, 6, 7, 8)
BITS = 16


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature number and text number of every word and word beginning.

    Words are lower-cased runs of letters. Besides each whole word its first
    ``PREFIX_BYTES`` bytes count, so that inflected and compound forms share
    features.
    """
    data = text_hash.lower_ascii(data)
    start, end, text = text_hash.words(data, offsets, IN_WORD)
    sums = text_hash.prefix_sums(data)
    shift = np.uint64(64 - BITS)
    features, texts = [text_hash.range_hash(sums, start, end) >> shift], [text]
    for i, size in enumerate(PREFIX_BYTES):
        longer = end - start > size
        begins = text_hash.range_hash(sums, start[longer], start[longer] + size)
        features.append(text_hash.mix(begins + np.uint64(i + 1)) >> shift)
        texts.append(text[longer])
    return np.concatenate(features).astype(np.int64), np.concatenate(texts)


def layout_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of layout figures for each text: shares of character classes, word
    and line lengths, and how much of the text repeats. An empty text is all zeros."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    known = np.maximum(size, 1)[:, None]
    sums = []
    upper = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    space = data == 32
    line = data == 10
    stop = np.isin(data, np.frombuffer(b".,;:'\"?()-", np.uint8))
    letter = (data >= 97) & (data <= 122) | (data >= 128) | upper
    other = ~(letter | digit | space | line | stop)
    for mask in (upper, digit, space, line, stop, other):
        total = np.concatenate(([0], np.cumsum(mask)))
        sums.append(total[offsets[1:]] - total[offsets[:-1]])
    shares = np.stack(sums, axis=1) / known
    start, end, text = text_hash.words(data, offsets, IN_WORD | (np.arange(256) == 39))
    words = np.bincount(text, minlength=n)
    mean_word = np.bincount(text, weights=end - start, minlength=n) / np.maximum(words, 1)
    hashes = text_hash.range_hash(text_hash.prefix_sums(data), start, end)
    pairs = text_hash.run_hash(hashes, 2)
    both = np.stack([text[1:], (pairs >> np.uint64(34)).astype(np.int64)], axis=1) if len(pairs) else np.empty((0, 2))
    keys = np.sort((both[:, 0].astype(np.int64) << 30) | both[:, 1].astype(np.int64))
    fresh = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.empty(0, bool)
    distinct = np.bincount(keys[fresh] >> 30, minlength=n) if len(keys) else np.zeros(n)
    repeated = np.where(words > 1, 1 - distinct / np.maximum(words - 1, 1), 0)
    return np.column_stack([np.sqrt(shares), mean_word / 10, repeated, np.log1p(words) / 10])
