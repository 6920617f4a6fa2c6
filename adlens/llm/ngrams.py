"""Hashed character n-grams and words of one text, as numpy arrays.

All n-grams are taken over the UTF-8 bytes of the text, so every language is
handled alike and a text costs a few vector operations however long it is.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# An odd multiplier with well-spread bits (the golden ratio times 2**64).
MIX = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of ``text``; nothing for ``None``."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def char_ngrams(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Buckets (below ``2**bits``) of every run of ``n`` <= 7 bytes."""
    if len(data) < n:
        return np.empty(0, dtype=np.int64)
    wide = data.astype(np.uint64)
    codes = np.full(len(data) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        codes = (codes << np.uint64(8)) | wide[i:len(data) - n + 1 + i]
    codes *= MIX
    codes ^= codes >> np.uint64(29)
    codes *= MIX
    return (codes >> np.uint64(64 - bits)).astype(np.int64)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``MIX`` modulo 2**64 and of its inverse, for positions up to ``length``."""
    inverse = np.uint64(pow(int(MIX), -1, 1 << 64))
    up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(length, MIX)]), dtype=np.uint64)
    down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(length, inverse)]), dtype=np.uint64)
    return up, down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``[start, end)``, equal for equal bytes."""
    room = 1 << max(16, int(len(data)).bit_length())
    up, down = _powers(room)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    codes = (sums[ends] - sums[starts]) * down[starts]
    codes ^= codes >> np.uint64(32)
    codes *= MIX
    return codes ^ (codes >> np.uint64(29))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes above the space."""
    edges = np.diff(np.concatenate([[False], data > 32, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def words(data: np.ndarray, bits: int) -> np.ndarray:
    """Buckets (below ``2**bits``) of the white-space separated words."""
    starts, ends = word_spans(data)
    return (span_hashes(data, starts, ends) >> np.uint64(64 - bits)).astype(np.int64)
