"""Word shingles and MinHash values of texts, as NumPy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
#: ASCII letters in lower case; other ASCII characters than letters and digits separate words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def folded(text: bytes) -> bytes:
    """UTF-8 ``text`` without case (A to Z), and with spaces for all that separates words."""
    return text.translate(_FOLD)


def words_of(text: bytes) -> list[bytes]:
    """Words of UTF-8 ``text``, without case (A to Z) and ASCII punctuation."""
    return folded(text).split()


def shingles_of(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words; shorter texts are one run."""
    if not words:
        return np.zeros(0, np.uint64)
    h = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    size = min(size, len(h))
    out = h[: len(h) - size + 1].copy()
    for i in range(1, size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[i : len(h) - size + 1 + i]
    out ^= out >> np.uint64(32)
    return np.unique(out * np.uint64(0xD6E8FEB86659FD93))


class MinHash:
    """``count`` MinHash values; equal in two sets with the sets' Jaccard similarity as probability."""

    def __init__(self, count: int):
        seeds = [xxhash.xxh64_intdigest(str(i)) for i in range(count)]
        self.factor = np.array([s | 1 for s in seeds], np.uint64).astype(np.uint32)
        self.shift = np.array([s >> 32 for s in seeds], np.uint64).astype(np.uint32)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        high = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(high), 4096):
            values = high[at : at + 4096, None] * self.factor + self.shift
            np.minimum(least, values.min(axis=0), out=least)
        return least
