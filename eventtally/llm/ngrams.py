"""Hashed character n-gram counts of whole texts, as numpy arrays."""

from __future__ import annotations

import numpy as np

#: Characters hashed at a time, so that a very long text needs no more memory than this many.
BLOCK = 1 << 20


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def hashed_counts(text: str, sizes: tuple[int, ...], bits: int, fold: np.ndarray | None = None) -> np.ndarray:
    """Counts of the text's character n-grams of the given sizes in ``2 ** bits`` hash buckets.

    ``fold`` gives the code point to read in place of each one below its length.
    """
    counts = np.zeros(1 << bits, dtype=np.int64)
    longest = max(sizes)
    for at in range(0, len(text), BLOCK):
        block = code_points(text[at:at + BLOCK + longest - 1])
        if fold is not None:
            block = np.where(block < len(fold), fold[np.minimum(block, len(fold) - 1)], block)
        for n in sizes:
            grams = min(BLOCK, len(block) - n + 1)
            if grams <= 0:
                continue
            h = np.full(grams, n, dtype=np.uint32)
            for k in range(n):
                h *= np.uint32(0x01000193)
                h ^= block[k:k + grams]
            h *= np.uint32(0x9E3779B1)
            counts += np.bincount(h >> np.uint32(32 - bits), minlength=1 << bits)
    return counts
