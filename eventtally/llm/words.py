"""Words of a text as 64-bit hashes, and the sets of word shingles made from them."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
#: Bytes hashed at a time.
BLOCK = 1 << 20


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_STEP), _powers(_BACK)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _hashed(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of a UTF-8 text."""
    found, places = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    open_word = None  # first byte, unmixed hash and length of a word that goes on in the next block
    for at in range(0, len(raw), BLOCK):
        block = raw[at:at + BLOCK]
        word = (block != 32) & ((block < 9) | (block > 13))
        edge = np.flatnonzero(np.diff(word, prepend=False, append=False))
        starts, ends = edge[::2], edge[1::2]
        sizes, first = (ends - starts).astype(np.uint64), starts + at
        lower = block + 32 * ((block >= 65) & (block <= 90)).astype(np.uint8)
        values = np.where(word, _BYTES[lower] * _UP[:len(block)], np.uint64(0))
        sums = np.add.reduceat(values, starts) * _DOWN[starts] if len(starts) else values[:0]
        if open_word:
            if word[0]:
                first[0], size = open_word[0], open_word[2]
                sums[0] = np.uint64((open_word[1] + int(sums[0]) * pow(_STEP, size, 1 << 64)) % (1 << 64))
                sizes[0] += np.uint64(size)
            else:
                first = np.concatenate([[open_word[0]], first])
                sums, sizes = (np.concatenate([np.array([x], dtype=np.uint64), y]) for x, y in zip(open_word[1:], (sums, sizes)))
        open_word = None
        if word[-1] and at + BLOCK < len(raw):
            open_word = int(first[-1]), int(sums[-1]), int(sizes[-1])
            first, sums, sizes = first[:-1], sums[:-1], sizes[:-1]
        found.append(mix(sums + sizes))
        places.append(first)
    return np.concatenate(found), np.concatenate(places)


def word_hashes(text: str) -> np.ndarray:
    """A hash per word. Words are runs of anything but ASCII white space; A-Z equal a-z."""
    return _hashed(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8))[0]


def words_of_all(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in a row, and where those of each text end."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    found, places = _hashed(np.frombuffer(b"\n".join(parts), dtype=np.uint8))
    return found, np.searchsorted(places, np.cumsum([len(p) + 1 for p in parts]))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; of a shorter text, one for all its words."""
    size = min(size, len(words))
    if size == 0:
        return words
    h = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        h = mix(h * np.uint64(_STEP) + words[k:len(words) - size + 1 + k])
    return h
