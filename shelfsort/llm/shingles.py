"""Words and word shingles of a text as 64-bit hashes, computed on whole byte arrays."""

from __future__ import annotations

import hashlib

import numpy as np

#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LONGEST = 4096  # characters that have a multiplier of their own
_FACTORS = np.random.default_rng(20).integers(1, 2**63, _LONGEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = np.random.default_rng(21).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word (run of non-space characters, A-Z lower-cased), in text order."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    raw = np.frombuffer(data, np.uint8)
    inside = np.concatenate(([False], ~_SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = ends - starts
    first = np.cumsum(size) - size
    place = np.arange(first[-1] + size[-1]) - np.repeat(first, size)
    chars = raw[inside[1:-1]].astype(np.uint64) + np.uint64(1)
    out = np.add.reduceat(chars * _FACTORS[place % _LONGEST], first)
    for i in np.flatnonzero(size > _LONGEST):
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return mix(out + size.astype(np.uint64))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one shingle, no words none."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = min(width, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total += words[k : len(words) - n + 1 + k] * _STEPS[k % 64]
    return np.unique(mix(total + np.uint64(n)))
