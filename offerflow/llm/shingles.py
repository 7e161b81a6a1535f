"""Sets of word shingles as 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np

from offerflow.llm.arrays import mix, row_ends, span_hashes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Its powers weight the words of a shingle, so that no other order of them has the same sum.
_FACTOR = 0xD6E8FEB86659FD93
#: Shingles whose hash values are taken at once, so that they stay in the cache.
_BLOCK = 512


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, split at blanks with A-Z lower-cased, and the offset
    of each text's first word."""
    data = _LOWER[data]
    inside = ~_BLANK[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.append(False, inside[:-1]) if len(data) else inside
    after = np.append(inside[1:], False) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return span_hashes(data, starts, ends), row_ends(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of `words` words; of
    all its words, if there are fewer; nothing, if there are none."""
    hashes, rows = word_hashes(data, offsets)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        total += padded[k : k + len(hashes)] * np.uint64(pow(_FACTOR, k + 1, 1 << 64))
    runs = mix(total)
    sets = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(runs[a : b - words + 1]))
        else:
            short = np.full(min(b - a, 1), b - a, np.uint64)
            for h in hashes[a:b]:
                short = mix(short + h)
            sets.append(short)
    return sets


class MinHasher:
    """Signatures of `size` 32-bit minima under fixed hash functions."""

    def __init__(self, size: int):
        seeds = mix(np.arange(1, size + 1, dtype=np.uint64))
        self.flip, self.factor = seeds.astype(np.uint32), (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        minima = np.full(len(self.flip), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(values), _BLOCK):
            hashed = values[at : at + _BLOCK] ^ self.flip
            hashed *= self.factor
            np.minimum(minima, hashed.min(axis=0), out=minima)
        return minima
