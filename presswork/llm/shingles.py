"""Words of a text and 64-bit hashes of its word shingles, computed for a whole text at once."""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
MOST_CACHED = 500_000  # hashed words that a worker keeps
_MIX = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_CACHED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_hashes = _Hashes()


def words(text: str) -> list[str]:
    """The lower-cased words of a text, without punctuation."""
    return WORD.findall(text.lower())


def word_hashes(found: list[str]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, found), dtype=np.uint64, count=len(found))


def shingle_hashes(hashed: np.ndarray, k: int) -> np.ndarray:
    """One hash per run of ``k`` words; fewer words make one shingle, no words none."""
    k = min(k, len(hashed))
    if not k:
        return hashed
    total = np.zeros(len(hashed) - k + 1, dtype=np.uint64)
    for i in range(k):
        total += hashed[i:len(hashed) - k + 1 + i] * _MIX[i]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0x9E3779B97F4A7C15)
    return total ^ (total >> np.uint64(29))


def shingle_set(found: list[str], k: int) -> set[tuple[str, ...]]:
    """The distinct shingles themselves, for exact comparisons."""
    k = min(k, len(found))
    return set(zip(*(found[i:] for i in range(k)))) if k else set()
