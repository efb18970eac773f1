"""Word and shingle hashing shared by the text operators.

Words are maximal runs of bytes other than the six ASCII white-space
characters, with A-Z lower-cased; a text of ``None`` has no words.  Hashes
are 64 bits wide and the same in every process.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_CACHE_WORDS = 500_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


class WordHashes(dict):
    """Hash of each word, computed once while the word stays in the cache."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def to_bytes(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def split_words(text: str | None) -> list[bytes]:
    return to_bytes(text).lower().split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[3]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``SHINGLE_WORDS`` words.

    A shorter text has its whole word sequence as its one shingle, and a text
    without words has none.
    """
    n = len(words)
    if n == 0:
        return words
    width = min(SHINGLE_WORDS, n)
    total = np.full(n - width + 1, np.uint64(width), dtype=np.uint64)
    for k in range(width):
        total += words[k:n - width + 1 + k] * _ODD[k]
    return np.unique(mix(total))
