"""64-bit hashes of a text's words, the same on every machine."""

from __future__ import annotations

import numpy as np
import xxhash

_MOST_HELD = 300_000


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(word)
        if len(self) >= _MOST_HELD:
            self.clear()
        self[word] = h
        return h


_HASHES = _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of `text`, in order: runs of characters other than ASCII white space, A-Z as a-z."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
