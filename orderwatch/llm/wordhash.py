"""Hashes of words and of passages of consecutive words, for Arrow tasks."""

from __future__ import annotations

import numpy as np
import xxhash

KNOWN_WORDS = 1 << 17  # hashes remembered by a process
LONG_WORD = 64  # bytes from which a word isn't remembered; with the above, about 30 MB at most


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) < LONG_WORD:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = value
        return value


_hashes = _Hashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes. ``bytes.split()`` gives the words that blanks, tabs and
    line breaks of ASCII separate."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of splitmix64: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def passage_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every passage of ``length`` words, in order; none if the text
    is shorter. Passages of doubled length are built from two halves."""
    if len(words) < length:
        return words[:0]
    done, size, part, out = 0, 1, words, None
    while True:
        if length & size:
            piece = part[done:]
            out = piece if out is None else mix(out[:len(piece)] * np.uint64(0x9E3779B97F4A7C15) + piece[:len(out)])
            done += size
        if done == length:
            return out[:len(words) - length + 1]
        part = mix(part[:-size] * np.uint64(0xD6E8FEB86659FD93) + part[size:])
        size *= 2
