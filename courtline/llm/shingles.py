"""Sets of word shingles as 64-bit hashes, computed over whole texts with array operations."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_random = np.random.default_rng(20_240_229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a public 64-bit finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended as texts get longer."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            size = max(size, 1 << 16)
            cls.up, cls.down = (np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, b, np.uint64), dtype=np.uint64)])
                                for b in (_BASE, _BASE_INVERSE))
        return cls.up, cls.down


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the hash base, and of its inverse."""
    return Powers.of(size)


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word between ASCII white space; capitals A-Z count as small letters."""
    codes = np.frombuffer(b" " + text.encode().lower() + b" ", np.uint8)
    blank = _BLANK[codes]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = Powers.of(len(codes))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[codes] * up[:len(codes)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; of the whole text if it has fewer, none without words."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs += words[k:k + len(runs)] * _PLACES[k]
    return np.unique(mixed(runs))
