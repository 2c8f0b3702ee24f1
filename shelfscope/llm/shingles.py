"""Word shingles of texts as hashed sets, and their MinHash signatures, worked out with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfscope.llm.texts import mix, text_slices

HASHES = 240
BANDS = 40  # of six hashes each: two texts of similarity 0.8 share no band once in 190,000 cases

_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20)
_FACTOR = (_random.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFT = _random.integers(0, 2**32, HASHES, dtype=np.uint32)[:, None]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


# Bytes that belong to words: all but the space and the controls from tab to carriage return.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)], np.int8)


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, with A-Z in lower case, and the number of words before each text's start."""
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)  # texts meet here, even without a space between them
    edge[offsets] = True
    start = np.flatnonzero((inside[1:-1] == 1) & ((inside[:-2] == 0) | edge[:-1]))
    end = np.flatnonzero((inside[1:-1] == 1) & ((inside[2:] == 0) | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    words = mix((sums[end] - sums[start]) * _powers(pow(_BASE, -1, 2**64), len(data) + 1)[start])
    return words, np.searchsorted(start, offsets)


def rolling(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on."""
    joined = words[:max(0, len(words) - size + 1)]
    for k in range(1, size):
        joined = mix(joined * np.uint64(3) + words[k:k + len(joined)])
    return joined


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words has one shingle of all its words; a
    text without words, or null, has none.
    """
    for data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets)
        joined = rolling(words, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(joined[a:b - size + 1])
            elif b > a:
                whole = words[a:a + 1]
                for k in range(a + 1, b):
                    whole = mix(whole * np.uint64(3) + words[k:k + 1])
                yield whole
            else:
                yield words[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature: 16 bits for each of HASHES hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(least, (values[at:at + 2048] * _FACTOR + _SHIFT).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; different bands never share keys on purpose."""
    parts = signatures.reshape(len(signatures), BANDS, -1).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(signatures), 0)
    for k in range(parts.shape[2]):
        keys = mix(keys * np.uint64(65537) + parts[:, :, k])
    return keys.view(np.int64)
