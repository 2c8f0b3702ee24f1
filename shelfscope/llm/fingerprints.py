"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases, these into phrases of phrases, and so on.
Deterministic coin tossing decides the cuts: each symbol takes as label the
lowest bit in which it differs from the one before, which after three turns
leaves labels below eight of which no two neighbours are equal.  A phrase starts
at each label larger than both neighbours.  A cut depends only on a few symbols
around it, so equal passages get equal phrases wherever they stand.

The fingerprint is a MinHash of the names of all longer phrases.  The share of
equal entries estimates how much two texts have in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.llm.texts import mix, text_slices

LEVELS = 4
NAMED = 2  # levels whose phrases are too short to tell texts apart
HASHES = 64

_random = np.random.default_rng(7)
_FACTOR = _random.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFT = _random.integers(0, 2**32, HASHES, dtype=np.uint32)


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit that differs from the label before, plus that bit's value."""
    before = np.empty_like(labels)
    before[1:] = labels[:-1]
    before[first] = ~labels[first]
    differ = labels ^ before
    bit = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
    return 2 * bit + ((labels >> bit) & np.uint64(1))


def _joined(names: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One name for each group of names between two starts, from the names, their order and their number."""
    size = np.diff(np.append(start, len(names)))
    place = (np.arange(len(names)) - np.repeat(start, size)).astype(np.uint64)
    return mix(np.add.reduceat(mix(names + place * np.uint64(0x9E3779B97F4A7C15)), start) + size.astype(np.uint64))


def _phrases(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next level: phrase names and where each text starts among them. ``first``: where texts start in ``names``."""
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new[first] = True
    start = np.flatnonzero(new)  # equal neighbours count as one symbol, so that labels always differ
    names, first = _joined(names, start), np.searchsorted(start, first)
    labels = names
    for _ in range(3):
        labels = _toss(labels, first)
    labels = labels.astype(np.int8)
    before, after = np.full(len(labels), -1, np.int8), np.full(len(labels), -1, np.int8)
    before[1:], after[:-1] = labels[:-1], labels[1:]
    after[first[1:] - 1] = -1
    cut = (labels > before) & (labels > after)
    cut[first] = True
    start = np.flatnonzero(cut)
    return _joined(names, start), np.searchsorted(start, first)


def signatures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of HASHES 16-bit values for each text, none of them empty."""
    names, first = mix(data.astype(np.uint64) + np.uint64(1)), offsets[:-1]
    found = []
    for level in range(LEVELS):
        names, first = _phrases(names, first)
        if level >= NAMED:
            found.append((names, first))
    out = np.full((len(first), HASHES), 2**32 - 1, np.uint32)
    for names, first in found:
        low = (names >> np.uint64(32)).astype(np.uint32)
        for k in range(HASHES):
            np.minimum(out[:, k], np.minimum.reduceat(low * _FACTOR[k] + _SHIFT[k], first), out=out[:, k])
    return ((out * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2")


def _fingerprints(texts: pa.Array) -> pa.Array:
    out = []
    for data, offsets in text_slices(texts):
        some = np.diff(offsets) > 0
        rows = iter(signatures(data, np.append(offsets[:-1][some], len(data))) if some.any() else ())
        out += [next(rows).tobytes().hex() if filled else "" for filled in some]
    return pa.array(out, pa.string())


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a whole text, in hexadecimal; of an empty or null text, an empty string."""
    return F.arrow_udf(_fingerprints, "string")(text)


def _likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(one.to_pylist(), other.to_pylist()):
        if not a or not b:
            out.append(float((a or "") == (b or "")))
        else:
            same = np.frombuffer(bytes.fromhex(a), ">u2") == np.frombuffer(bytes.fromhex(b), ">u2")
            out.append(float(same.mean()))
    return pa.array(out, pa.float64())


def likeness(one: Column | str, other: Column | str) -> Column:
    """Estimated share of phrases that two fingerprints' texts have in common, from 0 to 1; 1 for two empty texts."""
    return F.arrow_udf(_likeness, "double")(one, other)
