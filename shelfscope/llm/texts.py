"""Shared helpers: the documents table, word patterns, and texts as NumPy bytes inside Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# A word is a run of characters other than the space and the ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def text_slices(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive texts as (UTF-8 bytes, offsets), cut between texts at about ``limit`` bytes; null counts as empty.

    Keeps the working memory of vectorised code bounded by ``limit`` or the longest single text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_held: list = []


def worker_model(build: Callable[[Any], Any], argument: Any) -> Any:
    """``build(argument)``, built once per Python worker; a worker holds one model at a time, to bound its memory."""
    if not _held or _held[0] is not build or _held[1] != argument:
        _held.clear()
        _held.extend((build, argument, build(argument)))
    return _held[2]


def free_model() -> None:
    """Give back the memory of the model this Python worker holds, for work that needs none."""
    if _held:
        _held.clear()
        pa.default_memory_pool().release_unused()
