"""Runs of words that repeat with a period, such as loops in generated text.

Each word is compared with its earlier places.  Every lag between two equal places
is a diagonal, whose match grows word by word while both places go on alike.  When a
diagonal ends, its match tells the run's start, length and period at once.

Only few diagonals are followed, so frequent words cost no more than others.  In
a run of ``TURNS`` periods, a block of words that is no shorter than the period has its
nearest earlier place exactly one period back.  Periods are therefore looked for by
size, with blocks of 1, 2, 4, 8 ... words: a block follows the diagonal to its nearest
earlier place only, and blocks without one take no part in longer blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TURNS = 4  # periods in a run at least
LEAST = 6  # words in a run at least
TOGETHER = 300_000  # words looked at in one go, or one text
RUNS = "array<struct<start: long, length: long, period: long>>"


def runs_of(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Rows (start, length, period), sorted, of all runs in a sequence of word numbers.  ``texts``: the text of each word."""
    found = []
    names, at, size = words.astype(np.int64), np.arange(len(words)), 1
    while len(at):
        order = np.argsort(names, kind="stable")
        place, name = at[order], names[order]
        again = np.zeros(len(at), bool)
        again[1:] = (name[1:] == name[:-1]) & (texts[place[1:]] == texts[place[:-1]])
        lag = np.zeros(len(at), np.int64)
        lag[order[1:]] = np.where(again[1:], place[1:] - place[:-1], 0)
        # Diagonals: neighbouring blocks with the same lag.
        on = np.flatnonzero((lag > size // 2) & (lag <= size))
        if len(on):
            ends = np.append((lag[on[1:]] != lag[on[:-1]]) | (at[on[1:]] != at[on[:-1]] + 1), True)
            last = on[ends]
            first = on[np.insert(ends[:-1], 0, True)]
            period = lag[first]
            start = at[first] - period
            length = at[last] + size - start
            long = length >= np.maximum(LEAST, TURNS * period)
            found.append(np.stack([start, length, period], axis=1)[long])
        # Blocks of twice the size: both halves must stand more than once in the text.
        repeated = np.zeros(len(at), bool)
        repeated[order] = again | np.append(again[1:], False)
        rank = np.empty(len(at), np.int64)
        rank[order] = np.cumsum(np.insert(name[1:] != name[:-1], 0, True))
        at, rank = at[repeated], rank[repeated]
        other = np.minimum(np.searchsorted(at, at + size), max(0, len(at) - 1))
        both = np.flatnonzero((at[other] == at + size) & (texts[at[other]] == texts[at])) if len(at) else other
        names, at, size = rank[both] * (len(order) + 1) + rank[other[both]], at[both], 2 * size
    rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _together(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts, about ``TOGETHER`` words at a time."""
    held, count = [], 0
    for text in texts:
        held.append((text.as_py() or "").encode().split())  # bytes split at the blanks of texts.WORD only
        count += len(held[-1])
        if count >= TOGETHER:
            yield held
            held, count = [], 0
    yield held


def periodic_runs(text: str | Column) -> Column:
    """runs, and ``collapsed``: the words joined by blanks, without those that any run repeats after its first period.

    A run is a stretch of at least ``TURNS`` periods and ``LEAST`` words in which words one
    period apart are equal, as long as it can be, under its smallest period.  Runs
    are sorted by start (word number, from 0) and period.  Null and blank texts have none.
    """

    def search(texts: pa.Array) -> pa.Array:
        ends, rows, collapsed = [0], [], []
        for held in _together(texts):
            counts = [len(words) for words in held]
            firsts = np.cumsum([0, *counts])
            flat = np.empty(firsts[-1], object)
            flat[:] = [word for words in held for word in words]
            numbers = pd.factorize(flat)[0] if len(flat) else np.zeros(0, np.int64)
            runs = runs_of(numbers, np.repeat(np.arange(len(held)), counts))
            # +1 where a run's repeats begin and -1 where they end: their sum is 0 at words that stay.
            change = np.zeros(len(flat) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            stay = np.cumsum(change)[:-1] == 0
            cuts = np.searchsorted(runs[:, 0], firsts)
            for words, first, a, b in zip(held, firsts, cuts, cuts[1:]):
                if a < b:
                    words = flat[first:first + len(words)][stay[first:first + len(words)]]
                    runs[a:b, 0] -= first
                collapsed.append(b" ".join(words).decode())
                ends.append(ends[-1] + b - a)
            rows.append(runs)
        start, length, period = (pa.array(column) for column in np.concatenate(rows).T)
        runs = pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(collapsed, pa.string())],
                                          ["runs", "collapsed"])

    search.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(search, f"struct<runs: {RUNS}, collapsed: string>")(text)


def strongest(runs: str | Column) -> Column:
    """The run with the most periods, compared exactly; of equals, the first.  Null without runs."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(better(best, run), run).otherwise(best))
