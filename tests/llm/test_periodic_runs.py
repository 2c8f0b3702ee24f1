"""Periodic runs against a search of every lag.  All texts are invented for the tests."""

import random

import numpy as np

from shelfscope.llm.periodic_runs import LEAST, TURNS, periodic_runs, runs_of, strongest


def _every_lag(words):
    runs = []
    for q in range(1, len(words) // TURNS + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[i:end + q]
            smaller = any(run[r:] == run[:-r] for r in range(1, q))
            if end > i and len(run) >= max(LEAST, TURNS * q) and not smaller:
                runs.append((i, len(run), q))
            i = max(end, i + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _loops(rng):
    return [w for _ in range(rng.randint(0, 5)) for w in [rng.randint(0, 2) for _ in range(rng.randint(1, 9))] * rng.randint(1, 7)]


def test_runs_equal_a_search_of_every_lag():
    rng = random.Random(1)
    for _ in range(1500):
        texts = [_loops(rng) for _ in range(rng.randint(1, 3))]
        expected, first = [], 0
        for text in texts:
            expected += [(s + first, n, q) for s, n, q in _every_lag(text)]
            first += len(text)
        numbers = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        assert [tuple(r) for r in runs_of(np.array(sum(texts, []), np.int64), numbers).tolist()] == expected


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "x  y " * 4, "é\tü\n" * 3 + "é ü ö", "no no no no no no yes yes yes yes yes yes yes",
             "loop " * 400_000, " ".join(map(str, range(50_000))) + " end" * 7]
    texts += [" ".join("abc"[w] for w in _loops(rng)) for _ in range(100)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", "text", periodic_runs("text").alias("f"))
    for i, text, runs, collapsed, best in rows.select("i", "text", "f.*", strongest("f.runs")).collect():
        words = (texts[i] or "").encode().split()
        expected = [(0, 400_000, 1)] if i == 8 else [(50_000, 7, 1)] if i == 9 else _every_lag(words)
        assert [tuple(r) for r in runs] == expected
        gone = {w for s, n, q in expected for w in range(s + q, s + n)}
        assert collapsed == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        greatest = max((n / q for _, n, q in expected), default=None)
        assert (best and tuple(best)) == next((r for r in expected if r[1] / r[2] == greatest), None)


def test_no_texts(spark):
    assert spark.createDataFrame([], "text string").select(periodic_runs("text")).count() == 0
