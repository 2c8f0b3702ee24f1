"""Removal of repeated lines against a plain look at every line.  All texts are invented for the tests."""

import random

from pyspark.sql import functions as F

from shelfscope.llm import line_dedup


def _texts(frame):
    return {r.doc_id: r.text for r in frame.collect()}


def test_a_short_line_goes_wherever_it_recurs(spark):
    rows = [(i, f"own{i} start\nRead more on our site\nown{i} end") for i in range(5)]
    left = _texts(line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert left == {0: rows[0][1]} | {i: f"own{i} start\nown{i} end" for i in range(1, 5)}


def test_lines_with_words_equal_a_look_at_every_line(spark):
    rng = random.Random(5)
    rows = [(i, "\n".join(rng.choice(["", " ", *(f"line {rng.randint(0, 400)}" for _ in range(6))])
                          for _ in range(rng.randint(1, 40)))) for i in range(80)]
    rows += [(100 + i, rows[i][1]) for i in range(10)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        expected[doc_id] = []
        for line in text.split("\n"):
            if line.strip() and line not in seen:
                expected[doc_id].append(line)
                seen.add(line)
    left = _texts(line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)))
    assert {i: [line for line in t.split("\n") if line.strip()] for i, t in left.items()} == expected


def test_a_repeated_run_goes_with_its_blank_lines(spark):
    run = "\n".join(f"verse {i}\n" for i in range(30))
    rows = [(1, f"one\n\n{run}\nend of one"), (2, f"\ntwo\n{run}\n\nend of two")]
    left = _texts(line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert left == {1: rows[0][1], 2: "\ntwo\n\nend of two"}


def test_runs_are_found_by_fingerprints_alone(spark):
    """Every run of GRAM + WINDOW - 1 lines or more is found whole, wherever it starts."""
    shortest = line_dedup.GRAM + line_dedup.WINDOW - 1
    source = [f"s{i}" for i in range(60)]
    rows, expected = [(0, "\n".join(source))], set()
    for doc_id in range(1, 50):
        start, size, before = doc_id, shortest + doc_id % 7, doc_id % 5
        lines = [f"{doc_id} before {i}" for i in range(before)] + source[start:start + size] + [f"{doc_id} after"]
        rows.append((doc_id, "\n".join(lines)))
        expected |= {(doc_id, before + i) for i in range(len(source[start:start + size]))}
    prints = line_dedup.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.pos) for r in line_dedup.repeated_runs(prints).collect()} == expected


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, 1, 2), (2, "", 1, 2), (3, "\n\n", 1, 2), (None, "a\nb", 1, 2), (None, "a\nb", 1, 2), (4, "b\nc", 1, 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, gone int, key int")
    left = line_dedup.without_repeats(documents)
    assert left.columns == [*documents.columns, "removed_lines"]
    got = sorted((str(r.doc_id), str(r.text), r.gone, r.key, r.removed_lines) for r in left.collect())
    # Rows without an id come first.
    assert got == sorted([("1", "None", 1, 2, 0), ("2", "", 1, 2, 0), ("3", "\n\n", 1, 2, 0), ("None", "a\nb", 1, 2, 0),
                          ("None", "a\nb", 1, 2, 0), ("4", "c", 1, 2, 1)])
    assert line_dedup.without_repeats(documents.limit(0)).count() == 0


def test_a_text_of_very_many_repeated_lines(spark):
    text = "\n".join(map(str, range(200_000)))
    left = line_dedup.without_repeats(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"))
    assert sorted(map(tuple, left.select("doc_id", F.length("text"), "removed_lines").collect())) == [
        (1, len(text), 0), (2, 0, 200_000)]
