"""Removal of repeated text against a look at every string of 50 bytes.  All texts are invented for the tests."""

import random

import numpy as np
import pytest

from shelfscope.llm.repeated_text import LENGTH, common_prefixes, maximal_repeats, without_repeated_text

SCHEMA = "removed string, doc_id long, text string"


def _plain(rows):
    """(bytes kept, bytes removed, runs) of each row."""
    first, out = {}, []
    for doc_id, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - LENGTH + 1):
            key = data[p:p + LENGTH]
            first[key] = min(first.get(key, 1 << 63), 1 << 62 if doc_id is None else doc_id)
    for doc_id, text in rows:
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - LENGTH + 1):
            if first[data[p:p + LENGTH]] < (1 << 62 if doc_id is None else doc_id):
                gone.update(range(p, p + LENGTH))
        out.append((bytes(b for i, b in enumerate(data) if i not in gone), len(gone), sum(i - 1 not in gone for i in gone)))
    return out


def _check(spark, rows):
    found = without_repeated_text(spark.createDataFrame([("clash", *r) for r in rows], SCHEMA)).collect()
    assert found[0].__fields__ == ["doc_id", "kept", "removed", "runs"]
    got = sorted((str(r.doc_id), bytes(r.kept), r.removed, r.runs) for r in found)
    assert got == sorted((str(d), *e) for (d, t), e in zip(rows, _plain(rows)))


def test_repeats_equal_a_look_at_every_string(spark):
    rng = random.Random(3)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(20, 130))) for _ in range(12)]
    passages += ["a" * 300, "xyz" * 70, "漢字" * 20]
    texts = ["".join(rng.choice(passages)[rng.randint(0, 30):] for _ in range(rng.randint(1, 6))) for _ in range(150)]
    odd = [(None, passages[0]), (None, "only here, twice, and without an id: " * 2), (None, "only here, twice, and without an id: " * 2),
           (900, None), (901, ""), (902, "b" * 49), (903, "b" * 50), (904, "b" * 51), (5, passages[1] + "!"), (5, passages[1] + "?")]
    _check(spark, [*((i % 140, t) for i, t in enumerate(texts)), *odd])


def test_a_phrase_that_all_documents_share(spark):
    rng = random.Random(4)
    words = lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(n))
    notice = "This notice stands in every document of the collection, whatever else it may say."
    _check(spark, [(i, words(9) + notice[:rng.choice([30, 60, 90])] + words(9)) for i in range(120)])


def test_no_documents(spark):
    assert without_repeated_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_maximal_repeats_have_all_occurrences():
    text = b"banana bandana banana"
    order = sorted(range(len(text)), key=lambda i: text[i:])
    suffixes = np.array([list(text[i:].ljust(24, b"\0")) for i in order], np.uint8).view(">u8").astype(np.uint64)
    prefixes = common_prefixes(suffixes, np.array([len(text) - i for i in order]))
    before = np.array([text[i - 1] if i else 256 for i in order])
    found = {(text[order[a]:order[a] + n], tuple(sorted(order[a:b + 1]))) for n, a, b in maximal_repeats(prefixes, before, 2)}
    places = lambda s: tuple(i for i in range(len(text)) if text[i:i + len(s)] == s)
    expected = {(s, places(s)) for i in range(len(text)) for j in range(i + 2, len(text) + 1) for s in [text[i:j]] if len(places(s)) > 1
                and len({text[p - 1] if p else -1 for p in places(s)}) > 1 and len({text[p + len(s):p + len(s) + 1] for p in places(s)}) > 1}
    assert found == expected


@pytest.mark.parametrize("value, zeros", [(1, 7), (255, 7), (256, 6), (2**56 - 1, 1), (2**56, 0), (2**63, 0), (2**55 + 1, 1)])
def test_common_prefixes_at_byte_borders(value, zeros):
    assert common_prefixes(np.array([[0], [value]], np.uint64), np.array([8, 8]))[1] == zeros


def test_texts_are_shuffled_once(spark, capsys):
    documents = spark.createDataFrame([(i, f"{i} starts what all of these texts have in common, apart from a number {i}") for i in range(9)],
                                      "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        left = without_repeated_text(documents)
        assert len(left.collect()) == 9
        capsys.readouterr()
        left.explain()
        assert "ReusedExchange" in capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
