"""Corpus operators over small invented documents, compared with plain Python, and over the sample documents."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscope.llm import (bpe, fingerprints, html_text, language, licenses, line_dedup, mixing, near_duplicates,
                            quality, secret_scan)
from shelfscope.llm.shingles import HASHES
from shelfscope.llm.texts import WORD, free_model, read_documents, worker_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, size int"
LINES = [" ".join(f"w{n}x{i}" for i in range(40)) for n in range(8)]
# Invented texts: null, empty, blank, copies, near copies, shared lines, a license line, signs, and a very long text.
TEXTS = [None, "", "  \n\t", "one", "12 345 !!", *["\n".join(LINES[:3])] * 3, "\n".join(LINES[:3]) + " more",
         "\n".join([LINES[4], LINES[0], LINES[5]]), "Released under the MIT License.\nCC BY-NC, and Apache License, Version 2.0",
         "Ünïcode ΟΔΟΣ 漢字 <|endoftext|> can't 😀", "again and again it goes on and on " * 9, "long " * 30_000 + "end",
         "\n".join(LINES[6:]) + "\n" + "\n".join(LINES[6:])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 4 else None, None if i % 5 == 0 else f"s{i % 3}", None, "clash", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[5:6], SCHEMA)  # one row is repeated


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return read_documents(spark, os.path.join(data_dir, "sf0.001"))


def _shingles(text, size):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def _classes(rows, size):
    """Least id that links of 80 percent reach, by comparing all pairs."""
    sets = {i: _shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    return root


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 300])
def test_near_duplicates_equal_all_pairs(spark, docs, block):
    base = [f"t{i}" for i in range(100)]  # a chain of edits, cut into several blocks when these are small
    near = [(100 + k, " ".join(base[:-5 * k] if k else base)) for k in range(8)]
    more = spark.createDataFrame([(i, t) for i, t in near], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs.select("doc_id", "text").union(more), size=2, block_shingles=block).collect()
    want = _classes([*enumerate(TEXTS), *near], 2)
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(got) == len(TEXTS) + 1 + len(near)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_NODES, 1])
def test_like_texts_meet_in_a_bucket_whose_least_node_differs(spark, block):
    entries = np.random.default_rng(1).integers(0, 2**16, (4, HASHES), dtype=np.uint16)
    entries = entries[[0, 1, 1, 2, 2, 3]]  # node 0 resembles none; 1 and 2 are alike, and so are 3 and 4
    nodes = spark.createDataFrame([(i, bytes(e.tobytes())) for i, e in enumerate(entries)], "node long, signature binary")
    bands = spark.createDataFrame([(i, key) for i in range(6) for key in (7, 8)], "node long, key long")
    pairs = near_duplicates.candidate_pairs(nodes, bands, 80, block).collect()
    assert {frozenset(p) for p in pairs} == {frozenset((1, 2)), frozenset((3, 4))}


def test_a_text_is_paired_in_each_of_its_buckets_of_two(spark):
    signature = bytes(np.arange(HASHES, dtype=np.uint16).tobytes())
    nodes = spark.createDataFrame([(i, signature) for i in range(4)], "node long, signature binary")
    bands = spark.createDataFrame([(3, 7), (0, 7), (3, 8), (1, 8), (3, 9), (2, 9), (2, 10), (3, 10)], "node long, key long")
    pairs = near_duplicates.candidate_pairs(nodes, bands, 80).collect()
    assert {frozenset(p) for p in pairs} == {frozenset((3, i)) for i in range(3)}


def test_language_of_held_out_documents(sample):
    learned = language.training_samples(sample.where(~language.held_out(F.col("doc_id"))))
    found = sample.where(language.held_out(F.col("doc_id"))).select("lang", language.language_of(F.col("text"), learned).alias("f"))
    rows = found.collect()
    assert sum(r.lang == r.f.lang for r in rows) >= 0.97 * len(rows) > 0


def test_language_of_texts_without_letters(docs):
    samples = (("en", "some words of one language"), ("xx", "zzz qqq"))
    rows = {r.doc_id: r.f for r in docs.select("doc_id", language.language_of(F.col("text"), samples).alias("f")).collect()}
    assert [rows[i].lang for i in (0, 1, 2, 4)] == ["und"] * 4 and rows[3].lang == "en"
    assert all(0 <= f.score <= 1 for f in rows.values())


def test_repeated_runs_go_and_first_ones_stay(docs):
    left = {r.doc_id: r for r in line_dedup.without_repeats(docs).collect()}
    assert left[5].text == TEXTS[5] and left[6].text == left[7].text == ""
    assert left[9].text == "\n".join([LINES[4], LINES[5]])
    assert left[14].text == "\n".join(LINES[6:])
    assert left[0].text is None and all(left[i].text == TEXTS[i] for i in (1, 2, 3, 4, 10, 12, 13))


def test_token_ids_equal_the_tokenizers_library(docs, sample):
    definition = bpe.tokenizer_json()
    tokenizer = Tokenizer.from_str(definition)
    both = docs.select("doc_id", "text").union(sample.select("doc_id", "text"))
    ids = both.select("text", bpe.encoded(F.col("text"), definition).alias("ids"))
    for r in ids.select("text", "ids", bpe.decoded(F.col("ids"), definition).alias("back")).collect():
        assert r.ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == tokenizer.decode(r.ids, skip_special_tokens=False)


def test_mix_meets_its_targets(docs, sample):
    for frame in (docs, sample):
        rows = mixing.word_mix(frame).join(frame.select("doc_id", "source").distinct(), "doc_id").collect()
        taken, target = Counter(), {}
        for r in rows:
            taken[r.source] += r.taken
            target[r.source] = r.target
            assert 0 <= r.taken <= 2 * r.size and r.target <= 2 * r.source_size
        assert all(abs(taken[s] - target[s]) <= 1 for s in target)
        assert abs(sum(target.values()) - 1.5 * sum(r.size for r in rows)) < 1
    assert set(mixing.mixed_documents(docs).columns) == set(docs.columns)


def test_quality_measures_equal_plain_counts(docs, sample):
    frame = docs.select("doc_id", "text", "source").union(sample.select(F.col("doc_id") + 1000, "text", "source"))
    texts = {r.doc_id: r.text or "" for r in frame.collect()}
    for r in quality.judged(frame).collect():
        text = texts[r.doc_id]
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_boilerplate_lines_deplete_a_document(spark):
    menu = " ".join(f"menu{i}" for i in range(18))
    rows = [(i, f"{menu}\nown{i} text{i} here{i}", "host") for i in range(12)]
    got = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(not r.base_failed and not r.kept and r.boilerplate_words == 18 for r in got)


def test_license_labels(docs):
    rows = {r.doc_id: r for r in licenses.scanned(docs).collect()}
    assert rows[10].base_labels == "apache-2,cc-by-nc,mit" and rows[10].n_base == 3
    assert (rows[10].first_word, rows[10].last_word) == (1, 9)
    assert rows[0].n_words == 0 and rows[0].labels == "" and rows[0].first_word is None


def test_fingerprints_follow_shared_text(spark):
    text = " ".join(hashlib.sha256(str(i).encode()).hexdigest()[:7] for i in range(400))
    rows = [(text, text), (text, "new start " + text), (text, text[:1600] + text[1600:][::-1]), (text, text[::-1]), ("", None), ("", "a")]
    pairs = spark.createDataFrame(rows, "a string, b string").select(
        fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).alias("x"))
    same, moved, half, other, empty, one = [r.x for r in pairs.collect()]
    assert same == empty == 1 and moved > 0.9 and 0.1 < half < 0.6 and other < 0.1 and one == 0


def test_main_text_of_pages():
    long = "<p>A paragraph of the article has many words &amp; few tags, as articles do.</p>"
    page = (f"<title>x</title><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>Name</h1>{long * 3}<p>Short."
            f"<p>{long}<div class='comments'>{long}</div></article><footer>End</footer>")
    line = "A paragraph of the article has many words & few tags, as articles do."
    assert html_text.main_text(page) == "\n".join(["Name", line, line, line, "Short.", line])
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_secret_scan_learns_from_findings(spark):
    # Invented credentials and harmless look-alikes.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'set token = "{key(i)}" now' if i % 2 else f"see commonlongharmlessword{'abc' * (i % 5)} there", "s") for i in range(80)]
    docs = spark.createDataFrame(rows + [(80, None, None)], "doc_id long, text string, source string")
    found = secret_scan.candidates(docs).withColumn("label", F.col("doc_id") % 2 == 1)
    model = secret_scan.trained(found.where("doc_id < 40"))
    assert {r.doc_id for r in secret_scan.secrets(docs, model).collect()} == set(range(1, 80, 2))


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (near_duplicates.near_duplicates(none), line_dedup.without_repeats(none), mixing.word_mix(none),
                   quality.judged(none), licenses.scanned(none)):
        assert result.count() == 0
    assert language.training_samples(none) == ()


def test_a_worker_holds_one_model_until_freed():
    built = []
    build = lambda argument: built.append(argument) or argument
    assert [worker_model(build, a) for a in ("a", "a", "b", "a")] == ["a", "a", "b", "a"]
    free_model()
    worker_model(build, "a")
    assert built == ["a", "b", "a", "a"]


def test_the_mix_keeps_columns_whatever_their_names(spark):
    rows = [(i, "s", "a few words", i, "x", None) for i in range(6)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, _size int, _key string, _copy int")
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert set(map(tuple, mixed.collect())) <= set(rows) and mixed.count() == 9
